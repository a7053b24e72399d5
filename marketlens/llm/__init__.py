"""Preparation of text corpora for language-model training: deduplication, filtering,
tokenisation, mixing, scoring and archives, each a Spark job over whole tables."""
