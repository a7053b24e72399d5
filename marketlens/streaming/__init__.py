"""Structured Streaming jobs: arriving files in, continuously updated tables out.

Every job checkpoints its progress and operator state under a caller-given
checkpoint folder, so a stopped job restarts where it stopped, and writes through
idempotent sinks, so a micro-batch replayed after a failure changes nothing.
"""
