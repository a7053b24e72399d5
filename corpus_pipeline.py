"""The corpus pipeline: from raw documents to tokens, stage by stage.

Each stage takes (spark, documents so far, folder of the tables) and returns a DataFrame;
its result is written as Parquet before the next stage reads it.  ``doc_id`` must be unique.
Other columns are kept until the last stage, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.line_runs import without_later_copies
from marketlens.llm.mixing import mixed_documents, word_count
from marketlens.llm.near_copies import near_copies
from marketlens.llm.tokens import default_tokenizer, token_round_trip
from marketlens.llm.toxicity import score, train_on_labels
from marketlens.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = train_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.join(score(docs, model).where("predicted = 1").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without later copies of long passages; those of which no text is left go."""
    # The other columns travel as one, so none can clash with those made on the way.
    others = [c for c in docs.columns if c != "text"]
    cut = without_later_copies(docs.select("doc_id", "text", F.struct(*others).alias("row")))
    left = cut.where((F.col("cut_lines") == 0) | (word_count("text") > 0))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return left.select(*[changed.get(c, F.col("row")[c].alias(c)) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id."""
    later = near_copies(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix, with the text they decode to."""
    return token_round_trip(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near copies", drop_near_copies),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each stored in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    store = run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs
