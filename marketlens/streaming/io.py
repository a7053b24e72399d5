"""Streaming sources and idempotent sinks."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.sources.review_export import split_file_lines
from marketlens.sources.snapshots import SnapshotTable

COMPACT_EVERY = 20


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Rows of the files that land in ``folder`` (optionally only names matching
    ``glob``), each file read once, in arrival order."""
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def table_stream(spark: SparkSession, folder: str, table: str, schema: T.StructType) -> DataFrame:
    """Rows of one Parquet table as a stream, whether it is a single file or a folder of files.

    A plain path would have to be a folder; a pattern that matches just the table may be either.
    """
    return file_stream(spark, f"{folder}/{{{table}.parquet}}", schema)


def csv_file_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the raw CSV export files that land in ``folder``, as
    (file_name, line_no, line) with 1-based line numbers.

    Each arriving file is read whole and split on line feeds (a carriage return
    stays at the end of its line), so the lines of one file always arrive together.
    """
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return split_file_lines(reader.load(folder))


class UpsertLog:
    """A keyed result table kept as an append-only log of updated rows.

    Each micro-batch of an ``update``-mode aggregation writes only its changed rows,
    into a folder named by its batch id (a replayed batch overwrites its own
    folder, so replays are idempotent).  The current table is the newest row per
    key, found by ``max_by`` over the batch id, a partial aggregation, so neither
    writing nor reading ever gathers the table in one place.  NULL keys are keys.

    ``compact`` writes the current table as a base snapshot; later reads combine
    that base with the batch folders after it only (a partition filter), so reads
    stay proportional to the table, not to its history.
    """

    def __init__(self, root: str, keys: list[str]):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.base = SnapshotTable(f"{self.root}/_base")

    def sink(self, compact_every: int | None = COMPACT_EVERY) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that also compacts the log after every
        ``compact_every`` batches, or never when that is None."""

        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")
            if compact_every and batch_id > 0 and batch_id % compact_every == 0:
                self.compact(batch.sparkSession)

        return write

    def _log(self, spark: SparkSession) -> DataFrame:
        log = spark.read.parquet(self.root)
        upto = self.base.latest(spark)
        if upto is None:
            return log
        newer = log.where(F.col("batch_id") > upto)
        base = self.base.read(spark).withColumn("batch_id", F.lit(upto).cast(log.schema["batch_id"].dataType))
        return base.unionByName(newer)

    def current(self, spark: SparkSession) -> DataFrame:
        log = self._log(spark)
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        newest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_row"))
        return newest.select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])

    def compact(self, spark: SparkSession) -> int:
        """Write the current table as the base for later reads; returns its batch id."""
        upto = spark.read.parquet(self.root).agg(F.max("batch_id")).first()[0]
        self.base.commit({"data": self.current(spark)}, version=int(upto))
        return int(upto)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_update(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, trigger_once: bool, name: str) -> StreamingQuery:
    """Start a query that hands every micro-batch's changed rows to ``sink``.

    ``trigger_once`` processes what has landed and stops; otherwise the query keeps running.
    """
    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.foreachBatch(sink).start()
