"""Streaming jobs: files land in two rounds with a restart between; the final
tables equal the batch answers."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from marketlens.streaming.io import UpsertLog, file_stream, run_to_end
from tests.compare import rows_of_spark
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def odd():
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return folder, duck_for(folder)


def land(df, landing: str, part: int, parts: int, key: str):
    """Write one share of ``df`` (by a hash of ``key``) as a new landing file."""
    share = df.where(F.abs(F.xxhash64(key)) % parts == part)
    share.coalesce(1).write.mode("overwrite").parquet(f"{landing}/part{part}")


def two_rounds(spark, df, key, start, schema):
    """Land half the rows, run, land the rest, restart from the checkpoint."""
    scratch = tempfile.mkdtemp(prefix="stream-")
    landing, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    os.makedirs(landing)
    for part in range(2):
        land(df, landing, part, 2, key)
        stream = file_stream(spark, f"{landing}/part*", schema)
        run_to_end(start(stream, scratch, checkpoint))
    return scratch


def test_upsert_log_compaction_keeps_the_table(spark):
    root = tempfile.mkdtemp(prefix="log-") + "/t"
    log = UpsertLog(root, ["k"])
    sink = log.sink()
    schema = "k string, v bigint"
    sink(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], schema), 0)
    sink(spark.createDataFrame([("a", 2)], schema), 1)
    assert sorted(rows_of_spark(log.current(spark)), key=repr) == sorted([("a", 2), ("b", 1), (None, 1)], key=repr)
    assert log.compact(spark) == 1
    sink(spark.createDataFrame([("b", 3), (None, 4)], schema), 2)
    sink(spark.createDataFrame([("b", 3), (None, 4)], schema), 2)  # a replayed batch
    assert sorted(rows_of_spark(log.current(spark)), key=repr) == sorted([("a", 2), ("b", 3), (None, 4)], key=repr)


def test_upsert_log_compacts_while_streaming(spark):
    root = tempfile.mkdtemp(prefix="log-") + "/t"
    log = UpsertLog(root, ["k"])
    sink = log.sink(compact_every=2)
    for batch_id in range(5):
        sink(spark.createDataFrame([("a", batch_id), (f"k{batch_id}", 0)], "k string, v bigint"), batch_id)
    assert log.base.latest(spark) == 4
    expected = [("a", 4)] + [(f"k{i}", 0) for i in range(5)]
    assert sorted(rows_of_spark(log.current(spark))) == sorted(expected)
