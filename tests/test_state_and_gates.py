"""Snapshot tables, quality gates, CSV-sourced jobs and the published invariants."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import churn
from marketlens.sources.snapshots import SnapshotTable
from marketlens.sources.tables import ShopTables


def odd(spark):
    return ShopTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def test_snapshot_ignores_uncommitted_versions(spark):
    root = tempfile.mkdtemp(prefix="snap-")
    table = SnapshotTable(root)
    assert table.read(spark) is None
    table.commit({"data": spark.createDataFrame([(1,)], "x int")})
    # A writer that died before its marker leaves a version that must stay invisible.
    spark.createDataFrame([(9,)], "x int").write.parquet(f"{root}/v=000000002/data")
    assert table.versions(spark) == [1]
    assert [r.x for r in table.read(spark).collect()] == [1]
    assert table.commit({"data": spark.createDataFrame([(2,)], "x int")}) == 2
    assert [r.x for r in table.read(spark).collect()] == [2]


def test_churn_counts_add_up(spark):
    t = odd(spark)
    total = sum(r["customer_count"] for r in churn.churn_summary(t.customers(), t.orders()).collect())
    assert total == t.customers().where(F.col("customer_unique_id").isNotNull()).count()


def test_declared_schemas_match_the_tables(spark):
    t = odd(spark)
    for name, schema in schemas.TABLES.items():
        assert t.read(name).schema == schema
