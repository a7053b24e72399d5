"""Typed CSV scans, warehouse round trips and the shape of the physical plans."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marketlens import schemas
from marketlens.operators import catalog, churn, customers
from marketlens.sources.tables import ShopTables, read_csv
from marketlens.sources.warehouse import embedded_warehouse, page_ranges, session_warehouse
from tests.compare import rows_of_spark


def sf(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def multiset(df):
    return sorted(rows_of_spark(df), key=repr)


@pytest.mark.parametrize("table", sorted(schemas.TABLES))
def test_csv_round_trip_keeps_every_row(spark, table):
    t = ShopTables(spark, sf("odd"))
    df = t.read(table)
    out = tempfile.mkdtemp(prefix="csv-") + "/t"
    (
        df.write.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out)
    )
    back = read_csv(spark, out, schemas.TABLES[table], multi_line=True, escape='"')
    # CSV has no empty string apart from NULL: an empty field reads as NULL.
    blank_to_null = [F.when(F.col(c) != "", F.col(c)).alias(c) if d == "string" else F.col(c) for c, d in df.dtypes]
    assert multiset(back) == multiset(df.select(blank_to_null))


def test_csv_binds_by_position_and_nulls_bad_values(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = f"{folder}/reviews.csv"
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up export rows: header with swapped names, bad score and time, short and long rows.
        fh.write("order_id,review_id,review_score,a,b,c,d\n")
        fh.write("r1,o1,oops,,,2018-01-02,2018-01-03 04:05:06\n")
        fh.write("r2,o2,4,t,m,nope,\n")
        fh.write("r3,o3\n")
        fh.write("r4,o4,5,,,2018-01-01 00:00:00,2018-01-01 00:00:00,extra\n")
    rows = {r["review_id"]: r for r in read_csv(spark, path, schemas.REVIEWS).collect()}
    assert rows["r1"]["order_id"] == "o1" and rows["r1"]["review_score"] is None
    assert rows["r1"]["review_creation_date"].isoformat() == "2018-01-02T00:00:00"
    assert rows["r2"]["review_score"] == 4 and rows["r2"]["review_creation_date"] is None
    assert rows["r3"]["review_score"] is None and rows["r3"]["review_answer_timestamp"] is None
    assert rows["r4"]["review_score"] == 5


def test_missing_file_fails_at_once(spark):
    with pytest.raises(Exception):
        read_csv(spark, "/nonexistent/folder/x.csv", schemas.ORDERS)


def test_parquet_scan_binds_by_position(spark):
    folder = tempfile.mkdtemp(prefix="pq-")
    spark.createDataFrame([("a", "b", "1", "x", "y")], "x1 string, x2 string, x3 string, x4 string, x5 string") \
        .write.parquet(f"{folder}/shop_customers.parquet")
    row = ShopTables(spark, folder).customers().first()
    assert row.asDict() == {
        "customer_id": "a",
        "customer_unique_id": "b",
        "customer_zip_code_prefix": "1",
        "customer_city": "x",
        "customer_state": "y",
    }


def test_warehouse_replace_and_partitioned_read(spark):
    wh = embedded_warehouse(tempfile.mkdtemp(prefix="wh-"))
    first = spark.createDataFrame([("a", 1.5, 3), (None, None, 4), ("c", 250.0, None)], "s string, d double, n bigint")
    wh.overwrite(first, "t1")
    assert multiset(wh.read("t1")) == multiset(first)
    second = spark.createDataFrame([(1,), (2,)], "k int")
    wh.overwrite(second, "t1")
    back = wh.read("t1")
    assert back.columns == ["k"] and multiset(back) == multiset(second)
    wh.overwrite(first, "t2")
    split = wh.read("t2", column="d", lower=0, upper=100, num_partitions=2)
    assert split.rdd.getNumPartitions() == 2
    assert multiset(split) == multiset(first)
    preview = wh.preview("t2", 2).collect()
    assert len(preview) == 2


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_embedded_warehouse_takes_paths_and_file_uris(spark, prefix):
    warehouse = embedded_warehouse(prefix + tempfile.mkdtemp(prefix="derby-"))
    rows = spark.createDataFrame([(1,), (2,)], "k int")
    assert multiset(warehouse.publish(rows, "numbers")) == multiset(rows)


@pytest.mark.parametrize("master", ["local-cluster[3,2,1024]", "spark://host:7077", "yarn"])
def test_sessions_with_separate_executors_need_a_named_warehouse(master):
    session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda name, default: default), sparkContext=SimpleNamespace(master=master)
    )
    with pytest.raises(RuntimeError, match="spark.marketlens.warehouse.url"):
        session_warehouse(session)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_published_tables_are_read_back_in_parallel(spark):
    warehouse = session_warehouse(spark)
    rows = spark.range(1000).selectExpr("id", "if(id % 3 = 0, null, cast(id as string)) AS name")
    for size, parts in ((1000, 1), (100, 10)):
        stored = warehouse.publish(rows, "published_rows", rows_per_read=size)
        assert stored.columns == warehouse.read("published_rows").columns == ["id", "name"]
        assert stored.rdd.getNumPartitions() == parts
        assert sorted(r["id"] for r in stored.collect()) == list(range(1000))
    assert warehouse.publish(rows.limit(0), "published_rows").count() == 0


def test_even_ranges_hold_every_row_once(spark):
    warehouse = session_warehouse(spark)
    # Nine of ten values are small, and some are missing.
    rows = spark.range(2000).selectExpr("id", "if(id % 50 = 0, null, if(id % 10 = 0, id * 100D, id / 100D)) AS amount")
    warehouse.overwrite(rows, "uneven")
    stored = warehouse.read_evenly("uneven", "amount", 4)
    assert multiset(stored) == multiset(rows)
    sizes = [r["count"] for r in stored.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 700
    assert warehouse.read_evenly("uneven", "amount").count() == 2000


def test_page_ranges_leave_no_gap():
    assert page_ranges(10, 3) == [
        "ctid < '(3,0)'::tid", "ctid >= '(3,0)'::tid AND ctid < '(6,0)'::tid", "ctid >= '(6,0)'::tid",
    ]
    assert page_ranges(1, 4) == ["1 = 1"]


def test_status_filter_reaches_the_scan(spark):
    t = ShopTables(spark, sf())
    plan = _plan(churn.delivered_orders(t.orders()))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan


def test_scans_read_only_needed_columns(spark):
    t = ShopTables(spark, sf())
    plan = _plan(churn.churn_summary(t.customers(), t.orders()))
    assert "order_approved_at" not in plan and "customer_city" not in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda t: churn.churn_summary(t.customers(), t.orders()),
        lambda t: catalog.price_outliers_by_category(t.items(), t.products()),
        lambda t: customers.customer_rfm(t.customers(), t.orders(), t.items()),
    ],
)
def test_no_cartesian_or_row_udf(spark, build):
    plan = _plan(build(ShopTables(spark, sf())))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def _read_schemas(plan: str) -> list[str]:
    return [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
