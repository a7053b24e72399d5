"""Keep the sales and freight table current as order lines and orders arrive.

The stored table keeps, per shipping day and (order, product, seller, customer, status),
the sums and non-NULL counts of price and freight; the public table adds up the days.
A ledger holds a fingerprint of the lines merged for each day, and of the orders of each
purchase day.  A run works out again, as a whole, the days whose lines have changed since,
and those with lines of an order from a changed purchase day, so lines and orders count
however late they arrive, and none counts twice.  Other days are neither read again for
their sums nor rewritten.  Ledger and sums are committed together: a run stopped between
commits resumes with the days still to do.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.schemas import SALES_KEYS
from marketlens.session import run_folder, session_for
from marketlens.sources.snapshots import SnapshotTable
from marketlens.sources.tables import ShopTables

UNDATED = "undated"
LINE_COLUMNS = ["order_id", "product_id", "seller_id", "price", "freight_value"]
ORDER_COLUMNS = ["order_id", "customer_id", "order_status"]
LEDGER_SCHEMA = "source string, day string, fingerprint string, version long"


def batch_day(col: str = "shipping_limit_date"):
    """The batch id of a row: the day of ``col``, or ``UNDATED``."""
    return F.coalesce(F.date_format(F.col(col), "yyyy-MM-dd"), F.lit(UNDATED))


def batch_filter(batches: list[str], col: str = "shipping_limit_date"):
    """Rows of the given batch days.  A range on ``col`` comes first so the scan can
    skip files and row groups outside the days; the exact day test follows."""
    days = sorted(b for b in batches if b != UNDATED)
    cond = F.lit(False)
    if days:
        first = F.lit(days[0]).cast("timestamp_ntz")
        after_last = F.date_add(F.lit(days[-1]).cast("date"), 1).cast("timestamp_ntz")
        ts = F.col(col)
        cond = (ts >= first) & (ts < after_last) & batch_day(col).isin(*days)
    if UNDATED in batches:
        cond = cond | F.col(col).isNull()
    return cond


def day_fingerprints(rows: DataFrame, col: str, columns: list[str]) -> dict[str, str]:
    """Per day of ``col``, the number of rows and the sum of their hashes."""
    nulls = [F.col(c).isNull() for c in columns]
    hashes = F.sum(F.xxhash64(*columns, *nulls).cast("decimal(28,0)"))
    days = rows.groupBy(batch_day(col).alias("day")).agg(F.count(F.lit(1)).alias("n"), hashes.alias("hashes"))
    return {r["day"]: f"{r['n']}:{r['hashes']}" for r in days.collect()}


def batch_sums(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per shipping day and sales key: sums and non-NULL counts of price and freight."""
    pairs = items.select(batch_day().alias("day"), *LINE_COLUMNS).join(orders.select(*ORDER_COLUMNS), "order_id")
    return pairs.groupBy("day", *SALES_KEYS).agg(
        F.sum("price").alias("sum_price"),
        F.count("price").alias("n_price"),
        F.sum("freight_value").alias("sum_freight"),
        F.count("freight_value").alias("n_freight"),
    )


def sales_view(sums: DataFrame) -> DataFrame:
    """The public sales and freight columns from the sums and counts of all days."""
    # A sum without non-NULL values is NULL, and so is the mean.
    return sums.groupBy(*SALES_KEYS).agg(
        F.sum("sum_price").alias("total_sales"),
        F.sum("sum_freight").alias("total_freight"),
        F.try_divide(F.sum("sum_price"), F.sum("n_price")).alias("avg_sales"),
        F.try_divide(F.sum("sum_freight"), F.sum("n_freight")).alias("avg_freight"),
    )


class IncrementalSales:
    """The sales and freight table under ``root``, kept current batch by batch."""

    def __init__(self, root: str):
        self.table = SnapshotTable(root)

    def ledger(self, spark: SparkSession) -> dict[tuple[str, str], tuple[str | None, int | None]]:
        """By ('lines' or 'orders', day): the fingerprint merged, NULL when out of date,
        and for lines the version that holds the day's sums."""
        rows = self.table.read(spark, "ledger")
        return {} if rows is None else {(r[0], r[1]): (r[2], r[3]) for r in rows.collect()}

    def _plan(self, items: DataFrame, orders: DataFrame):
        """The days to merge, in order, with their fingerprints, and the ledger to start from."""
        ledger = self.ledger(items.sparkSession)
        lines = day_fingerprints(items, "shipping_limit_date", LINE_COLUMNS)
        purchases = day_fingerprints(orders, "order_purchase_timestamp", ORDER_COLUMNS)
        todo = {day for day, mark in lines.items() if ledger.get(("lines", day), (None,))[0] != mark}
        changed = [day for day, mark in purchases.items() if ledger.get(("orders", day), (None,))[0] != mark]
        if ledger and changed:
            touched = orders.where(batch_filter(changed, "order_purchase_timestamp")).select("order_id")
            days = items.join(touched, "order_id", "left_semi").select(batch_day().alias("day")).distinct()
            todo |= {r["day"] for r in days.collect()}
        for day in todo:
            if ("lines", day) in ledger:
                ledger["lines", day] = (None, ledger["lines", day][1])
        ledger |= {("orders", day): (purchases[day], None) for day in changed}
        return {day: lines[day] for day in sorted(todo, key=lambda d: (d == UNDATED, d))}, ledger

    def pending(self, items: DataFrame, orders: DataFrame) -> list[str]:
        """Shipping days whose lines or orders are not merged as they are now, in apply order."""
        return list(self._plan(items, orders)[0])

    def apply(
        self, items: DataFrame, orders: DataFrame, batches_per_commit: int = 64, stop_after: int | None = None
    ) -> int:
        """Merge every pending day of the whole tables; returns the number of commits made.

        A day without any line in ``items`` stays as it was merged.  ``stop_after`` ends
        the run after that many commits (to resume later).
        """
        spark = items.sparkSession
        todo, ledger = self._plan(items, orders)
        days = list(todo)
        commits = 0
        for start in range(0, len(days), batches_per_commit):
            if stop_after is not None and commits >= stop_after:
                break
            chunk = days[start : start + batches_per_commit]
            version = (self.table.latest(spark) or 0) + 1
            ledger |= {("lines", day): (todo[day], version) for day in chunk}
            sums = batch_sums(items.where(batch_filter(chunk)), orders).withColumn("version", F.lit(version).cast("long"))
            marks = spark.createDataFrame([(*key, *mark) for key, mark in ledger.items()], LEDGER_SCHEMA)
            self.table.commit({"data": sums, "ledger": marks}, version)
            commits += 1
        return commits

    def current(self, spark: SparkSession) -> DataFrame:
        ledger = self.table.read(spark, "ledger")
        if ledger is None:
            raise LookupError("no batch has been applied yet")
        days = ledger.where("source = 'lines'").select("day", "version")
        versions = [r["version"] for r in days.select("version").distinct().collect()]
        return sales_view(self.table.read_versions(spark, versions).join(days, ["day", "version"], "left_semi"))


def run_incremental_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every daily batch of the items to a fresh table and return it."""
    t = ShopTables(spark, data_dir)
    store = IncrementalSales(run_folder(spark, "incremental_sales"))
    items, orders = t.items(), t.orders()
    store.apply(items, orders)
    return store.current(spark)


def main(argv: list[str] | None = None) -> int:
    """Merge every day not yet applied into the table under ``--table``."""
    parser = argparse.ArgumentParser(description="Merge new days of order lines into the sales table.")
    parser.add_argument("--data", required=True, help="folder holding order_items and shop_orders")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "orc", "json"])
    parser.add_argument("--table", required=True, help="shared folder of the incremental table")
    parser.add_argument("--days-per-commit", type=int, default=64)
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while running")
    args = parser.parse_args(argv)
    spark = session_for("marketlens-incremental-sales", args.ui)
    t = ShopTables(spark, args.data, fmt=args.format)
    store = IncrementalSales(args.table)
    commits = store.apply(t.items(), t.orders(), batches_per_commit=args.days_per_commit)
    print(f"{commits} commits; table version {store.table.latest(spark)}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
