"""Typed scans: bind a file's columns by position to a declared schema.

Parquet is the default; CSV keeps Spark's permissive defaults (header line skipped,
bad values NULL) and exposes the options that matter for messy exports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marketlens import schemas


def bind_by_position(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rename and type ``df``'s leading columns after ``schema``, by position.

    Extra trailing columns are dropped.  A column whose stored type differs from the
    declared one is converted with ``try_cast``, so a bad value becomes NULL instead
    of failing the job.
    """
    stored = df.schema.fields
    if len(stored) < len(schema.fields):
        raise ValueError(
            f"table has {len(stored)} columns, the schema declares {len(schema.fields)}"
        )
    cols = []
    for src, decl in zip(stored, schema.fields):
        col = df[src.name]
        if src.dataType != decl.dataType:
            col = col.try_cast(decl.dataType)
        cols.append(col.alias(decl.name))
    return df.select(cols)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    multi_line: bool = False,
    quote: str | None = None,
    escape: str | None = None,
    enforce_schema: bool = True,
    mode: str = "PERMISSIVE",
    encoding: str = "UTF-8",
) -> DataFrame:
    """Typed CSV scan: header skipped, columns by position, unparseable fields NULL.

    ``multi_line`` keeps quoted line breaks inside one record (it makes each file one
    split); ``escape='"'`` reads doubled quotes inside quoted fields.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", multi_line)
        .option("enforceSchema", enforce_schema)
        .option("mode", mode)
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if quote is not None:
        reader = reader.option("quote", quote)
    if escape is not None:
        reader = reader.option("escape", escape)
    return reader.csv(path)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", **csv_options
) -> DataFrame:
    """Read one table in ``fmt`` with its declared schema, columns bound by position."""
    if fmt == "csv":
        return read_csv(spark, path, schema, **csv_options)
    return bind_by_position(spark.read.format(fmt).load(path), schema)


@dataclass
class ShopTables:
    """The marketplace tables stored under one folder as ``<root>/<table>.<fmt>``.

    ``paths`` overrides the location of single tables.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    paths: dict[str, str] = field(default_factory=dict)
    csv_options: dict = field(default_factory=dict)

    def path(self, table: str) -> str:
        return self.paths.get(table, f"{self.root.rstrip('/')}/{table}.{self.fmt}")

    def read(self, table: str) -> DataFrame:
        return read_table(
            self.spark, self.path(table), schemas.TABLES[table], self.fmt, **self.csv_options
        )

    def customers(self) -> DataFrame:
        return self.read("shop_customers")

    def orders(self) -> DataFrame:
        return self.read("shop_orders")

    def items(self) -> DataFrame:
        return self.read("order_items")

    def reviews(self) -> DataFrame:
        return self.read("order_reviews")

    def products(self) -> DataFrame:
        return self.read("products")

    def category_names(self) -> DataFrame:
        return self.read("category_names")

    def payments(self) -> DataFrame:
        return self.read("order_payments")

    def payouts(self) -> DataFrame:
        return self.read("seller_payouts")

    def sellers(self) -> DataFrame:
        return self.read("sellers")

    def zip_points(self) -> DataFrame:
        return self.read("zip_points")

    def export_lines(self) -> DataFrame:
        return self.read("review_export_lines")


def _scan(table: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return ShopTables(spark, data_dir).read(table)

    run.__name__ = f"scan_{table}"
    run.__doc__ = f"Read ``{table}`` with its declared column types, every row kept."
    return run


scan_customers = _scan("shop_customers")
scan_orders = _scan("shop_orders")
scan_order_items = _scan("order_items")
scan_reviews = _scan("order_reviews")
scan_products = _scan("products")
scan_category_names = _scan("category_names")


def _select_all(table: str) -> str:
    return f"SELECT * FROM {table}"


# Reference SQL of each scan: the stored table itself, as a multiset of rows.
SCAN_CUSTOMERS_SQL = _select_all("shop_customers")
SCAN_ORDERS_SQL = _select_all("shop_orders")
SCAN_ORDER_ITEMS_SQL = _select_all("order_items")
SCAN_REVIEWS_SQL = _select_all("order_reviews")
SCAN_PRODUCTS_SQL = _select_all("products")
SCAN_CATEGORY_NAMES_SQL = _select_all("category_names")

