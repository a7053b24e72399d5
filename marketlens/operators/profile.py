"""Column profiles of the exports, to notice empty or suddenly uniform columns before a run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.tables import ShopTables

PROFILED_TABLES = ["shop_customers", "shop_orders", "order_items", "order_reviews", "products"]
NOT_BLANK = r"(?U)\S"  # any character but Unicode white space
SKETCH_LG_K = 14  # standard error of the distinct counts: 0.7 percent


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: rows, NULLs, blank texts and about how many different values.

    All columns are profiled in one pass; every figure is a partial aggregate, so no value
    is shuffled.  An empty table gives rows of zeros.
    """
    profiles = []
    for field in table.schema.fields:
        column = F.col(field.name)
        blank = ~column.rlike(NOT_BLANK) if isinstance(field.dataType, T.StringType) else F.lit(False)
        # Sketches ignore empty text, so every value gets a first character.
        value = F.concat(F.lit("="), column.cast("string"))
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(column.isNull()).alias("null_count"),
                F.count_if(blank).alias("blank_count"),
                F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_LG_K)), F.lit(0)).alias("distinct_count"),
            )
        )
    return table.agg(F.array(*profiles).alias("profiles")).select(F.lit(name).alias("table_name"), F.inline("profiles"))


def run_export_column_profile(spark, data_dir: str) -> DataFrame:
    """Profiles of all columns of the five exports."""
    t = ShopTables(spark, data_dir)
    return reduce(DataFrame.union, [column_profile(t.read(name), name) for name in PROFILED_TABLES])
