"""Raw review CSV exports, one row per physical line, parsed into review records.

A quoted field may hold commas, doubled quotes and line breaks, so whether a line
starts a new record depends on every earlier line of its file.  Each line acts on
the quote state ("inside a quoted field" or not) as one of four functions: keep it,
flip it, or force it open or closed.  Two anchored regular expressions tell which,
and the state at every line is then a prefix composition of these functions.  The
composition runs in two levels - inside fixed-size blocks of lines, then across the
blocks of a file - so even a single enormous file is spread over many tasks.

Record rules: line 1 of a file is a header and is skipped whatever it says; fields
bind by position to the seven review columns; a field that starts with a double
quote runs to its matching quote and ``""`` inside it is one quote; elsewhere a
quote is ordinary; empty fields are NULL; an empty line gives no record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.schemas import REVIEWS

# One CSV field: a quoted field (possibly with text after its closing quote), a
# quoted field left open at the end, an unquoted field, or an empty field.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"[^,]*'
_OPEN = r'"[^"]*+(?:""[^"]*+)*+\z'
_PLAIN = r'[^",][^,]*'
FIELD = f"(?:{_QUOTED}|{_PLAIN}|)"
# A line that starts outside quotes and ends outside quotes.
CLOSED_FROM_CLOSED = rf"^{FIELD}(?:,{FIELD})*\z"
# A line that starts inside a quoted field and ends outside quotes.
CLOSED_FROM_OPEN = rf'^[^"]*+(?:""[^"]*+)*+"[^,]*(?:,{FIELD})*\z'
# Every field of a record, each preceded by the comma that opens it.
FIELDS = f",({_QUOTED}|{_OPEN}|{_PLAIN}|)"
# A quoted field: its inner text and what follows the closing quote.
_UNQUOTE = r'(?s)^"([^"]*+(?:""[^"]*+)*+)(?:"(.*))?\z'

SCORE_DIGITS = r"^[0-9]+\z"
ONE_DIGIT_SCORE = r"^[1-5]\z"
TIME_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

BLOCK_LINES = 1 << 16
HEADER_LINE = 1
REVIEW_COLUMNS = REVIEWS.fieldNames()

RECORD_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(REVIEWS.fields)
)


def split_file_lines(files: DataFrame) -> DataFrame:
    """(file_name, line_no, line) from whole-file text rows (``value``).

    Files are split on line feeds; a carriage return stays at the end of its line,
    exactly as the line table keeps it.
    """
    return files.select(
        F.input_file_name().alias("file_name"), F.posexplode(F.split("value", "\n", -1)).alias("pos", "line")
    ).select("file_name", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def read_export_files(spark, path: str) -> DataFrame:
    """(file_name, line_no, line) of the raw review CSV export files at ``path``.

    Numbering lines needs each file read whole by one task, which suits export files
    of ordinary size; very large exports are better landed as line tables.
    """
    return split_file_lines(spark.read.format("text").option("wholetext", True).load(path))


def _xor(a: Column, b: Column) -> Column:
    return (a + b) % 2


def _carry(prefix_flips: Column, last_const: Column) -> Column:
    """State after a prefix: the last forced value, flipped once per later flip."""
    return F.when(
        last_const.isNotNull(), _xor(last_const["v"], (prefix_flips - last_const["f"]) % 2)
    )


def _line_states(lines: DataFrame, block_lines: int) -> DataFrame:
    """Lines with ``record_line``: the first line of the record each belongs to."""
    opens_from_closed = (~F.col("line").rlike(CLOSED_FROM_CLOSED)).cast("int")
    opens_from_open = (~F.col("line").rlike(CLOSED_FROM_OPEN)).cast("int")
    df = lines.select(
        "file_name",
        "line_no",
        "line",
        F.floor(F.col("line_no") / block_lines).alias("block"),
        (opens_from_closed == opens_from_open).alias("forced"),
        opens_from_closed.alias("forced_to"),
        ((opens_from_closed == 1) & (opens_from_open == 0)).cast("int").alias("flip"),
    )
    in_block = Window.partitionBy("file_name", "block").orderBy("line_no")
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_block.rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("flips", F.sum("flip").over(upto)).withColumn(
        "last_forced",
        F.last(F.when(F.col("forced"), F.struct(F.col("forced_to").alias("v"), F.col("flips").alias("f"))), True)
        .over(before),
    )
    flips_before = F.col("flips") - F.col("flip")
    local = _carry(flips_before, F.col("last_forced"))
    for s in (0, 1):
        # State at the line start if the block starts in state ``s``.
        df = df.withColumn(f"state{s}", F.coalesce(local, _xor(F.lit(s), flips_before % 2)))
    for s in (0, 1):
        df = df.withColumn(
            f"start{s}", F.max(F.when(F.col(f"state{s}") == 0, F.col("line_no"))).over(upto)
        )

    # One row per block: how it maps the entering state, and its last record start.
    forced_out = F.max_by(
        F.struct(F.col("forced_to").alias("v"), F.col("flips").alias("f")),
        F.when(F.col("forced"), F.col("line_no")),
    )
    blocks = df.groupBy("file_name", "block").agg(
        F.sum("flip").alias("b_flips"),
        forced_out.alias("b_forced"),
        F.max("start0").alias("b_start0"),
        F.max("start1").alias("b_start1"),
    )
    out = _carry(F.col("b_flips"), F.col("b_forced"))
    blocks = blocks.select(
        "file_name",
        "block",
        "b_start0",
        "b_start1",
        out.isNotNull().alias("b_is_forced"),
        out.alias("b_out"),
        F.when(out.isNull(), F.col("b_flips") % 2).otherwise(0).alias("b_parity"),
    )
    files = Window.partitionBy("file_name").orderBy("block")
    f_upto = files.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    f_before = files.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("b_parities", F.sum("b_parity").over(f_upto)).withColumn(
        "b_last_forced",
        F.last(
            F.when(F.col("b_is_forced"), F.struct(F.col("b_out").alias("v"), F.col("b_parities").alias("f"))),
            True,
        ).over(f_before),
    )
    parities_before = F.col("b_parities") - F.col("b_parity")
    blocks = blocks.withColumn(
        "b_in", F.coalesce(_carry(parities_before, F.col("b_last_forced")), parities_before % 2)
    )
    blocks = blocks.withColumn(
        "b_carry_start",
        F.max(F.when(F.col("b_in") == 0, F.col("b_start0")).otherwise(F.col("b_start1"))).over(f_before),
    ).select("file_name", "block", "b_in", "b_carry_start")

    joined = df.join(blocks, ["file_name", "block"])
    local_start = F.when(F.col("b_in") == 0, F.col("start0")).otherwise(F.col("start1"))
    return joined.select(
        "file_name", "line_no", "line", F.coalesce(local_start, F.col("b_carry_start")).alias("record_line")
    )


def raw_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """(file_name, line_no, record): the raw text of each record, lines joined by
    line feeds; header records and empty lines are left out."""
    states = _line_states(lines, block_lines)
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    records = states.groupBy("file_name", "record_line").agg(
        F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").alias("record")
    )
    return records.where((F.col("record_line") != HEADER_LINE) & (F.col("record") != "")).select(
        "file_name", F.col("record_line").alias("line_no"), "record"
    )


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, _UNQUOTE, 1)
    after = F.regexp_extract(field, _UNQUOTE, 2)
    value = F.when(field.startswith('"'), F.concat(F.regexp_replace(inner, '""', '"'), after)).otherwise(field)
    return F.when(value != "", value)


def split_fields(records: DataFrame) -> DataFrame:
    """Records with ``fields``: the unquoted field texts (empty as NULL)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(FIELDS), 1)
    return records.withColumn("fields", F.transform(raw, _unquote))


def _field(i: int) -> Column:
    return F.get(F.col("fields"), i)


def _typed(i: int, dtype: T.DataType) -> Column:
    text = _field(i)
    if isinstance(dtype, T.IntegerType):
        return F.when(text.rlike(SCORE_DIGITS), text.try_cast(dtype))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(text.rlike(TIME_FORMAT), text.try_cast(dtype))
    return text


def typed_reviews(fields: DataFrame) -> DataFrame:
    """Typed review rows from split records: bad values NULL, missing fields NULL."""
    return fields.select(
        "file_name",
        "line_no",
        *[_typed(i, f.dataType).alias(f.name) for i, f in enumerate(REVIEWS.fields)],
    )


def parse_review_export(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """One typed review row per record of the raw export lines."""
    return typed_reviews(split_fields(raw_records(lines, block_lines)))


def _bad_time(i: int) -> Column:
    text = _field(i)
    return text.isNotNull() & (
        ~text.rlike(TIME_FORMAT) | text.try_cast(T.TimestampNTZType()).isNull()
    )


def quarantine_reason() -> Column:
    """The first rule a split record breaks, or NULL for a clean record."""
    return (
        F.when(F.size("fields") != len(REVIEW_COLUMNS), F.lit("field_count"))
        .when(_field(0).isNull() | _field(1).isNull(), F.lit("missing_key"))
        .when(_field(2).isNotNull() & ~_field(2).rlike(ONE_DIGIT_SCORE), F.lit("bad_score"))
        .when(_bad_time(5) | _bad_time(6), F.lit("bad_time"))
    )


def classify_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Split records with their raw text and quarantine ``reason`` (NULL if clean)."""
    return split_fields(raw_records(lines, block_lines)).withColumn("reason", quarantine_reason())


def clean_reviews(classified: DataFrame) -> DataFrame:
    return typed_reviews(classified.where(F.col("reason").isNull()))


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "record")


def write_review_export(
    classified: DataFrame, reviews_path: str, quarantine_path: str, mode: str = "append"
) -> None:
    """Clean records to the reviews table, bad ones with reasons to the quarantine.

    The classification is materialised once, so every record lands in exactly one
    of the two outputs.
    """
    classified = classified.persist()
    try:
        clean_reviews(classified).write.mode(mode).parquet(reviews_path)
        quarantined(classified).write.mode(mode).parquet(quarantine_path)
    finally:
        classified.unpersist()


def run_parse_review_export(spark, data_dir: str) -> DataFrame:
    from marketlens.sources.tables import ShopTables

    return parse_review_export(ShopTables(spark, data_dir).export_lines())


def run_quarantine_review_export(spark, data_dir: str) -> DataFrame:
    """Split the exports into clean reviews and quarantined records, both written to a
    fresh run folder; returns the quarantined records read back."""
    from marketlens.session import run_folder
    from marketlens.sources.tables import ShopTables

    folder = run_folder(spark, "review_export")
    classified = classify_records(ShopTables(spark, data_dir).export_lines())
    write_review_export(classified, f"{folder}/reviews", f"{folder}/quarantine", mode="overwrite")
    return spark.read.parquet(f"{folder}/quarantine")
