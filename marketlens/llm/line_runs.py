"""Passages that repeat across documents as runs of lines, and texts without their later copies.

Lines become letters and documents sequences of them.  A run of lines can only repeat where
every single line does, so stretches of repeated lines are all that goes into the suffix array.
Prefix doubling ranks its suffixes across all partitions: by their first line, then by the first
2, 4, 8, ... lines, each time from two ranks of half the length.  Suffixes with a common prefix
of ``min_words`` words form an interval of the array; two ranks, of the prefix's first and of its
last lines, name it.  The run that stands first in an interval stays, and later ones are deleted.

The shortest such prefixes from every line on, and the shortest ones up to every line, together
cover each maximal repeated run, so ranks are only needed for blocks of up to ``min_words`` lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.copies import equal_groups
from marketlens.llm.mixing import word_count
from marketlens.session import cut_lineage


def _lines(text: str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines in stretches of at least ``min_words`` words of which every line occurs more than once.

    Returns doc_id, stretch, place (among the document's lines that hold words), line (its
    number), words, and a and b, two independent 64-bit names of its text.
    """

    def letter(text: Column, line: Column) -> Column:
        names = [F.xxhash64(F.lit(seed), text).alias(name) for seed, name in ((1, "a"), (2, "b"))]
        return F.struct(line.alias("line"), word_count(text).alias("words"), *names)

    letters = F.filter(F.transform(_lines("text"), letter), lambda x: x["words"] > 0)
    lines = cut_lineage(docs.select("doc_id", F.posexplode(letters).alias("place", "x")).select("doc_id", "place", "x.*"))
    # Stored, so that the join deals both sides out anew and can split a very common line.
    common = cut_lineage(lines.groupBy("a", "b").agg(F.count("*").alias("n")).where("n > 1").drop("n"))
    in_order = Window.partitionBy("doc_id").orderBy("place")
    lines = lines.join(common, ["a", "b"]).withColumn("stretch", F.col("place") - F.row_number().over(in_order))
    words = F.sum("words").over(Window.partitionBy("doc_id", "stretch"))
    return cut_lineage(lines.withColumn("in_stretch", words).where(F.col("in_stretch") >= min_words).drop("in_stretch"))


def _ranked(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """doc_id, stretch, place and ``rank``, which grows with the keys and is equal for equal keys."""
    order = blocks.select(*keys).distinct().orderBy(*keys).withColumn("new", F.monotonically_increasing_id())
    return cut_lineage(blocks.join(order, keys).select("doc_id", "stretch", "place", F.col("new").alias("rank")))


def suffix_ranks(lines: DataFrame, longest: int) -> DataFrame:
    """Ranks of the suffixes of all stretches by their first 2^level lines: doc_id, place, level, rank.

    Levels go up to blocks of ``longest`` lines.  A suffix that is shorter than a block has no
    rank on that level.
    """
    levels = [_ranked(lines, ["a", "b"])]
    while 2 << (len(levels) - 1) <= longest:
        half = F.lead("rank", 1 << (len(levels) - 1)).over(Window.partitionBy("doc_id", "stretch").orderBy("place"))
        levels.append(_ranked(levels[-1].withColumn("then", half).where("then IS NOT NULL"), ["rank", "then"]))
    return reduce(DataFrame.union, [r.select("doc_id", "place", F.lit(k).alias("level"), "rank") for k, r in enumerate(levels)])


def shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of ``min_words`` words from each line on and up to each line: doc_id, from, to, first, last.

    ``from`` and ``to`` are places, ``first`` and ``last`` line numbers.  A line that is long
    enough alone also forms a run with the next one, which holds the blank lines between them.
    """
    stretch = Window.partitionBy("doc_id", "stretch")
    # Words before and up to each line grow strictly, so a range of words is a range of lines.
    lines = lines.withColumn("upto", F.sum("words").over(stretch.orderBy("place"))).withColumn("before", F.col("upto") - F.col("words"))
    onward = stretch.orderBy("before").rangeBetween(0, min_words - 1)
    back = stretch.orderBy("upto").rangeBetween(1 - min_words, 0)
    here = F.struct("place", "line")
    following = F.lead(here).over(stretch.orderBy("place"))
    ends = lines.select(
        "doc_id", "words", here.alias("here"), following.alias("following"),
        F.max(here).over(onward).alias("end"), (F.max("upto").over(onward) - F.col("before")).alias("words_on"),
        F.min(here).over(back).alias("start"), (F.col("upto") - F.min("before").over(back)).alias("words_back"),
    )
    run = lambda condition, first, last: F.when(condition, F.struct(F.col(first).alias("x"), F.col(last).alias("y")))
    runs = F.array_compact(F.array(
        run(F.col("words_on") >= min_words, "here", "end"),
        run(F.col("words_back") >= min_words, "start", "here"),
        run((F.col("words") >= min_words) & F.col("following").isNotNull(), "here", "following"),
    ))
    return ends.select("doc_id", F.explode(F.array_distinct(runs)).alias("run")).select(
        "doc_id", F.col("run.x.place").alias("from"), F.col("run.y.place").alias("to"),
        F.col("run.x.line").alias("first"), F.col("run.y.line").alias("last"),
    )


def named_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs that may repeat, with their interval: run_id (doc_id, first, last), length, head and tail.

    ``head`` and ``tail`` are the ranks of the largest block that fits, at the start and at the end.
    """
    lines = repeated_lines(docs, min_words)
    ranks = suffix_ranks(lines, max(2, min_words))
    runs = shortest_runs(lines, min_words).withColumn("length", F.col("to") - F.col("from") + 1)
    runs = runs.withColumn("level", F.length(F.bin("length")) - 1)
    for name, place in (("head", F.col("from")), ("tail", F.expr("to + 1 - shiftleft(1, level)"))):
        at = ranks.select("doc_id", F.col("place").alias("at"), "level", F.col("rank").alias(name))
        runs = runs.withColumn("at", place).join(at, ["doc_id", "at", "level"]).drop("at")
    return runs.select(F.struct("doc_id", "first", "last").alias("run_id"), "length", "head", "tail")


def later_copies(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Line ranges to delete: doc_id, first, last; ranges of a document are disjoint and in order.

    Every run of at least ``min_words`` words that stands earlier, in an earlier document or
    further up in the same one without overlapping, is deleted; the earliest copy stays.
    """
    copies = equal_groups(named_runs(docs, min_words), "run_id", ["length", "head", "tail"]).where(
        (F.col("keep_id.doc_id") != F.col("run_id.doc_id")) | (F.col("run_id.first") > F.col("keep_id.last"))
    )
    order = Window.partitionBy("doc_id").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    ranges = copies.select("run_id.*").withColumn("new", (F.coalesce(reached, F.lit(-1)) < F.col("first") - 1).cast("int"))
    ranges = ranges.withColumn("range", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return ranges.groupBy("doc_id", "range").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("range")


def without_later_copies(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of ``text``, and ``cut_lines``.

    All documents stay, even those of which nothing is left.  Texts without repeated
    passages are unchanged; a NULL text stays NULL.  ``doc_id`` must be unique.  A column
    named ``cut_lines`` is replaced; all others are kept.
    """
    cuts = (
        later_copies(docs.select("doc_id", "text"), min_words)
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("cuts"))
    )
    # The pieces between the cuts: each starts after one cut and ends before the next.
    no_cut = F.struct(F.lit(-1).alias("first"), F.lit(-1).alias("last"))
    piece = lambda cut, i: F.slice(
        F.col("all_lines"),
        cut["last"] + 2,
        F.coalesce(F.get("cuts", i)["first"], F.size("all_lines")) - cut["last"] - 1,
    )
    pieces = F.transform(F.concat(F.array(no_cut), F.col("cuts")), piece)
    cut_lines = F.aggregate("cuts", F.lit(0), lambda n, c: n + c["last"] - c["first"] + 1)
    # The given columns travel as one, so none can clash with those made here.
    row = docs.select(F.col("doc_id").alias("id"), F.struct(*docs.columns).alias("row"))
    joined = row.join(cuts, "id", "left").withColumn("all_lines", F.when(F.col("cuts").isNotNull(), _lines("row.text")))
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(F.array_join(F.flatten(pieces), "\n"))
    kept = [c for c in docs.columns if c != "cut_lines"]
    return joined.select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in kept], F.coalesce(cut_lines, F.lit(0)).alias("cut_lines")
    )


def run_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without later copies of passages of 50 words or more."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return without_later_copies(docs.select("doc_id", "text"))
