"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt out in blocks of equally many words.  Sources receive blocks by highest
quotients ``target / (2k - 1)``, and each source's blocks are apportioned the same way to
its shards, so every shard knows an integer quota before any document is looked at.
Within a shard the documents stand in a seeded order and the quota is taken from the
front, going round again where a source is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.session import cut_lineage

WEIGHTS = (5, 2, 1)


def word_count(text: str):
    """Number of words, runs of anything but ASCII white space, in a text column; NULL has none."""
    trimmed = F.rtrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.length(F.regexp_replace(trimmed, r"[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++", "x")).cast("long")


def source_targets(sources: DataFrame, weights=WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """``sources`` (source, source_size) with ``target``, the words the mix should take of each.

    Weights repeat over the sources in code point order, NULL last.  All sources share the
    total size by weight; none exceeds ``max_repeats`` times its own size, and what the
    capped ones leave over is shared again by weight.  There is one row per source, so the
    ordering over all of them is small.
    """
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (order % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    # Sources fill up in the order of cap / weight.  ``level`` is the words per weight left
    # for the rest if all sources before this one are full.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    )
    return (
        sources.withColumn("weight", weight.cast("double"))
        .withColumn("cap", (F.col("source_size") * max_repeats).cast("double"))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.col("weight") * F.coalesce("level", "full_at")))
        .drop("weight", "cap", "full_at", "level")
    )


def apportion(parties: DataFrame, group: list[str], party: str, votes: str, seats: str, won: str) -> DataFrame:
    """Sainte-Laguë: ``parties`` with ``won``, its share of the ``seats`` of its ``group``.

    Seats go to the highest quotients votes / (2k - 1).  A divisor that is surely too large
    and one that is surely too small bracket each party's result, so only about two
    quotients per party are ranked, however many seats there are.
    """
    within = Window.partitionBy(*group)
    total, half = F.sum(votes).over(within), F.count(F.when(F.col(votes) > 0, 1)).over(within) / 2
    share = F.col(votes) / F.when(total > 0, total)
    sure = F.greatest(F.lit(0), F.floor(share * (F.col(seats) - half) + 0.5) - 1)
    most = F.floor(share * (F.col(seats) + half) + 0.5) + 1
    bounded = parties.withColumn("sure", F.coalesce(sure, F.lit(0)).cast("long")).withColumn("most", most.cast("long"))
    left = F.col(seats) - F.sum("sure").over(within)
    offers = (
        bounded.withColumn("left", left)
        .where(F.col(votes) > 0)
        .select(*group, party, votes, "left", F.explode(F.expr("sequence(sure + 1, most)")).alias("k"))
        .withColumn("quotient", F.col(votes) / (2 * F.col("k") - 1))
    )
    best = Window.partitionBy(*group).orderBy(F.desc("quotient"), F.col(party).asc_nulls_last(), "k")
    extra = (
        offers.withColumn("place", F.row_number().over(best))
        .where("place <= left")
        .groupBy(*[F.col(c).alias(f"{c}_") for c in [*group, party]])
        .agg(F.count("*").alias("extra"))
    )
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in [*group, party]]
    return (
        bounded.join(extra, same, "left")
        .withColumn(won, F.col("sure") + F.coalesce("extra", F.lit(0)))
        .drop("sure", "most", "extra", *[f"{c}_" for c in [*group, party]])
    )


def mix_sources(
    docs: DataFrame,
    weights=WEIGHTS,
    max_repeats: int = 3,
    block_words: int = 16,
    shard_words: int = 1 << 21,
    seed: int = 17,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns doc_id, size, source_size, target (of the document's source) and taken.  A
    document is taken at most ``max_repeats`` times; one without words has size and taken 0.
    Reruns with the same seed give the same mix.  A large source is spread over many shards
    of about ``shard_words``.
    """
    sizes = cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size")))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    shards = total // shard_words + 1
    sizes = sizes.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(shards)))
    cells = cut_lineage(sizes.groupBy("source", "shard").agg(F.sum("size").alias("shard_size")))
    sources = source_targets(
        cells.groupBy("source").agg(F.sum("shard_size").alias("source_size")), weights, max_repeats
    ).withColumn("blocks", F.lit(round(total / block_words)))
    sources = apportion(sources, [], "source", "target", "blocks", "source_blocks").drop("blocks")
    sources = sources.withColumnRenamed("source", "from")
    quotas = cells.join(sources, F.col("source").eqNullSafe(F.col("from"))).drop("from")
    quotas = apportion(quotas, ["source"], "shard", "shard_size", "source_blocks", "quota")
    quotas = cut_lineage(quotas.withColumnRenamed("source", "from").withColumnRenamed("shard", "part"))

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id")
    placed = sizes.withColumn("end", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    take = F.least(F.col("quota") * block_words, F.col("shard_size") * max_repeats)
    rounds = F.coalesce(F.floor(take / F.when(F.col("shard_size") > 0, F.col("shard_size"))), F.lit(0))
    rest = take - rounds * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least("end", rest) - (F.col("end") - F.col("size")))
    return placed.join(quotas, (F.col("shard") == F.col("part")) & F.col("source").eqNullSafe(F.col("from"))).select(
        "doc_id", "size", "source_size", "target", (rounds * F.col("size") + part).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, a partly taken one whole.

    Documents that hold no words have no share in the mix and are left out.
    """
    taken = mix_sources(docs, **options).where("taken > 0")
    times = taken.select("doc_id", F.ceil(F.col("taken") / F.col("size")).cast("int").alias("times"))
    # The given columns travel as one, so none can clash with those made here.
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(times, "doc_id")
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), F.col("times"))).alias("copy")).select("row.*")


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document when sources are mixed to weights 5, 2 and 1."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
