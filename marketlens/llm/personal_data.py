"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Patterns propose e-mail and IP addresses, card numbers, phone numbers and bank accounts.
Octet ranges, the Luhn sum and the mod-97 remainder confirm a proposal.  Well-formed spans
start above the threshold; a phone number without country code starts below it and counts
only if a word such as "tel" or "call" stands nearby.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The possessive quantifiers and the look-behinds find the same spans as the plain patterns,
# but try each run of characters once, so that very long runs take linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Length of an account number by the country codes that use it.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
_ACCOUNTS = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_LENGTHS.items())
# Only the country code is taken, the rest is looked at: a span that fails its check hides no number that starts inside it.
IBAN = rf"(?<![A-Za-z0-9])(?=((?:{_ACCOUNTS})(?![A-Za-z0-9])))[A-Z]{{2}}"
LOCAL_PHONE = r"(?<![A-Za-z0-9+])(?<!\+[0-9]{1,3}[\x20.-]{1,2})\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"
PHONE_WORDS = r"(?i)\b(?:phone|tel|telephone|telefon|teléfono|téléphone|call|mobile|fax)\b"
CONTEXT_CHARS = 40


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def luhn(span: Column) -> Column:
    """Whether the digits of a span pass the Luhn check."""
    reversed_digits = F.transform(F.split(F.reverse(_digits(span)), ""), lambda d: d.cast("int"))
    doubled = F.transform(reversed_digits, lambda d, i: F.when(i % 2 == 1, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97(span: Column) -> Column:
    """Whether an account number leaves the remainder 1 that ISO 13616 asks for."""
    plain = F.replace(span, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))
    values = F.transform(F.split(moved, ""), lambda c: F.conv(c, 36, 10).cast("int"))
    step = lambda rest, v: (rest * F.when(v > 9, 100).otherwise(10) + F.coalesce(v, F.lit(0))) % 97
    return F.aggregate(values, F.lit(0), step) == 1


def _octets(span: Column) -> Column:
    """Whether no part is above 255, however many digits it has."""
    return F.forall(F.split(span, r"\."), lambda part: F.ltrim(part, F.lit("0")).rlike("^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))


def _long(span: Column, least: int, most: int) -> Column:
    return F.length(_digits(span)).between(least, most)


#: kind: (pattern, cheap test that a text can hold one, check, score before context, belongs to the base set)
KINDS = {
    "email": (EMAIL, lambda t: t.contains("@"), lambda s: F.lit(True), 0.9, True),
    "ip": (IP, lambda t: t.rlike(r"[0-9]\.[0-9]"), _octets, 0.9, True),
    "card": (CARD, lambda t: t.rlike("[0-9]"), lambda s: F.when(_long(s, 14, 19), luhn(s)).otherwise(False), 0.9, True),
    "phone": (PHONE, lambda t: t.rlike(r"\+[0-9]"), lambda s: _long(s, 10, 15), 0.9, True),
    "iban": (IBAN, lambda t: t.rlike("[A-Z]{2}[0-9]{2}"), mod97, 0.9, False),
    "local_phone": (LOCAL_PHONE, lambda t: t.rlike("[0-9]{4}"), lambda s: _long(s, 10, 10), 0.3, False),
}


def _proposals(rank: int, pattern: str, possible) -> Column:
    """The spans of one pattern in ``text``, each with the gap before it, then the last gap alone."""
    text = F.col("text")
    taken = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    spans = F.regexp_extract_all("text", F.lit(pattern), F.lit(1)) if pattern == IBAN else taken
    pieces = F.arrays_zip(spans.alias("span"), taken.alias("taken"), F.split("text", pattern, -1).alias("gap"))
    rows = F.transform(
        pieces,
        lambda piece, place: F.struct(
            F.lit(rank).alias("rank"),
            place.alias("place"),
            piece["span"].alias("span"),
            F.length(piece["taken"]).alias("taken"),
            F.length(piece["gap"]).alias("gap"),
            F.right(piece["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(piece["gap"], F.lit(CONTEXT_CHARS)).alias("after"),
        ),
    )
    return F.when(possible(text) & text.rlike(pattern), rows)


def personal_spans(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """All spans of personal data: doc_id, kind, start, end, score, base.

    Positions are code points, the end exclusive.  Spans of one kind never overlap, except
    account numbers that both pass their check; a proposal of another kind that fails its
    check is dropped and not tried again.  A text that is NULL or empty has none.  Only short spans and their surroundings are shuffled, never texts.
    """
    found = [_proposals(rank, *kind[:2]) for rank, kind in enumerate(KINDS.values())]
    found = F.flatten(F.array_compact(F.array(*found)))
    spans = docs.select("doc_id", F.explode(found).alias("s")).select("doc_id", "s.*")
    so_far = Window.partitionBy("doc_id", "rank").orderBy("place")
    end = F.sum(F.col("gap") + F.coalesce("taken", F.lit(0))).over(so_far) - F.col("taken") + F.length("span")
    near = F.concat_ws(" ", "before", F.lead("after").over(so_far))
    spans = spans.withColumn("end", end).withColumn("near", near).where("span IS NOT NULL")

    names, checks = F.array(*map(F.lit, KINDS)), F.lit(False)
    score, base = F.lit(0.0), F.lit(False)
    for rank, (_, _, check, prior, is_base) in enumerate(KINDS.values()):
        of_kind = F.col("rank") == rank
        checks = F.when(of_kind, check(F.col("span"))).otherwise(checks)
        score, base = F.when(of_kind, prior).otherwise(score), F.when(of_kind, is_base).otherwise(base)
    context = F.when(F.col("near").rlike(PHONE_WORDS) & (names[F.col("rank")].isin("phone", "local_phone")), 0.3).otherwise(0.0)
    return (
        spans.where(checks)
        .select(
            "doc_id",
            "rank",
            names[F.col("rank")].alias("kind"),
            (F.col("end") - F.length("span")).alias("start"),
            "end",
            F.least(F.lit(1.0), score + context).alias("score"),
            base.alias("base"),
        )
        .where(F.col("score") >= threshold)
    )


def personal_data_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts per base kind, the digest of the base spans, and all spans as text."""
    spans = personal_spans(docs)
    entry = F.struct("start", "rank", F.concat_ws(":", "kind", "start", "end").alias("text"))
    joined = lambda c: F.array_join(F.transform(F.array_sort(c), lambda s: s["text"]), ",")
    counts = {f"n_{k}": F.count(F.when(F.col("kind") == k, 1)) for k, v in KINDS.items() if v[4]}
    found = spans.groupBy(F.col("doc_id").alias("id")).agg(
        *[c.alias(name) for name, c in counts.items()],
        joined(F.collect_list(F.when(F.col("base"), entry))).alias("base_spans"),
        joined(F.collect_list(entry)).alias("spans"),
    )
    return docs.select("doc_id").join(found, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in counts],
        F.sha2(F.coalesce("base_spans", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every whole text of the documents table."""
    return personal_data_report(spark.read.parquet(f"{folder}/documents.parquet"))
