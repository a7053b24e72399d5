"""The review export parser against a brute-force character-by-character parser."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import types as T

from marketlens.sources import review_export as rx
from marketlens.sources.tables import ShopTables

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def brute_force_records(lines: list[str]):
    """(first line number, fields, raw text) per record, by a plain state machine."""
    text = "\n".join(lines)
    starts = [0]
    for i, ch in enumerate(text):
        if ch == "\n":
            starts.append(i + 1)

    def line_of(pos):
        n = 0
        for k, s in enumerate(starts):
            if s <= pos:
                n = k
        return n + 1

    out, i, n = [], 0, len(text)
    while i < n or (i == n and n > 0 and text[-1] == "\n" and False):
        begin = i
        fields, buf, state = [], [], "start"
        while i < n:
            ch = text[i]
            if state == "start" and ch == '"':
                state, i = "quoted", i + 1
                continue
            if state == "quoted":
                if ch == '"':
                    if i + 1 < n and text[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    state, i = "after", i + 1
                    continue
                buf.append(ch)
                i += 1
                continue
            if ch == ",":
                fields.append("".join(buf))
                buf, state, i = [], "start", i + 1
                continue
            if ch == "\n":
                break
            buf.append(ch)
            state = "plain" if state == "start" else state
            i += 1
        fields.append("".join(buf))
        raw = text[begin:i]
        i += 1
        out.append((line_of(begin), fields, raw))
    return [r for r in out if r[0] != 1 and r[2] != ""]


def spark_records(spark, lines: list[str], block_lines: int):
    df = spark.createDataFrame([("f", k + 1, s) for k, s in enumerate(lines)], LINE_SCHEMA)
    got = rx.split_fields(rx.raw_records(df, block_lines)).collect()
    return sorted((r["line_no"], [f or "" for f in r["fields"]], r["record"]) for r in got)


# Made-up export lines for the test, with the awkward cases of real exports.
ODD_LINES = [
    "﻿review_id,order_id,review_score,review_comment_title,review_comment_message,"
    "review_creation_date,review_answer_timestamp",
    'a1,o1,5,,"two\r',
    'lines, with a comma",2018-01-01 00:00:00,2018-01-02 10:00:00',
    'a2,o2,4,say ""hi"",plain"quote,2018-01-01,2018-01-02',
    'a3,o3,oops,"ends with doubled """',
    '""",still open',
    'closed",2018-13-45 00:00:00,nope',
    "",
    "a4,o4,3,,,2018-02-02 00:00:00,2018-02-03 00:00:00,extra",
    "a5,o5",
    'a6,o6,2,"t","x""y""z"trailing,2018-01-01 00:00:00,2018-01-01 00:00:00',
    "a7,o7,4.0,,,2018-01-01,2018-01-01",
    "a8,o8,1,,,2018-13-45 00:00:00,nope",
    ",o9,1,,,,",
    "",
]


@pytest.mark.parametrize("block_lines", [2, 3, 1000])
def test_odd_lines_match_brute_force(spark, block_lines):
    expected = sorted((a, f, r) for a, f, r in brute_force_records(ODD_LINES))
    assert spark_records(spark, ODD_LINES, block_lines) == expected


def test_random_files_match_brute_force(spark):
    rng = random.Random(11)
    pieces = ["a", "b,c", '"', '""', "\r", " ", "x\"y", "2018-01-01", "7", ""]
    lines = ["header"]
    for _ in range(300):
        lines.append(",".join(rng.choice(pieces) + rng.choice(pieces) for _ in range(rng.randint(1, 8))))
    expected = sorted(brute_force_records(lines))
    assert spark_records(spark, lines, 5) == expected
    assert spark_records(spark, lines, 64) == expected


def test_typed_values_and_reasons(spark):
    df = spark.createDataFrame([("f", k + 1, s) for k, s in enumerate(ODD_LINES)], LINE_SCHEMA)
    rows = {r["line_no"]: r for r in rx.classify_records(df).collect()}
    assert rows[2]["reason"] is None
    assert rows[2]["fields"][4] == "two\r\nlines, with a comma"
    assert rows[4]["reason"] is None and rows[4]["fields"][3] == 'say ""hi""'
    assert rows[4]["fields"][4] == 'plain"quote'
    # The doubled quote closes the field at the end of line 5; line 6 opens a new one.
    assert rows[5]["reason"] == "field_count" and rows[5]["fields"][3] == 'ends with doubled "'
    assert rows[6]["fields"][0] == '",still open\nclosed'
    assert 8 not in rows
    assert rows[9]["reason"] == "field_count"
    assert rows[10]["reason"] == "field_count"
    assert rows[11]["reason"] is None and rows[11]["fields"][4] == 'x"y"ztrailing'
    assert rows[12]["reason"] == "bad_score"
    assert rows[13]["reason"] == "bad_time"
    assert rows[14]["reason"] == "missing_key"
    typed = {r["line_no"]: r for r in rx.parse_review_export(df).collect()}
    assert typed[4]["review_creation_date"].isoformat() == "2018-01-01T00:00:00"
    assert typed[12]["review_score"] is None
    assert typed[13]["review_creation_date"] is None and typed[13]["review_score"] == 1
    assert typed[10]["review_score"] is None and typed[10]["order_id"] == "o5"
    assert set(typed) == set(rows)


def test_every_record_lands_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    lines = ShopTables(spark, folder).export_lines()
    classified = rx.classify_records(lines)
    total = classified.count()
    good = rx.clean_reviews(classified).count()
    bad = rx.quarantined(classified).count()
    assert good + bad == total
    keys = classified.select("file_name", "line_no")
    assert keys.distinct().count() == total
    raw = lines.collect()
    by_file: dict[str, list[tuple[int, str]]] = {}
    for r in raw:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    expected = []
    for name, pairs in by_file.items():
        pairs.sort()
        assert [p[0] for p in pairs] == list(range(1, len(pairs) + 1))
        expected += [(name, a, r) for a, _, r in brute_force_records([p[1] for p in pairs])]
    got = sorted((r["file_name"], r["line_no"], r["record"]) for r in classified.collect())
    assert got == sorted(expected)


def test_raw_files_read_like_the_line_table(spark, tmp_path):
    # Made-up export file with a quoted line break (CR LF) inside a comment.
    text = "header\na1,o1,5,,\"x\r\ny\",2018-01-01,2018-01-02\n\n"
    (tmp_path / "export.csv").write_text(text, encoding="utf-8", newline="")
    lines = rx.read_export_files(spark, str(tmp_path))
    assert [(r["line_no"], r["line"]) for r in lines.orderBy("line_no").collect()] == [
        (1, "header"), (2, 'a1,o1,5,,"x\r'), (3, 'y",2018-01-01,2018-01-02'), (4, ""), (5, "")
    ]
    parsed = rx.parse_review_export(lines).collect()
    assert len(parsed) == 1 and parsed[0]["review_comment_message"] == "x\r\ny"
