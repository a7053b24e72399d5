"""Exact copies against the plain window query and a hand-made table."""

import hashlib
import os

import duckdb
import pytest

from marketlens.llm.copies import EXACT_COPIES_SQL, equal_groups, exact_copies, merge_hashed, merge_sorted, run_exact_copies
from tests.conftest import data_root


def test_same_as_plain_sql(spark):
    folder = os.path.join(data_root(), "odd")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    assert sorted(map(tuple, run_exact_copies(spark, folder).collect())) == sorted(con.sql(EXACT_COPIES_SQL).fetchall())


def test_null_is_empty_and_largest_id_stays(documents):
    rows = {r.doc_id: r for r in exact_copies(documents(["a", None, "a ", "", "a", "A"])).collect()}
    assert {i: r.keep_id for i, r in rows.items()} == {0: 4, 1: 3, 2: 2, 3: 3, 4: 4, 5: 5}
    assert rows[0].group_size == 2 and not rows[0].kept and rows[4].kept
    assert rows[1].text_sha256 == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize("merge", [merge_sorted, merge_hashed])
@pytest.mark.parametrize("largest", [False, True])
def test_many_runs_merge_in_several_rounds(spark, merge, largest):
    rows = spark.range(0, 3000, 1, 40).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 0 ELSE id % 700 END AS value")
    found = {r.id: (r.keep_id, r.group_size) for r in equal_groups(rows, "id", ["value"], largest, 3, merge).collect()}
    groups = {}
    for i in range(3000):
        groups.setdefault(0 if i % 3 == 0 else i % 700, []).append(i)
    assert found == {i: (g[-1] if largest else g[0], len(g)) for g in groups.values() for i in g}


def test_empty_table_and_clashing_columns(documents):
    docs = documents(["x", "x"]).selectExpr("*", "1 AS run", "2 AS keep_id", "3 AS group_size")
    assert sorted(r.keep_id for r in exact_copies(docs).collect()) == [1, 1]
    assert exact_copies(docs.limit(0)).count() == 0
