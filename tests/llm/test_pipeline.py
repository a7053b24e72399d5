"""The corpus pipeline end to end on the smallest tables."""

import os

import corpus_pipeline
from tests.conftest import data_root


def test_stages_keep_the_columns_and_their_decisions(spark):
    folder = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        counts.append(after.count())
    assert all(0 < n <= counts[0] for n in counts[1:3])


def test_run_returns_tokens(spark):
    result = corpus_pipeline.run(spark, os.path.join(data_root(), "sf0.001"))
    assert result.where("n_tokens > 0").count() > 0


def test_nothing_is_left_of_exact_copies(spark, documents):
    long_lines = "\n\n".join(f"w{n} " * n for n in (10, 22, 93))
    texts = [f"{long_lines}\nthe end", f"{long_lines}\n\nthe end\n\n \n"]
    docs = documents([text for text in texts for _ in range(3)])
    left = corpus_pipeline.drop_repeated_passages(spark, docs, "").select("doc_id", "text").collect()
    assert [tuple(r) for r in left] == [(0, texts[0])]


def test_other_columns_and_empty_tables(spark, documents):
    """Every stage keeps columns with names that it uses itself, and takes a table without rows."""
    folder = os.path.join(data_root(), "sf0.001")
    names = ["rejected", "cuts", "cut_id", "cut_lines", "all_lines", "later", "id", "times", "row", "copy", "taken", "size", "component_id", "score"]
    docs = documents([(f"own words {i} of text {i * i}", "abc"[i % 3]) for i in range(9)]).selectExpr("*", *[f"'x' AS {n}" for n in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        rows = after.collect()
        assert {r[n] for r in rows for n in names} == {"x"}
        assert name == "mixing" or {r.doc_id for r in rows} == set(range(9))
        assert stage(spark, docs.where("false"), folder).count() == 0
