"""Repeated passages against a plain search over all runs of lines; the texts are made up for the test."""

import random

import pytest

from marketlens.llm.line_runs import without_later_copies


def plain_dedup(texts, min_words):
    """Marks every long-enough run, however long, whose content stands earlier."""
    first, cut = {}, [set() for _ in texts]
    for d, text in enumerate(texts):
        lines = [(i, x) for i, x in enumerate((text or "").split("\n")) if x.split()]
        for start in range(len(lines)):
            words = 0
            for stop in range(start, len(lines)):
                words += len(lines[stop][1].split())
                if words >= min_words:
                    run = tuple(x for _, x in lines[start : stop + 1])
                    at = first.setdefault(run, (d, lines[stop][0]))
                    if at[0] != d or lines[start][0] > at[1]:
                        cut[d].update(range(lines[start][0], lines[stop][0] + 1))
    return [t and "\n".join(x for i, x in enumerate(t.split("\n")) if i not in c) for t, c in zip(texts, cut)]


@pytest.mark.parametrize("min_words", [1, 2, 7, 20])
def test_same_as_plain_search(documents, min_words):
    rng = random.Random(min_words)
    line = lambda: " ".join(rng.choice("ab") for _ in range(rng.choice([0, 1, 1, 2, 5])))
    passage = "\n".join(line() + f" p{i}" for i in range(12))
    texts = [None, "", "\n\n", "x\n" * 90]
    for i in range(40):
        lines = [line() for _ in range(rng.randrange(12))] + [f"own {i}"] * (i % 2)
        texts.append("\n".join([*lines, *([passage] if i % 5 == 0 else []), line()]))
    found = {r.doc_id: r.text for r in without_later_copies(documents(texts), min_words).collect()}
    assert [found[i] for i in range(len(texts))] == plain_dedup(texts, min_words)


def test_short_lines_at_the_end_of_a_copy_go_too(documents):
    passage = "\n".join(" ".join(f"w{n}" for _ in range(n)) for n in (10, 22, 93, 2, 1))
    texts = [passage, passage, f"own start\n{passage}\nown end"]
    found = {r.doc_id: r.text for r in without_later_copies(documents(texts)).collect()}
    assert found == {0: passage, 1: "", 2: "own start\nown end"}


def test_blank_lines_inside_a_copy_go_too(documents):
    passage = "\n\n".join(f"w{n} " * 60 for n in range(4))
    found = {r.doc_id: r.text for r in without_later_copies(documents([passage, passage])).collect()}
    assert found == {0: passage, 1: ""}


def test_common_short_lines_stay(documents):
    texts = [f"All rights reserved.\nown text {i}" for i in range(30)]
    assert without_later_copies(documents(texts)).where("cut_lines > 0").count() == 0


def test_copies_in_one_very_long_text(documents):
    lines = [f"line {i} of a long text" for i in range(60_000)]
    found = {r.doc_id: r for r in without_later_copies(documents(["\n".join(lines), "\n".join(["own", *lines[100:50_000]])])).collect()}
    assert found[0].cut_lines == 0 and found[1].text == "own"


def test_columns_with_names_used_inside(documents):
    names = ["id", "cuts", "all_lines", "row", "place", "line", "words", "a", "b", "rank", "level", "first", "last", "cut_lines"]
    passage = "word " * 60
    docs = documents([passage, passage]).selectExpr("*", *[f"'x' AS {n}" for n in names])
    rows = sorted(without_later_copies(docs).collect())
    assert [r.text for r in rows] == [passage, ""] and [r.cut_lines for r in rows] == [0, 1]
    assert {rows[1][n] for n in names[:-1]} == {"x"}


def test_empty_table(documents):
    assert without_later_copies(documents([]).where("false")).count() == 0
