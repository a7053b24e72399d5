"""Product components against a union-find over the same orders."""

from __future__ import annotations

import os
import random

from marketlens.operators.graph import product_components
from marketlens.sources.tables import ShopTables


def union_find_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_order = {}
    for o, p in pairs:
        if o is None or p is None:
            continue
        find(p)
        by_order.setdefault(o, []).append(p)
    for ps in by_order.values():
        for p in ps[1:]:
            a, b = find(ps[0]), find(p)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    out = {}
    for members in groups.values():
        for p in members:
            out[p] = (min(members), len(members))
    return out


def check(spark, df):
    expected = union_find_components([(r["order_id"], r["product_id"]) for r in df.collect()])
    got = {r["product_id"]: (r["component"], r["size"]) for r in product_components(df).collect()}
    assert got == expected


def test_components_on_odd_tables(spark):
    items = ShopTables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd")).items()
    check(spark, items.select("order_id", "product_id"))


def test_long_chain_and_big_basket(spark):
    rng = random.Random(5)
    rows = [(f"o{i}", f"p{i:04d}") for i in range(120)] + [(f"o{i}", f"p{i + 1:04d}") for i in range(119)]
    rows += [("big", f"q{j:03d}") for j in range(200)] + [("solo", "z1"), (None, "z2"), ("n", None)]
    rng.shuffle(rows)
    check(spark, spark.createDataFrame(rows, "order_id string, product_id string"))
