"""Exact quantiles against numpy, and white space around comments."""

import numpy as np

from marketlens.operators.catalog import exact_quantiles


def test_quantiles_of_repeated_values(spark):
    rng = np.random.default_rng(5)
    groups = {"one": [3.5], "two": [1.0, 2.0], "same": [7.25] * 50, None: [1.0, 1.0, 4.0], "many": (rng.integers(0, 40, 999) / 4).tolist()}
    rows = [(g, v) for g, values in groups.items() for v in values]
    qs = {"low": 0.0, "q1": 0.25, "p90": 0.9, "high": 1.0}
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", qs)
    got = {r["g"]: [r[name] for name in qs] for r in found.collect()}
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        assert np.allclose(got[g], np.quantile(values, list(qs.values())))
