"""Links between vectors against all pairs."""

import numpy as np
import pytest

from marketlens.llm.near_vectors import cover_levels, distances, near_vectors, RADII, spanning
from tests.llm.test_near_copies import components

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("block", [25, 5000])
def test_same_links_as_all_pairs(spark, block):
    rng = np.random.default_rng(block)
    centres = rng.normal(size=(20, 8))
    data = [(c + rng.normal(size=8) * s).astype("f4").tolist() for c in centres for s in (0, 0, 0.05, 0.1, 0.2, 0.3)]
    data += [[2 * x for x in data[0]], [1e-30] + [0.0] * 7, [1e30] + [0.0] * 7]
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [1.0] * 7]
    unit = np.array(data, "f4").astype("f8")
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    group = components(len(data), np.argwhere(linked))
    frame = spark.createDataFrame([(i, v, None) for i, v in enumerate(data + odd)], SCHEMA).repartition(3)
    rows = {r.vec_id: r for r in near_vectors(frame, block=block).collect()}
    assert [rows[i].n_links for i in range(len(data))] == linked.sum(1).tolist()
    assert [rows[i].component_id for i in range(len(data))] == group
    for i in range(len(data), len(data) + len(odd)):
        assert (rows[i].n_links, rows[i].component_id, rows[i].kept) == (0, i, True)


def test_levels_cover_and_nest():
    points = np.random.default_rng(3).normal(size=(300, 3))
    points /= np.linalg.norm(points, axis=1)[:, None]
    levels = cover_levels(points)
    for radius, level in zip(RADII, levels):
        assert (np.diag(distances(points, points[level])) <= radius + 1e-9).all()
    for upper, lower in zip(levels, levels[1:]):
        assert (upper[lower] == upper).all()


def test_spanning_links_connect_the_same():
    linked = np.random.default_rng(4).random((40, 50)) < 0.04
    every, few = np.argwhere(linked) + [0, 40], spanning(linked) + [0, 40]
    assert components(90, few) == components(90, every) and len(few) < 90


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
