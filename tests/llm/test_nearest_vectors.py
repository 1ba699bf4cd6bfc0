import math

import numpy as np
import pytest

from linewise.llm import nearest_vectors
from linewise.llm.nearest_vectors import SortedLines, find_nearest


def brute_force(keys, vectors, query, k):
    scores = (vectors * vectors[query]).sum(axis=1)
    order = [i for i in np.lexsort((keys, -scores)) if keys[i] != keys[query]]
    return order[:k], scores


def test_collisions_are_the_lines_whose_window_holds_the_point():
    rng = np.random.default_rng(1)
    points, lines = rng.normal(size=(200, 5)), rng.normal(size=(5, 9))
    block = SortedLines(points, lines)
    for half_width in (0.1, 1.0, 5.0):
        starts, ends = block.windows(points[:3] @ lines, half_width)
        for q in range(3):
            expected = (np.abs(points @ lines - points[q] @ lines) < half_width).sum(axis=1)
            assert (block.collisions(starts[q], ends[q]) == expected).all()


@pytest.mark.parametrize("spread", [0.2, 5.0])
def test_most_true_neighbours_are_found_across_blocks(spark, monkeypatch, spread):
    monkeypatch.setattr(nearest_vectors, "BLOCK_ROWS", 700)
    monkeypatch.setattr(nearest_vectors, "BLOCK_QUERIES", 60)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 24))
    vectors = np.float32(centres[rng.integers(0, 30, 2000)] + spread * rng.normal(size=(2000, 24))).astype(float)
    vectors[100:400] = vectors[99]  # many copies: ties go to the smaller keys
    keys = rng.permutation(2000)
    table = spark.createDataFrame([(int(key), v.tolist()) for key, v in zip(keys, vectors)], "vec_id long, embedding array<float>")
    found = {}
    for row in find_nearest(table, table.vec_id % 20 == 0).collect():
        found.setdefault(row["query"], {})[row["rank"]] = row
    assert sorted(found) == list(range(0, 2000, 20))
    hits = 0
    for i in np.flatnonzero(keys % 20 == 0):
        rows = found[keys[i]]
        assert sorted(rows) == list(range(1, 21))
        expected, scores = brute_force(keys, vectors, i, 20)
        place = {key: j for j, key in enumerate(keys)}
        assert all(rows[r]["score"] == scores[place[rows[r]["vec_id"]]] for r in rows)
        assert [rows[r]["vec_id"] for r in sorted(rows)] == [
            key for _, key in sorted((-row["score"], row["vec_id"]) for row in rows.values())
        ]
        if 99 <= i < 400:
            assert [rows[r]["vec_id"] for r in range(1, 21)] == keys[expected].tolist()
        hits += len({row["vec_id"] for row in rows.values()} & set(keys[expected].tolist()))
    assert hits >= 0.9 * 2000


def test_odd_rows_and_few_rows(spark):
    schema = "id long, v array<double>, rank int"
    rows = [(1, [1.0, 0.0], 9), (2, [0.6, 0.8], 9), (2, [0.6, 0.8], 9), (3, [2.0, 1.0], 9), (4, [0.0, 0.0], 9), (5, None, 9)]
    rows += [(6, [1.0, None], 9), (7, [math.nan, 1.0], 9), (8, [1.0], 9), (None, [1.0, 1.0], 9), (9, [math.inf, 0.0], 9)]
    table = spark.createDataFrame(rows, schema)
    found = {(r["query"], r["rank"]): (r["id"], r["score"]) for r in find_nearest(table, table.id.isin(1, 2, 5), "id", "v").collect()}
    assert found == {(1, 1): (3, 2.0), (1, 2): (2, 0.6), (2, 1): (3, 2.0), (2, 2): (1, 0.6)}
    for some in ([], rows[:1], rows[4:6]):
        table = spark.createDataFrame(some, schema)
        assert find_nearest(table, table.id > 0, "id", "v").collect() == []
