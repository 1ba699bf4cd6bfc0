import numpy as np

from linewise.llm.sharding import communication_matrix, permuted, shuffle_into_shards


def test_matrix_has_exact_sums():
    sent = communication_matrix([5, 0, 17, 100], [41, 41, 40], seed=1)
    assert sent.sum(axis=1).tolist() == [5, 0, 17, 100] and sent.sum(axis=0).tolist() == [41, 41, 40]


def test_permutation_hits_every_position_once():
    for size in (1, 2, 3, 64, 1000):
        found = permuted(np.arange(size), np.full(size, size), np.full(size, 7))
        assert sorted(found) == list(range(size))


def test_every_row_gets_its_own_slot_and_shards_are_even(spark):
    rows = [(i if i % 50 else None, f"t{i}", "x") for i in range(500)] + [(7, "same", "x")] * 103
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot string")
    first = shuffle_into_shards(docs, 7, partitions=5)
    found = [(r["shard"], r["slot"]) for r in first.collect()]
    assert sorted(found) == [(s, i) for s in range(7) for i in range(87 if s < 1 else 86)]
    again = shuffle_into_shards(docs.repartition(9), 7, partitions=5)
    assert first.exceptAll(again).isEmpty(), "the same shuffle whatever the layout"


def test_empty_table(spark):
    assert shuffle_into_shards(spark.createDataFrame([], "doc_id long, text string"), 4).collect() == []
