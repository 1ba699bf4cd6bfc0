import hashlib
from random import Random

import numpy as np
import pyarrow as pa

from linewise.llm.repeats import _settled, remove_repeats


def expected(rows, length=100):
    """Brute force: look at every string of every text in order."""
    seen: dict[bytes, tuple] = {}
    texts = sorted(((key is not None, key or 0), (text or "").encode()) for key, text in rows)
    for key, raw in texts:
        for i in range(len(raw) - length + 1) if key[0] else ():  # texts without a key take no part
            place = seen.get(raw[i : i + length])
            seen[raw[i : i + length]] = min(place, (key, i)) if place else (key, i)
    out = []
    for key, raw in texts:
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if key[0] and seen[raw[i : i + length]] < (key, i):
                gone[i : i + length] = [True] * length
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out.append((key[1] if key[0] else None, len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def found(df, length=100):
    rows = []
    for r in df.collect():
        gone = sum(s["end"] - s["start"] for s in r["removed"])
        rows.append((r["doc_id"], r["n_bytes"], gone, len(r["removed"]), hashlib.sha256(r["kept"]).hexdigest()))
    return sorted(rows, key=str)


def test_random_copies_match_a_brute_force_search(spark):
    random = Random(3)
    words = ["alpha", "béta", "γ", "delta", "of", "the", "\n", "漢字", "x"]
    base = [" ".join(random.choice(words) for _ in range(120)) for _ in range(6)]
    rows = [(None, None), (-5, ""), (7, "short"), (8, "ab" * 300), (9, "a" * 99), (10, "a" * 400), (11, "xyz" * 100 + base[0])]
    for i in range(60):
        text = random.choice(base)
        for _ in range(random.randrange(4)):  # edits, cuts and joins
            at, to = sorted(random.randrange(len(text) + 1) for _ in range(2))
            text = random.choice([text[:at] + "!" + text[at:], text[at:] + random.choice(base)[:to], text[:to]])
        rows.append((100 - i, text))
    rows += [(None, base[1]), (200, base[2]), (200, base[2])]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, spans int").repartition(5)
    assert found(remove_repeats(docs)) == expected(rows)


def test_stored_documents_match_a_brute_force_search(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    result = found(remove_repeats(docs))
    assert result == expected(rows)
    assert any(r[2] for r in result)


def test_runs_filed_alike_are_settled_as_they_arrive():
    taken = 0

    def batches():
        nonlocal taken
        for taken in range(1, 51):
            content = np.arange(100) // 2 + 50 * taken
            columns = [np.full(100, 7), content, np.arange(100), np.full(100, 2)]  # one string each, at the start
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=[*"abcd"])

    rows = _settled(batches())
    sizes = [next(rows).num_rows for _ in range(3)]
    assert taken == 1 and sum(sizes) == 99, "the first batch is passed on before the second is read"
    assert sum(sizes) + sum(r.num_rows for r in rows) == 5000


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
