import re

import pytest

from linewise.llm.decontamination import contamination, without_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, size=13):
    """Brute force: compare every window of every item with every place of the text."""
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        item_words = words(item_text)
        length = min(size, len(item_words))
        for i in range(len(item_words) - length + 1) if item_words else ():
            for at in range(len(own) - length + 1):
                if own[at : at + length] == item_words[i : i + length]:
                    hit |= set(range(at + 1, at + length + 1))
                    found.add(str(item))
    return len(own), hit, sorted(found), bool(hit) and 20 * len(hit) >= len(own)


LONG = " ".join(f"word{i} and" for i in range(20))
ITEMS = [
    (1, LONG),
    (2, "Kurz, aber ÄHNLICH"),
    (3, None),
    (4, "..."),
    (10, LONG + " more"),
    (5, "one"),
    (6, "to be or not to be " * 4),
]
TEXTS = [
    None,
    "",
    " ... ",
    LONG.upper(),
    "x " * 900 + LONG[:150] + " y",
    "kurz aber ÄHNLICH!",
    "kurz aber ähnlich!",
    "One. One? tone",
    "to be or not to be to be or not to be to be or not to be",
    LONG[:100],
    "filler, " * 2000 + LONG,
]


@pytest.fixture(scope="module")
def marked(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = [(i, t, "n") for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], "n"), (None, "other", "n"), (3, TEXTS[3], "n")]
    return contamination(spark.createDataFrame(rows, "doc_id long, text string, n_words string"), items)


def test_hits_match_a_brute_force_search(marked):
    rows = marked.collect()
    assert len(rows) == len(TEXTS) + 3
    for row in rows:
        found = (row["n_words"], set(row["hit_words"]), row["hit_items"], row["contaminated"])
        assert found == expected(row["text"], ITEMS), row["text"]
        assert len(row["hit_words"]) == len(set(row["hit_words"]))


def test_cut_texts_keep_all_other_words(marked):
    for before, after in zip(marked.orderBy("doc_id", "text").collect(), without_passages(marked).orderBy("doc_id", "text").collect()):
        if not before["hit_words"]:
            assert after["text"] == before["text"]
    texts = {r["doc_id"]: r["text"] for r in without_passages(marked).where("doc_id is not null").collect()}
    assert texts[7] == "? tone"
    assert words(texts[10]) == ["filler"] * 2000


def test_stored_documents_match_a_brute_force_search(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    items = spark.read.parquet(f"{small_root}/benchmark.parquet")
    pairs = [(r["item_id"], r["text"]) for r in items.collect()]
    rows = contamination(docs, items).collect()
    assert any(r["contaminated"] for r in rows)
    for row in rows:
        if row["hit_words"] or row["doc_id"] % 10 == 0:
            found = (row["n_words"], set(row["hit_words"]), row["hit_items"], row["contaminated"])
            assert found == expected(row["text"], pairs)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert contamination(none, items).collect() == []
    row = contamination(some, items).collect()[0]
    assert (row["n_words"], row["hit_words"], row["contaminated"]) == (2, [], False)
