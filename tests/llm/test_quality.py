import re
from random import Random

import pytest
from pyspark.sql import functions as F

from linewise.llm.quality import judge, text_ratios, with_counts

WORD = re.compile("[^ \t-\r]+")


def counts(text):
    """The counts straight from their definitions."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n, r = len(words), len(repeated)
    return (
        n,
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        r,
        n < 20 or 100 * r > 30 * n,
    )


TEXTS = [
    None,
    "",
    " \n\t ",
    "one\n one\none\n\none\r\n",
    "a b c d e f g h " * 2,
    "a b c d e f g h i j k l m n o p q r s t u v w x y z a b c d e f g h i",
    " ".join("abcdefgh" * 3),
    "a " * 40,
    "ÄÖ #1 🙂 <b> |" * 9 + "\x85 \x1c",
    "x y " * 3 + "q " + "x y " * 3 + "q r s x y x y q x y",
    " ".join(f"w{i % 97}" for i in range(3000)),
]


def found(row):
    return tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))


def test_counts_match_their_definitions(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "two words", None), (None, "two words", None)]
    for row in with_counts(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect():
        assert found(row) == counts(row["text"]), row["text"]


def test_stored_documents_match_and_good_ones_stay(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    labels = spark.read.parquet(f"{small_root}/labels.parquet")
    rows = {r["doc_id"]: r for r in judge(docs, labels.where("quality = 1")).collect()}
    assert len(rows) == docs.count()
    for row in rows.values():
        if row["n_words"] < 400:
            assert found(row) == counts(row["text"])
    for label in labels.collect():
        row = rows[label["doc_id"]]
        if label["quality"] == 1 and not row["base_failed"]:
            assert row["kept"]


def test_texts_unlike_the_trusted_ones_are_rejected(spark):
    random = Random(5)
    plain = [(i, " ".join(f"w{random.randrange(300)}" for _ in range(1000))) for i in range(300)]
    odd = [(1000 + i, " ".join(f"%{k}%" for k in range(100))) for i in range(30)]
    docs = spark.createDataFrame(plain + odd, "doc_id long, text string")
    trusted = docs.where("doc_id < 150")
    kept = {r["doc_id"] for r in judge(docs, trusted).where("kept").collect()}
    assert kept == set(range(300))
    assert judge(docs, trusted.where("false")).where("kept").count() == 330, "nothing trusted, nothing to compare with"


def test_a_large_vocabulary_hides_no_odd_texts(spark):
    word = F.concat(F.when(F.col("id") < 400, "w").otherwise("%"), (F.col("id") % 200 * 2000 + F.col("place")).cast("string"))
    places = F.explode(F.sequence(F.lit(0), F.when(F.col("id") < 400, 1999).otherwise(99))).alias("place")
    docs = spark.range(430).select("id", places).groupBy(F.col("id").alias("doc_id")).agg(F.array_join(F.collect_list(word), " ").alias("text"))
    trusted = docs.where("doc_id < 400")
    assert {r["doc_id"] for r in judge(docs, trusted).where("kept").collect()} == set(range(400))


def test_ratios_do_not_depend_on_how_the_weights_are_joined(spark):
    random = Random(6)
    rows = [(i, " ".join(f"w{int(random.paretovariate(0.5)) % 5000}" for _ in range(200))) for i in range(60)]
    docs = spark.createDataFrame([*rows, *rows[:5]], "doc_id long, text string")
    found = [sorted(map(tuple, text_ratios(docs, docs.where("doc_id < 30"), at_once=n).collect())) for n in (10**6, 50)]
    assert found[0] == found[1] and len(found[0]) == 60


@pytest.mark.parametrize("size", [1, 2])
def test_empty_table(spark, size):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert judge(docs, docs, size=size).collect() == []
