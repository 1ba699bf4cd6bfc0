from pyspark.sql import functions as F

from linewise.llm.toxicity import Lexicon, fold, learn_lexicon, score_toxicity

# The insults are mild samples for the tests.


def test_disguised_words_are_found_and_exceptions_are_not():
    lexicon = Lexicon({"idio": 5.0, "clow": 4.0}, exceptions=("clown fish",), slope=1.0)
    hits = lambda text: [entry for _, entry in lexicon.hits(fold(text))]
    assert hits("You 1D10T, іdіоt, id​iot!") == ["idio"] * 3
    assert hits("a clown fish, a clown") == ["clow"]
    assert hits("anidiot 1010") == []


def test_held_out_labels_are_predicted(spark, mid_root):
    docs, labels = (spark.read.parquet(f"{mid_root}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    lexicon = learn_lexicon(docs, labels.where(~held_out))
    rows = score_toxicity(docs, lexicon).join(labels.where(held_out), "doc_id").collect()
    right = sum((r["toxicity"] >= 0.5) == (r["toxic"] == 1) for r in rows)
    assert right >= 0.95 * len(rows)


def test_odd_rows_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "x " * 100_000)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = {r["toxicity"] for r in score_toxicity(docs, learn_lexicon(docs, labels)).collect()}
    assert len(scores) == 1 and scores.pop() < 0.5
