"""Quality rules for texts, with DataFrame functions only.

Counts of words, signs and repetitions catch plain junk. What passes them is judged by a
likelihood ratio: word n-grams are counted over trusted texts and over the whole raw corpus, and a text whose n-grams are much rarer in the trusted texts is rejected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.similar_sets import stored
from linewise.operators.bitmaps import with_membership

SPACES = r"[ \t\n\x0B\f\r]+"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
REPEAT_WORDS = 8

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

UNITS = 1_000_000
# Mean log-likelihood ratio per n-gram below which a text is rejected.
MIN_RATIO = -0.5


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, however often it is referred to."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def _joined_neighbours(hashes: Column, step: int) -> Column:
    """Each hash joined with the one ``step`` places later."""
    return let(hashes, lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))


def run_hashes(hashes: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` word hashes (a power of two), by joining the hashes
    of neighbouring runs of half the length; empty when there are fewer words."""
    length = 1
    while length < size:
        hashes, length = _joined_neighbours(hashes, length), 2 * length
    return let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (size - 1), F.lit(0))))


def _covered(starts: Column, size: int) -> Column:
    """How many positions the windows of ``size`` at the sorted ``starts`` cover together."""
    nexts = F.slice(starts, 2, F.size(starts))
    gaps = F.zip_with(starts, nexts, lambda a, b: F.least(F.coalesce(b - a, F.lit(size)), F.lit(size)))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def _repeated_starts(windows: Column) -> Column:
    """Sorted 0-based positions of the windows whose value occurs more than once."""
    placed = F.array_sort(F.transform(windows, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
    return let(
        placed,
        lambda p: F.array_sort(
            F.transform(
                F.filter(
                    p,
                    lambda x, i: F.coalesce(F.get(p, i - 1)["value"] == x["value"], F.lit(False))
                    | F.coalesce(F.get(p, i + 1)["value"] == x["value"], F.lit(False)),
                ),
                lambda x: x["at"],
            )
        ),
    )


def repeated_words(hashes: Column, size: int = REPEAT_WORDS) -> Column:
    """Words inside windows of ``size`` words that the text holds twice or more; only texts
    that repeat a window have their windows sorted."""
    return let(
        run_hashes(hashes, size),
        lambda windows: F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            let(_repeated_starts(windows), lambda starts: _covered(starts, size)),
        ).otherwise(0),
    )


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    return let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts that the rules use and ``base_failed``.

    A null text has no words and fails. Columns already so named are replaced."""
    body = F.coalesce(F.col(text), F.lit(""))

    def of_words(words: Column) -> Column:
        return let(
            F.transform(words, lambda w: F.xxhash64(w)),
            lambda h: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
                repeated_words(h).cast("long").alias("n_repeat_words"),
            ),
        )

    names = ("n_words", "word_chars", "n_repeat_words")
    n_symbols = F.char_length(F.regexp_replace(body, NOT_SYMBOLS, "")).cast("long")
    return (
        docs.withColumns(
            {
                "of_words": let(words_of(F.col(text)), of_words),
                "n_symbols": n_symbols,
                "n_dup_lines": duplicate_lines(F.col(text)).cast("long"),
            }
        )
        .withColumns({name: F.col("of_words")[name] for name in names})
        .drop("of_words")
        .withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
        )
    )


def _grams(docs: DataFrame, text: str, size: int, *others: str) -> DataFrame:
    """The columns ``others`` with the hash of every n-gram of the text, one per row."""
    if size == 1:
        words = docs.select(*others, F.explode(F.split(text, SPACES)).alias("word")).where("word != ''")
        return words.select(*others, F.xxhash64("word").alias("gram"))
    hashes = F.transform(words_of(F.col(text)), lambda w: F.xxhash64(w))
    return docs.select(*others, F.explode(run_hashes(hashes, size)).alias("gram"))


def gram_weights(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", size: int = 1
) -> tuple[DataFrame, int, int]:
    """A stored table of ``gram``, ``n`` (its count in all texts) and ``weight`` for every n-gram
    of the trusted texts, the number of n-grams in all texts, and the one weight of all others.

    A weight is the log ratio of the n-gram's share in the trusted texts to its share in all
    texts, in units of 1 / UNITS, so that sums do not depend on their order. The trusted shares
    start from the corpus shares with the weight of one n-gram per distinct one of the corpus, so
    few or no trusted texts give ratios near 0.
    ``trusted`` holds integer keys of trusted texts; all texts count for the corpus."""
    own = docs.select(F.col(key).alias("own_key"), F.col(text).alias("body"))
    marked = with_membership(own, "own_key", trusted.select(key), "is_trusted")
    counts = (
        _grams(marked, "body", size, "is_trusted")
        .groupBy("gram")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("is_trusted").alias("n_trusted"))
        # The n-grams that no trusted text holds become one row without a gram.
        .groupBy(F.when(F.col("n_trusted") > 0, F.col("gram")).alias("gram"))
        .agg(F.sum("n").alias("n"), F.sum("n_trusted").alias("n_trusted"), F.count(F.lit(1)).alias("n_grams"))
    )
    counts = stored(counts, "gram-counts")
    totals = counts.agg(*(F.sum(c).alias(c) for c in ("n", "n_trusted", "n_grams"))).first()
    prior = totals["n_grams"] or 1
    all_trusted = (totals["n_trusted"] or 0) + prior
    share = (F.col("n_trusted") * F.lit(float(totals["n"] or 0)) / F.col("n") + prior) / all_trusted
    weights = counts.where("gram is not null").select("gram", "n", F.round(F.log(share) * UNITS).cast("long").alias("weight"))
    return weights, totals["n"] or 0, round(math.log(prior / all_trusted) * UNITS)


def text_ratios(
    docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", size: int = 1, at_once: int = 1_000_000
) -> DataFrame:
    """``text_id`` and ``ratio``, the mean weight of the n-grams, of every different text that has any.

    N-grams that make up more than 1 / ``at_once`` of all are sent to every task; there are fewer
    than ``at_once``. The others are joined by shuffling, where none of them is frequent enough
    to burden a single task."""
    weights, n_all, unseen = gram_weights(docs, trusted, key, text, size)
    grams = _grams(docs.select(F.col(text).alias("body"), F.xxhash64(text).alias("text_id")), "body", size, "text_id")
    is_frequent = F.col("n") * at_once > n_all
    sent = F.broadcast(weights.where(is_frequent).select("gram", "weight"))
    sums = (
        grams.join(sent, "gram", "left")
        .groupBy("text_id")
        .agg(F.sum(F.coalesce("weight", F.lit(unseen))).alias("total"), F.count(F.lit(1)).alias("n"))
    )
    corrections = (
        grams.join(sent, "gram", "left_anti")
        .join(weights.where(~is_frequent).select("gram", "weight"), "gram")
        .groupBy("text_id")
        .agg(F.sum(F.col("weight") - unseen).alias("total"), F.lit(0).cast("long").alias("n"))
    )
    sums = sums.unionByName(corrections).groupBy("text_id").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    return sums.select("text_id", (F.col("total") / F.col("n") / UNITS).alias("ratio"))


def judge(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text", size: int = 1) -> DataFrame:
    """``docs`` with the rule counts, ``ratio`` (mean log-likelihood ratio per n-gram of the
    text, 0 without n-grams) and ``kept``: the rules hold and the ratio is at least MIN_RATIO.

    Every row is judged, repeated rows alike. Columns already so named are replaced."""
    ratios = text_ratios(docs, trusted, key, text, size)
    counted = with_counts(docs.drop(*({"ratio", "text_id"} - {key, text})), text).withColumn("text_id", F.xxhash64(text))
    return (
        counted.join(ratios, "text_id", "left")
        .drop("text_id")
        .withColumn("ratio", F.coalesce("ratio", F.lit(0.0)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= MIN_RATIO))
    )
