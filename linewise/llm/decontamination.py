"""Find benchmark passages inside training texts, with DataFrame functions only.

Both sides are reduced to lower-case words. Every run of 13 item words is one window, filed
in a broadcast hash table under its longest word; the words of the training texts are looked
up there one by one, and each hit is verified against all words of the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_WITH_LEAD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Windows up to this number are broadcast (some 100 bytes each); more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; other letters keep their case."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def item_windows(items: DataFrame, item: str, text: str, size: int = WINDOW) -> DataFrame:
    """The distinct windows of all items: ``anchor`` (its longest word), the words before the
    anchor, the ``window`` itself and the ``items`` that hold it. An item with fewer words is
    one window; one without words has none."""
    words = items.select(F.col(item).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
    windows = words.where(F.size("words") > 0).select(
        "item",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size("words") - (size - 1), F.lit(1))),
                lambda i: F.slice("words", i, size),
            )
        ).alias("window"),
    )
    longest = F.array_max(F.transform("window", F.char_length))
    before = F.array_position(F.transform("window", F.char_length), longest) - 1
    return (
        windows.groupBy("window")
        .agg(F.collect_set("item").alias("items"))
        .withColumn("before", before.cast("int"))
        .withColumn("anchor", F.get("window", F.col("before")))
    )


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    size: int = WINDOW,
) -> DataFrame:
    """One row per text that holds a window of an item: ``key``, ``text_hash``, the 1-based
    positions of all ``hit_words`` and the ids of the ``hit_items`` as sorted strings.

    Null texts and texts without words have no row. Rows equal in key and text share one.
    """
    windows = item_windows(items, item, item_text, size)
    windows = F.broadcast(windows) if windows.count() <= BROADCAST_WINDOWS else windows
    words = docs.select(
        F.col(key), F.xxhash64(F.col(text)).alias("text_hash"), words_of(F.col(text)).alias("words")
    ).select(key, "text_hash", "words", F.posexplode("words").alias("at", "word"))
    start = F.col("at") - F.col("before") + 1
    hits = (
        words.join(windows, F.col("word") == F.col("anchor"))
        .where((start >= 1) & (F.slice("words", F.greatest(start, F.lit(1)), F.size("window")) == F.col("window")))
        .select(key, "text_hash", F.sequence(start, start + F.size("window") - 1).alias("span"), "items")
    )
    return hits.groupBy(key, "text_hash").agg(
        F.array_distinct(F.flatten(F.collect_set("span"))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("hit_items"),
    )


def contamination(
    docs: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    size: int = WINDOW,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` (positions of words inside an item's window),
    ``hit_items`` and ``contaminated``: a twentieth of the words or more are hit.

    Texts without a hit have empty arrays; a null text has no words. Null keys and repeated
    rows keep their rows. Columns already so named are replaced.
    """
    added = ("n_words", "hit_words", "hit_items", "contaminated", "text_hash")
    docs = docs.drop(*(c for c in added if c not in (key, text)))
    found = find_passages(docs, items, key, text, item, item_text, size)
    found = found.select(F.col(key).alias("found_key"), F.col("text_hash").alias("found_hash"), "hit_words", "hit_items")
    return (
        docs.withColumn("n_words", F.size(words_of(F.col(text))))
        .withColumn("text_hash", F.xxhash64(F.col(text)))  # a column, so that the join need not move the text
        .join(found, F.col(key).eqNullSafe(F.col("found_key")) & (F.col("text_hash") == F.col("found_hash")), "left")
        .drop("found_key", "found_hash", "text_hash")
        .withColumn("hit_words", F.coalesce("hit_words", F.array().cast("array<int>")))
        .withColumn("hit_items", F.coalesce("hit_items", F.array().cast("array<string>")))
        .withColumn(
            "contaminated", (F.size("hit_words") > 0) & (20 * F.size("hit_words") >= F.col("n_words"))
        )
    )


def without_passages(marked: DataFrame, text: str = "text") -> DataFrame:
    """The result of ``contamination`` with every hit word, and what stands before it, cut
    out of the text; texts without a hit stay as they are."""
    words = F.regexp_extract_all(F.col(text), F.lit(WORD_WITH_LEAD), F.lit(0))
    tail = F.regexp_extract(F.col(text), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*$", 0)
    kept = F.filter(words, lambda _, i: ~F.array_contains("hit_words", i + 1))
    return marked.withColumn(
        text, F.when(F.size("hit_words") > 0, F.concat(F.array_join(kept, ""), tail)).otherwise(F.col(text))
    )
