"""The text operators applied to the tables of one folder, with their production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.credentials import BASE_KINDS, find_credentials, spans_text
from linewise.llm.decontamination import contamination
from linewise.llm.nearest_vectors import find_nearest
from linewise.llm.packing import pack
from linewise.llm.page_text import extract_main_text
from linewise.llm.quality import judge
from linewise.llm.repeats import remove_repeats
from linewise.llm.sharding import shuffle_into_shards
from linewise.llm.similar_sets import link_similar
from linewise.llm.token_alignment import align_tokens
from linewise.llm.toxicity import learn_lexicon, score_toxicity
from linewise.llm.whitening import whiten
from linewise.session import prepare


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def credentials_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """How many credentials of each form every document holds, and where all of them stand."""

    def count(kind: str) -> Column:
        return F.size(F.filter("credentials", lambda p: p["kind"] == kind)).cast("long")

    docs = table(spark, folder, "documents").select("doc_id", "text")
    base = F.filter("credentials", lambda p: p["kind"].isin(*BASE_KINDS))
    return find_credentials(docs).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("credentials")).alias("spans"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every tokenised document lies in the packed training sequences."""
    return pack(table(spark, folder, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return contamination(docs, table(spark, folder, "benchmark")).select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that people have labelled as good."""
    return table(spark, folder, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The rule counts of every document and whether it is kept for training."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return judge(docs, trusted_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "ratio",
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document goes when the corpus is shuffled into 40 shards of equal row counts."""
    return shuffle_into_shards(table(spark, folder, "documents"), shards=40).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page."""
    texts = extract_main_text(table(spark, folder, "pages"), into="text")
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, by a lexicon learned from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lexicon = learn_lexicon(docs, table(spark, folder, "labels").where(~held_out))
    return score_toxicity(docs, lexicon, into="score").select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats 100 bytes or more from earlier in the corpus."""
    lengths = F.transform("removed", lambda s: s["end"] - s["start"])
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, named by its smallest id."""
    return link_similar(table(spark, folder, "documents")).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id")
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual that is."""
    return align_tokens(table(spark, folder, "documents")).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every stored embedding."""
    return whiten(table(spark, folder, "embeddings")).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    found = find_nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", "vec_id", "score")
