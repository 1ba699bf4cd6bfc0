"""From raw documents to packed training sequences, in stages that each read what the last wrote.

Junk goes, one document of each group of near copies stays, benchmark passages go,
credentials are masked, and what remains is tokenised and packed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.credentials import redact_credentials
from linewise.llm.decontamination import contamination
from linewise.llm.packing import pack
from linewise.llm.quality import judge
from linewise.llm.queries import table, trusted_documents
from linewise.llm.similar_sets import one_per_component
from linewise.session import fresh_dir


def judged(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``choose`` keeps, with their own columns, whatever their names:
    ``choose`` sees ``doc_id`` and ``text``, and all other columns as one."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    together = [F.struct(*(F.col(f"`{name}`") for name in others)).alias("other_columns")] if others else []
    kept = choose(docs.select("doc_id", "text", *together))
    return kept.select(*(f"`{name}`" if name in ("doc_id", "text") else f"other_columns.`{name}`" for name in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that break the quality rules or read unlike the trusted ones."""
    return judged(docs, lambda own: judge(own, trusted_documents(spark, sf_dir)).where("kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return judged(docs, one_per_component)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in benchmark items."""
    benchmark = table(spark, sf_dir, "benchmark")
    return judged(docs, lambda own: contamination(own, benchmark).where("not contaminated"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the texts; all documents stay."""
    masked = redact_credentials(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens."""
    return pack(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_documents),
    ("credentials", mask_credentials),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = fresh_dir(spark, "corpus-pipeline")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
