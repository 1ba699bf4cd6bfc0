"""Tables of embedding vectors: which rows take part, and dense row numbers for matrices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.similar_sets import stored

IN_PARTITION = 33  # bits of a generated id that number the rows of one partition


def usable_vectors(rows: DataFrame, key: str, vector: str, **others: Column) -> DataFrame:
    """``key``, ``vector`` (of doubles) and ``others`` of every row whose vector is complete and finite.

    Where lengths differ, only vectors of the most common length take part (ties: the longest)."""

    def is_finite(c):
        return F.coalesce(F.abs(c) < float("inf"), F.lit(False))

    own = {"key": F.col(key), "vector": F.col(vector).cast("array<double>"), **others}
    whole = rows.select(*(column.alias(name) for name, column in own.items())).where(
        F.coalesce(F.size("vector") > 0, F.lit(False)) & F.forall("vector", is_finite)
    )
    lengths = whole.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    return whole.where(F.size("vector") == (usual["length"] if usual else 0))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` written to the work folder with an ``index`` from 0 without gaps, in any order."""
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright("row", IN_PARTITION)
    sizes = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))  # one row per partition
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    index = F.col("first") + F.col("row").bitwiseAND(F.lit((1 << IN_PARTITION) - 1))
    return rows.join(F.broadcast(firsts), part == F.col("part")).withColumn("index", index).drop("row", "part", "first")
