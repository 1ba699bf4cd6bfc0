"""Approximate summaries in one pass, and a reproducible audit sample.

Sketches merge map-side, so a hot key or provider costs no more than any other group:
HyperLogLog for distinct counts (``hll_sketch_agg``), Greenwald-Khanna quantiles
(``percentile_approx``) with a rank error of at most 1/``ACCURACY`` of each group's count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise import schemas
from linewise.operators.latest import GAME_KEY
from linewise.operators.players import unpivot_metrics
from linewise.operators.ranking import top_k
from linewise.sources import tables

# log2 of the HyperLogLog register count: about 0.8% standard error, exact for small sets.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most count / ACCURACY.
ACCURACY = 10_000


def approx_distinct_games_per_provider(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct games each provider quoted, per sport and UTC month."""
    odds = tables.odds(spark, root)
    month = F.trunc(F.to_date("updated_at"), "month").alias("month")
    return odds.groupBy("sport", "provider", month).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("game_id", HLL_LG_K)).alias("approx_games")
    )


def approx_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of posted totals per sport."""
    odds = tables.odds(spark, root).filter(F.col("over_under").isNotNull())
    q = F.percentile_approx("over_under", [0.25, 0.5, 0.75, 0.9], ACCURACY)
    agg = odds.groupBy("sport").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "sport", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q90"])]
    )


def approx_heavy_game_keys(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` game keys with the most snapshots.

    Counts are combined map-side, so the shuffle carries one partial count per key and
    map task; the counts are exact, well within the allowed error.
    """
    odds = tables.odds(spark, root)
    counts = odds.groupBy(*GAME_KEY).agg(F.count(F.lit(1)).alias("est_snapshots"))
    order = [F.col("est_snapshots").desc(), F.col("sport"), F.col("game_id")]
    return top_k(counts, order, k).select(*GAME_KEY, "est_snapshots")


def approx_player_metric_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of every rate statistic per season."""
    stats = tables.player_stats(spark, root).filter(F.col("year").isNotNull())
    long = unpivot_metrics(stats, ["year"], schemas.DOUBLE_METRICS)
    fractions = [i / 10 for i in range(1, 10)]
    agg = long.groupBy("year", "metric").agg(
        F.percentile_approx("value", fractions, ACCURACY).alias("_q")
    )
    return agg.select(
        "year", "metric", F.posexplode("_q").alias("_i", "value")
    ).select("year", "metric", (F.col("_i") + 1).cast("int").alias("decile"), "value")


def sample_odds_for_audit(
    spark: SparkSession, root: str, fraction: float = 0.05, seed: int = 20250901
) -> DataFrame:
    """A reproducible sample of odds snapshots, the same share from every provider.

    Each row's draw is a hash of its id and the seed mapped to [0, 1), so the sample does
    not depend on partitioning, needs no shuffle, and a larger ``fraction`` only adds rows.
    """
    odds = tables.odds(spark, root)
    draw = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    sampled = odds.withColumn("draw", draw).filter(F.col("draw") < fraction)
    return sampled.select("provider", *[c for c in schemas.ODDS_COLUMNS if c != "provider"], "draw")
