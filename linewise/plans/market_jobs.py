"""Market statistics over the odds history: implied probabilities, margins, consensus, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.columns import implied_probability
from linewise.operators.latest import GAME_KEY, latest_odds
from linewise.sources import tables

IMPLIED_SQL = """
CASE WHEN {m} >= 100 THEN 100.0 / ({m} + 100.0)
     WHEN {m} <= -100 THEN -{m} / (-{m} + 100.0) END
"""


def _implied_sql(col: str) -> str:
    return IMPLIED_SQL.format(m=f"CAST({col} AS DOUBLE)")


def implied_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Implied win probabilities, overround and no-vig home probability from the latest line."""
    latest = latest_odds(tables.live_odds(spark, root))
    ph = implied_probability("moneyline_home")
    pa = implied_probability("moneyline_away")
    return latest.select(
        *GAME_KEY, "moneyline_home", "moneyline_away", ph.alias("p_home"), pa.alias("p_away")
    ).select(
        "*",
        (F.col("p_home") + F.col("p_away") - 1).alias("overround"),
        (F.col("p_home") / (F.col("p_home") + F.col("p_away"))).alias("fair_home"),
    )


IMPLIED_PROBABILITIES_SQL = f"""
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sport, game_id
                                              ORDER BY updated_at DESC, id DESC) AS rn FROM odds)
  WHERE rn = 1),
p AS (SELECT sport, game_id, moneyline_home, moneyline_away,
        {_implied_sql('moneyline_home')} AS p_home, {_implied_sql('moneyline_away')} AS p_away FROM l)
SELECT *, p_home + p_away - 1 AS overround, p_home / (p_home + p_away) AS fair_home FROM p
"""


def best_moneyline_per_game(spark: SparkSession, root: str) -> DataFrame:
    """Best price on each side across providers' latest snapshots of a game."""
    latest = latest_odds(tables.live_odds(spark, root), by_provider=True)

    def best_provider(price: str) -> F.Column:
        # Highest price first, then the provider first in text order; NULL prices are skipped.
        order = F.when(F.col(price).isNotNull(), F.struct(-F.col(price), F.col("provider")))
        return F.min_by("provider", order)

    return latest.groupBy(*GAME_KEY).agg(
        F.count(F.lit(1)).alias("providers"),
        F.max("moneyline_home").alias("best_home"),
        best_provider("moneyline_home").alias("best_home_provider"),
        F.max("moneyline_away").alias("best_away"),
        best_provider("moneyline_away").alias("best_away_provider"),
    )


_PROVIDER_LATEST = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sport, game_id, provider
                                            ORDER BY updated_at DESC, id DESC) AS rn FROM odds)
WHERE rn = 1
"""

BEST_MONEYLINE_PER_GAME_SQL = f"""
WITH l AS ({_PROVIDER_LATEST})
SELECT sport, game_id, count(*) AS providers,
  max(moneyline_home) AS best_home,
  (SELECT min(l2.provider) FROM l l2 WHERE l2.sport = l.sport AND l2.game_id = l.game_id
     AND l2.moneyline_home = max(l.moneyline_home)) AS best_home_provider,
  max(moneyline_away) AS best_away,
  (SELECT min(l2.provider) FROM l l2 WHERE l2.sport = l.sport AND l2.game_id = l.game_id
     AND l2.moneyline_away = max(l.moneyline_away)) AS best_away_provider
FROM l GROUP BY sport, game_id
"""


def provider_margin_summary(spark: SparkSession, root: str) -> DataFrame:
    """Average, least and greatest overround per provider over snapshots with both prices."""
    odds = tables.odds(spark, root)
    over = implied_probability("moneyline_home") + implied_probability("moneyline_away") - 1
    rows = odds.select("sport", "provider", over.alias("overround")).filter(
        F.col("overround").isNotNull()
    )
    return rows.groupBy("sport", "provider").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("overround").alias("avg_overround"),
        F.min("overround").alias("min_overround"),
        F.max("overround").alias("max_overround"),
    )


PROVIDER_MARGIN_SUMMARY_SQL = f"""
WITH r AS (SELECT sport, provider,
  {_implied_sql('moneyline_home')} + {_implied_sql('moneyline_away')} - 1 AS overround FROM odds)
SELECT sport, provider, count(*) AS snapshots, avg(overround) AS avg_overround,
       min(overround) AS min_overround, max(overround) AS max_overround
FROM r WHERE overround IS NOT NULL GROUP BY sport, provider
"""


def consensus_total_per_game(spark: SparkSession, root: str) -> DataFrame:
    """Median total across providers' latest snapshots of each game."""
    latest = latest_odds(tables.live_odds(spark, root), by_provider=True)
    vals = latest.filter(F.col("over_under").isNotNull())
    return vals.groupBy(*GAME_KEY).agg(
        F.count(F.lit(1)).alias("providers"),
        F.median("over_under").alias("consensus_total"),
        (F.max("over_under") - F.min("over_under")).alias("spread_of_totals"),
    )


CONSENSUS_TOTAL_PER_GAME_SQL = f"""
SELECT sport, game_id, count(*) AS providers, median(over_under) AS consensus_total,
       max(over_under) - min(over_under) AS spread_of_totals
FROM ({_PROVIDER_LATEST}) WHERE over_under IS NOT NULL GROUP BY sport, game_id
"""


def snapshots_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily snapshot and distinct game counts by sport and provider."""
    odds = tables.odds(spark, root)
    return odds.groupBy(F.to_date("updated_at").alias("day"), "sport", "provider").agg(
        F.count(F.lit(1)).alias("snapshots"), F.countDistinct("game_id").alias("games")
    )


SNAPSHOTS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, sport, provider, count(*) AS snapshots,
       count(DISTINCT game_id) AS games
FROM odds GROUP BY 1, 2, 3
"""


def provider_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of known games each provider quoted at least once, and its orphan keys."""
    odds = tables.odds(spark, root)
    games = tables.games(spark, root)
    quoted = odds.select("sport", "provider", "game_id").distinct()
    known = games.select("sport", "game_id").distinct().withColumn("_known", F.lit(True))
    tagged = quoted.join(known, ["sport", "game_id"], "left")
    per = tagged.groupBy("sport", "provider").agg(
        F.count(F.when(F.col("_known"), 1)).alias("games_quoted"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("orphan_keys"),
    )
    totals = games.groupBy("sport").agg(F.count(F.lit(1)).alias("games_total"))
    out = per.join(totals, "sport", "left").withColumn(
        "games_total", F.coalesce(F.col("games_total"), F.lit(0))
    )
    return out.select(
        "sport",
        "provider",
        "games_quoted",
        "games_total",
        F.when(F.col("games_total") > 0, F.col("games_quoted") / F.col("games_total")).alias("coverage"),
        "orphan_keys",
    )


PROVIDER_COVERAGE_SQL = """
WITH q AS (SELECT DISTINCT sport, provider, game_id FROM odds),
t AS (SELECT sport, count(*) AS games_total FROM games GROUP BY sport),
k AS (SELECT DISTINCT sport, game_id FROM games)
SELECT q.sport, q.provider,
  count(k.game_id) AS games_quoted,
  coalesce(max(t.games_total), 0) AS games_total,
  CASE WHEN coalesce(max(t.games_total), 0) > 0 THEN count(k.game_id) / max(t.games_total) END AS coverage,
  count(*) - count(k.game_id) AS orphan_keys
FROM q LEFT JOIN k ON q.sport = k.sport AND q.game_id = k.game_id
LEFT JOIN t ON t.sport = q.sport
GROUP BY q.sport, q.provider
"""


def total_line_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of latest totals per sport in half-point buckets."""
    latest = latest_odds(tables.live_odds(spark, root)).filter(F.col("over_under").isNotNull())
    buckets = latest.select("sport", (F.floor(F.col("over_under") * 2) / 2).cast("double").alias("total"))
    counts = buckets.groupBy("sport", "total").agg(F.count(F.lit(1)).alias("games"))
    per_sport = buckets.groupBy("sport").agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(per_sport, "sport").select(
        "sport", "total", "games", (F.col("games") / F.col("_n")).alias("share")
    )


TOTAL_LINE_DISTRIBUTION_SQL = """
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sport, game_id
                                              ORDER BY updated_at DESC, id DESC) AS rn FROM odds)
  WHERE rn = 1 AND over_under IS NOT NULL),
b AS (SELECT sport, CAST(floor(over_under * 2) / 2 AS DOUBLE) AS total FROM l)
SELECT sport, total, count(*) AS games,
       count(*) / sum(count(*)) OVER (PARTITION BY sport) AS share
FROM b GROUP BY sport, total
"""


def hourly_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot counts by sport, ISO weekday (1 = Monday) and UTC hour."""
    odds = tables.odds(spark, root).filter(F.col("updated_at").isNotNull())
    weekday = ((F.dayofweek("updated_at") + 5) % 7 + 1).alias("weekday")
    return odds.groupBy("sport", weekday, F.hour("updated_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("snapshots")
    )


HOURLY_ACTIVITY_PROFILE_SQL = """
SELECT sport, CAST(isodow(timezone('UTC', updated_at)) AS INT) AS weekday,
       CAST(hour(timezone('UTC', updated_at)) AS INT) AS hour, count(*) AS snapshots
FROM odds WHERE updated_at IS NOT NULL GROUP BY 1, 2, 3
"""


def closing_line_value(spark: SparkSession, root: str) -> DataFrame:
    """How each provider's earlier prices compare with the game's closing line.

    The closing line is the game's latest snapshot across providers. For every other
    snapshot pricing the home side, ``clv_home`` is the closing implied home probability
    minus the snapshot's: positive means the snapshot offered the home side a better price
    than it closed at. Summarised per sport and provider.
    """
    odds = tables.odds(spark, root)
    close = latest_odds(odds).select(
        *GAME_KEY, F.col("id").alias("close_id"), implied_probability("moneyline_home").alias("p_close")
    ).filter(F.col("p_close").isNotNull())
    snaps = odds.select(*GAME_KEY, "id", "provider", implied_probability("moneyline_home").alias("p_home"))
    joined = snaps.filter(F.col("p_home").isNotNull()).join(close, GAME_KEY)
    rows = joined.filter(F.col("id") != F.col("close_id")).select(
        "sport", "provider", (F.col("p_close") - F.col("p_home")).alias("clv_home")
    )
    return rows.groupBy("sport", "provider").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg("clv_home").alias("avg_clv_home"),
        F.avg((F.col("clv_home") > 0).cast("double")).alias("share_better_than_close"),
    )


CLOSING_LINE_VALUE_SQL = f"""
WITH c AS (
  SELECT sport, game_id, id AS close_id, {_implied_sql('moneyline_home')} AS p_close
  FROM (SELECT *, row_number() OVER (PARTITION BY sport, game_id ORDER BY updated_at DESC, id DESC) AS rn
        FROM odds) WHERE rn = 1),
s AS (SELECT sport, game_id, id, provider, {_implied_sql('moneyline_home')} AS p_home FROM odds)
SELECT s.sport, s.provider, count(*) AS snapshots, avg(c.p_close - s.p_home) AS avg_clv_home,
       avg(CASE WHEN c.p_close - s.p_home > 0 THEN 1.0 ELSE 0.0 END) AS share_better_than_close
FROM s JOIN c USING (sport, game_id)
WHERE s.p_home IS NOT NULL AND c.p_close IS NOT NULL AND s.id <> c.close_id
GROUP BY s.sport, s.provider
"""


def provider_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Games whose providers' latest lines disagree: range of no-vig home probabilities."""
    latest = latest_odds(tables.live_odds(spark, root), by_provider=True)
    ph = implied_probability("moneyline_home")
    pa = implied_probability("moneyline_away")
    fair = latest.select(*GAME_KEY, (ph / (ph + pa)).alias("fair_home")).filter(F.col("fair_home").isNotNull())
    agg = fair.groupBy(*GAME_KEY).agg(
        F.count(F.lit(1)).alias("providers"),
        F.min("fair_home").alias("min_fair_home"),
        F.max("fair_home").alias("max_fair_home"),
    )
    return agg.filter(F.col("providers") >= 2).withColumn(
        "disagreement", F.col("max_fair_home") - F.col("min_fair_home")
    )


PROVIDER_DISAGREEMENT_SQL = f"""
WITH l AS ({_PROVIDER_LATEST}),
p AS (SELECT sport, game_id, {_implied_sql('moneyline_home')} AS ph,
        {_implied_sql('moneyline_away')} AS pa FROM l),
f AS (SELECT sport, game_id, ph / (ph + pa) AS fair_home FROM p)
SELECT sport, game_id, count(*) AS providers, min(fair_home) AS min_fair_home,
       max(fair_home) AS max_fair_home, max(fair_home) - min(fair_home) AS disagreement
FROM f WHERE fair_home IS NOT NULL GROUP BY sport, game_id HAVING count(*) >= 2
"""
