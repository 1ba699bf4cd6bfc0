"""Data-quality jobs: keys, nicknames, orphans, ties, late rows and contradictory statistics."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise import schemas
from linewise.functions import columns as C
from linewise.operators.latest import GAME_KEY
from linewise.operators.sequences import prior_maximum
from linewise.sources import tables

# The running maximum of late arrivals is computed in this many id ranges of about equal size.
ID_RANGES = 256


def team_nicknames(spark: SparkSession, root: str) -> DataFrame:
    """Every stored team name with its nickname and how many teams of the sport share it."""
    games = tables.games(spark, root)
    teams = (
        games.select("sport", F.col("home_team").alias("team"))
        .unionByName(games.select("sport", F.col("away_team").alias("team")))
        .filter(F.col("team").isNotNull())
        .distinct()
    )
    named = teams.withColumn("nickname", C.team_nickname(C.trim_ws("team")))
    sharing = named.groupBy("sport", "nickname").agg(F.count(F.lit(1)).alias("teams_sharing"))
    return named.join(sharing, ["sport", "nickname"]).select("sport", "team", "nickname", "teams_sharing")


TEAM_NICKNAMES_SQL = """
WITH t AS (SELECT DISTINCT sport, team FROM (
             SELECT sport, home_team AS team FROM games UNION ALL
             SELECT sport, away_team FROM games) WHERE team IS NOT NULL),
n AS (SELECT sport, team, coalesce(regexp_extract(trim(team), '(\\S+)\\s*$', 1), '') AS nickname FROM t)
SELECT sport, team, nickname, count(*) OVER (PARTITION BY sport, nickname) AS teams_sharing FROM n
"""


def _nfl_clock(start: F.Column) -> F.Column:
    instant = C.parse_instant(start)
    return F.when(instant.isNotNull(), C.clock_12h(instant, C.NFL_ZONE)).otherwise(
        C.normalize_clock(start)
    )


def game_keys_with_date(spark: SparkSession, root: str) -> DataFrame:
    """Each game's key rebuilt from its teams and clock, plus the same key with the date."""
    games = tables.games(spark, root)
    nfl_key = C.game_key(
        C.team_nickname(C.trim_ws("away_team")),
        C.team_nickname(C.trim_ws("home_team")),
        _nfl_clock(F.col("start_time")),
    )
    mlb_key = C.game_key(C.trim_ws("away_team"), C.trim_ws("home_team"), F.col("start_time"))
    base = F.when(F.col("sport") == "NFL", nfl_key).otherwise(mlb_key)
    out = games.select("game_id", "sport", "game_date", base.alias("base_key"))
    return out.select(
        "game_id",
        "sport",
        "base_key",
        F.concat(
            F.col("base_key"),
            F.lit(" "),
            F.coalesce(F.date_format("game_date", "yyyy-MM-dd"), F.lit("TBD")),
        ).alias("dated_key"),
        F.coalesce(F.col("base_key") == F.col("game_id"), F.lit(False)).alias("matches_stored"),
    )


def game_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose odds fall on two or more UTC dates: likely repeat meetings sharing a key."""
    odds = tables.odds(spark, root)
    day = F.to_date("updated_at")
    agg = odds.groupBy(*GAME_KEY).agg(
        F.countDistinct(day).alias("days"),
        F.count(F.lit(1)).alias("snapshots"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
    return agg.filter(F.col("days") >= 2)


GAME_KEY_COLLISIONS_SQL = """
SELECT sport, game_id, count(DISTINCT CAST(timezone('UTC', updated_at) AS DATE)) AS days,
       count(*) AS snapshots, min(CAST(timezone('UTC', updated_at) AS DATE)) AS first_day,
       max(CAST(timezone('UTC', updated_at) AS DATE)) AS last_day
FROM odds GROUP BY sport, game_id
HAVING count(DISTINCT CAST(timezone('UTC', updated_at) AS DATE)) >= 2
"""


def local_start_times(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Games whose start is an ISO instant, as local date and 12-hour clock.

    ``zone`` applies to both sports; by default football uses America/Denver and baseball
    the fixed offset UTC-6.
    """
    games = tables.games(spark, root)
    instant = C.parse_instant("start_time")
    rows = games.select("game_id", "sport", "start_time", instant.alias("_at")).filter(
        F.col("_at").isNotNull()
    )

    def local(fn):
        if zone is not None:
            return fn(F.col("_at"), zone)
        return F.when(F.col("sport") == "NFL", fn(F.col("_at"), C.NFL_ZONE)).otherwise(
            fn(F.col("_at"), C.MLB_ZONE)
        )

    return rows.select(
        "game_id",
        "sport",
        "start_time",
        local(C.local_date).alias("local_date"),
        local(C.clock_12h).alias("local_clock"),
    )


def orphan_odds_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys in the odds history with no games row of the same sport."""
    odds = tables.odds(spark, root)
    games = tables.games(spark, root).select(*GAME_KEY)
    orphans = odds.join(games, GAME_KEY, "left_anti")
    return orphans.groupBy(*GAME_KEY).agg(
        F.count(F.lit(1)).alias("snapshots"), F.max("updated_at").alias("last_update")
    )


ORPHAN_ODDS_KEYS_SQL = """
SELECT sport, game_id, count(*) AS snapshots, max(updated_at) AS last_update
FROM odds o WHERE NOT EXISTS (SELECT 1 FROM games g WHERE g.sport = o.sport AND g.game_id = o.game_id)
GROUP BY sport, game_id
"""


def games_without_odds(spark: SparkSession, root: str) -> DataFrame:
    """Games with no odds snapshot at all."""
    games = tables.games(spark, root)
    # Distinct keys are few, and finding them combines rows before the shuffle.
    keys = tables.odds(spark, root).select(*GAME_KEY).distinct()
    return games.join(keys, GAME_KEY, "left_anti").select(*schemas.GAME_COLUMNS)


GAMES_WITHOUT_ODDS_SQL = """
SELECT game_id, sport, start_time, game_date, home_team, away_team, home_pitcher, away_pitcher
FROM games g WHERE NOT EXISTS (SELECT 1 FROM odds o WHERE o.sport = g.sport AND o.game_id = g.game_id)
"""


def tied_latest_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose greatest ``updated_at`` is shared by several snapshots, and the winning id."""
    odds = tables.odds(spark, root).filter(F.col("updated_at").isNotNull())
    w = Window.partitionBy(*GAME_KEY).orderBy(F.col("updated_at").desc())
    top = odds.withColumn("_r", F.rank().over(w)).filter(F.col("_r") == 1)
    agg = top.groupBy(*GAME_KEY).agg(
        F.max("updated_at").alias("latest_update"),
        F.count(F.lit(1)).alias("tied"),
        F.max("id").alias("winner_id"),
        F.countDistinct("provider").alias("providers"),
    )
    return agg.filter(F.col("tied") >= 2)


TIED_LATEST_SNAPSHOTS_SQL = """
WITH m AS (SELECT sport, game_id, max(updated_at) AS mu FROM odds GROUP BY sport, game_id)
SELECT o.sport, o.game_id, max(o.updated_at) AS latest_update, count(*) AS tied, max(o.id) AS winner_id,
       count(DISTINCT o.provider) AS providers
FROM odds o JOIN m ON o.sport = m.sport AND o.game_id = m.game_id AND o.updated_at = m.mu
GROUP BY o.sport, o.game_id HAVING count(*) >= 2
"""


def late_arriving_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Rows recorded after a snapshot of the same game with a later time, and by how much."""
    odds = tables.odds(spark, root).filter(F.col("updated_at").isNotNull())
    rows = odds.select("id", *GAME_KEY, "updated_at")
    # Ids leave gaps of any width, so the ranges are cut at quantiles; Bucketizer wants doubles.
    cuts = rows.approxQuantile("id", [i / ID_RANGES for i in range(1, ID_RANGES)], 0.1 / ID_RANGES)
    ranges = Bucketizer(
        splits=[-math.inf, *sorted({0.0, *cuts}), math.inf], inputCol="_id", outputCol="_range", handleInvalid="keep"
    )
    ranged = ranges.transform(rows.withColumn("_id", F.col("id").cast("double"))).drop("_id")
    with_prior = prior_maximum(ranged, GAME_KEY, "id", "updated_at", F.col("_range").cast("int"), out="_prior")
    late = with_prior.filter(F.col("_prior") > F.col("updated_at"))
    return late.select(
        "id",
        *GAME_KEY,
        "updated_at",
        (F.unix_seconds("_prior") - F.unix_seconds("updated_at")).cast("long").alias("lateness_seconds"),
    )


LATE_ARRIVING_SNAPSHOTS_SQL = """
WITH r AS (
  SELECT id, sport, game_id, updated_at,
    max(updated_at) OVER (PARTITION BY sport, game_id ORDER BY id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM odds WHERE updated_at IS NOT NULL)
SELECT id, sport, game_id, updated_at,
       CAST(epoch(prior) - epoch(updated_at) AS BIGINT) AS lateness_seconds
FROM r WHERE prior > updated_at
"""


def null_year_player_rows(spark: SparkSession, root: str) -> DataFrame:
    """Players with rows that have no season, which never deduplicate."""
    stats = tables.player_stats(spark, root).filter(F.col("year").isNull())
    return stats.groupBy("player_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct(*schemas.PLAYER_COLUMNS)).alias("distinct_rows"),
        F.max("last_updated").alias("latest_update"),
    )


NULL_YEAR_PLAYER_ROWS_SQL = f"""
SELECT player_name, count(*) AS rows,
  count(DISTINCT ({', '.join(schemas.PLAYER_COLUMNS)})) AS distinct_rows,
  max(last_updated) AS latest_update
FROM player_stats WHERE year IS NULL GROUP BY player_name
"""

RATE_COLUMNS = [
    "strikeout_rate",
    "walk_rate",
    "batting_avg",
    "obp",
    "la_sweet_spot_pct",
    "barrel_pct",
    "hard_hit_pct",
    "whiff_pct",
    "swing_pct",
]


def player_stats_checks(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose numbers contradict each other or leave their valid range."""
    stats = tables.player_stats(spark, root)

    def broken(cond: F.Column) -> F.Column:
        return F.coalesce(cond, F.lit(False))

    rate_bad = F.lit(False)
    for c in RATE_COLUMNS:
        rate_bad = rate_bad | broken((F.col(c) < 0) | (F.col(c) > 1))
    rules = [
        ("ab_le_pa", broken(F.col("at_bats") > F.col("plate_appearances"))),
        ("hits_le_ab", broken(F.col("hits") > F.col("at_bats"))),
        (
            "extra_le_hits",
            broken(F.col("singles") + F.col("doubles") + F.col("home_runs") > F.col("hits")),
        ),
        ("rate_range", rate_bad),
        ("slg_range", broken((F.col("slg") < 0) | (F.col("slg") > 4))),
    ]
    failed = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )
    return stats.select("player_name", "year", failed.alias("failed")).filter(F.size("failed") > 0)


def _rate_sql() -> str:
    """Any rate column outside [0, 1]."""
    return " OR ".join(f"coalesce({c} < 0 OR {c} > 1, false)" for c in RATE_COLUMNS)


PLAYER_STATS_CHECKS_SQL = f"""
WITH f AS (
  SELECT player_name, year, list_filter([
    CASE WHEN coalesce(at_bats > plate_appearances, false) THEN 'ab_le_pa' END,
    CASE WHEN coalesce(hits > at_bats, false) THEN 'hits_le_ab' END,
    CASE WHEN coalesce(singles + doubles + home_runs > hits, false) THEN 'extra_le_hits' END,
    CASE WHEN {_rate_sql()} THEN 'rate_range' END,
    CASE WHEN coalesce(slg < 0 OR slg > 4, false) THEN 'slg_range' END], lambda x: x IS NOT NULL) AS failed
  FROM player_stats)
SELECT * FROM f WHERE len(failed) > 0
"""

# The clock of a key is a time at its very end, or else its last word.
KEY_TIME = r"[0-9]{1,2}:[0-9]{2}\s*[AaPp][Mm]$"


def equivalent_game_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stored keys naming the same teams and clock written differently (case, white space)."""

    def squash(c: F.Column) -> F.Column:
        return F.regexp_replace(c, r"(?U)\s", "")

    key = F.regexp_replace("game_id", r"(?U)\s+$", "")
    at = F.instr(key, "@")
    rest = F.substring(key, at + 1, F.char_length(key))
    time = F.regexp_extract("rest", "(?U)" + KEY_TIME, 0)
    clock = F.when(time != "", time).otherwise(F.regexp_extract("rest", r"(?U)\S*$", 0))
    parts = (
        tables.games(spark, root)
        .select("sport", "game_id", F.substring(key, F.lit(1), at - 1).alias("away"), rest.alias("rest"))
        .withColumn("clock", clock)
        .withColumn("home", F.substring("rest", F.lit(1), F.char_length("rest") - F.char_length("clock")))
    )
    canonical = F.concat(
        "sport", F.lit("|"), squash(F.lower("away")), F.lit("@"), squash(F.lower("home")), F.lit(" "), squash(F.upper("clock"))
    )
    grouped = parts.groupBy(canonical.alias("canonical")).agg(F.array_sort(F.collect_set("game_id")).alias("keys"))
    return grouped.select("canonical", "keys", F.size("keys").cast("int").alias("n_keys")).filter(
        F.col("canonical").isNotNull() & (F.col("n_keys") >= 2)
    )


EQUIVALENT_GAME_KEYS_SQL = rf"""
WITH r AS (
  SELECT sport, game_id, CASE WHEN contains(game_id, '@') THEN split_part(game_id, '@', 1) ELSE '' END AS away,
    regexp_replace(regexp_replace(game_id, '^[^@]*@', ''), '\s+$', '') AS rest FROM games),
c AS (
  SELECT *, CASE WHEN regexp_matches(rest, '{KEY_TIME}') THEN regexp_extract(rest, '{KEY_TIME}')
                 ELSE regexp_extract(rest, '\S*$') END AS clock FROM r),
k AS (
  SELECT game_id, sport || '|' || regexp_replace(lower(away), '\s', '', 'g') || '@' ||
    regexp_replace(lower(left(rest, length(rest) - length(clock))), '\s', '', 'g') || ' ' ||
    regexp_replace(upper(clock), '\s', '', 'g') AS canonical FROM c)
SELECT canonical, list_sort(list(DISTINCT game_id)) AS keys, CAST(count(DISTINCT game_id) AS INT) AS n_keys
FROM k WHERE canonical IS NOT NULL GROUP BY canonical HAVING count(DISTINCT game_id) >= 2
"""
