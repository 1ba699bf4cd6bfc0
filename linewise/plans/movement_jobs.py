"""Line movement jobs: how each game's odds changed over its snapshots.

Snapshots of a game are its odds rows with the same ``(sport, game_id)``, ordered by
``updated_at`` then ``id``. A field changed when both values are non-null and differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions import columns as C
from linewise.operators import movement
from linewise.operators.sequences import day_segment, previous_rows
from linewise.operators.latest import GAME_KEY
from linewise.sources import tables


def games_with_history(spark: SparkSession, root: str) -> DataFrame:
    """Game keys with two or more snapshots, and their first and last update."""
    odds = tables.odds(spark, root)
    agg = odds.groupBy(*GAME_KEY).agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("updated_at").alias("first_update"),
        F.max("updated_at").alias("last_update"),
    )
    return agg.filter(F.col("snapshots") >= 2)


GAMES_WITH_HISTORY_SQL = """
SELECT sport, game_id, count(*) AS snapshots, min(updated_at) AS first_update,
       max(updated_at) AS last_update
FROM odds GROUP BY sport, game_id HAVING count(*) >= 2
"""

RANKED_SQL = """
SELECT *, row_number() OVER (PARTITION BY sport, game_id ORDER BY updated_at DESC, id DESC) AS rn
FROM odds
"""

PAIRS_SQL = f"""
SELECT n.sport, n.game_id, n.id AS new_id, o.id AS old_id,
  n.spread_details AS new_spread, o.spread_details AS old_spread,
  n.over_under AS new_total, o.over_under AS old_total,
  n.moneyline_home AS new_ml_home, o.moneyline_home AS old_ml_home,
  n.moneyline_away AS new_ml_away, o.moneyline_away AS old_ml_away,
  n.updated_at AS new_updated_at, o.updated_at AS old_updated_at
FROM ({RANKED_SQL}) n JOIN ({RANKED_SQL}) o
  ON n.sport = o.sport AND n.game_id = o.game_id AND n.rn = 1 AND o.rn = 2
"""


def last_two_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Latest and previous snapshot of each key side by side."""
    return movement.last_two_snapshots(tables.live_odds(spark, root))


LAST_TWO_SNAPSHOTS_SQL = PAIRS_SQL

CHANGES_SQL = """
  CAST(coalesce(new_spread <> old_spread, false) AS INT)
  + CAST(coalesce(new_total <> old_total, false) AS INT)
  + CAST(coalesce(new_ml_home <> old_ml_home, false) AS INT)
  + CAST(coalesce(new_ml_away <> old_ml_away, false) AS INT)
"""


def line_movements(spark: SparkSession, root: str) -> DataFrame:
    """Known games whose latest snapshot moved against the previous one, across providers."""
    return movement.line_movements(tables.games(spark, root), tables.live_odds(spark, root))


LINE_MOVEMENTS_SQL = f"""
SELECT p.sport, p.game_id, g.home_team, g.away_team, CAST({CHANGES_SQL} AS INT) AS changes,
       p.new_updated_at AS latest_update
FROM ({PAIRS_SQL}) p JOIN games g USING (sport, game_id)
WHERE {CHANGES_SQL} > 0
"""


def line_movements_by_provider(spark: SparkSession, root: str) -> DataFrame:
    """Movements measured within each provider's own snapshots."""
    return movement.line_movements(
        tables.games(spark, root), tables.live_odds(spark, root), by_provider=True
    )


_RANKED_P = """
SELECT *, row_number() OVER (PARTITION BY sport, game_id, provider
                             ORDER BY updated_at DESC, id DESC) AS rn
FROM odds
"""
LINE_MOVEMENTS_BY_PROVIDER_SQL = f"""
SELECT n.sport, n.game_id, n.provider, g.home_team, g.away_team,
  CAST(CAST(coalesce(n.spread_details <> o.spread_details, false) AS INT)
     + CAST(coalesce(n.over_under <> o.over_under, false) AS INT)
     + CAST(coalesce(n.moneyline_home <> o.moneyline_home, false) AS INT)
     + CAST(coalesce(n.moneyline_away <> o.moneyline_away, false) AS INT) AS INT) AS changes,
  n.updated_at AS latest_update
FROM ({_RANKED_P}) n
JOIN ({_RANKED_P}) o ON n.sport = o.sport AND n.game_id = o.game_id AND n.provider = o.provider
  AND n.rn = 1 AND o.rn = 2
JOIN games g ON g.sport = n.sport AND g.game_id = n.game_id
WHERE coalesce(n.spread_details <> o.spread_details, false)
   OR coalesce(n.over_under <> o.over_under, false)
   OR coalesce(n.moneyline_home <> o.moneyline_home, false)
   OR coalesce(n.moneyline_away <> o.moneyline_away, false)
"""


def line_movement_details(spark: SparkSession, root: str) -> DataFrame:
    """One row per changed field of each moved known game."""
    return movement.line_movement_details(tables.games(spark, root), tables.live_odds(spark, root))


LINE_MOVEMENT_DETAILS_SQL = f"""
WITH p AS ({PAIRS_SQL}),
f AS (
  SELECT sport, game_id, 1 AS field_order, 'Spread' AS field, old_spread AS old_value,
         new_spread AS new_value, coalesce(new_spread <> old_spread, false) AS c FROM p
  UNION ALL
  SELECT sport, game_id, 2, 'Total (O/U)', CAST(old_total AS VARCHAR), CAST(new_total AS VARCHAR),
         coalesce(new_total <> old_total, false) FROM p
  UNION ALL
  SELECT sport, game_id, 3, 'Moneyline Home', CAST(old_ml_home AS VARCHAR),
         CAST(new_ml_home AS VARCHAR), coalesce(new_ml_home <> old_ml_home, false) FROM p
  UNION ALL
  SELECT sport, game_id, 4, 'Moneyline Away', CAST(old_ml_away AS VARCHAR),
         CAST(new_ml_away AS VARCHAR), coalesce(new_ml_away <> old_ml_away, false) FROM p)
SELECT f.sport, f.game_id, g.away_team, g.home_team, CAST(field_order AS INT) AS field_order,
       field, old_value, new_value
FROM f JOIN games g USING (sport, game_id) WHERE c
"""


def full_history_line_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change between consecutive snapshots over each key's whole history."""
    return movement.full_history_line_changes(tables.odds(spark, root))


FULL_HISTORY_LINE_CHANGES_SQL = """
WITH s AS (
  SELECT sport, game_id, id, updated_at, spread_details, over_under, moneyline_home, moneyline_away,
    lag(id) OVER w AS p_id, lag(spread_details) OVER w AS p_spread, lag(over_under) OVER w AS p_total,
    lag(moneyline_home) OVER w AS p_mlh, lag(moneyline_away) OVER w AS p_mla
  FROM odds WINDOW w AS (PARTITION BY sport, game_id ORDER BY updated_at, id)),
f AS (
  SELECT sport, game_id, p_id AS from_id, id AS to_id, 'Spread' AS field, p_spread AS old_value,
         spread_details AS new_value, updated_at AS changed_at, coalesce(spread_details <> p_spread, false) AS c
  FROM s WHERE p_id IS NOT NULL
  UNION ALL
  SELECT sport, game_id, p_id, id, 'Total (O/U)', CAST(p_total AS VARCHAR), CAST(over_under AS VARCHAR),
         updated_at, coalesce(over_under <> p_total, false) FROM s WHERE p_id IS NOT NULL
  UNION ALL
  SELECT sport, game_id, p_id, id, 'Moneyline Home', CAST(p_mlh AS VARCHAR),
         CAST(moneyline_home AS VARCHAR), updated_at, coalesce(moneyline_home <> p_mlh, false)
  FROM s WHERE p_id IS NOT NULL
  UNION ALL
  SELECT sport, game_id, p_id, id, 'Moneyline Away', CAST(p_mla AS VARCHAR),
         CAST(moneyline_away AS VARCHAR), updated_at, coalesce(moneyline_away <> p_mla, false)
  FROM s WHERE p_id IS NOT NULL)
SELECT sport, game_id, from_id, to_id, field, old_value, new_value, changed_at FROM f WHERE c
"""


def opening_closing_lines(spark: SparkSession, root: str) -> DataFrame:
    """First and latest total and home moneyline of each key, and how far they moved."""
    return movement.opening_closing_lines(tables.odds(spark, root))


OPENING_CLOSING_LINES_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY sport, game_id ORDER BY updated_at, id) AS fa,
            row_number() OVER (PARTITION BY sport, game_id ORDER BY updated_at DESC, id DESC) AS la,
            count(*) OVER (PARTITION BY sport, game_id) AS n
  FROM odds)
SELECT o.sport, o.game_id, o.over_under AS open_total, c.over_under AS close_total,
       c.over_under - o.over_under AS total_move,
       o.moneyline_home AS open_ml_home, c.moneyline_home AS close_ml_home,
       CAST(c.moneyline_home - o.moneyline_home AS INT) AS ml_home_move, o.n AS snapshots
FROM r o JOIN r c ON o.sport = c.sport AND o.game_id = c.game_id AND o.fa = 1 AND c.la = 1
"""


def odds_changes_only(spark: SparkSession, root: str) -> DataFrame:
    """Odds history without snapshots that repeat the previous one."""
    return movement.odds_changes_only(tables.odds(spark, root))


ODDS_CHANGES_ONLY_SQL = """
SELECT id, sport, game_id, provider, spread_details, over_under, moneyline_home, moneyline_away,
       updated_at
FROM (
  SELECT *, lag(id) OVER w AS p_id, lag(provider) OVER w AS p_provider,
    lag(spread_details) OVER w AS p_spread, lag(over_under) OVER w AS p_total,
    lag(moneyline_home) OVER w AS p_mlh, lag(moneyline_away) OVER w AS p_mla
  FROM odds WINDOW w AS (PARTITION BY sport, game_id ORDER BY updated_at, id))
WHERE p_id IS NULL OR provider IS DISTINCT FROM p_provider
   OR spread_details IS DISTINCT FROM p_spread OR over_under IS DISTINCT FROM p_total
   OR moneyline_home IS DISTINCT FROM p_mlh OR moneyline_away IS DISTINCT FROM p_mla
"""


def favorite_flips(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose favourite changed sides at least once over the history."""
    return movement.favorite_flips(tables.odds(spark, root))


FAVORITE_FLIPS_SQL = """
WITH f AS (
  SELECT sport, game_id, updated_at, id,
    CASE WHEN moneyline_home < moneyline_away THEN 'home'
         WHEN moneyline_home > moneyline_away THEN 'away' END AS fav
  FROM odds),
s AS (
  SELECT *, lag(fav) OVER (PARTITION BY sport, game_id ORDER BY updated_at, id) AS p_fav
  FROM f WHERE fav IS NOT NULL)
SELECT sport, game_id, sum(CASE WHEN p_fav IS NOT NULL AND fav <> p_fav THEN 1 ELSE 0 END) AS flips,
       arg_max(fav, (updated_at, id)) AS last_favourite
FROM s GROUP BY sport, game_id
HAVING sum(CASE WHEN p_fav IS NOT NULL AND fav <> p_fav THEN 1 ELSE 0 END) > 0
"""


# Fields whose numeric moves are compared across providers.
STEAM_FIELDS = [
    ("Total (O/U)", "over_under"),
    ("Moneyline Home", "moneyline_home"),
    ("Moneyline Away", "moneyline_away"),
]


def steam_episodes(odds: DataFrame, window_minutes: int) -> DataFrame:
    """One row per episode and provider: its first and last change, their number and sum.

    A change is that of a compared field against the provider's previous snapshot of the game.
    An episode is a run of changes of one field in one direction, each within
    ``window_minutes`` of the one before, named by its first time. So two providers in one
    episode have moved within that time of each other, wherever the clock stood.

    Episodes are found within each day and joined across midnight afterwards, so that a
    much-quoted game does not end up in one task and the changes move once."""
    keys = [*GAME_KEY, "provider"]
    carry = ["id", "updated_at"] + [c for _, c in STEAM_FIELDS]
    named = odds.filter("sport is not null and game_id is not null").select(*keys, *carry)
    pairs = previous_rows(named, keys, ["updated_at", "id"], carry)
    deltas = F.array(
        *[
            F.struct(F.lit(label).alias("field"), (F.col(c) - F.col(f"prev_{c}")).cast("double").alias("delta"))
            for label, c in STEAM_FIELDS
        ]
    )
    changes = (
        pairs.filter("updated_at is not null")
        .select(*keys, F.col("updated_at").alias("at"), F.inline(F.filter(deltas, lambda d: d["delta"] != 0)))
        .withColumn("direction", F.when(F.col("delta") > 0, F.lit("up")).otherwise(F.lit("down")))
        .withColumn("day", day_segment("at"))
    )
    line = [*GAME_KEY, "field", "direction"]

    def apart(earlier: F.Column, later: F.Column) -> F.Column:
        return F.coalesce(F.unix_seconds(later) - F.unix_seconds(earlier) > 60 * window_minutes, F.lit(True))

    in_day = Window.partitionBy(*line, "day").orderBy("at")
    begins = changes.withColumn("begin", F.when(apart(F.lag("at").over(in_day), F.col("at")), F.col("at")))
    found = begins.withColumn("begin", F.max("begin").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    parts = found.groupBy(*line, "day", "begin", "provider").agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.count(F.lit(1)).alias("changes"),
        F.sum("delta").alias("net_move"),
    )

    # A day's first episode goes on from the day before if the changes lie close enough.
    by_day = Window.partitionBy(*line).orderBy("day")
    days = parts.groupBy(*line, "day").agg(
        F.min("first_at").alias("day_from"), F.max("last_at").alias("day_to"), F.max("begin").alias("latest")
    )
    days = days.withColumn("goes_on", ~apart(F.lag("day_to").over(by_day), F.col("day_from")))
    days = days.withColumn("latest", F.when(~F.col("goes_on") | (F.col("latest") > F.col("day_from")), F.col("latest")))
    earlier = F.max("latest").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    resumed = days.withColumn("resumed", earlier).filter("goes_on").select(*line, "day", "day_from", "resumed")
    episodes = parts.join(resumed, [*line, "day"], "left").withColumn(
        "episode", F.when(F.col("begin") == F.col("day_from"), F.col("resumed")).otherwise(F.col("begin"))
    )
    # Dealt out by episode, so that all that is asked of whole episodes needs no further move.
    return (
        episodes.select(*line, "episode", "provider", "first_at", "last_at", "changes", "net_move")
        .repartition(*line, "episode")
        .groupBy(*line, "episode", "provider")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("changes").alias("changes"),
            F.sum("net_move").alias("net_move"),
        )
    )


def steam_moves(
    spark: SparkSession, root: str, window_minutes: int = 30, min_providers: int = 2
) -> DataFrame:
    """Lines that several providers moved the same way within a short time.

    Each provider's own snapshots of a game are paired with the one before (per field, a
    change needs both values non-null and different). An episode of such changes (see
    ``steam_episodes``) with at least ``min_providers`` distinct providers is a steam move;
    ``window_start`` is the time of its first change. ``leader`` is the provider
    whose change came first (ties to the first name), ``follow_seconds`` the time from the
    first to the last change, ``net_move`` the sum of the changes.
    """
    episodes = steam_episodes(tables.odds(spark, root), window_minutes)
    grouped = episodes.groupBy(*GAME_KEY, "field", "direction", "episode").agg(
        F.count("provider").alias("providers"),
        F.sum("changes").alias("changes"),
        F.sum("net_move").alias("net_move"),
        F.min_by("provider", F.struct("first_at", "provider")).alias("leader"),
        (F.unix_seconds(F.max("last_at")) - F.unix_seconds(F.min("first_at"))).alias("follow_seconds"),
    )
    return grouped.filter(F.col("providers") >= min_providers).select(
        *GAME_KEY,
        "field",
        "direction",
        F.col("episode").alias("window_start"),
        "providers",
        "changes",
        "net_move",
        "leader",
        "follow_seconds",
    )


def _steam_sql() -> str:
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for _, c in STEAM_FIELDS)
    parts = " UNION ALL ".join(
        f"SELECT sport, game_id, provider, '{label}' AS field, "
        f"CASE WHEN {c} - p_{c} > 0 THEN 'up' ELSE 'down' END AS direction, "
        f"CAST({c} - p_{c} AS DOUBLE) AS delta, updated_at AS ts FROM s "
        f"WHERE {c} IS NOT NULL AND p_{c} IS NOT NULL AND {c} <> p_{c}"
        for label, c in STEAM_FIELDS
    )
    return f"""
WITH s AS (SELECT *, {lags} FROM odds WINDOW w AS (PARTITION BY sport, game_id, provider ORDER BY updated_at, id)),
c AS ({parts}),
i AS (SELECT *, lag(ts) OVER (PARTITION BY sport, game_id, field, direction ORDER BY ts) AS p
      FROM (SELECT DISTINCT sport, game_id, field, direction, ts FROM c)),
t AS (SELECT sport, game_id, field, direction, ts,
             max(CASE WHEN p IS NULL OR ts - p > INTERVAL 30 MINUTE THEN ts END)
               OVER (PARTITION BY sport, game_id, field, direction ORDER BY ts) AS ws FROM i),
e AS (SELECT * FROM c JOIN t USING (sport, game_id, field, direction, ts)),
g AS (SELECT sport, game_id, field, direction, ws,
             count(DISTINCT provider) AS providers, count(*) AS changes, sum(delta) AS net_move,
             arg_min(provider, (ts, provider)) AS leader,
             CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS follow_seconds
      FROM e GROUP BY 1, 2, 3, 4, 5)
SELECT sport, game_id, field, direction, ws AS window_start, providers, changes, net_move,
       leader, follow_seconds
FROM g WHERE providers >= 2
"""


STEAM_MOVES_SQL = _steam_sql()


def provider_lead_lag(
    spark: SparkSession, root: str, window_minutes: int = 30, min_providers: int = 2
) -> DataFrame:
    """Which providers lead steam moves and how long the others take to follow.

    For every steam move (as in ``steam_moves``) and every other provider in it, the
    follower's first change in the episode minus the leader's first change. One row per
    (sport, leader, follower): moves led, and the mean and longest lag in seconds.
    """
    moves = steam_episodes(tables.odds(spark, root), window_minutes)
    episode = Window.partitionBy(*GAME_KEY, "field", "direction", "episode")
    follows = (
        moves.withColumn("providers", F.count(F.lit(1)).over(episode))
        .withColumn("lead", F.min(F.struct("first_at", "provider")).over(episode))
        .filter(F.col("providers") >= min_providers)
        .select("sport", "provider", "first_at", F.col("lead.provider").alias("leader"), F.col("lead.first_at").alias("lead_at"))
        .filter(F.col("provider") != F.col("leader"))
    )
    lag = (F.unix_seconds("first_at") - F.unix_seconds("lead_at")).cast("long")
    return follows.groupBy("sport", "leader", F.col("provider").alias("follower")).agg(
        F.count(F.lit(1)).alias("moves"),
        F.avg(lag).alias("avg_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
    )


def _lead_lag_sql() -> str:
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for _, c in STEAM_FIELDS)
    parts = " UNION ALL ".join(
        f"SELECT sport, game_id, provider, '{label}' AS field, "
        f"CASE WHEN {c} - p_{c} > 0 THEN 'up' ELSE 'down' END AS direction, updated_at AS ts FROM s "
        f"WHERE {c} IS NOT NULL AND p_{c} IS NOT NULL AND {c} <> p_{c}"
        for label, c in STEAM_FIELDS
    )
    return f"""
WITH s AS (SELECT *, {lags} FROM odds WINDOW w AS (PARTITION BY sport, game_id, provider ORDER BY updated_at, id)),
c AS ({parts}),
i AS (SELECT *, lag(ts) OVER (PARTITION BY sport, game_id, field, direction ORDER BY ts) AS p
      FROM (SELECT DISTINCT sport, game_id, field, direction, ts FROM c)),
t AS (SELECT sport, game_id, field, direction, ts,
             max(CASE WHEN p IS NULL OR ts - p > INTERVAL 30 MINUTE THEN ts END)
               OVER (PARTITION BY sport, game_id, field, direction ORDER BY ts) AS ws FROM i),
e AS (SELECT * FROM c JOIN t USING (sport, game_id, field, direction, ts)),
f AS (SELECT sport, game_id, field, direction, ws, provider, min(ts) AS first_at FROM e GROUP BY ALL),
m AS (SELECT sport, game_id, field, direction, ws, count(*) AS providers,
             arg_min(provider, (first_at, provider)) AS leader, min(first_at) AS lead_at
      FROM f GROUP BY ALL HAVING count(*) >= 2)
SELECT f.sport, m.leader, f.provider AS follower, count(*) AS moves,
       avg(CAST(epoch(f.first_at) - epoch(m.lead_at) AS BIGINT)) AS avg_lag_seconds,
       max(CAST(epoch(f.first_at) - epoch(m.lead_at) AS BIGINT)) AS max_lag_seconds
FROM f JOIN m USING (sport, game_id, field, direction, ws)
WHERE f.provider <> m.leader
GROUP BY f.sport, m.leader, f.provider
"""


PROVIDER_LEAD_LAG_SQL = _lead_lag_sql()


# Upper bounds (hours before the start) of the buckets changes are counted in.
HOURS_BUCKETS = [1, 3, 6, 12, 24, 48, 168]


def game_start_instants(games: DataFrame) -> DataFrame:
    """Each game's start as an instant: an ISO ``start_time`` as given, else ``game_date``
    plus an ``h:mm AM/PM`` clock read in the sport's zone (Denver for NFL, UTC-6 for MLB);
    NULL when neither is known."""
    iso = C.parse_instant("start_time")
    clock = C.normalize_clock("start_time")
    local = F.when(
        F.col("game_date").isNotNull() & clock.rlike(r"^[0-9]{1,2}:[0-9]{2}(AM|PM)$"),
        F.try_to_timestamp(
            F.concat(F.date_format("game_date", "yyyy-MM-dd"), F.lit(" "), clock), F.lit("yyyy-MM-dd h:mma")
        ),
    )
    zone_start = F.when(F.col("sport") == "NFL", F.to_utc_timestamp(local, C.NFL_ZONE)).otherwise(
        F.to_utc_timestamp(local, C.MLB_ZONE)
    )
    return games.select("sport", "game_id", F.coalesce(iso, zone_start).alias("start_at"))


def line_movement_by_hours_to_start(spark: SparkSession, root: str) -> DataFrame:
    """How often each field moves, by hours before the game's start.

    Changes are those of ``full_history_line_changes`` for known games with a start instant.
    ``bucket_hours`` is the smallest bound in ``HOURS_BUCKETS`` not below the hours left
    (NULL beyond the last bound); changes at or after the start fall in bucket 0.
    """
    changes = movement.full_history_line_changes(tables.odds(spark, root))
    starts = game_start_instants(tables.games(spark, root)).filter(F.col("start_at").isNotNull())
    joined = changes.join(starts, GAME_KEY)
    hours = (F.unix_seconds("start_at") - F.unix_seconds("changed_at")) / 3600.0
    bucket = F.when(hours <= 0, F.lit(0))
    for bound in HOURS_BUCKETS:
        bucket = bucket.when(hours <= bound, F.lit(bound))
    rows = joined.select("sport", "game_id", "field", bucket.alias("bucket_hours"))
    return rows.groupBy("sport", "field", "bucket_hours").agg(
        F.count(F.lit(1)).alias("changes"), F.countDistinct("game_id").alias("games")
    )


def _hours_to_start_sql() -> str:
    bounds = " ".join(f"WHEN h <= {b} THEN {b}" for b in HOURS_BUCKETS)
    return f"""
WITH c AS ({FULL_HISTORY_LINE_CHANGES_SQL}),
g AS (
  SELECT sport, game_id, upper(replace(trim(start_time), ' ', '')) AS clock, start_time, game_date FROM games),
s AS (
  SELECT sport, game_id,
    CASE WHEN regexp_matches(start_time, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}(:\\d{{2}})?(Z|[+-]\\d{{2}}:\\d{{2}})$')
           THEN CAST(start_time AS TIMESTAMPTZ)
         WHEN game_date IS NOT NULL AND regexp_matches(clock, '^[0-9]{{1,2}}:[0-9]{{2}}(AM|PM)$')
           THEN timezone(CASE WHEN sport = 'NFL' THEN 'America/Denver' ELSE 'Etc/GMT+6' END,
                         strptime(strftime(game_date, '%Y-%m-%d') || ' ' || clock, '%Y-%m-%d %I:%M%p'))
    END AS start_at
  FROM g),
j AS (
  SELECT c.sport, c.game_id, c.field, (epoch(s.start_at) - epoch(c.changed_at)) / 3600.0 AS h
  FROM c JOIN s USING (sport, game_id) WHERE s.start_at IS NOT NULL)
SELECT sport, field, CASE WHEN h <= 0 THEN 0 {bounds} END AS bucket_hours,
       count(*) AS changes, count(DISTINCT game_id) AS games
FROM j GROUP BY 1, 2, 3
"""


LINE_MOVEMENT_BY_HOURS_TO_START_SQL = _hours_to_start_sql()
