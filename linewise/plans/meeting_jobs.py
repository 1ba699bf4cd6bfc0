"""Jobs that hold the odds history against what happened: meetings, final scores and returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.functions import columns as C
from linewise.operators.latest import GAME_KEY
from linewise.operators.meetings import attach_meetings, closing_snapshots, last_snapshot, snapshots_around
from linewise.operators.weekly_ratings import DRIFT, weekly_ratings
from linewise.plans.feed_jobs import pitcher_changes
from linewise.schemas import ODDS_COLUMNS
from linewise.session import fresh_dir
from linewise.sources import tables

_PLAYED = "home_score is not null and away_score is not null"


def _fair_home() -> Column:
    home = C.implied_probability("moneyline_home")
    return home / (home + C.implied_probability("moneyline_away"))


def odds_by_meeting(spark: SparkSession, root: str) -> DataFrame:
    """Every odds snapshot with the meeting it priced: the next one of its game to start.

    ``is_closing`` marks the last snapshot before a meeting starts. Snapshots without a later
    meeting stay, with nulls. Where an odds row is stored twice, both copies are marked alike.
    """
    odds, meetings = tables.odds(spark, root), tables.meetings(spark, root)
    attached = attach_meetings(odds, meetings)
    closing = closing_snapshots(odds, meetings).select("meeting_id", "updated_at", "id", F.lit(True).alias("_closing"))
    # The id is part of the join key, so the rows of a much-quoted game spread over all tasks.
    return attached.join(closing, ["meeting_id", "updated_at", "id"], "left").select(
        *ODDS_COLUMNS,
        "meeting_id",
        "start_at",
        F.expr("(unix_micros(start_at) - unix_micros(updated_at)) div 1000000").alias("seconds_to_start"),
        F.when(F.col("meeting_id").isNotNull(), F.coalesce("_closing", F.lit(False))).alias("is_closing"),
    )


_ATTACHED = """
SELECT id, sport, game_id, provider, spread_details, over_under, moneyline_home, moneyline_away, updated_at,
       meeting_id, start_at
FROM (SELECT o.*, m.meeting_id, m.start_at,
             row_number() OVER (PARTITION BY o.id ORDER BY m.start_at, m.meeting_id) AS nth
      FROM odds o LEFT JOIN meetings m
        ON m.sport = o.sport AND m.game_id = o.game_id AND m.start_at > o.updated_at)
WHERE nth = 1
"""

ODDS_BY_MEETING_SQL = f"""
SELECT *, CAST(floor(epoch(start_at) - epoch(updated_at)) AS BIGINT) AS seconds_to_start,
  CASE WHEN meeting_id IS NOT NULL
       THEN row_number() OVER (PARTITION BY meeting_id ORDER BY updated_at DESC, id DESC) = 1 END AS is_closing
FROM ({_ATTACHED})
"""


def _handicap() -> Column:
    """The away side's handicap from ``<line> | <total>``; null for other texts."""
    line = F.when(F.contains("spread_details", F.lit(" | ")), F.split_part("spread_details", F.lit(" | "), F.lit(1)))
    line = F.translate(C.trim_ws(line), "−", "-")
    number = line.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(line == "PK", F.lit(0.0)).when(number, line.try_cast("double"))


def _compared(left: Column, right: Column, above: str, below: str, equal: str) -> Column:
    return F.when(left > right, F.lit(above)).when(left < right, F.lit(below)).when(left == right, F.lit(equal))


def graded_meetings(spark: SparkSession, root: str) -> DataFrame:
    """How the closing line of every played meeting fared: favourite, total and spread.

    The closing snapshot counts as stored; a value it lacks is not taken from earlier ones.
    """
    meetings = tables.meetings(spark, root)
    scores = meetings.filter(_PLAYED).select("meeting_id", "home_score", "away_score")
    home, away = F.col("home_score"), F.col("away_score")
    graded = closing_snapshots(tables.odds(spark, root), meetings).join(scores, "meeting_id")
    return graded.select(
        "meeting_id",
        *GAME_KEY,
        F.col("id").alias("closing_id"),
        _compared(home, away, "home", "away", "level").alias("winner"),
        F.when(F.col("moneyline_home") < F.col("moneyline_away"), "home")
        .when(F.col("moneyline_home") > F.col("moneyline_away"), "away")
        .alias("favourite"),
        _compared(home + away, F.col("over_under"), "over", "under", "push").alias("total_result"),
        _compared(away + _handicap(), home, "away", "home", "push").alias("spread_result"),
    ).select(
        "meeting_id",
        *GAME_KEY,
        "closing_id",
        "winner",
        "favourite",
        F.when(F.col("winner") != "level", F.col("favourite") == F.col("winner")).alias("favourite_won"),
        "total_result",
        "spread_result",
    )


GRADED_MEETINGS_SQL = f"""
WITH c AS (
  SELECT a.*, m.home_score AS h, m.away_score AS w,
    CASE WHEN contains(spread_details, ' | ')
         THEN replace(trim(split_part(spread_details, ' | ', 1)), '−', '-') END AS line
  FROM ({ODDS_BY_MEETING_SQL}) a JOIN meetings m USING (meeting_id)
  WHERE is_closing AND m.home_score IS NOT NULL AND m.away_score IS NOT NULL),
r AS (
  SELECT *, CASE WHEN h > w THEN 'home' WHEN h < w THEN 'away' ELSE 'level' END AS winner,
    CASE WHEN moneyline_home < moneyline_away THEN 'home' WHEN moneyline_home > moneyline_away THEN 'away' END AS favourite,
    CASE WHEN line = 'PK' THEN 0 ELSE try_cast(line AS DOUBLE) END AS handicap
  FROM c)
SELECT meeting_id, sport, game_id, id AS closing_id, winner, favourite,
  CASE WHEN winner <> 'level' THEN favourite = winner END AS favourite_won,
  CASE WHEN h + w > over_under THEN 'over' WHEN h + w < over_under THEN 'under' WHEN h + w = over_under THEN 'push' END
    AS total_result,
  CASE WHEN w + handicap > h THEN 'away' WHEN w + handicap < h THEN 'home' WHEN w + handicap = h THEN 'push' END
    AS spread_result
FROM r
"""


def _largest_fall(bets: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, the largest fall of the running profit below its earlier peak (at least 0).

    Months are run through side by side; a second pass over one row per month joins them up.
    """
    month = F.trunc(F.to_date("start_at"), "month").alias("month")
    rows = bets.select(*keys, month, "start_at", "meeting_id", "profit")
    so_far = (
        Window.partitionBy(*keys, "month")
        .orderBy("start_at", "meeting_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = rows.withColumn("run", F.sum("profit").over(so_far))
    months = (
        running.withColumn("fall", F.greatest(F.lit(0.0), F.max("run").over(so_far)) - F.col("run"))
        .groupBy(*keys, "month")
        .agg(
            F.sum("profit").alias("total"),
            F.max("run").alias("top"),
            F.min("run").alias("bottom"),
            F.max("fall").alias("fall"),
        )
    )
    earlier = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    placed = months.withColumn("base", F.coalesce(F.sum("total").over(earlier), F.lit(0.0)))
    peak = F.greatest(F.lit(0.0), F.max(F.col("base") + F.col("top")).over(earlier))
    falls = placed.withColumn("across", peak - F.col("base") - F.col("bottom"))
    return falls.groupBy(*keys).agg(F.max(F.greatest("fall", "across")).alias("max_drawdown"))


def betting_returns(spark: SparkSession, root: str) -> DataFrame:
    """What flat bets on home sides, away sides, favourites or underdogs would have returned.

    Every bet takes the best price among the providers' last snapshots before the start.
    """
    meetings = tables.meetings(spark, root)
    scores = meetings.filter(_PLAYED).select("meeting_id", "home_score", "away_score")

    def best(side: str) -> Column:
        price = F.col(f"last.moneyline_{side}")
        return F.max(F.when(F.abs(price) >= 100, price)).alias(side)

    prices = (
        attach_meetings(tables.odds(spark, root), meetings)
        .filter("meeting_id is not null")
        .groupBy("meeting_id", "sport", "start_at", "provider")
        .agg(last_snapshot("moneyline_home", "moneyline_away").alias("last"))
        .groupBy("meeting_id", "sport", "start_at")
        .agg(best("home"), best("away"))
        .filter("home is not null and away is not null")
        .join(scores, "meeting_id")
    )
    lead = F.col("home_score") - F.col("away_score")
    home = F.struct(F.col("home").alias("price"), F.signum(lead).alias("result"))
    away = F.struct(F.col("away").alias("price"), F.signum(-lead).alias("result"))
    home_favoured, differ = F.col("home") < F.col("away"), F.col("home") != F.col("away")

    def bet(name: str, side: Column) -> Column:
        return F.struct(F.lit(name).alias("bet"), side.alias("side"))

    chosen = F.array(
        bet("home", home),
        bet("away", away),
        bet("favourite", F.when(differ, F.when(home_favoured, home).otherwise(away))),
        bet("underdog", F.when(differ, F.when(home_favoured, away).otherwise(home))),
    )
    gain = F.when(F.col("price") > 0, F.col("price") / 100.0).otherwise(-100.0 / F.col("price"))
    bets = (
        prices.select("sport", "start_at", "meeting_id", F.explode(chosen).alias("b"))
        .select("sport", "start_at", "meeting_id", "b.bet", "b.side.*")
        .filter("price is not null")
        .withColumn("profit", F.when(F.col("result") > 0, gain).otherwise(F.col("result")))
    )
    # The prices come from the whole history; storing the few bets spares a second pass over it.
    folder = fresh_dir(spark, "bets")
    bets.write.parquet(folder)
    bets = spark.read.parquet(folder)
    sums = bets.groupBy("sport", "bet").agg(
        F.count(F.lit(1)).alias("bets"), F.count_if(F.col("result") > 0).alias("wins"), F.sum("profit").alias("profit")
    )
    return sums.join(_largest_fall(bets, ["sport", "bet"]), ["sport", "bet"]).select(
        "sport", "bet", "bets", "wins", "profit", (F.col("profit") / F.col("bets")).alias("roi"), "max_drawdown"
    )


BETTING_RETURNS_SQL = f"""
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY meeting_id, provider ORDER BY updated_at DESC, id DESC) AS nth
                 FROM ({_ATTACHED}) WHERE meeting_id IS NOT NULL) WHERE nth = 1),
p AS (
  SELECT meeting_id, sport, start_at, max(moneyline_home) FILTER (abs(moneyline_home) >= 100) AS home,
         max(moneyline_away) FILTER (abs(moneyline_away) >= 100) AS away FROM l GROUP BY ALL),
u AS (
  SELECT p.*, sign(m.home_score - m.away_score) AS r FROM p JOIN meetings m USING (meeting_id)
  WHERE home IS NOT NULL AND away IS NOT NULL AND m.home_score IS NOT NULL AND m.away_score IS NOT NULL),
b AS (
  SELECT sport, start_at, meeting_id, 'home' AS bet, home AS price, r FROM u
  UNION ALL SELECT sport, start_at, meeting_id, 'away', away, -r FROM u
  UNION ALL SELECT sport, start_at, meeting_id, CASE WHEN home < away THEN 'favourite' ELSE 'underdog' END, home, r
            FROM u WHERE home <> away
  UNION ALL SELECT sport, start_at, meeting_id, CASE WHEN home < away THEN 'underdog' ELSE 'favourite' END, away, -r
            FROM u WHERE home <> away),
g AS (SELECT *, CASE WHEN r <= 0 THEN r WHEN price > 0 THEN price / 100.0 ELSE -100.0 / price END::DOUBLE AS profit FROM b),
s AS (SELECT *, sum(profit) OVER (PARTITION BY sport, bet ORDER BY start_at, meeting_id) AS run FROM g),
d AS (SELECT *, greatest(0, max(run) OVER (PARTITION BY sport, bet ORDER BY start_at, meeting_id)) - run AS fall FROM s)
SELECT sport, bet, count(*) AS bets, count(*) FILTER (r > 0) AS wins, sum(profit) AS profit,
       sum(profit) / count(*) AS roi, max(fall) AS max_drawdown
FROM d GROUP BY sport, bet
"""


def pitcher_change_line_impact(spark: SparkSession, root: str) -> DataFrame:
    """How far a side's win probability moved after its probable pitcher was replaced.

    Compares the last priced snapshot before the change with the last one after it, both of
    the meeting that was next at that time. Changes without such snapshots stay, with nulls.
    """
    meetings = tables.meetings(spark, root)
    changes = pitcher_changes(spark, root).select(F.lit("MLB").alias("sport"), "game_id", "side", "to_seq", "changed_at")
    folder = fresh_dir(spark, "pitcher-changes")
    attach_meetings(changes, meetings, "changed_at").write.parquet(folder)
    changes = spark.read.parquet(folder)
    priced = (
        attach_meetings(tables.odds(spark, root, "MLB"), meetings)
        .withColumn("fair_home", _fair_home())
        .filter("fair_home is not null")
        .select("meeting_id", "updated_at", "id", "fair_home")
    )
    key = ["game_id", "side", "to_seq"]
    moves = snapshots_around(changes.select(*key, "meeting_id", "changed_at"), priced, "changed_at")

    def of_side(snapshot: str) -> Column:
        p = F.col(f"{snapshot}.fair_home")
        return F.when(F.col("side") == "home", p).otherwise(1 - p).alias(f"p_{snapshot}")

    return (
        changes.join(moves.drop("meeting_id", "changed_at").dropDuplicates(key), key, "left")
        .select(*key, "changed_at", "meeting_id", of_side("before"), of_side("closing"))
        .withColumn("shift", F.col("p_closing") - F.col("p_before"))
    )


def _priced_meetings(spark: SparkSession, root: str) -> DataFrame:
    """Meetings of known games whose closing line prices both sides, with the Monday of their
    week, the teams and the market's probability ``p`` of a home win; stored, as it is used often."""
    teams = (
        tables.games(spark, root)
        .select(*GAME_KEY, C.trim_ws("home_team").alias("home"), C.trim_ws("away_team").alias("away"))
        .filter("home is not null and away is not null")
        .groupBy(*GAME_KEY)
        .agg(F.min(F.struct("home", "away")).alias("teams"))
    )
    found = (
        closing_snapshots(tables.odds(spark, root), tables.meetings(spark, root))
        .withColumn("p", _fair_home())
        .filter("p is not null")
        .join(teams, GAME_KEY)
        .select("meeting_id", "sport", F.to_date(F.date_trunc("week", "start_at")).alias("week"), "teams.*", "p")
    )
    folder = fresh_dir(spark, "priced-meetings")
    found.write.parquet(folder)
    return spark.read.parquet(folder)


def weekly_strength_ratings(spark: SparkSession, root: str, drift: float = DRIFT) -> DataFrame:
    """Each team's strength week by week, as the closing lines imply it.

    ``drift`` is the price of change: the greater, the steadier the ratings. Weeks in which a
    team has no game are rated too, with ``games`` 0."""
    games = _priced_meetings(spark, root)
    played = (
        games.select("sport", "week", F.explode(F.array_distinct(F.array("home", "away"))).alias("team"))
        .groupBy("sport", "team", "week")
        .agg(F.count(F.lit(1)).alias("games"))
    )
    ratings = weekly_ratings(games, ["sport"], drift=drift)
    return ratings.join(played, ["sport", "team", "week"], "left").select(
        "sport", "team", "week", "rating", F.coalesce("games", F.lit(0)).cast("long").alias("games"), "home_edge"
    )


def ratings_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How well ratings of earlier weeks forecast each week's winners, beside the closing lines.

    Both losses are the mean negative logarithm of the probability given to the side that won.
    Every week has a fit of its own, which sees nothing of that week or later ones."""
    games = _priced_meetings(spark, root)
    scores = tables.meetings(spark, root).filter("home_score != away_score")
    tested = games.join(scores.select("meeting_id", (F.col("home_score") > F.col("away_score")).alias("home_won")), "meeting_id")
    # One row per week and league: small whatever the history, and Spark checks before it broadcasts.
    weeks = tested.select("sport", F.col("week").alias("tested_week")).distinct()
    past = games.join(weeks, "sport").filter("week < tested_week")
    ratings = weekly_ratings(past, ["sport", "tested_week"], last_only=True)
    fits = ratings.groupBy("sport", F.col("tested_week").alias("week")).agg(
        F.first("home_edge").alias("home_edge"),
        F.map_from_entries(F.collect_list(F.struct("team", "rating"))).alias("ratings"),
    )

    def rating(team: str) -> Column:
        return F.coalesce(F.try_element_at("ratings", F.col(team)), F.lit(0.0))

    def loss(p: Column) -> Column:
        return F.avg(-F.log(F.when(F.col("home_won"), p).otherwise(1 - p)))

    forecast = 1 / (1 + F.exp(-(F.col("home_edge") + rating("home") - rating("away"))))
    return (
        tested.join(fits, ["sport", "week"])
        .withColumn("forecast", forecast)
        .groupBy("sport", "week")
        .agg(
            F.count(F.lit(1)).alias("games"),
            loss(F.col("forecast")).alias("ratings_loss"),
            loss(F.col("p")).alias("market_loss"),
        )
    )


# Scores of meetings that started less than this before a meeting are not known to its forecast.
SCORE_DELAY = 24 * 3600 * 1_000_000
# Meetings' worth of doubt about the line: with few past scores the forecast stays near their mean.
DOUBT = 50


def total_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """A forecast of each meeting's combined score from earlier scores and its closing total.

    A ridge regression of scores on posted totals, fitted anew for every start over the
    meetings of the sport that began at least a day earlier. Its sums run along the starts, so
    all fits take one pass. Without a posted total, the forecast is the mean of past scores.
    """
    meetings = tables.meetings(spark, root)
    posted = closing_snapshots(tables.odds(spark, root), meetings).select("meeting_id", "over_under")
    played = (
        meetings.filter(_PLAYED)
        .filter("start_at is not null")
        .join(posted, "meeting_id", "left")
        .select(
            "meeting_id",
            *GAME_KEY,
            "start_at",
            F.col("over_under").alias("posted_total"),
            (F.col("home_score") + F.col("away_score")).alias("score_total"),
        )
    )
    folder = fresh_dir(spark, "played-meetings")
    played.write.parquet(folder)
    played = spark.read.parquet(folder)

    x, y = F.col("posted_total"), F.col("score_total").cast("double")
    with_line = F.when(x.isNotNull(), y)
    sums = {"n": F.lit(1), "y": y, "k": x.isNotNull().cast("int"), "x": x, "ky": with_line, "xx": x * x, "xy": x * y}
    starts = played.groupBy("sport", "start_at").agg(*(F.sum(value).alias(name) for name, value in sums.items()))
    known = (
        Window.partitionBy("sport")
        .orderBy(F.unix_micros("start_at"))
        .rangeBetween(Window.unboundedPreceding, -SCORE_DELAY)
    )
    past = starts.select("sport", "start_at", *(F.sum(name).over(known).alias(name) for name in sums))
    k, mean_x, mean_ky = F.col("k"), F.col("x") / F.col("k"), F.col("ky") / F.col("k")
    spread = F.col("xx") - k * mean_x * mean_x
    slope = (F.col("xy") - k * mean_x * mean_ky) / (spread * (1 + DOUBT / k))
    fits = past.select(
        "sport",
        "start_at",
        (F.col("y") / F.col("n")).alias("mean"),
        F.when((k > 1) & (spread > 1e-6), F.struct(slope.alias("slope"), mean_x.alias("x"), mean_ky.alias("y"))).alias("line"),
    )
    by_line = F.col("line.y") + F.col("line.slope") * (F.col("posted_total") - F.col("line.x"))
    return played.join(fits, ["sport", "start_at"]).select(
        "meeting_id", *GAME_KEY, "start_at", "posted_total", F.coalesce(by_line, "mean").alias("forecast"), "score_total"
    )
