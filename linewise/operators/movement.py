"""Line movement: what changed between snapshots of a game.

A field "changed" when both values are non-null and differ, so a change to or from NULL
is never a move. Plain ``!=`` has exactly that NULL rule once NULL is read as false.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.columns import favourite_side
from linewise.operators.latest import GAME_KEY, latest_rows
from linewise.operators.sequences import previous_rows

# The four compared fields in report order: (label, odds column, short name).
FIELDS = [
    ("Spread", "spread_details", "spread"),
    ("Total (O/U)", "over_under", "total"),
    ("Moneyline Home", "moneyline_home", "ml_home"),
    ("Moneyline Away", "moneyline_away", "ml_away"),
]
ORDER = ["updated_at", "id"]


def changed(new, old):
    return F.coalesce(new != old, F.lit(False))


def last_two_snapshots(odds: DataFrame, by_provider: bool = False) -> DataFrame:
    """Latest and previous snapshot of each key side by side; keys with one snapshot drop out."""
    keys = GAME_KEY + (["provider"] if by_provider else [])
    top2 = latest_rows(odds, keys, n=2, rank_col="_rank")
    snap = F.struct(
        F.col("id"),
        *[F.col(c).alias(short) for _, c, short in FIELDS],
        F.col("updated_at"),
    )
    pairs = top2.groupBy(*keys).agg(
        F.max(F.when(F.col("_rank") == 1, snap)).alias("_new"),
        F.max(F.when(F.col("_rank") == 2, snap)).alias("_old"),
    )
    pairs = pairs.filter(F.col("_old").isNotNull())
    cols = [*keys, F.col("_new.id").alias("new_id"), F.col("_old.id").alias("old_id")]
    for _, _, short in FIELDS:
        cols += [F.col(f"_new.{short}").alias(f"new_{short}"), F.col(f"_old.{short}").alias(f"old_{short}")]
    cols += [
        F.col("_new.updated_at").alias("new_updated_at"),
        F.col("_old.updated_at").alias("old_updated_at"),
    ]
    return pairs.select(*cols)


def _change_count(df: DataFrame) -> F.Column:
    total = F.lit(0)
    for _, _, short in FIELDS:
        total = total + changed(F.col(f"new_{short}"), F.col(f"old_{short}")).cast("int")
    return total


def line_movements(games: DataFrame, odds: DataFrame, by_provider: bool = False) -> DataFrame:
    """Known games whose latest snapshot moved against the previous one."""
    keys = GAME_KEY + (["provider"] if by_provider else [])
    pairs = last_two_snapshots(odds, by_provider)
    moved = pairs.withColumn("changes", _change_count(pairs)).filter(F.col("changes") > 0)
    teams = games.select("sport", "game_id", "home_team", "away_team")
    out = moved.join(teams, GAME_KEY, "inner")
    return out.select(
        *keys,
        "home_team",
        "away_team",
        F.col("changes").cast("int").alias("changes"),
        F.col("new_updated_at").alias("latest_update"),
    )


def _value_text(short: str, prefix: str) -> F.Column:
    return F.col(f"{prefix}{short}").cast("string")


def line_movement_details(games: DataFrame, odds: DataFrame) -> DataFrame:
    """One row per changed field of each moved known game, old and new values as text."""
    pairs = last_two_snapshots(odds)
    items = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("field_order"),
                F.lit(label).alias("field"),
                _value_text(short, "old_").alias("old_value"),
                _value_text(short, "new_").alias("new_value"),
                changed(F.col(f"new_{short}"), F.col(f"old_{short}")).alias("_changed"),
            )
            for i, (label, _, short) in enumerate(FIELDS)
        ]
    )
    rows = pairs.select(*GAME_KEY, F.inline(items)).filter(F.col("_changed"))
    teams = games.select("sport", "game_id", "away_team", "home_team")
    return rows.join(teams, GAME_KEY, "inner").select(
        *GAME_KEY,
        "away_team",
        "home_team",
        F.col("field_order").cast("int"),
        "field",
        "old_value",
        "new_value",
    )


def full_history_line_changes(odds: DataFrame) -> DataFrame:
    """Every change between consecutive snapshots over each key's whole history."""
    carry = ["id", "updated_at"] + [c for _, c, _ in FIELDS]
    pairs = previous_rows(odds.select(*GAME_KEY, *carry), GAME_KEY, ORDER, carry)
    items = F.array(
        *[
            F.struct(
                F.lit(label).alias("field"),
                F.col(f"prev_{c}").cast("string").alias("old_value"),
                F.col(c).cast("string").alias("new_value"),
                changed(F.col(c), F.col(f"prev_{c}")).alias("_changed"),
            )
            for label, c, _ in FIELDS
        ]
    )
    rows = pairs.filter(F.col("prev_id").isNotNull()).select(
        *GAME_KEY,
        F.col("prev_id").alias("from_id"),
        F.col("id").alias("to_id"),
        F.col("updated_at").alias("changed_at"),
        F.inline(items),
    )
    return rows.filter(F.col("_changed")).select(
        *GAME_KEY, "from_id", "to_id", "field", "old_value", "new_value", "changed_at"
    )


def odds_changes_only(odds: DataFrame) -> DataFrame:
    """Drop snapshots that repeat the previous one in provider and all four fields."""
    compared = ["provider"] + [c for _, c, _ in FIELDS]
    pairs = previous_rows(odds, GAME_KEY, ORDER, compared)
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    kept = pairs.filter(F.col("prev_id").isNull() | differs)
    return kept.select(*odds.columns)


def opening_closing_lines(odds: DataFrame) -> DataFrame:
    """First and latest values of each key; aggregated map-side, so hot keys stay cheap."""
    order = F.struct("updated_at", "id")
    vals = F.struct("over_under", "moneyline_home")
    agg = odds.groupBy(*GAME_KEY).agg(
        F.min_by(vals, order).alias("_open"),
        F.max_by(vals, order).alias("_close"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    return agg.select(
        *GAME_KEY,
        F.col("_open.over_under").alias("open_total"),
        F.col("_close.over_under").alias("close_total"),
        (F.col("_close.over_under") - F.col("_open.over_under")).alias("total_move"),
        F.col("_open.moneyline_home").alias("open_ml_home"),
        F.col("_close.moneyline_home").alias("close_ml_home"),
        (F.col("_close.moneyline_home") - F.col("_open.moneyline_home")).cast("int").alias("ml_home_move"),
        "snapshots",
    )


def favorite_flips(odds: DataFrame) -> DataFrame:
    """Keys whose favourite changed sides between consecutive snapshots that name one."""
    fav = odds.select(
        *GAME_KEY, *ORDER, favourite_side("moneyline_home", "moneyline_away").alias("favourite")
    ).filter(F.col("favourite").isNotNull())
    pairs = previous_rows(fav, GAME_KEY, ORDER, ["favourite"])
    flip = (F.col("prev_favourite").isNotNull() & (F.col("favourite") != F.col("prev_favourite"))).cast("long")
    out = pairs.groupBy(*GAME_KEY).agg(
        F.sum(flip).alias("flips"),
        F.max_by("favourite", F.struct(*ORDER)).alias("last_favourite"),
    )
    return out.filter(F.col("flips") > 0)
