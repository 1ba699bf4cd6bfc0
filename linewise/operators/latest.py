"""Latest rows per key.

``row_number() <= n`` over ``(updated_at desc, id desc)`` lets Spark plan a
``WindowGroupLimit`` on each map partition before the shuffle, so a hot key sends at most
``n`` rows per input partition across the network instead of its whole history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAME_KEY = ["sport", "game_id"]


def recency() -> list[Column]:
    """Newest first: ``updated_at`` descending (NULLs last), then the greater id."""
    return [F.col("updated_at").desc_nulls_last(), F.col("id").desc()]


def latest_rows(
    df: DataFrame,
    keys: Sequence[str] = GAME_KEY,
    order: Sequence[Column] | None = None,
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of each key under ``order``, whole; ``rank_col`` keeps the rank."""
    w = Window.partitionBy(*keys).orderBy(*(order if order is not None else recency()))
    name = rank_col or "_rank"
    ranked = df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
    return ranked if rank_col else ranked.drop(name)


def live_snapshots(odds: DataFrame) -> DataFrame:
    """The latest two snapshots of every game and provider: all that boards and movement reports
    look at. Those of two tables together are found among the live ones of each."""
    return latest_rows(odds, [*GAME_KEY, "provider"], n=2)


def latest_odds(odds: DataFrame, by_provider: bool = False) -> DataFrame:
    """The whole odds row with the greatest ``updated_at`` per game, ties to the greater id."""
    keys = GAME_KEY + (["provider"] if by_provider else [])
    return latest_rows(odds, keys)


def odds_as_of(odds: DataFrame, at) -> DataFrame:
    """The latest snapshot of each game at or before ``at``; later rows are ignored."""
    return latest_odds(odds.filter(F.col("updated_at") <= F.lit(at).cast("timestamp")))
