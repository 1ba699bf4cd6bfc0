"""Tell the meetings that share one game key apart, by the time of each row.

A row priced at some moment belongs to the next meeting of its game that starts after it.
The starts of a game (dozens at most) travel as one sorted array, so the large side is
joined once on the game key and never sorted or windowed, however many rows a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.operators.latest import GAME_KEY
from linewise.operators.sequences import day_segment, prior_maximum


def attach_meetings(rows: DataFrame, meetings: DataFrame, at: str = "updated_at") -> DataFrame:
    """``rows`` with ``meeting_id`` and ``start_at`` of the first meeting of the same game that
    starts later than ``at`` (ties: the smaller id). Both are null where there is none."""
    starts = (
        meetings.filter("start_at is not null")
        .groupBy(*GAME_KEY)
        .agg(F.array_sort(F.collect_set(F.struct("start_at", "meeting_id"))).alias("_starts"))
    )
    upcoming = F.get(F.filter("_starts", lambda m: m["start_at"] > F.col(at)), F.lit(0))
    return (
        rows.join(starts, GAME_KEY, "left")
        .withColumn("_next", upcoming)
        .select(*rows.columns, F.col("_next.meeting_id").alias("meeting_id"), F.col("_next.start_at").alias("start_at"))
    )


def last_snapshot(*columns: str, where: Column | None = None) -> Column:
    """Aggregate: the snapshot with the greatest ``updated_at``, then id, of those in ``where``."""
    snapshot = F.struct("updated_at", "id", *columns)
    return F.max(snapshot if where is None else F.when(where, snapshot))


def snapshots_around(rows: DataFrame, snapshots: DataFrame, at: str) -> DataFrame:
    """``rows`` that have a meeting, with its last snapshot earlier than ``at`` (``before``) and its
    last of all, if that is not earlier (``closing``).

    The moments and snapshots of a meeting are put in one order of time, each moment before the
    snapshots of the same time. So no row is paired with every snapshot of its meeting."""
    rows = rows.filter("meeting_id is not null")
    priced = snapshots.join(rows.select("meeting_id").distinct(), "meeting_id", "left_semi")
    snapshot = F.struct("updated_at", "id", *[c for c in snapshots.columns if c not in ("meeting_id", "updated_at", "id")])
    moments = rows.select("meeting_id", F.col(at).alias("at")).distinct()
    line = (
        moments.select("*", F.lit(0).alias("kind"), F.lit(None).alias("snapshot"))
        .unionByName(priced.select("meeting_id", F.col("updated_at").alias("at"), F.lit(1).alias("kind"), snapshot.alias("snapshot")))
        .withColumn("moment", F.struct("at", "kind"))
    )
    known = prior_maximum(line, ["meeting_id"], "moment", "snapshot", day_segment("at"), out="before")
    before = known.filter("kind = 0").select("meeting_id", F.col("at").alias(at), "before")
    latest = priced.groupBy("meeting_id").agg(F.max(snapshot).alias("latest"))
    closing = F.when(F.col("latest.updated_at") >= F.col(at), F.col("latest"))
    return (
        rows.join(before, ["meeting_id", at])
        .join(latest, "meeting_id", "left")
        .select(*rows.columns, "before", closing.alias("closing"))
    )


def closing_snapshots(odds: DataFrame, meetings: DataFrame) -> DataFrame:
    """One row per priced meeting: its last snapshot before the start, across providers.

    Rows are combined before the shuffle, so a meeting with a long history is no burden."""
    prices = ["spread_details", "over_under", "moneyline_home", "moneyline_away"]
    return (
        attach_meetings(odds, meetings)
        .filter("meeting_id is not null")
        .groupBy("meeting_id", *GAME_KEY, "start_at")
        .agg(last_snapshot(*prices).alias("closing"))
        .select("meeting_id", *GAME_KEY, "start_at", "closing.*")
    )
