"""Meetings: weekly ratings, forecasts that know only the past, and lines around pitcher changes."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from linewise.operators.meetings import attach_meetings, snapshots_around
from linewise.operators.weekly_ratings import fit_weeks
from linewise.plans import meeting_jobs
from linewise.sources import tables


def at(hour: int) -> dt.datetime:
    return dt.datetime(2025, 6, 1, hour)


def test_rows_belong_to_the_next_meeting_to_start(spark):
    meetings = spark.createDataFrame(
        [(7, "MLB", "a@b", at(12)), (3, "MLB", "a@b", at(12)), (1, "MLB", "a@b", at(18)), (2, "MLB", "a@b", None)],
        "meeting_id long, sport string, game_id string, start_at timestamp",
    )
    rows = spark.createDataFrame(
        [(1, "MLB", "a@b", at(9)), (2, "MLB", "a@b", at(12)), (3, "MLB", "a@b", at(18)), (4, "NFL", "a@b", at(9)), (5, "MLB", "a@b", None)],
        "id long, sport string, game_id string, updated_at timestamp",
    )
    found = {r["id"]: r["meeting_id"] for r in attach_meetings(rows, meetings).collect()}
    assert found == {1: 3, 2: 1, 3: None, 4: None, 5: None}


def test_weekly_fit_is_the_minimum_of_its_loss():
    rng = np.random.default_rng(5)
    week, home, away = rng.integers(0, 6, 40), rng.integers(0, 5, 40), rng.integers(0, 5, 40)
    week[week == 2] = 3  # a week without games
    n, p = rng.integers(1, 4, 40).astype(float), rng.uniform(0.05, 0.95, 40)
    edge, ratings = fit_weeks(week, home, away, n, n * p, drift=0.7, penalty=0.01)

    def loss(x):
        r = x[1:].reshape(ratings.shape)
        q = 1 / (1 + np.exp(-(x[0] + r[week, home] - r[week, away])))
        entropy = -(n * p * np.log(q) + n * (1 - p) * np.log(1 - q)).sum()
        return entropy + 0.01 * (r**2).sum() + 0.7 * ((r[1:] - r[:-1]) ** 2).sum()

    best = np.concatenate([[edge], ratings.ravel()])
    for i in range(len(best)):
        nudge = np.zeros_like(best)
        nudge[i] = 1e-4
        assert abs(loss(best + nudge) - loss(best - nudge)) / 2e-4 < 1e-5


def test_backtest_of_a_week_ignores_later_weeks(spark, small_root, monkeypatch):
    full = {(r["sport"], r["week"]): r for r in meeting_jobs.ratings_backtest(spark, small_root).collect()}
    cut = dt.datetime(2025, 10, 6)
    all_meetings = tables.meetings(spark, small_root)
    monkeypatch.setattr(tables, "meetings", lambda *_: all_meetings.where(all_meetings.start_at < cut))
    early = meeting_jobs.ratings_backtest(spark, small_root).collect()
    assert {(r["sport"], r["week"]) for r in early} == {k for k in full if k[1] < cut.date()}
    for row in early:
        assert row["ratings_loss"] == pytest.approx(full[row["sport"], row["week"]]["ratings_loss"], abs=1e-6)


def test_score_forecasts_know_only_the_past_and_match_its_mean(spark, odd_root):
    rows = meeting_jobs.total_model_backtest(spark, odd_root).toPandas()
    assert len(rows) > 1000
    for _, games in rows.groupby("sport"):
        games = games.sort_values("start_at")
        start = games["start_at"].to_numpy("datetime64[us]")
        past = np.searchsorted(start, start - np.timedelta64(1, "D"), side="right")
        sums = np.concatenate([[0], games["score_total"].cumsum()])
        mean = np.where(past > 0, sums[past] / np.maximum(past, 1), np.nan)
        assert (games["forecast"].isna().to_numpy() == (past == 0)).all()
        error = (games["forecast"] - games["score_total"]).abs().mean()
        assert error <= 1.02 * np.nanmean(np.abs(mean - games["score_total"]))


def test_snapshots_around_many_moments_of_one_meeting(spark):
    # 30,000 moments and as many snapshots: 900 million pairs, if they were all compared.
    n = 30_000
    moments = spark.range(n).selectExpr("id as row", "7L as meeting_id", "timestamp_seconds(id * 10) as asked_at")
    snapshots = spark.range(n).selectExpr("7L as meeting_id", "timestamp_seconds(id * 10) as updated_at", "id", "id / 2 as p")
    got = snapshots_around(moments, snapshots, "asked_at").toPandas().sort_values("row")
    assert got["row"].tolist() == list(range(n))
    assert [b and b["id"] for b in got["before"]] == [None, *range(n - 1)]
    assert {c["id"] for c in got["closing"]} == {n - 1}
    late = spark.sql("select 1L as row, 7L as meeting_id, timestamp_seconds(1000000) as asked_at")
    (row,) = snapshots_around(late, snapshots, "asked_at").collect()
    assert row.before.id == n - 1 and row.closing is None
