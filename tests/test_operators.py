"""Operators checked against brute-force versions on small rows built here."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from linewise import schemas
from linewise.operators import latest, movement, sequences
from linewise.plans import model_jobs, movement_jobs

T0 = dt.datetime(2025, 9, 1)
ODDS_DDL = (
    "id bigint, sport string, game_id string, provider string, spread_details string, "
    "over_under double, moneyline_home int, moneyline_away int, updated_at timestamp"
)


def odds_rows(spark, rows):
    """rows: (id, sport, game_id, provider, spread, total, ml_home, ml_away, minutes after T0)."""
    data = [
        (i, s, g, p, sp, tot, mh, ma, None if m is None else T0 + dt.timedelta(minutes=m))
        for i, s, g, p, sp, tot, mh, ma, m in rows
    ]
    return spark.createDataFrame(data, ODDS_DDL)


def random_history(spark, n=600, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds half the rows and spans many days (so many segments).
        g = "HOT" if rng.random() < 0.5 else f"G{rng.randint(1, 12)}"
        minutes = rng.randint(0, 60 * 24 * 20)
        if rng.random() < 0.1:
            minutes = 600  # many rows share one time, so ties fall back to the id
        rows.append(
            (
                i + 1,
                "MLB",
                g,
                rng.choice(["a", "b"]),
                rng.choice([None, "-3.5", "+3.5"]),
                rng.choice([None, 8.5, 9.0]),
                rng.choice([None, -120, 110]),
                rng.choice([None, 100, -105]),
                minutes,
            )
        )
    return odds_rows(spark, rows), rows


def test_previous_rows_matches_sorted_lag(spark):
    df, rows = random_history(spark)
    out = sequences.previous_rows(
        df, ["sport", "game_id"], ["updated_at", "id"], ["id", "over_under"]
    ).collect()
    got = {r.id: (r.prev_id, r.prev_over_under) for r in out}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[2], []).append(r)
    expected = {}
    for items in by_key.values():
        items.sort(key=lambda r: (r[8], r[0]))
        prev = None
        for r in items:
            expected[r[0]] = (None, None) if prev is None else (prev[0], prev[5])
            prev = r
    assert got == expected


def test_prior_maximum_matches_brute_force(spark):
    df, rows = random_history(spark, n=300, seed=5)
    seg = F.floor(F.col("id") / 37).cast("long")
    out = sequences.prior_maximum(df, ["sport", "game_id"], "id", "updated_at", seg).collect()
    got = {r.id: r.prior_max for r in out}
    for r in rows:
        earlier = [T0 + dt.timedelta(minutes=s[8]) for s in rows if s[2] == r[2] and s[0] < r[0]]
        assert got[r[0]] == (max(earlier) if earlier else None)


def test_latest_ties_and_nulls(spark):
    df = odds_rows(
        spark,
        [
            (1, "NFL", "A@B 1:00PM", "x", "-3", 47.5, -110, 100, 10),
            (2, "NFL", "A@B 1:00PM", "y", "-3", None, -120, 100, 10),
            (3, "NFL", "A@B 1:00PM", "x", "-3", 48.0, -130, 100, 5),
        ],
    )
    row = latest.latest_odds(df).first()
    assert row.id == 2 and row.over_under is None


def test_latest_plan_trims_before_shuffle(spark):
    df, _ = random_history(spark, n=50)
    plan = latest.latest_odds(df)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_movement_edge_cases(spark):
    rows = [
        # total 47.5 -> 48.0: one change
        (1, "NFL", "G1", "p", "+7", 47.5, -110, 100, 0),
        (2, "NFL", "G1", "p", "+7", 48.0, -110, 100, 10),
        # total to NULL: no move
        (3, "NFL", "G2", "p", "+7", 47.5, -110, 100, 0),
        (4, "NFL", "G2", "p", "+7", None, -110, 100, 10),
        # older change only: latest two equal
        (5, "NFL", "G3", "p", None, 47.5, None, None, 0),
        (6, "NFL", "G3", "p", None, 48.0, None, None, 5),
        (7, "NFL", "G3", "p", None, 48.0, None, None, 10),
        # single snapshot
        (8, "NFL", "G4", "p", "+7", 47.5, -110, 100, 0),
        # provider switch changes the spread text
        (9, "NFL", "G5", "web", "+7 | 47.5", 47.5, None, None, 0),
        (10, "NFL", "G5", "espn", "HAW -7", 47.5, None, None, 10),
        # orphan with a move
        (11, "NFL", "ZZ", "p", "+7", 40.0, None, None, 0),
        (12, "NFL", "ZZ", "p", "+7", 41.0, None, None, 10),
    ]
    odds = odds_rows(spark, rows)
    games = spark.createDataFrame(
        [(g, "NFL", "1:00PM", None, "Home", "Away", None, None) for g in ["G1", "G2", "G3", "G4", "G5"]],
        schemas.GAMES,
    )
    moved = {r.game_id: r.changes for r in movement.line_movements(games, odds).collect()}
    assert moved == {"G1": 1, "G5": 1}
    by_provider = movement.line_movements(games, odds, by_provider=True).collect()
    assert {r.game_id for r in by_provider} == {"G1"}
    details = movement.line_movement_details(games, odds).collect()
    assert {(r.game_id, r.field, r.old_value, r.new_value) for r in details} == {
        ("G1", "Total (O/U)", "47.5", "48.0"),
        ("G5", "Spread", "+7 | 47.5", "HAW -7"),
    }


def test_strength_ratings_match_newton_solution(spark):
    import numpy as np

    rng = random.Random(4)
    teams = ["A", "B", "C", "D", "E"]
    games = []
    for _ in range(80):
        h, a = rng.sample(teams, 2)
        games.append(("NFL", f"{a}@{h}", h, a, rng.uniform(0.2, 0.8)))
    market = spark.createDataFrame(games, "sport string, game_id string, home string, away string, p double")
    got = {r.team: (r.rating, r.home_edge) for r in model_jobs.fit_strength_ratings(market).collect()}
    ix = {t: i for i, t in enumerate(teams)}
    X = np.zeros((len(games), len(teams) + 1))
    X[:, -1] = 1.0
    for k, (_, _, h, a, _) in enumerate(games):
        X[k, ix[h]] += 1
        X[k, ix[a]] -= 1
    p = np.array([g[4] for g in games])
    reg = np.eye(len(teams) + 1) * 2 * model_jobs.RATING_PENALTY
    reg[-1, -1] = 0.0
    w = np.zeros(len(teams) + 1)
    for _ in range(50):
        q = 1 / (1 + np.exp(-X @ w))
        w -= np.linalg.solve(X.T @ (X * (q * (1 - q))[:, None]) + reg, X.T @ (q - p) + reg @ w)
    for t in teams:
        assert got[t][0] == pytest.approx(w[ix[t]], abs=1e-5)
        assert got[t][1] == pytest.approx(w[-1], abs=1e-5)


def test_steam_episodes_go_on_past_midnight_and_move_the_history_once(spark, tmp_path):
    rng = random.Random(3)
    start = dt.datetime(2025, 1, 1, 22)
    rows = [
        (i, "NFL", f"g{i % 2}", "ABC"[rng.randrange(3)], rng.randrange(40, 44) / 1.0, start + dt.timedelta(minutes=rng.randrange(3000)))
        for i in range(1500)
    ]
    made = spark.createDataFrame(rows, "id long, sport string, game_id string, provider string, over_under double, updated_at timestamp")
    made.withColumns({"moneyline_home": F.lit(None).cast("int"), "moneyline_away": F.lit(None).cast("int")}).write.parquet(str(tmp_path / "odds"))
    odds = spark.read.parquet(str(tmp_path / "odds"))
    episodes = movement_jobs.steam_episodes(odds, 30)

    before, changes = {}, {}
    for _, _, game, provider, total, at in sorted(rows, key=lambda r: (r[5], r[0])):
        delta = total - before.get((game, provider), total)
        before[game, provider] = total
        if delta:
            changes.setdefault((game, "up" if delta > 0 else "down"), []).append((at, provider, delta))
    expected = {}
    for line, found in changes.items():
        episode = last = None
        for at, provider, delta in found:
            if last is None or at - last > dt.timedelta(minutes=30):
                episode = at
            last = at
            first, _, n, total = expected.get((*line, episode, provider), (at, at, 0, 0.0))
            expected[(*line, episode, provider)] = (first, at, n + 1, total + delta)
    got = {(r.game_id, r.direction, r.episode, r.provider): (r.first_at, r.last_at, r.changes, r.net_move) for r in episodes.collect()}
    assert got == expected
    assert any(last.date() > episode.date() for (_, _, episode, _), (_, last, *_) in got.items())

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = movement_jobs.steam_episodes(odds, 30)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan") == 1
