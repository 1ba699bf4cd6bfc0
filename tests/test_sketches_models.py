"""Jobs without a fixed result: sketch error bounds against exact values, sample
reproducibility, held-out model quality and round trips."""

import bisect
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from linewise import schemas
from linewise.operators.latest import latest_odds
from linewise.plans import model_jobs, quality_jobs, sketch_jobs, table_jobs
from linewise.sources import tables
from sql_check import duck


@pytest.fixture(scope="module")
def root(mid_root):
    return mid_root


def test_approx_distinct_games_within_bounds(spark, root):
    got = {
        (r.sport, r.provider, r.month): r.approx_games
        for r in sketch_jobs.approx_distinct_games_per_provider(spark, root).collect()
    }
    exact = duck(root).execute(
        "SELECT sport, provider, CAST(date_trunc('month', timezone('UTC', updated_at)) AS DATE), "
        "count(DISTINCT game_id) FROM odds GROUP BY 1, 2, 3"
    ).fetchall()
    assert len(got) == len(exact)
    for s, p, m, n in exact:
        est = got[(s, p, m)]
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


def _rank_ok(values, v, q, tol=0.01):
    lo = bisect.bisect_left(values, v) / len(values)
    hi = bisect.bisect_right(values, v) / len(values)
    return lo - tol <= q <= hi + tol


def test_approx_total_quantiles_rank_error(spark, root):
    odds = tables.odds(spark, root).filter(F.col("over_under").isNotNull())
    by_sport = {}
    for r in odds.select("sport", "over_under").collect():
        by_sport.setdefault(r.sport, []).append(r.over_under)
    for r in sketch_jobs.approx_total_quantiles(spark, root).collect():
        values = sorted(by_sport[r.sport])
        assert r.n == len(values)
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            assert _rank_ok(values, v, q)


def test_approx_player_metric_deciles(spark, root):
    stats = tables.player_stats(spark, root).filter(F.col("year").isNotNull()).collect()
    rows = sketch_jobs.approx_player_metric_quantiles(spark, root).collect()
    assert rows
    for r in rows:
        values = sorted(getattr(s, r.metric) for s in stats if s.year == r.year and getattr(s, r.metric) is not None)
        assert _rank_ok(values, r.value, r.decile / 10)


def test_heavy_keys_cover_every_key_over_one_percent(spark, root):
    odds = tables.odds(spark, root)
    total = odds.count()
    exact = {(r.sport, r.game_id): r["count"] for r in odds.groupBy("sport", "game_id").count().collect()}
    got = {(r.sport, r.game_id): r.est_snapshots for r in sketch_jobs.approx_heavy_game_keys(spark, root).collect()}
    assert len(got) <= 20
    for key, n in exact.items():
        if n > 0.01 * total:
            assert key in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.005 * total


def test_audit_sample_is_reproducible_and_nested(spark, root):
    small = sketch_jobs.sample_odds_for_audit(spark, root, fraction=0.05)
    again = sketch_jobs.sample_odds_for_audit(spark, root, fraction=0.05)
    large = sketch_jobs.sample_odds_for_audit(spark, root, fraction=0.2)
    ids = {r.id for r in small.collect()}
    assert ids == {r.id for r in again.collect()}
    assert ids <= {r.id for r in large.collect()}
    per_provider = tables.odds(spark, root).groupBy("provider").count().collect()
    sampled = {r.provider: r["count"] for r in small.groupBy("provider").count().collect()}
    for r in per_provider:
        if r["count"] >= 1000:
            assert abs(sampled.get(r.provider, 0) / r["count"] - 0.05) < 0.02


def test_movement_predictor_beats_constant_on_held_out_games(spark, root):
    scored = model_jobs.movement_predictor(spark, root)
    latest = latest_odds(tables.odds(spark, root)).select("sport", "game_id", "id")
    unknown = scored.filter("moved_next IS NULL AND p_move IS NOT NULL").select("sport", "game_id", "id")
    assert unknown.exceptAll(latest).isEmpty() and latest.exceptAll(unknown).isEmpty()
    train_rate = scored.filter("split = 'train'").agg(F.avg("moved_next")).first()[0]
    test = scored.filter("split = 'test' AND moved_next IS NOT NULL").select("moved_next", "p_move").collect()
    assert test

    def logloss(y, p):
        p = min(max(p, 1e-9), 1 - 1e-9)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))

    model = sum(logloss(r.moved_next, r.p_move) for r in test) / len(test)
    constant = sum(logloss(r.moved_next, train_rate) for r in test) / len(test)
    assert model < constant


def test_total_line_model_explains_totals(spark, root):
    out = model_jobs.total_line_model(spark, root)
    stats = out.groupBy("sport").agg(
        F.var_pop("over_under").alias("v_total"), F.var_pop("residual").alias("v_res"), F.count("*").alias("n")
    ).collect()
    for r in stats:
        assert r.v_res < r.v_total
    flagged = out.filter("stands_out").count()
    assert 0 < flagged < out.count() * 0.2


def test_player_clusters_assign_every_season(spark, root):
    out = model_jobs.player_clusters(spark, root).collect()
    seasons = tables.player_stats(spark, root).filter("year IS NOT NULL").select("player_name", "year").distinct().count()
    assert len(out) == seasons
    assert {r.cluster for r in out} == set(range(model_jobs.CLUSTERS))
    assert all(r.distance >= 0 for r in out)


def test_game_keys_and_local_start_times(spark, tmp_path):
    rows = [
        ("Bison@Hawks 6:20PM", "NFL", "2025-09-05T00:20Z", dt.date(2025, 9, 4), "Plains Hawks", "Lake Bison", None, None),
        ("Bison@Hawks 7:05PM", "NFL", "7:05 pm", None, " Plains Hawks ", "Lake Bison", None, None),
        ("Lake Herons@Bay Otters 11:35AM", "MLB", "11:35AM", dt.date(2025, 8, 3), "Bay Otters", "Lake Herons", "", None),
        ("X@Y 1:00PM", "MLB", "2025-12-07T18:00Z", None, "Y", "X", None, None),
    ]
    games = spark.createDataFrame(rows, schemas.GAMES)
    folder = tmp_path / "tables"
    games.write.parquet(str(folder / "games.parquet"))
    keys = {r.game_id: r for r in quality_jobs.game_keys_with_date(spark, str(folder)).collect()}
    assert keys["Bison@Hawks 6:20PM"].dated_key == "Bison@Hawks 6:20PM 2025-09-04"
    assert keys["Bison@Hawks 6:20PM"].matches_stored
    assert keys["Bison@Hawks 7:05PM"].dated_key == "Bison@Hawks 7:05PM TBD"
    assert keys["Lake Herons@Bay Otters 11:35AM"].matches_stored
    assert not keys["X@Y 1:00PM"].matches_stored
    local = {r.game_id: (r.local_date, r.local_clock) for r in quality_jobs.local_start_times(spark, str(folder)).collect()}
    assert local == {
        "Bison@Hawks 6:20PM": (dt.date(2025, 9, 4), "6:20PM"),
        "X@Y 1:00PM": (dt.date(2025, 12, 7), "12:00PM"),
    }


def test_compact_odds_history_round_trip(spark, root):
    out = table_jobs.compact_odds_history(spark, root)
    odds = tables.odds(spark, root)
    assert out.count() == odds.count() == out.select("id").distinct().count()
    back = out.drop("month")
    assert back.exceptAll(odds.select(*back.columns)).count() == 0
    assert out.filter(F.col("month") != F.trunc("updated_at", "month")).count() == 0


def test_game_start_instants(spark):
    from linewise.plans import movement_jobs

    rows = [
        ("A@B 6:20PM", "NFL", "6:20 pm", dt.date(2025, 12, 7), "B", "A", None, None),
        ("A@B 1:00PM", "NFL", "1:00PM", dt.date(2025, 9, 7), "B", "A", None, None),
        ("X@Y 7:05PM", "MLB", "7:05PM", dt.date(2025, 7, 1), "Y", "X", None, None),
        ("Q@R 6:20PM", "NFL", "2025-09-05T00:20Z", None, "R", "Q", None, None),
        ("S@T TBD", "MLB", "TBD", dt.date(2025, 7, 1), "T", "S", None, None),
    ]
    games = spark.createDataFrame(rows, schemas.GAMES)
    got = {r.game_id: r.start_at for r in movement_jobs.game_start_instants(games).collect()}
    assert got == {
        "A@B 6:20PM": dt.datetime(2025, 12, 8, 1, 20),  # Denver standard time, UTC-7
        "A@B 1:00PM": dt.datetime(2025, 9, 7, 19, 0),  # Denver daylight time, UTC-6
        "X@Y 7:05PM": dt.datetime(2025, 7, 2, 1, 5),  # fixed UTC-6
        "Q@R 6:20PM": dt.datetime(2025, 9, 5, 0, 20),
        "S@T TBD": None,
    }
