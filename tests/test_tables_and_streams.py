"""Merges, versioned refresh state and streaming jobs on small rows built here."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from linewise import schemas
from linewise.plans import table_jobs
from linewise.sources import steps, tables

T = dt.datetime(2025, 6, 1, 12, 0)


def games_batch(spark, rows):
    """rows: (game_id, home_pitcher, run_id, feed, seq)."""
    data = [(g, "MLB", "7:05PM", None, "Home", "Away", hp, None, r, f, s) for g, hp, r, f, s in rows]
    return spark.createDataFrame(
        data,
        "game_id string, sport string, start_time string, game_date date, home_team string, "
        "away_team string, home_pitcher string, away_pitcher string, run_id bigint, feed string, seq bigint",
    )


def stats_rows(spark, rows, with_order=True):
    base = []
    for name, year, hr, run, seq in rows:
        values = {c: None for c in schemas.PLAYER_COLUMNS}
        values.update(player_name=name, year=year, home_runs=hr, last_updated=T)
        base.append(([run, seq] if with_order else []) + [values[c] for c in schemas.PLAYER_COLUMNS])
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.PLAYER_STATS.fields)
    return spark.createDataFrame(base, ("run_id bigint, seq bigint, " if with_order else "") + ddl)


@pytest.fixture(scope="module")
def folder(spark, small_root):
    return small_root


def test_refresh_is_exactly_once_after_a_stop(spark, folder):
    payloads = tables.scan_table(spark, folder, "payloads")
    base = tempfile.mkdtemp(prefix="run-refresh-")
    single = table_jobs.open_state(spark, folder, f"{base}/single")
    table_jobs.apply_payloads(single, payloads)

    stopped = table_jobs.open_state(spark, folder, f"{base}/stopped")
    first_run = payloads.agg(F.min("run_id")).first()[0]
    table_jobs.apply_payloads(stopped, payloads.filter(F.col("run_id") == first_run))
    # Simulate a stop after the tables of the next step were written but before its ledger.
    step = steps.next_step(spark, stopped.root)
    junk = stopped.games().limit(1)
    junk.write.parquet(steps.path(stopped.root, "games", step))
    assert stopped.committed_steps() == [1]

    resumed = table_jobs.resume_after_stop(spark, folder, stopped.root)
    assert sorted(r.payload_id for r in resumed.collect()) == sorted(
        r.payload_id for r in payloads.select("payload_id").distinct().collect()
    )
    assert table_jobs.apply_payloads(stopped, payloads) is None
    for name in ("games", "odds", "player_stats"):
        a, b = getattr(stopped, name)(), getattr(single, name)()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    ids = stopped.odds().groupBy("id").count().filter("count > 1").count()
    assert ids == 0


def scoreboard(home, total):
    """A made-up scoreboard document with one game."""
    sides = [{"homeAway": "home", "team": {"name": home}}, {"homeAway": "away", "team": {"name": "Owls"}}]
    odds = [{"provider": {"name": "p"}, "overUnder": total, "moneylineHome": -120, "moneylineAway": 100}]
    event = {"id": "1", "date": "2025-09-14T17:25Z", "competitions": [{"competitors": sides, "odds": odds}]}
    return json.dumps({"events": [event]})


def land(spark, df, base, parts):
    """Write ``df`` as a landing folder of ``parts`` files, one sub-folder per file."""
    for i, part in enumerate(parts):
        df.filter(part).coalesce(1).write.parquet(f"{base}/part={i:02d}")
    return f"{base}/*"


def odds_df(spark, rows):
    data = [(i, "NFL", g, "p", None, tot, ml, -ml, T + dt.timedelta(hours=h)) for i, g, tot, ml, h in rows]
    return spark.createDataFrame(
        data,
        "id bigint, sport string, game_id string, provider string, spread_details string, "
        "over_under double, moneyline_home int, moneyline_away int, updated_at timestamp",
    )


def test_batch_table_ignores_failed_attempts_and_skips_replays(spark, tmp_path):
    from linewise.streaming.state import BatchTable

    schema = "x int"
    table = BatchTable(spark, str(tmp_path / "state"), spark.createDataFrame([], schema).schema)
    table.advance(0, lambda cur: cur.unionByName(spark.createDataFrame([(1,)], schema)))
    # A crashed attempt of batch 1 leaves data but no commit marker.
    spark.createDataFrame([(99,)], schema).write.parquet(str(tmp_path / "state" / "batch-000000000001-crashed"))
    assert [r.x for r in table.current().collect()] == [1]
    table.advance(1, lambda cur: cur.unionByName(spark.createDataFrame([(2,)], schema)))
    # Replaying a committed batch changes nothing.
    table.advance(1, lambda cur: cur.unionByName(spark.createDataFrame([(3,)], schema)))
    assert sorted(r.x for r in table.current().collect()) == [1, 2]


def test_init_tables_creates_missing_and_resets_on_request(spark, tmp_path, small_root):
    empty_root = tmp_path / "none"
    empty_root.mkdir()
    out = {r.table: r for r in table_jobs.init_tables(spark, str(empty_root), str(tmp_path / "store")).collect()}
    assert {t: r.status for t, r in out.items()} == {"games": "created", "odds": "created", "player_stats": "created"}
    created = tables.scan_table(spark, out["odds"].location, "odds")
    assert created.count() == 0 and created.columns == schemas.ODDS.fieldNames()
    kept = {r.table: r.status for r in table_jobs.init_tables(spark, small_root, str(tmp_path / "s2"), reset_stats=True).collect()}
    assert kept == {"games": "kept", "odds": "kept", "player_stats": "reset"}
