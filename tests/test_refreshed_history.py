"""How refreshed tables keep boards, appends and refreshes from reading the whole history."""

import datetime as dt

import pytest

from linewise import schemas
from linewise.operators.latest import live_snapshots
from linewise.plans import  table_jobs
from linewise.sources import steps, tables

T = dt.datetime(2025, 6, 1, 12, 0)


def snapshots(spark, rows):
    """rows: (id, game, provider, total, hours after T)."""
    data = [(i, g, "NFL", p, None, float(total), -110, 100, T + dt.timedelta(hours=h)) for i, g, p, total, h in rows]
    return spark.createDataFrame(data, schemas.ODDS).select(*schemas.ODDS_COLUMNS)


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def refreshed(spark, tmp_path):
    """A stored history, then three appended steps, one with late rows and ties."""
    root = str(tmp_path / "tables")
    games = [(g, "NFL", "1:00PM", dt.date(2025, 9, 1), f"{g} Elks", "Rams", None, None) for g in "ABC"]
    spark.createDataFrame(games, schemas.GAMES).write.parquet(f"{root}/games.parquet")
    snapshots(spark, [(i, "ABC"[i % 3], "pq"[i % 2], 40 + i % 5, i) for i in range(30)]).write.parquet(f"{root}/odds.parquet")
    state = table_jobs.open_state(spark, root, str(tmp_path / "refreshed"))
    state.commit({"odds": snapshots(spark, [(100, "A", "p", 50, 40), (101, "B", "q", 51, 41), (102, "D", None, 1, 1)])})
    state.commit({"odds": snapshots(spark, [(200, "A", "p", 52, 20), (201, "A", "q", 53, 40), (202, "C", "p", 54, -9)])})
    state.commit({"odds": snapshots(spark, [(300, "B", "p", 55, 41)])})
    return state


def test_compaction_replaces_the_history_and_spares_earlier_readers(spark, refreshed):
    before, root = refreshed.odds(), refreshed.root
    rows = sorted(before.collect())
    compacted = table_jobs.compact_odds_history(spark, root, root)
    assert sorted(compacted.drop("month").select(*schemas.ODDS_COLUMNS).collect()) == rows
    assert all("/steps/compacted/step=4/" in f for f in refreshed.odds().inputFiles())
    refreshed.commit({"odds": snapshots(spark, [(400, "C", "q", 60, 99)])})
    assert sorted(refreshed.odds().collect()) == sorted(rows + snapshots(spark, [(400, "C", "q", 60, 99)]).collect())
    assert same_rows(tables.live_odds(spark, root), live_snapshots(refreshed.odds()))
    # A reader that planned its scan earlier still finds its files.
    assert sorted(before.collect()) == rows
    assert steps.replaced(spark, root) == []
    old = {p.split("/steps/")[1] for p in steps.replaced(spark, root, keep_hours=-1)}
    assert old == {f"odds/step={n}" for n in (1, 2, 3)} | {f"live/step={n}" for n in (1, 2, 3, 4)}


def scanned_rows(df):
    """Rows that the scan of a plan without shuffles has read."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))
