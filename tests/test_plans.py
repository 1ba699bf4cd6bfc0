"""Physical plan checks: pushdown, pruning, no Python outside HTML extraction, top-k trimming."""

import pytest
from linewise.plans import  market_jobs, movement_jobs, quality_jobs
from linewise.sources import feeds, tables

PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        movement_jobs.line_movements,
        movement_jobs.full_history_line_changes,
        market_jobs.best_moneyline_per_game,
        quality_jobs.late_arriving_snapshots,
    ],
)
def test_odds_jobs_stay_in_the_jvm(spark, small_root, job):
    text = plan(job(spark, small_root))
    assert not any(node in text for node in PYTHON_NODES)


def test_latest_two_trim_before_the_shuffle(spark, small_root):
    text = plan(movement_jobs.last_two_snapshots(spark, small_root))
    assert "WindowGroupLimit" in text and "Partial" in text


@pytest.mark.parametrize("records", [feeds.scoreboard_odds, feeds.scoreboard_games, feeds.schedule_games])
def test_json_documents_are_parsed_once(spark, small_root, records):
    found = records(tables.scan_table(spark, small_root, "payloads"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
