"""Table maintenance jobs: merge feeds into games, odds and player statistics.

Feed precedence inside a set of runs is ``(run_id, feed rank, seq)`` with feeds ranked
schedule, mlb_sportsbook, leaderboard, nfl_sportsbook, scoreboard. Football games keep
the first row per key, baseball games take the last, odds append by id and statistics
upsert on ``(player_name, year)``. Results are written as new table versions under a
work folder and read back, so a reader never sees a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from linewise import schemas
from linewise.operators import merges
from linewise.session import fresh_dir
from linewise.plans import board_jobs
from linewise.sources import feeds, steps, store, tables
from linewise.sources.refresh_state import RefreshState

ODDS_FEEDS = ["scoreboard", "nfl_sportsbook", "mlb_sportsbook"]
ORDER_COLUMNS = ["run_id", "feed", "seq"]


# ---- batches from payloads ------------------------------------------------------------


def _accepted(records: DataFrame, columns) -> DataFrame:
    return records.filter(F.col("reject_reason").isNull()).select(*columns)


def nfl_game_batch(
    payloads: DataFrame, pages: DataFrame | None = None, scoreboard: DataFrame | None = None
) -> DataFrame:
    """Accepted football game rows of the sportsbook and scoreboard feeds, with their order.

    ``pages`` and ``scoreboard`` are already extracted pages and scoreboard records, when
    the caller reuses them across batches.
    """
    pages = pages if pages is not None else feeds.sportsbook_pages(payloads, ["nfl_sportsbook"])
    scoreboard = scoreboard if scoreboard is not None else feeds.scoreboard_records(payloads)
    cols = schemas.GAME_COLUMNS + ORDER_COLUMNS
    book = feeds.sportsbook_records(pages.filter(F.col("feed") == "nfl_sportsbook"), "NFL")
    return _accepted(book, cols).unionByName(_accepted(scoreboard, cols))


def mlb_game_batch(
    payloads: DataFrame, pages: DataFrame | None = None, schedule: DataFrame | None = None
) -> DataFrame:
    """Accepted baseball game rows of the schedule and sportsbook feeds, with their order."""
    pages = pages if pages is not None else feeds.sportsbook_pages(payloads, ["mlb_sportsbook"])
    schedule = schedule if schedule is not None else feeds.schedule_records(payloads)
    cols = schemas.GAME_COLUMNS + ORDER_COLUMNS
    book = feeds.sportsbook_records(pages.filter(F.col("feed") == "mlb_sportsbook"), "MLB")
    return _accepted(schedule, cols).unionByName(_accepted(book, cols))


def odds_batch(
    payloads: DataFrame, pages: DataFrame | None = None, scoreboard: DataFrame | None = None
) -> DataFrame:
    """Snapshots of the three odds-bearing feeds, each with its ``seq`` as id."""
    pages = pages if pages is not None else feeds.sportsbook_pages(payloads)
    scoreboard = scoreboard if scoreboard is not None else feeds.scoreboard_records(payloads)
    out = feeds.scoreboard_odds_from(scoreboard)
    for feed, sport in (("nfl_sportsbook", "NFL"), ("mlb_sportsbook", "MLB")):
        rec = feeds.sportsbook_records(pages.filter(F.col("feed") == feed), sport)
        out = out.unionByName(feeds.sportsbook_odds(_accepted(rec, feeds.SPORTSBOOK_COLUMNS)))
    return out.select(*schemas.ODDS_COLUMNS)


def stats_batch(payloads: DataFrame, board_pages: DataFrame | None = None) -> DataFrame:
    """Typed leaderboard rows with ``run_id`` and ``seq`` for ordering."""
    board_pages = board_pages if board_pages is not None else feeds.leaderboard_pages(payloads)
    rec = feeds.leaderboard_records(board_pages)
    return _accepted(rec, ["run_id", "seq"] + schemas.PLAYER_COLUMNS)


# ---- single-table merges ---------------------------------------------------------------


def _write_and_read(df: DataFrame, table_root: str, schema, partition_by=None) -> DataFrame:
    path = store.write_version(df, table_root, partition_by)
    return df.sparkSession.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def merge_nfl_games(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Add football games from all feeds where the key is new; stored rows never change."""
    payloads = tables.payloads(spark, root, ["nfl_sportsbook", "scoreboard"])
    target = tables.games(spark, root, "NFL")
    result = merges.insert_if_absent(target, nfl_game_batch(payloads), ["game_id"], schemas.GAME_COLUMNS)
    return _write_and_read(result, table_root or fresh_dir(spark, "games_nfl"), schemas.GAMES)


def merge_mlb_games(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Replace baseball games by key from schedule and sportsbook feeds; the last row wins."""
    payloads = tables.payloads(spark, root, ["schedule", "mlb_sportsbook"])
    target = tables.games(spark, root, "MLB")
    result = merges.replace_by_key(target, mlb_game_batch(payloads), ["game_id"], schemas.GAME_COLUMNS)
    return _write_and_read(result, table_root or fresh_dir(spark, "games_mlb"), schemas.GAMES)


def upsert_player_stats(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Upsert leaderboard rows on ``(player_name, year)``; NULL-year rows are appended."""
    payloads = tables.payloads(spark, root, ["leaderboard"])
    result = merges.upsert_player_stats(tables.player_stats(spark, root), stats_batch(payloads))
    return _write_and_read(result, table_root or fresh_dir(spark, "player_stats"), schemas.PLAYER_STATS)


def append_odds_history(spark: SparkSession, root: str, history_root: str | None = None) -> DataFrame:
    """Append every new snapshot of the odds feeds, exactly once across restarts and replays.

    ``history_root`` keeps the appended snapshots (partitioned by sport) and the ledger of
    applied payloads; running again skips applied payloads and ids already stored. Games and
    player statistics stay as they are.
    """
    state = open_state(spark, root, history_root or fresh_dir(spark, "odds_history"))
    append_payload_odds(state, tables.payloads(spark, root, ODDS_FEEDS))
    return state.odds()


# ---- whole refresh ---------------------------------------------------------------------


def open_state(spark: SparkSession, root: str, state_root: str) -> RefreshState:
    """The refresh state at ``state_root``, which builds on the tables of ``root``.

    With ``state_root`` equal to ``root`` the tables are refreshed in place."""
    steps.begin(spark, state_root, root)
    return RefreshState(spark, state_root)


def append_payload_odds(state: RefreshState, payloads: DataFrame) -> int | None:
    """Append the snapshots of payloads not yet applied and quarantine the unusable records of
    all their feeds, as one committed step; None if none is pending."""
    pending = state.pending(payloads, full=False).persist()
    if pending.isEmpty():
        pending.unpersist()
        return None
    parsed = feeds.ParsedFeeds.kept(pending)
    snapshots = odds_batch(pending, parsed.sportsbook, feeds.scoreboard_events(parsed.scoreboard)).persist()
    changes = {
        "odds": merges.append_new_ids(state.odds(), snapshots),
        "rejects": feeds.feed_rejects(parsed),
        "profile": feeds.feed_profile(pending, parsed),
    }
    step = state.commit(changes, pending, full=False)
    snapshots.unpersist()
    parsed.release()
    pending.unpersist()
    return step


def apply_payloads(state: RefreshState, payloads: DataFrame) -> int | None:
    """Apply every payload not yet in the ledger as one committed step; None if none pending.

    Each feed of the pending documents is parsed once and reused by every merge of the step.
    Unusable records are quarantined and do not hold up the others.
    """
    pending = feeds.spread_for_parsing(state.pending(payloads)).persist()
    if pending.isEmpty():
        pending.unpersist()
        return None
    parsed = feeds.ParsedFeeds.kept(pending)
    pages, board_pages = parsed.sportsbook, parsed.leaderboard
    scoreboard = feeds.scoreboard_events(parsed.scoreboard).persist()
    schedule = feeds.scheduled_games(parsed.schedule).persist()
    snapshots = odds_batch(pending, pages, scoreboard).persist()
    games = state.games()
    nfl = merges.insert_if_absent(
        games.filter(F.col("sport") == "NFL"),
        nfl_game_batch(pending, pages, scoreboard),
        ["game_id"],
        schemas.GAME_COLUMNS,
    )
    mlb = merges.replace_by_key(
        games.filter(F.col("sport") == "MLB"),
        mlb_game_batch(pending, pages, schedule),
        ["game_id"],
        schemas.GAME_COLUMNS,
    )
    other = games.filter(~F.col("sport").isin("NFL", "MLB") | F.col("sport").isNull())
    changes = {
        "games": nfl.unionByName(mlb).unionByName(other),
        "player_stats": merges.upsert_player_stats(state.player_stats(), stats_batch(pending, board_pages)),
        "odds": merges.append_new_ids(state.odds(), snapshots),
        "rejects": feeds.feed_rejects(parsed),
        "profile": feeds.feed_profile(pending, parsed),
    }
    step = state.commit(changes, pending)
    for df in (snapshots, schedule, scoreboard, pending):
        df.unpersist()
    parsed.release()
    return step


def _summary(spark: SparkSession, state: RefreshState, step) -> DataFrame:
    rows = [
        ("games", state.games().count()),
        ("odds", state.odds().count()),
        ("player_stats", state.player_stats().count()),
        ("applied_payloads", state.ledger().count()),
    ]
    return spark.createDataFrame(
        [(name, int(n), step) for name, n in rows], "table string, rows bigint, step int"
    )


def refresh_all_feeds(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Apply all five feeds of the stored payloads to games, odds and player_stats.

    Returns one row per table with its size after the refresh and the committed step. All jobs
    can then read ``state_root`` like any other tables folder.
    """
    state = open_state(spark, root, state_root or fresh_dir(spark, "refresh"))
    step = apply_payloads(state, tables.scan_table(spark, root, "payloads"))
    return _summary(spark, state, step)


def resume_after_stop(spark: SparkSession, root: str, state_root: str | None = None) -> DataFrame:
    """Finish the refresh that stopped at ``state_root``: what it had committed stays, and the
    payloads that its ledger lacks are applied. Returns every payload with the step that applied it.
    """
    state = open_state(spark, root, state_root or fresh_dir(spark, "refresh"))
    apply_payloads(state, tables.scan_table(spark, root, "payloads"))
    return state.ledger().filter("full").select("payload_id", "step")


def refreshed_odds_dashboard(
    spark: SparkSession,
    root: str,
    state_root: str | None = None,
    option: str = "all",
    as_of: str | None = None,
    date: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Refresh the tables from all documents and show both sports' boards from the result.

    The number of games shown per sport and their newest update are written to ``summary``
    under ``state_root``."""
    state = open_state(spark, root, state_root or fresh_dir(spark, "dashboard"))
    apply_payloads(state, tables.scan_table(spark, root, "payloads"))
    shown = {"option": option, "as_of": as_of, "date": date, "pattern": pattern}
    store.write_version(board_jobs.board_summary(spark, state.root, **shown), f"{state.root}/summary")
    nfl = board_jobs.nfl_odds_board(spark, state.root, **shown).withColumn("sport", F.lit("NFL"))
    mlb = board_jobs.mlb_odds_board(spark, state.root, **shown).withColumns(
        {"sport": F.lit("MLB"), "spread": F.lit(None).cast("string")}
    )
    return nfl.unionByName(mlb).select(
        "sport", "game_id", "position", "game_date", "matchup", "spread", "total", "moneyline_home", "moneyline_away",
        "last_updated",
    )


def rebuild_from_documents(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Fill new tables in the empty folder ``target_root`` from every stored document.

    Returns the new games with the number and newest time of their snapshots."""
    state = RefreshState(spark, target_root or fresh_dir(spark, "rebuilt"))
    apply_payloads(state, tables.scan_table(spark, root, "payloads"))
    key = ["sport", "game_id"]
    lines = state.odds().groupBy(*key).agg(
        F.count(F.lit(1)).alias("snapshots"), F.max("updated_at").alias("last_update")
    )
    return state.games().join(lines, key, "left").select(
        *key,
        *[c for c in schemas.GAME_COLUMNS if c not in key],
        F.coalesce("snapshots", F.lit(0)).cast("long").alias("snapshots"),
        "last_update",
    )


def init_tables(
    spark: SparkSession, root: str, store_root: str | None = None, reset_stats: bool = False
) -> DataFrame:
    """Create missing empty tables with their fixed schemas; optionally empty player_stats.

    A table present in ``root`` is kept as it is. Missing ones, and ``player_stats`` when
    ``reset_stats`` is set, are written as one step under ``store_root``, from which every job
    then reads all tables; it may be ``root`` itself.
    """
    state = open_state(spark, root, store_root or fresh_dir(spark, "tables"))
    status = {}
    for name in ("games", "odds", "player_stats"):
        present = tables.is_stored(spark, state.root, name)
        reset = present and name == "player_stats" and reset_stats
        status[name] = "reset" if reset else "kept" if present else "created"
    changes = {name: tables.empty(spark, name) for name, s in status.items() if s != "kept"}
    if changes:
        state.commit(changes)
    rows = [(name, s, tables.scan_table(spark, state.root, name).count(), state.root) for name, s in status.items()]
    return spark.createDataFrame(rows, "table string, status string, rows bigint, location string")


# ---- compaction ------------------------------------------------------------------------

COMPACT_COLUMNS = schemas.ODDS_COLUMNS + ["month"]


def compact_odds(odds: DataFrame) -> DataFrame:
    """One row per id (greatest ``updated_at``, then greatest other columns) with its month."""
    others = [c for c in schemas.ODDS_COLUMNS if c not in ("id", "updated_at")]
    best = odds.groupBy("id").agg(F.max(F.struct("updated_at", *others)).alias("_r"))
    flat = best.select("id", *[F.col(f"_r.{c}").alias(c) for c in ["updated_at", *others]])
    return flat.withColumn("month", F.trunc("updated_at", "month")).select(*COMPACT_COLUMNS)


def compact_odds_history(spark: SparkSession, root: str, target_root: str | None = None) -> DataFrame:
    """Rewrite the odds history as one clean copy partitioned by sport and month.

    The copy is one committed step under ``target_root``, which may be ``root`` itself: all jobs
    read it in place of the earlier snapshots, and later refreshes add to it. The files that it
    replaces stay for readers that began before (see ``linewise.sources.steps.replaced``).
    """
    state = open_state(spark, root, target_root or fresh_dir(spark, "odds_compacted"))
    # Each task gets one range of a month's ids, or a few small months whole, so files are
    # large and a busy month is still written by many tasks.
    order = ["sport", "month", "id"]
    compacted = compact_odds(state.odds()).repartitionByRange(*order).sortWithinPartitions(*order)
    step = state.commit({"compacted": compacted})
    schema = StructType(schemas.ODDS.fields + [StructField("month", DateType())])
    return spark.read.schema(schema).parquet(steps.path(state.root, "compacted", step)).select(*COMPACT_COLUMNS)
