"""Readers for the stored tables, with their fixed schemas.

A table lives at ``{root}/{name}.parquet`` or ``{root}/{name}`` (a folder of Parquet
files, optionally partitioned by ``sport``). Reading with the declared schema keeps
types stable whatever the files carry, and lets Spark prune columns and push filters
such as ``sport = 'NFL'`` into the scan. Where a refresh has committed steps (see
``linewise.sources.steps``), every table is read as its newest step left it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise import schemas
from linewise.session import prepare
from linewise.sources import fs, steps


def table_path(spark: SparkSession, root: str, name: str) -> str:
    root = root.rstrip("/")
    candidate = f"{root}/{name}.parquet"
    if fs.exists(spark, candidate):
        return candidate
    return f"{root}/{name}"


def _of_steps(spark: SparkSession, root: str, name: str, paths: list[str]) -> DataFrame:
    schema = schemas.TABLE_SCHEMAS.get(name, schemas.ODDS)
    reader = spark.read.schema(schema).option("basePath", steps.folder(root, name))
    return reader.parquet(*paths).select(*schema.fieldNames())


def _contents(spark: SparkSession, root: str, name: str, until: int | None = None) -> DataFrame:
    """The table after the last committed step, or after the step ``until``."""
    schema = schemas.TABLE_SCHEMAS[name]
    columns = schema.fieldNames()
    if name == "odds":  # steps only add to the history, unless they compact it
        compacted, paths = steps.history(spark, root, until)
        if compacted:
            whole = _of_steps(spark, root, "compacted", compacted)
            return whole.unionByName(_of_steps(spark, root, name, paths)) if paths else whole
    else:
        paths = steps.written(spark, root, name, until)[-1:]
        if paths:
            return _of_steps(spark, root, name, paths)
    base = steps.base_of(spark, root)
    path = table_path(spark, root, name)
    if base is not None:
        stored = _contents(spark, base[0], name, base[1])
    elif fs.exists(spark, path):
        stored = spark.read.schema(schema).parquet(path).select(*columns)
    else:
        stored = spark.createDataFrame([], schema)
    return stored.unionByName(_of_steps(spark, root, name, paths)) if paths else stored


def is_stored(spark: SparkSession, root: str, name: str) -> bool:
    """Whether the folder, or one that it builds on, holds the table."""
    if steps.written(spark, root, name) or fs.exists(spark, table_path(spark, root, name)):
        return True
    base = steps.base_of(spark, root)
    return base is not None and is_stored(spark, base[0], name)


def scan_table(spark: SparkSession, root: str, name: str, sport: str | None = None) -> DataFrame:
    """Read a stored table with its fixed schema; ``sport`` keeps one sport's rows."""
    prepare(spark)
    df = _contents(spark, root, name)
    if sport is not None:
        if "sport" not in df.columns:
            raise ValueError(f"table {name} has no sport column")
        df = df.filter(F.col("sport") == F.lit(sport))
    return df


def games(spark: SparkSession, root: str, sport: str | None = None) -> DataFrame:
    return scan_table(spark, root, "games", sport)


def odds(spark: SparkSession, root: str, sport: str | None = None) -> DataFrame:
    return scan_table(spark, root, "odds", sport).select(*schemas.ODDS_COLUMNS)


def _live_odds(spark: SparkSession, root: str, until: int | None = None) -> DataFrame:
    live = steps.written(spark, root, "live", until)
    compacted, appended = steps.history(spark, root, until)
    changed = max((steps.number(path) for path in compacted + appended), default=0)
    if live and steps.number(live[-1]) >= changed:
        return _of_steps(spark, root, "live", live[-1:])
    base = steps.base_of(spark, root)
    if changed or base is None:
        return _contents(spark, root, "odds", until)
    return _live_odds(spark, *base)


def live_odds(spark: SparkSession, root: str, sport: str | None = None) -> DataFrame:
    """Snapshots that hold the latest two of every game and provider, for jobs that need no others.

    Refreshed tables keep these rows apart, so that such jobs don't read the history; without
    them all snapshots are returned."""
    prepare(spark)
    rows = _live_odds(spark, root).select(*schemas.ODDS_COLUMNS)
    return rows if sport is None else rows.filter(F.col("sport") == sport)


def meetings(spark: SparkSession, root: str) -> DataFrame:
    """When each game was played and how it ended; repeat meetings share a game key."""
    return scan_table(spark, root, "meetings")


def player_stats(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "player_stats")


def payloads(spark: SparkSession, root: str, feeds: Iterable[str] | None = None) -> DataFrame:
    """Feed documents of the given feeds, repeated deliveries included.

    Extraction removes repeats after parsing (see ``linewise.sources.feeds``), so raw
    bodies are never shuffled just to drop copies.
    """
    return of_feeds(scan_table(spark, root, "payloads"), feeds)


def of_feeds(df: DataFrame, feeds: Iterable[str] | None = None) -> DataFrame:
    return df if feeds is None else df.filter(F.col("feed").isin(list(feeds)))


def distinct_documents(df: DataFrame) -> DataFrame:
    """One row per ``payload_id`` of a frame derived row by row from payloads.

    Copies of a document are identical, so ``first`` of each column is the document's
    value; an explicit aggregation (rather than ``dropDuplicates``) keeps later plans that
    join branches of the same documents free of a Spark 4.1 attribute-binding error.
    """
    others = [c for c in df.columns if c != "payload_id"]
    agg = df.groupBy("payload_id").agg(*[F.first(c).alias(c) for c in others])
    return agg.select(*df.columns)


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLE_SCHEMAS[name])
