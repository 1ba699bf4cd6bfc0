"""Tables that change by committed steps, so that readers never see half a change.

Layout under a tables folder::

    steps/base                  the folder whose tables these steps build on, when it is another one
    steps/odds/step=N/          only the snapshots that step N appended, partitioned by sport
    steps/compacted/step=N/     the whole history as of step N, in place of all earlier snapshots
    steps/live/step=N/          the latest two snapshots of every game and provider after step N
    steps/rejects/step=N/       feed records that step N could not use
    steps/profile/step=N/       how many records each document of step N held
    steps/games/step=N/         the full table after step N; player_stats likewise
    steps/applied/step=N/       payloads applied by step N; its _SUCCESS commits the step

A step writes only the tables that it changes, and its ledger last. A stop part way leaves
folders that no reader looks at; the next step takes a new number. Folders that a later step
replaces stay, so that readers which began before it can finish; ``replaced`` lists them.
"""

from __future__ import annotations

import time

from pyspark.sql import SparkSession

from linewise.sources import fs

LEDGER = "applied"
PREFIX = "step="


def folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/steps/{name}"


def path(root: str, name: str, step: int) -> str:
    return f"{folder(root, name)}/{PREFIX}{step}"


def _numbers(spark: SparkSession, root: str, name: str) -> set[int]:
    return {int(d[len(PREFIX):]) for d in fs.list_dirs(spark, folder(root, name)) if d.startswith(PREFIX)}


def number(path: str) -> int:
    """The step that wrote the folder ``path``."""
    return int(path.rsplit(PREFIX, 1)[1])


def committed(spark: SparkSession, root: str) -> list[int]:
    return sorted(n for n in _numbers(spark, root, LEDGER) if fs.exists(spark, f"{path(root, LEDGER, n)}/_SUCCESS"))


def written(spark: SparkSession, root: str, name: str, until: int | None = None) -> list[str]:
    """Folders of the committed steps, up to ``until``, that wrote the table; oldest first."""
    own = _numbers(spark, root, name)
    return [path(root, name, n) for n in committed(spark, root) if n in own and (until is None or n <= until)]


def history(spark: SparkSession, root: str, until: int | None = None) -> tuple[list[str], list[str]]:
    """The folders that make up the odds history up to ``until``: the newest compacted one, if
    any, which also stands for the tables that the steps build on, and the appends after it."""
    compacted = written(spark, root, "compacted", until)[-1:]
    first = number(compacted[0]) if compacted else 0
    return compacted, [path for path in written(spark, root, "odds", until) if number(path) > first]


def replaced(spark: SparkSession, root: str, keep_hours: float = 24) -> list[str]:
    """Folders that no job needs which began in the last ``keep_hours``: later steps replaced them
    before that. They can be deleted, unless another folder's steps build on these tables."""
    ledgers = {n: fs.modified_at(spark, f"{path(root, LEDGER, n)}/_SUCCESS") for n in committed(spark, root)}
    long_ago = [n for n, at in ledgers.items() if at <= time.time() - 3600 * keep_hours]
    unneeded = []
    for name in ("games", "player_stats", "live", "compacted"):
        unneeded += [p for p in written(spark, root, name) if number(p) < max(set(long_ago) & _numbers(spark, root, name), default=0)]
    compacted = max(set(long_ago) & _numbers(spark, root, "compacted"), default=0)
    return unneeded + [p for p in written(spark, root, "odds") if number(p) < compacted]


def next_step(spark: SparkSession, root: str) -> int:
    """A number that no step has used, stopped ones included."""
    names = fs.list_dirs(spark, f"{root.rstrip('/')}/steps")
    return max((n for name in names for n in _numbers(spark, root, name)), default=0) + 1


def begin(spark: SparkSession, root: str, base: str) -> None:
    """Let the steps under ``root`` build on the tables that ``base`` holds now."""
    if base.rstrip("/") != root.rstrip("/") and not fs.exists(spark, folder(root, "base")):
        until = max(committed(spark, base), default=0)
        fs.write_text(spark, folder(root, "base"), f"{until}\n{base.rstrip('/')}")


def base_of(spark: SparkSession, root: str) -> tuple[str, int] | None:
    """The folder that the steps build on and its last step that counts."""
    if not fs.exists(spark, folder(root, "base")):
        return None
    until, base = fs.read_text(spark, folder(root, "base")).split("\n", 1)
    return base, int(until)
