"""Shuffle the rows of a table uniformly into shards of exact sizes.

Each row lies in a source partition. How many rows every partition sends to every shard is
drawn first, as one multivariate hypergeometric matrix, so that shard sizes are exact. Each
partition then permutes its rows, sends them off, and the order inside each shard is permuted
again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shard_sizes(rows: int, shards: int) -> list[int]:
    """Sizes that differ by one at most."""
    return [rows // shards + (s < rows % shards) for s in range(shards)]


def communication_matrix(partitions: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Rows sent from each partition to each shard, distributed as under a uniform shuffle.

    Row sums are ``partitions`` and column sums are ``shards``, exactly."""
    draw = np.random.default_rng(seed)
    left = np.array(shards, dtype=np.int64)
    sent = np.zeros((len(partitions), len(shards)), dtype=np.int64)
    for i, rows in enumerate(partitions):
        # "marginals" draws column by column, so its work does not depend on the counts.
        sent[i] = draw.multivariate_hypergeometric(left, rows, method="marginals") if left.sum() < 10**9 else _large(
            draw, left, rows
        )
        left -= sent[i]
    return sent


def _large(draw: np.random.Generator, left: np.ndarray, rows: int) -> np.ndarray:
    """The same draw for populations beyond the library's limit of 10^9: the normal
    approximation of each column, kept within what is possible."""
    out, rest = np.zeros_like(left), int(left.sum())
    for i, size in enumerate(left):
        size = int(size)
        others = rest - size
        low, high = max(0, rows - others), min(rows, size)
        mean = rows * size / rest if rest else 0.0
        spread = (mean * (others / rest) * (rest - rows) / max(rest - 1, 1)) ** 0.5 if rest else 0.0
        out[i] = min(high, max(low, round(draw.normal(mean, spread))))
        rows, rest = rows - int(out[i]), others
    return out


def permuted(position: np.ndarray, size: np.ndarray, salt: np.ndarray) -> np.ndarray:
    """A pseudo-random permutation of 0..size-1, chosen by ``salt``, applied to ``position``.

    A Feistel network permutes the next power of four; positions that land beyond ``size``
    go through it again until they do not."""
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = position.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        bits, low, key = half[todo], mask[todo], salt[todo].astype(np.uint64)
        left, right = out[todo] >> bits, out[todo] & low
        for turn in range(4):
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & low)
        out[todo] = (left << bits) | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    key: str = "doc_id",
    partitions: int | None = None,
    file_rows: int = 100_000,
    seed: int = 29,
) -> DataFrame:
    """``df`` with ``shard`` and ``slot`` (gapless from 0 in each shard), laid out in that order.

    A row's source partition and its place there follow from a hash of ``key`` and the whole
    row, so a lost task repeats the same shuffle; equal rows are interchangeable. ``partitions``
    defaults to the session's shuffle partitions; the driver holds partitions times shards
    counts. A task writes ``file_rows`` rows of one shard at most. Null keys are rows like any
    other, an empty table stays empty, and columns already so named are replaced.
    """
    spark = df.sparkSession
    n_partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = df.drop(*({"shard", "slot", "source_partition"} - {key}))
    whole_row = F.xxhash64(F.lit(seed), key, *(c for c in df.columns if c != key and _hashable(df, c)))
    rows = df.withColumn("row_hash", whole_row).withColumn(
        "source_partition", F.pmod("row_hash", F.lit(n_partitions)).cast("int")
    )
    counted = {r["source_partition"]: r["count"] for r in rows.groupBy("source_partition").count().collect()}
    per_partition = [counted.get(p, 0) for p in range(n_partitions)]
    sizes = shard_sizes(sum(per_partition), shards)
    sent = communication_matrix(per_partition, sizes, seed)
    # Where each partition's rows for a shard begin, in the partition and in the shard.
    own_start = np.cumsum(sent, axis=1) - sent
    shard_start = np.cumsum(sent, axis=0) - sent
    matrix = spark.createDataFrame(
        [(p, own_start[p].tolist(), shard_start[p].tolist()) for p in range(n_partitions)],
        "source_partition int, own_start array<long>, shard_start array<long>",
    )

    @F.arrow_udf("long")
    def reordered(position: pa.Array, shard: pa.Array) -> pa.Array:
        shard = shard.to_numpy(zero_copy_only=False).astype(np.int64)
        size = np.array(sizes, dtype=np.int64)[shard]
        return pa.array(permuted(position.to_numpy(zero_copy_only=False), size, shard * 7919 + seed))

    rank = F.expr("row_number() over (partition by source_partition order by row_hash) - 1")
    shard = F.size(F.filter("own_start", lambda start: start <= F.col("place"))) - 1
    position = F.col("place") - F.get("own_start", F.col("shard")) + F.get("shard_start", F.col("shard"))
    placed = (
        rows.withColumn("place", rank)
        .join(matrix, "source_partition")
        .withColumn("shard", shard)
        .withColumn("slot", reordered(position, F.col("shard")))
        .drop("source_partition", "row_hash", "place", "own_start", "shard_start")
    )
    return placed.repartition("shard", F.floor(F.col("slot") / file_rows)).sortWithinPartitions("shard", "slot")


def _hashable(df: DataFrame, column: str) -> bool:
    return "map<" not in df.schema[column].dataType.simpleString() and "variant" not in df.schema[column].dataType.simpleString()
