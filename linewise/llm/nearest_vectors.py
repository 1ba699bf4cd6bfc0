"""Find the nearest vectors of many queries by counting collisions.

Every vector is projected onto random lines, and a sorted array is kept for each line. Around a
query lies a window on every array; a vector inside it collides with the query there. The windows
are widened step by step, and vectors that collide on enough lines are compared exactly, until
enough of these lie closer than the windows' radius.

Inner products become distances: vectors are scaled into the unit ball and lifted onto the unit
sphere by one more component, so that the largest inner product is the smallest distance.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.similar_sets import stored
from linewise.llm.vectors import usable_vectors

LINES = 32
HALF_WIDTH = 2.5  # of a window, in units of the radius: a vector at that distance falls inside in 99 of 100 cases
MOST_MISSES = 1  # lines on which a vector may lie outside the window and still be compared
WIDEN = 1.05
SAMPLE_ROWS = 2048  # only the first radius rests on them
BLOCK_ROWS = 1 << 15
BLOCK_QUERIES = 4096


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors no longer than ``longest`` on the unit sphere of one more dimension."""
    scaled = vectors / longest
    rest = np.sqrt(np.clip(1 - np.einsum("ij,ij->i", scaled, scaled), 0, None))
    return np.column_stack([scaled, rest])


def query_points(vectors: np.ndarray) -> np.ndarray:
    """Queries on the sphere; their length has no effect on the order of their neighbours."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.column_stack([unit, np.zeros(len(vectors))])


class SortedLines:
    """Points projected onto random lines, as one sorted array for each line."""

    def __init__(self, points: np.ndarray, lines: np.ndarray):
        on_lines = (points @ lines).T
        self.order = np.argsort(on_lines, axis=1).astype(np.int32)
        self.sorted = np.take_along_axis(on_lines, self.order, axis=1)
        self.n_points = len(points)

    def windows(self, on_lines: np.ndarray, half_width: float) -> tuple[np.ndarray, np.ndarray]:
        """Where the window around each query starts and ends on every line."""
        return tuple(
            np.stack([np.searchsorted(line, at + side * half_width) for line, at in zip(self.sorted, on_lines.T)], axis=1)
            for side in (-1, 1)
        )

    def collisions(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """On how many lines each point lies inside the windows of one query. Of every array only
        the smaller side is counted, inside or outside."""
        inside = 2 * (ends - starts) < self.n_points
        counts = np.full(self.n_points, np.count_nonzero(~inside))
        near = [line[s:e] for line, s, e in zip(self.order[inside], starts[inside], ends[inside])]
        far = [side for line, s, e in zip(self.order[~inside], starts[~inside], ends[~inside]) for side in (line[:s], line[e:])]
        if near:
            counts += np.bincount(np.concatenate(near), minlength=self.n_points)
        if far:
            counts -= np.bincount(np.concatenate(far), minlength=self.n_points)
        return counts


def search_block(
    keys: np.ndarray,
    vectors: np.ndarray,
    query_keys: np.ndarray,
    queries: np.ndarray,
    longest: float,
    first_radius: float,
    wanted: int,
    k: int,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For every query the places of up to ``k`` nearest vectors of the block, and their inner products.

    The search of a query ends once ``wanted`` vectors are found within the radius."""
    lines = np.random.default_rng(11).normal(size=(vectors.shape[1] + 1, LINES))
    block = SortedLines(lifted(vectors, longest), lines)
    on_lines = query_points(queries) @ lines
    lengths = np.linalg.norm(queries, axis=1)
    compared: list[np.ndarray] = [np.zeros(0, np.int64)] * len(queries)
    products: list[np.ndarray] = [np.zeros(0)] * len(queries)
    open_queries, radius = np.arange(len(queries)), first_radius
    while len(open_queries):
        starts, ends = block.windows(on_lines[open_queries], HALF_WIDTH * radius)
        left = []
        for q, start, end in zip(open_queries, starts, ends):
            everything = radius >= 2
            near = np.ones(len(vectors), bool) if everything else block.collisions(start, end) >= LINES - MOST_MISSES
            near[compared[q]] = False
            near &= keys != query_keys[q]
            new = np.flatnonzero(near)
            compared[q] = np.concatenate([compared[q], new])
            products[q] = np.concatenate([products[q], vectors[new] @ queries[q]])
            # Squared distance on the sphere: 2 - 2 * product / (length of the query * longest).
            within = np.count_nonzero(2 - 2 * products[q] / (lengths[q] * longest) <= radius * radius)
            if within < wanted and not everything:
                left.append(q)
        open_queries, radius = np.array(left, dtype=np.int64), radius * WIDEN
    return [_best(keys, vectors, query, places, found, k) for query, places, found in zip(queries, compared, products)]


def _best(keys, vectors, query, places, products, k):
    """The ``k`` largest products, ties to the smaller key."""
    if len(places) > k:
        kth = np.partition(products, len(products) - k)[len(products) - k]
        places = places[products >= kth - 1e-9 * max(1.0, abs(kth))]
    # Summed row by row in one order, so that equal vectors have equal products.
    exact = (vectors[places] * query).sum(axis=1)
    order = np.lexsort((keys[places], -exact))[:k]
    return places[order], exact[order]


def first_radius(sample: np.ndarray, longest: float, n_rows: int, k: int) -> float:
    """About the distance to the ``k``-th neighbour among ``n_rows``, judged by a sample of them."""
    if len(sample) < 2:
        return 2.0
    rank = min(max(1, round(k * len(sample) / n_rows)), len(sample) - 1)
    squared = 2 - 2 * query_points(sample) @ lifted(sample, longest).T
    np.fill_diagonal(squared, np.inf)
    return math.sqrt(max(float(np.median(np.partition(squared, rank - 1, axis=1)[:, rank - 1])), 1e-6))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(vectors), -1)


def find_nearest(
    rows: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 20
) -> DataFrame:
    """For every row where ``is_query`` holds, the ``k`` other rows with the largest inner products:
    ``query`` and ``key``, ``rank`` from 1 (ties: the smaller key) and ``score``, the exact product.

    Nearly all true neighbours are found (see the tests); a query has fewer than ``k`` only where
    fewer rows take part. Vectors are dealt into random blocks that hold their own sorted arrays,
    and every block of queries visits each of them, so memory is bounded and work grows with rows
    times queries. Rows with a null key, and vectors that are null, incomplete, infinite, zero or
    of an unusual length take no part. Rows that repeat key and vector count once; no row with
    the query's key is its neighbour."""
    spark = rows.sparkSession
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, c: total + c * c))
    usable = usable_vectors(rows, key, vector, is_query=F.coalesce(is_query, F.lit(False)))
    points = stored(
        usable.where("key is not null").withColumn("length", length).where("length > 0").dropDuplicates(["key", "vector"]),
        "search-vectors",
    )
    totals = points.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries"), F.max("length")).first()
    n_rows, n_queries, longest = totals
    sample = points.orderBy(F.xxhash64("key", "vector")).limit(SAMPLE_ROWS).select("vector").toArrow()
    radius = first_radius(_matrix(sample["vector"]), longest, n_rows, k) if n_rows else 2.0
    n_blocks = max(1, math.ceil(n_rows / BLOCK_ROWS))
    # Small tables are dealt out further, so that all cores have work; no result depends on it.
    spread = math.ceil(2 * spark.sparkContext.defaultParallelism / n_blocks)
    n_groups = max(1, math.ceil(n_queries / BLOCK_QUERIES), min(spread, n_queries // 64))

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        if not block.num_rows or not queries.num_rows:
            return pa.table({"query": queries["key"][:0], "query_hash": queries["hash"][:0], "key": block["key"][:0], "score": pa.array([], pa.float64())})
        keys, vectors = block["key"].to_numpy(), _matrix(block["vector"])
        share = len(keys) / n_rows
        # The block's part of the k nearest of all, and a standard deviation more.
        wanted = min(k, math.ceil(k * share + math.sqrt(k * share * (1 - share))), len(keys) - 1)
        found = search_block(
            keys, vectors, queries["key"].to_numpy(), _matrix(queries["vector"]), longest, radius, wanted, k
        )
        of_query = np.repeat(np.arange(len(found)), [len(places) for places, _ in found])
        places, scores = (np.concatenate(column) for column in zip(*found))
        return pa.table({
            "query": queries["key"].take(pa.array(of_query)),
            "query_hash": queries["hash"].take(pa.array(of_query)),
            "key": block["key"].take(pa.array(places)),
            "score": scores,
        })

    def numbers(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = F.xxhash64("key", "vector")
    blocks = points.select("key", "vector", F.pmod(dealt, F.lit(n_blocks)).cast("int").alias("block"), numbers(n_groups).alias("group"))
    queries = points.where("is_query").select(
        "key", "vector", dealt.alias("hash"), F.pmod(F.xxhash64(dealt), F.lit(n_groups)).cast("int").alias("group"), numbers(n_blocks).alias("block")
    )
    key_type = rows.schema[key].dataType.simpleString()
    found = (
        blocks.groupBy("block", "group")
        .cogroup(queries.groupBy("block", "group"))
        .applyInArrow(search, f"query {key_type}, query_hash long, key {key_type}, score double")
    )
    nearest = Window.partitionBy("query", "query_hash").orderBy(F.desc("score"), "key")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query", "rank", F.col("key").alias(key), "score")
