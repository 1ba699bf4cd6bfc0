"""Link texts whose sets of word shingles are similar, without comparing all pairs.

1. Every text becomes its set of five-word shingles. Equal sets are one node from here on.
2. Nodes that share one of 24 minimum hashes meet in a cell. Two sets at a similarity of 0.75
   miss each other in all of them with a chance of 4e-15, less than that of a hash collision.
3. Inside a cell the shingles are counted by group, and the counts are points of an R-tree. The
   summed coordinate minima bound the overlap, first with whole boxes and then with points.
4. Nodes connected by surviving pairs form a family; their whole sets are compared exactly.

Large cells and families are dealt out in pairs of blocks, so no task holds more than two
blocks, and each task passes on a spanning forest of what it found instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.llm.hashing import BASE, HashedBytes, byte_chunks, mix, whole_groups
from linewise.session import fresh_dir

SHINGLE = 5
MIN_PERCENT = 75
GROUPS = 64
MINIMA = 24
AGREEING = 4  # of 24 minima; similar sets have fewer with a chance of 2e-10
CELL_BLOCK = 4096
FAMILY_BLOCK = 512
LEAF = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its five-word shingles; a shorter text with
    words is one shingle. Letters A to Z are lower-cased and words are split at ASCII spaces."""
    for _, raw, bounds in byte_chunks(texts):
        data = _LOWER[raw]
        visible = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[bounds] = True
        starts = np.flatnonzero(visible & (edge[:-1] | np.append(True, ~visible[:-1])[: len(data)]))
        ends = np.flatnonzero(visible & (edge[1:] | np.append(~visible[1:], True)[: len(data)])) + 1
        words = HashedBytes(data, bounds).hashes(starts, ends)
        runs = words[: max(0, len(words) - SHINGLE + 1)].copy()
        for k in range(1, SHINGLE):
            runs = runs * np.uint64(BASE) + words[k : k + len(runs)]
        runs = mix(runs)
        first_word = np.searchsorted(starts, bounds)
        for a, b in zip(first_word[:-1], first_word[1:]):
            if b - a >= SHINGLE:
                yield np.unique(runs[a : b - SHINGLE + 1])
            elif b > a:
                short = np.uint64(b - a)
                for word in words[a:b]:
                    short = mix(np.array([short ^ word]))[0]
                yield np.array([short], dtype=np.uint64)
            else:
                yield np.zeros(0, dtype=np.uint64)


_TURNS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: how many shingles, a hash of the whole set, shingle counts by group, minima."""
    for batch in batches:
        n, node, counts, minima = [], [], [], []
        for found in shingle_sets(batch.column(1)):
            n.append(len(found))
            if len(found):
                node.append(int(mix(np.array([np.sum(mix(found)) + np.uint64(len(found))])).view(np.int64)[0]))
                counts.append(np.bincount((found >> np.uint64(58)).astype(np.int64), minlength=GROUPS).astype("<u4").tobytes())
                # Another order of the set for each turn; its least member is the minimum.
                minima.append([int(((found ^ (found >> np.uint64(32))) * t).min().view(np.int64)) for t in _TURNS])
            else:
                node.append(None), counts.append(None), minima.append(None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                batch.column(2),
                pa.array(n, type=pa.int64()),
                pa.array(node, type=pa.int64()),
                pa.array(counts, type=pa.binary()),
                pa.array(minima, type=pa.list_(pa.int64())),
            ],
            names=["row_key", "text_hash", "n_shingles", "node", "counts", "minima"],
        )


class CountTree:
    """An R-tree over count vectors: sorted by set size, packed into boxes of LEAF entries that
    keep the greatest count per group and the smallest set size below them."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.levels = [(points, sizes)]
        while len(self.levels[-1][0]) > LEAF:
            upper, least = self.levels[-1]
            cuts = np.arange(0, len(upper), LEAF)
            self.levels.append((np.maximum.reduceat(upper, cuts), np.minimum.reduceat(least, cuts)))

    def candidates(self, point: np.ndarray, size: int) -> np.ndarray:
        """Entries whose overlap with the set may reach the similarity asked for."""
        upper, least = self.levels[-1]
        at = np.arange(len(upper))
        for depth in range(len(self.levels) - 1, -1, -1):
            upper, least = self.levels[depth]
            bound = np.minimum(upper[at], point).sum(axis=1)
            at = at[(100 + MIN_PERCENT) * bound >= MIN_PERCENT * (size + least[at])]
            if depth:
                below = len(self.levels[depth - 1][0])
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < below]
        return at


def _forest(nodes: np.ndarray, partners: Callable[[int], np.ndarray], pending: bool) -> tuple[np.ndarray, np.ndarray]:
    """Connect nodes to the partners of each; returns every node beside the one that stands for
    its part. With ``pending`` the search ends once all nodes are connected."""
    label = np.arange(len(nodes))
    for i in range(len(nodes)):
        if pending and not label.any():
            break
        found = np.unique(label[np.append(partners(i), i)])
        if len(found) > 1:
            label[np.isin(label, found)] = found[0]
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def _edges(a: list[np.ndarray], b: list[np.ndarray]) -> pa.RecordBatch:
    empty = np.zeros(0, dtype=np.int64)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([empty, *a])), pa.array(np.concatenate([empty, *b]))], names=["a", "b"])


def _join_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links of every cell, as spanning forests."""
    for table, bounds in whole_groups(batches, ["cell", "block", "other"]):
        node, size = table["node"].to_numpy(), table["n_shingles"].to_numpy()
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), dtype="<u4").reshape(-1, GROUPS)
        minima = table["minima"].combine_chunks().flatten().to_numpy().reshape(-1, MINIMA)
        a, b = [], []
        for start, end in zip(bounds[:-1], bounds[1:]):
            order = start + np.argsort(size[start:end], kind="stable")
            points, sizes, least = counts[order].astype(np.int64), size[order], minima[order]
            tree = CountTree(points, sizes)

            def partners(i: int) -> np.ndarray:
                near = tree.candidates(points[i], sizes[i])
                return near[(least[near] == least[i]).sum(axis=1) >= AGREEING]

            found = _forest(node[order], partners, pending=True)
            a.append(found[0]), b.append(found[1])
        yield _edges(a, b)


def _verify_families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact links of every family, as spanning forests."""
    for table, bounds in whole_groups(batches, ["family", "block", "other"]):
        node = table["node"].to_numpy()
        a, b = [], []
        for start, end in zip(bounds[:-1], bounds[1:]):
            sets = [np.frombuffer(s.as_py(), dtype=np.uint64) for s in table["shingles"].slice(start, end - start)]
            sizes = np.array([len(s) for s in sets])
            members = np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(members, kind="stable")
            members, owner = members[order], owner[order]

            def partners(i: int) -> np.ndarray:
                low, high = (np.searchsorted(members, sets[i], side=side) for side in ("left", "right"))
                count = high - low
                at = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
                shared = np.bincount(owner[at], minlength=len(sets))
                return np.flatnonzero(100 * shared >= MIN_PERCENT * (sizes[i] + sizes - shared))

            found = _forest(node[start:end], partners, pending=True)
            a.append(found[0]), b.append(found[1])
        yield _edges(a, b)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, which cuts its lineage."""
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def connected_parts(edges: DataFrame) -> DataFrame:
    """``node`` and ``part`` (the smallest node reachable) for every node of the ``edges`` (a, b).

    Large-star and small-star steps alternate until nothing changes; each is a grouping and a
    join, so no task sees a whole part."""
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a != b").distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    parts = edges.select(F.col("a").alias("node"), F.col("b").alias("part"))
    return parts.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("part")).distinct())


def _block_pairs(group: list[str], members: Column, size: int, rows: DataFrame) -> DataFrame:
    """Deal the rows of each group out so that any two meet in at least one pair of blocks."""
    blocks = F.ceil(members / size).cast("int")
    own = F.pmod("node", blocks).cast("int")
    return (
        rows.withColumn("own", own)
        .withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumns({"block": F.least("own", "with"), "other": F.greatest("own", "with")})
        .repartition(*group, "block", "other")
        .sortWithinPartitions(*group, "block", "other", "node")
    )


def link_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``text_hash``, ``n_shingles`` and ``component``: the smallest key among the texts
    reachable by links, for every row.

    Two texts are linked when 100 * intersection >= 75 * union of their shingle sets. Null texts
    and texts without words have no shingles, are linked with nothing and keep their own key.
    Equal texts are linked whatever their keys; null keys count only where no other key is there.
    """
    own = docs.select(F.col(key).alias("row_key"), F.col(text).alias("body"), F.xxhash64(F.col(text)).alias("text_hash"))
    key_type = docs.schema[key].dataType.simpleString()
    described = stored(
        own.mapInArrow(
            _described,
            f"row_key {key_type}, text_hash long, n_shingles long, node long, counts binary, minima array<long>",
        ),
        "shingle-sets",
    )
    nodes = (
        described.where("node is not null")
        .groupBy("node")
        .agg(F.min(F.struct(F.col("row_key").isNull(), "row_key", "text_hash")).alias("row"), F.first("n_shingles").alias("n_shingles"))
    )
    cells = described.where("node is not null").select(
        "node", F.explode(F.transform("minima", lambda m, turn: F.xxhash64(m, turn))).alias("cell")
    ).distinct()
    shared = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    details = described.where("node is not null").dropDuplicates(["node"]).select("node", "n_shingles", "counts", "minima")
    meeting = _block_pairs(["cell"], F.col("members"), CELL_BLOCK, cells.join(shared, "cell").join(details, "node"))
    candidates = meeting.select("cell", "block", "other", "node", "n_shingles", "counts", "minima").mapInArrow(
        _join_cells, "a long, b long"
    )
    families = connected_parts(candidates).withColumnRenamed("part", "family")
    sized = families.join(families.groupBy("family").agg(F.count(F.lit(1)).alias("members")), "family")

    @F.arrow_udf("binary")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in shingle_sets(texts)], type=pa.binary())

    wanted = sized.join(nodes, "node").select("node", "family", "members", "row.row_key", "row.text_hash").alias("wanted")
    sets = (
        own.alias("own")
        .join(wanted, (F.col("own.text_hash") == F.col("wanted.text_hash")) & F.col("own.row_key").eqNullSafe(F.col("wanted.row_key")))
        .dropDuplicates(["node"])
        .select("node", "family", "members", shingles("body").alias("shingles"))
    )
    verified = _block_pairs(["family"], F.col("members"), FAMILY_BLOCK, sets).select(
        "family", "block", "other", "node", "shingles"
    ).mapInArrow(_verify_families, "a long, b long")
    labelled = nodes.join(connected_parts(verified), "node", "left").withColumn("part", F.coalesce("part", "node"))
    smallest = labelled.groupBy("part").agg(F.min("row.row_key").alias("component"))
    components = labelled.select("node", "part").join(smallest, "part").select("node", "component")
    return described.join(components, "node", "left").select(
        F.col("row_key").alias(key),
        "text_hash",
        "n_shingles",
        F.when(F.col("node").isNull(), F.col("row_key")).otherwise(F.col("component")).alias("component"),
    )


def one_per_component(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of linked texts: the one with the smallest key.

    Texts without words stay, as they are linked with nothing. Of repeated rows one stays."""
    linked = link_similar(docs, key, text)
    first = linked.where((F.col("n_shingles") == 0) | F.col(key).eqNullSafe(F.col("component")))

    def row_id(text_hash: Column) -> list[Column]:
        # 128 bits for key and text; joined and compared by them, texts are moved once.
        return [F.xxhash64(F.lit(turn), key, text_hash).alias(f"row_id_{turn}") for turn in (0, 1)]

    chosen = first.select(*row_id(F.col("text_hash"))).distinct()
    kept = docs.select("*", *row_id(F.xxhash64(F.col(text)))).join(chosen, ["row_id_0", "row_id_1"], "left_semi")
    return kept.dropDuplicates(["row_id_0", "row_id_1"]).select(*docs.columns)
