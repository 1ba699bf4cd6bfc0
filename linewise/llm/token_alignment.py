"""How two tokenizers cut the same texts: aligned groups of tokens, and how often tokens overlap.

Every pair of overlapping tokens is counted over the whole corpus. The distinct pairs get a
minimal perfect hash, so that counts are dense vectors, which are summed as a tree. A second
pass aligns the texts again and looks up how common their pairs are.

Both tokenizers start a new token at a single space after a visible character, so texts are
split there and each different part of a batch is tokenised once.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
import pickle
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.packing import SPLIT_PATTERN, VOCABULARY
from linewise.llm.perfect_hash import KeyedNumbers
from linewise.llm.similar_sets import stored

PIECES = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces

BATCH_CHARS = 1 << 22
SHARD_PAIRS = 1 << 18
FAN_IN = 8
SENT_PAIRS = 1 << 21


class Tokenizers:
    """A byte-level vocabulary (A) and one of pieces (B), with the bytes of every token."""

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, VOCABULARY), "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encode_a = tiktoken.Encoding(
            "a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        self.n_b = self._pieces.get_piece_size()
        self.bytes_b = [self._bytes_of_piece(i) for i in range(self.n_b)]
        self.lengths_a = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.lengths_a[list(ranks.values())] = [len(token) for token in ranks]
        self.lengths_b = np.array([len(token) for token in self.bytes_b])
        self.text_a = np.array([str(i) for i in range(len(self.lengths_a))], dtype=object)
        self.text_b = self.text_a[: self.n_b]

    def _bytes_of_piece(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace(SPACE, " ").encode()

    def encode_b(self, texts: list[str]) -> list[list[int]]:
        return self._pieces.encode(texts, num_threads=1)


@cache
def tokenizers(folder: str) -> Tokenizers:
    """One per Python worker, which may run many tasks."""
    return Tokenizers(folder)


def parts_of(text: str | None) -> list[str]:
    """Parts that both tokenizers treat alone; a space stands before each."""
    if not text:
        return []
    return [text] if "  " in text or text[0] == " " or text[-1] == " " else text.split(" ")


class AlignedParts:
    """Different parts of texts, each after a space, cut by both tokenizers.

    Parts that B can't restore byte for byte are not ``whole`` and have no tokens."""

    def __init__(self, parts: list[str], by: Tokenizers):
        self.by = by
        self.n_parts = len(parts)
        data = [(" " + part).encode() for part in parts]
        ids_b = by.encode_b(parts)
        self.whole = np.array([b"".join(map(by.bytes_b.__getitem__, ids)) == d for ids, d in zip(ids_b, data)], dtype=bool)
        ids_a = [by.encode_a(" " + part) if whole else [] for part, whole in zip(parts, self.whole)]
        ids_b = [ids if whole else [] for ids, whole in zip(ids_b, self.whole)]
        self.n_a, self.n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b))
        self.a, self.b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (ids_a, ids_b))
        ends_a, ends_b = np.cumsum(by.lengths_a[self.a]), np.cumsum(by.lengths_b[self.b])
        # Between two neighbouring cuts of either kind lies just one token of each.
        cuts = np.sort(np.concatenate([ends_a, ends_b]))
        cuts = cuts[np.append(cuts[1:] != cuts[:-1], True)[: len(cuts)]]
        self._at_a, self._at_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        self._closed = (ends_a[self._at_a] == cuts) & (ends_b[self._at_b] == cuts)
        self.link_part = np.repeat(np.arange(self.n_parts), self.n_a)[self._at_a]
        self.n_links = np.bincount(self.link_part, minlength=self.n_parts)
        self.n_groups = np.bincount(self.link_part[self._closed], minlength=self.n_parts)

    def pairs(self) -> np.ndarray:
        """One number for the tokens of each link, in order."""
        return self.a[self._at_a] * self.by.n_b + self.b[self._at_b]

    def groups(self) -> list[str]:
        """The groups of each part, such as ``1,2|3;4|5,6;``."""
        group = np.cumsum(self._closed) - self._closed
        group_a, group_b = np.empty_like(self.a), np.empty_like(self.b)
        group_a[self._at_a], group_b[self._at_b] = group, group
        last_a, last_b = (np.append(g[1:] != g[:-1], True)[: len(g)] for g in (group_a, group_b))
        texts = np.concatenate([
            self.by.text_a[self.a] + np.where(last_a, "|", ",").astype(object),
            self.by.text_b[self.b] + np.where(last_b, ";", ",").astype(object),
        ])
        texts = texts[np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")].tolist()
        ends = np.cumsum(self.n_a + self.n_b).tolist()
        return ["".join(texts[start:end]) for start, end in zip([0, *ends], ends)]


def aligned_batches(batches: Iterator[pa.RecordBatch], by: Tokenizers):
    """Rows of at most BATCH_CHARS characters (or one longer text): the batch that holds them, the
    first row, the number of each part of each text, the ends of the texts in these, and the parts."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        first = 0
        while first < len(texts):
            numbers: dict[str, int] = {}
            found, ends, chars, row = [], [], 0, first
            while row < len(texts) and (row == first or chars + len(texts[row] or "") <= BATCH_CHARS):
                found += [numbers.setdefault(part, len(numbers)) for part in parts_of(texts[row])]
                ends.append(len(found))
                chars += len(texts[row] or "")
                row += 1
            yield batch, first, np.array(found, dtype=np.int64), np.array(ends), AlignedParts(list(numbers), by)
            first = row


def _texts_whole(found: np.ndarray, ends: np.ndarray, parts: AlignedParts) -> np.ndarray:
    broken = np.concatenate([[0], np.cumsum(~parts.whole[found])])
    return broken[ends] == broken[np.concatenate([[0], ends[:-1]])]


def _summed(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(pairs)
    pairs, counts = pairs[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])[: len(pairs)])
    return pairs[first], np.add.reduceat(counts, first) if len(first) else counts


def pair_counts(docs: DataFrame, folder: str, text: str = "text") -> DataFrame:
    """``pair`` and ``n``: how often tokens overlap, with about one row per pair and task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for _, _, found, ends, parts in aligned_batches(batches, tokenizers(folder)):
            of_whole = np.repeat(_texts_whole(found, ends, parts), np.diff(ends, prepend=0))
            times = np.bincount(found[of_whole], minlength=parts.n_parts)[parts.link_part]
            waiting.append(_summed(parts.pairs()[times > 0], times[times > 0]))
            if sum(len(pairs) for pairs, _ in waiting[1:]) > 4 * SHARD_PAIRS:
                waiting = [_summed(*map(np.concatenate, zip(*waiting)))]
                if len(waiting[0][0]) > 16 * SHARD_PAIRS:
                    yield _rows(waiting.pop())
        if waiting:
            yield _rows(_summed(*map(np.concatenate, zip(*waiting))))

    def _rows(summed: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in summed], names=["pair", "n"])

    return docs.select(F.col(text).alias("text")).mapInArrow(count, "pair long, n long")


def _vector(shard: int, branch: int, counts: np.ndarray) -> pa.Table:
    return pa.table({"shard": [shard], "branch": [branch], "counts": pa.array([counts.tobytes()], pa.binary())})


def summed_counts(partial: DataFrame) -> tuple[DataFrame, int]:
    """``pair`` and ``n`` summed over stored partial counts, and the number of pairs.

    The distinct pairs lie in shards of about SHARD_PAIRS, each with a perfect hash. Tasks count
    into dense vectors indexed by it, and FAN_IN vectors at a time are added until one a shard is
    left. Memory is bounded by a few vectors, whatever the corpus."""
    distinct = stored(partial.select("pair").distinct(), "token-pairs")
    n_pairs = distinct.count()
    shard = F.pmod(F.xxhash64("pair"), F.lit(max(1, math.ceil(n_pairs / SHARD_PAIRS)))).alias("shard")
    # About FAN_IN rows of each pair meet in a branch.
    branches = max(1, math.ceil(partial.count() / max(1, n_pairs) / FAN_IN))

    def hashed(group: pa.Table) -> pa.Table:
        known = pickle.dumps(KeyedNumbers(group["pair"].to_numpy()))
        return pa.table({"shard": group["shard"][:1], "known": pa.array([known], pa.binary())})

    def counted(known: pa.Table, rows: pa.Table) -> pa.Table:
        numbers = pickle.loads(known["known"][0].as_py())
        counts = np.zeros(len(numbers.keys), np.int64)
        np.add.at(counts, numbers.find(rows["pair"].to_numpy())[0], rows["n"].to_numpy())
        return _vector(known["shard"][0].as_py(), known["branch"][0].as_py(), counts)

    def added(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_py(), np.int64) for counts in group["counts"])
        return _vector(group["shard"][0].as_py(), group["branch"][0].as_py(), total)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for known, counts in zip(batch["known"], batch["counts"]):
                columns = [pickle.loads(known.as_py()).keys, np.frombuffer(counts.as_py(), np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["pair", "n"])

    hashes = stored(
        distinct.select("pair", shard).groupBy("shard").applyInArrow(hashed, "shard long, known binary"), "pair-hashes"
    )
    schema = "shard long, branch long, counts binary"
    every_branch = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(branches - 1).cast("long"))).alias("branch")
    dealt = partial.select("pair", "n", shard, F.pmod(F.spark_partition_id(), F.lit(branches)).cast("long").alias("branch"))
    vectors = (
        hashes.select("shard", "known", every_branch)
        .groupBy("shard", "branch")
        .cogroup(dealt.groupBy("shard", "branch"))
        .applyInArrow(counted, schema)
    )
    while branches > 1:
        branches = math.ceil(branches / FAN_IN)
        wider = vectors.withColumn("branch", F.floor(F.col("branch") / FAN_IN).cast("long"))
        vectors = wider.groupBy("shard", "branch").applyInArrow(added, schema)
    counts = hashes.join(vectors, "shard").select("known", "counts").mapInArrow(listed, "pair long, n long")
    return stored(counts, "pair-counts"), n_pairs


def align_tokens(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    sent_pairs: int = SENT_PAIRS,
) -> DataFrame:
    """One row per row of ``docs``: ``key``, the numbers of tokens (``n_a``, ``n_b``), of aligned
    ``n_groups`` and of overlapping tokens (``n_links``); how many of these links are the corpus's
    most common one of their B token (``n_best``, ties included); the summed corpus counts of the
    links (``count_sum``); and the ``groups`` as text, such as ``1,2|3;4|5,6``.

    A token pair counts as often as two of its occurrences overlap in any text. Null and empty
    texts, and those that B can't restore byte for byte, have no tokens: zeros and an empty text.
    Repeated rows count each. Other columns are not kept. The ``sent_pairs`` most frequent pairs
    or fewer are sent to every task; the counts of all others are joined by shuffling.
    ``tokenizer_dir`` (default: the environment variable TOKENIZER_DIR) must be readable on the
    executors."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    n_b = tokenizers(folder).n_b
    counts, n_pairs = summed_counts(stored(pair_counts(docs, folder, text), "pair-parts"))
    most_common = counts.groupBy((F.col("pair") % n_b).alias("b")).agg(F.max("n").alias("most"))
    best = np.zeros(n_b, np.int64)
    for row in most_common.collect():  # at most one row per token of B
        best[row["b"]] = row["most"]
    is_sent = F.lit(True)
    if n_pairs > sent_pairs:
        # Fewer than sent_pairs pairs can have such a share of all links.
        is_sent = F.col("n") > counts.agg(F.sum("n")).first()[0] / sent_pairs
    sent = counts.where(is_sent).toArrow()
    lookup = docs.sparkSession.sparkContext.broadcast(
        (KeyedNumbers(sent["pair"].to_numpy(), sent["n"].to_numpy()), best)
    )
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, most = lookup.value
        for batch, first, found, ends, parts in aligned_batches(batches, tokenizers(folder)):
            pairs = parts.pairs()
            at, is_known = known.find(pairs)
            n = np.where(is_known, known.numbers[at], 0) if len(known.keys) else np.zeros(len(pairs), np.int64)
            of_parts = np.zeros((parts.n_parts, len(names)), np.int64)
            of_parts[:, :4] = np.stack([parts.n_a, parts.n_b, parts.n_groups, parts.n_links], axis=1)
            np.add.at(of_parts[:, 4], parts.link_part, is_known & (n == most[pairs % n_b]))
            np.add.at(of_parts[:, 5], parts.link_part, n)
            starts = np.concatenate([[0], ends[:-1]])
            sums = np.concatenate([np.zeros((1, len(names)), np.int64), np.cumsum(of_parts[found], axis=0)])
            whole = _texts_whole(found, ends, parts)
            sums = (sums[ends] - sums[starts]) * whole[:, None]
            numbers = found.tolist()
            of_texts = [numbers[start:end] if ok else [] for start, end, ok in zip(starts, ends, whole)]
            groups = parts.groups()
            rest: dict[int, list[int]] = {}
            for part, pair in zip(parts.link_part[~is_known].tolist(), pairs[~is_known].tolist()):
                rest.setdefault(part, []).append(pair)
            rests = [[pair for part in own for pair in rest.get(part, ())] if rest else [] for own in of_texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").slice(first, len(ends)),
                    *(pa.array(column) for column in sums.T),
                    pa.array(["".join([groups[part] for part in own])[:-1] for own in of_texts], pa.string()),
                    pa.array(rests, pa.list_(pa.int64())),
                ],
                names=["key", *names, "groups", "rest"],
            )

    key_type = docs.schema[key].dataType.simpleString()
    aligned = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        align, f"key {key_type}, {', '.join(f'{name} long' for name in names)}, groups string, rest array<long>"
    )
    if n_pairs > sent_pairs:
        others = counts.where(~is_sent).join(F.broadcast(most_common), F.col("pair") % n_b == F.col("b"))
        aligned = _with_rest(aligned, others)
    return aligned.select(F.col("key").alias(key), *names, "groups")


def _with_rest(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``aligned`` with the counts of the pairs in ``rest`` added to ``n_best`` and ``count_sum``."""
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts")
    links = aligned.select("row", F.explode("rest").alias("pair")).groupBy("row", "pair").agg(F.count(F.lit(1)).alias("times"))
    sums = (
        links.join(counts, "pair")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") == F.col("most"), F.col("times")).otherwise(0)).alias("more_best"),
            F.sum(F.col("times") * F.col("n")).alias("more_count"),
        )
    )
    return aligned.join(sums, "row", "left").withColumns(
        {
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("more_count", F.lit(0)),
        }
    )
