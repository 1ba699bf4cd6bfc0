"""Tokenise texts and pack them into fixed-length training sequences.

Texts are dealt into random groups; inside each group the pieces are placed first-fit
decreasing, with a tournament tree over the free space of the open sequences.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Split pattern of the byte-level vocabulary: contractions, letters, digits, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = (0).to_bytes(4, "little")

PIECES_SCHEMA = "start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


class WordTokens(dict):
    """Token ids (little-endian unsigned 32-bit, as bytes) of a text, remembered per word.

    A single space after a visible character always starts a new unit of the split pattern,
    so the parts between such spaces can be tokenised alone. Texts with two spaces in a row
    are tokenised whole.
    """

    LIMIT = 400_000

    def __init__(self, vocabulary_file: str):
        import tiktoken

        with open(vocabulary_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self._encode = tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.LIMIT:
            self.clear()
        ids = self[word] = self._ids(" " + word)
        return ids

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), dtype="<u4").tobytes()

    def of(self, text: str) -> bytes:
        if "  " in text:
            return self._ids(text)
        first, *rest = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, rest))


@cache
def word_tokens(vocabulary_file: str) -> WordTokens:
    """One per Python worker, which may run many tasks."""
    return WordTokens(vocabulary_file)


class OpenSequences:
    """A tournament tree: each inner node holds the largest free space below it."""

    def __init__(self, capacity: int, most: int):
        self.leaves = 1 << max(0, most - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)
        self.filled = [0] * self.leaves
        self.capacity = capacity

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into the first sequence with room; returns its number and the offset."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.free[node] < length:
                node += 1
        sequence = node - self.leaves
        offset = self.filled[sequence]
        self.filled[sequence] = offset + length
        self.free[node] -= length
        while node > 1:
            node //= 2
            self.free[node] = max(self.free[2 * node], self.free[2 * node + 1])
        return sequence, offset


def place_pieces(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """First-fit decreasing: (sequence, offset) of each piece, in the order given."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    if lengths:
        tree = OpenSequences(capacity, len(lengths))
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            placed[i] = tree.place(lengths[i])
    return placed


def pack(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    key: str = "doc_id",
    text: str = "text",
    capacity: int = 1024,
    group_rows: int = 8192,
    seed: int = 17,
) -> DataFrame:
    """One row per piece of a text: ``key``, where the piece starts among its text's tokens,
    its length and token ids (``tokens``: little-endian unsigned 32-bit), the tokens of the
    whole text, and the sequence and offset that hold it.

    Every text ends with id 0, so a null or empty text is one piece of one token. Texts over
    ``capacity`` tokens are cut into full pieces and a rest. Random groups of ``group_rows``
    rows are packed independently, so memory does not grow with the table; the order inside a
    partition depends only on the rows, so a lost task gives the same sequences again.
    Repeated rows are packed each. ``tokenizer_dir`` (default: the environment variable
    TOKENIZER_DIR) must be readable on the executors. Other columns are not kept.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    kept = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    dealt = kept.withColumn("deal", F.xxhash64(F.lit(seed), key, F.xxhash64("text")))
    key_type = pa.field(key, _arrow_type(docs, key))
    fields = [key_type] + [
        pa.field(name, pa.binary() if name == "tokens" else pa.int64())
        for name in ("start", "length", "tokens", "doc_tokens", "sequence_id", "offset")
    ]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokens(os.path.join(folder, VOCABULARY))
        first_sequence = TaskContext.get().partitionId() << 36
        keys: list = []
        ids: list[bytes] = []
        for batch in batches:
            for row_key, row_text in zip(batch.column(0), batch.column(1)):
                keys.append(row_key.as_py())
                ids.append(words.of(row_text.as_py()) + END_OF_TEXT)
                if len(keys) == group_rows:
                    first_sequence, packed = _packed_group(keys, ids, capacity, first_sequence, fields)
                    yield from packed
                    keys, ids = [], []
        if keys:
            yield from _packed_group(keys, ids, capacity, first_sequence, fields)[1]

    return (
        dealt.repartition("deal")
        .sortWithinPartitions("deal", key)
        .select(key, "text")
        .mapInArrow(pieces, f"`{key}` {docs.schema[key].dataType.simpleString()}, {PIECES_SCHEMA}")
    )


def _arrow_type(docs: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(docs.schema[column].dataType)


def _packed_group(
    keys: list, ids: list[bytes], capacity: int, first_sequence: int, fields: list[pa.Field]
) -> tuple[int, list[pa.RecordBatch]]:
    """The packed pieces of one group, and the first sequence number after it."""
    rows = [
        (i, start, min(capacity, len(text_ids) // 4 - start))
        for i, text_ids in enumerate(ids)
        for start in range(0, len(text_ids) // 4, capacity)
    ]
    placed = place_pieces([length for _, _, length in rows], capacity)
    batches = []
    for at in range(0, len(rows), 4096):
        part, spots = rows[at : at + 4096], placed[at : at + 4096]
        columns = [
            [keys[i] for i, _, _ in part],
            [start for _, start, _ in part],
            [length for _, _, length in part],
            [ids[i][4 * start : 4 * (start + length)] for i, start, length in part],
            [len(ids[i]) // 4 for i, _, _ in part],
            [first_sequence + sequence for sequence, _ in spots],
            [offset for _, offset in spots],
        ]
        arrays = [pa.array(values, type=field.type) for values, field in zip(columns, fields)]
        batches.append(pa.RecordBatch.from_arrays(arrays, schema=pa.schema(fields)))
    return first_sequence + 1 + max(sequence for sequence, _ in placed), batches
