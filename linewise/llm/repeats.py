"""Remove passages that already occur earlier in the corpus, byte by byte.

A byte goes if a string of ``length`` bytes that covers it also starts earlier. Comparing every
string would move many times the corpus, so sampled suffixes stand for them: each string is
filed under the smallest of its 32-byte hashes, and neighbouring strings that share it form
one run. Equal strings lie in runs filed alike. A run that occurs earlier as a whole is a
repeat. Where runs under one hash differ, their strings are filed again under longer hashes,
which split the runs at their differences, and at last one by one under the hash of all bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.hashing import HashedBytes, byte_chunks, mix

SEED_BYTES = 32

_RUN_FIELDS = ["filed", "content", "doc", "place"]
_RUNS = "filed long, content long, doc long, place long"


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row, from minima within blocks."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(values)] = values
    grid = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(grid, axis=1).ravel()
    behind = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def string_runs(data: np.ndarray, bounds: np.ndarray, length: int, seed_bytes: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings of ``length`` bytes with the same smallest seed: the seed's
    hash, a hash of all bytes of the run, the text, the first string's start and their number."""
    if not (np.diff(bounds) >= length).any():
        return {name: np.zeros(0, dtype=np.int64) for name in ("filed", "content", "doc", "start", "n")}
    text = HashedBytes(data, bounds)
    at = np.arange(len(data) - seed_bytes + 1)
    seeds = text.hashes(at, at + seed_bytes)
    # The position breaks ties, so that the leftmost of equal seeds counts.
    ranked = (seeds & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    chosen = (_sliding_minima(ranked, length - seed_bytes + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(bounds[:-1], bounds[1:]) if b - a >= length])
    chosen = chosen[starts]
    new = np.append(True, (np.diff(starts) != 1) | (np.diff(chosen) != 0))
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(starts)))
    start, seed = starts[first], chosen[first]
    if seed_bytes < length:
        content = text.hashes(start, start + n - 1 + length) + mix((seed - start).astype(np.uint64) * np.uint64(4096) + n.astype(np.uint64))
    else:  # the seed says it all
        content = np.zeros(len(n), dtype=np.uint64)
    doc = np.searchsorted(bounds, start, side="right") - 1
    return {"filed": seeds[seed].view(np.int64), "content": content.view(np.int64), "doc": doc, "start": start - bounds[doc], "n": n}


def _placed(start: np.ndarray, n: np.ndarray, repeats: np.ndarray | int) -> np.ndarray:
    """First start, number of strings and whether they repeat earlier ones, in one sortable number."""
    return start << 32 | n << 1 | repeats


def _start_and_number(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return place >> 32, (place & 0xFFFFFFFF) >> 1


def _merged(start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the maximal ranges that sorted ranges cover; ranges that touch are joined."""
    if not len(start):
        return start, size
    end = np.maximum.accumulate(start + size)
    first = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
    return start[first], end[np.append(first[1:], len(start)) - 1] - start[first]


def _run_rows(filed: np.ndarray, content: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Rows to be dealt out by ``filed``. Known repeats are only passed on, so they are spread evenly."""
    known = (place & 1).astype(bool)
    spread = mix((place ^ doc).view(np.uint64)).view(np.int64)
    columns = [np.where(known, spread, filed), np.where(known, 0, content), doc, place]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=_RUN_FIELDS)


def _compared(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Runs with repeats among themselves settled, so that a frequent passage is sent once a batch."""
    group, doc, start = rows["filed"] ^ rows["content"], rows["doc"], rows["start"]
    order = np.lexsort((start, doc, group))
    g, d, s = group[order], doc[order], start[order]
    head = np.append(True, g[1:] != g[:-1])[: len(g)]
    leader = np.maximum.accumulate(np.where(head, np.arange(len(g)), 0))
    later = (d != d[leader]) | (s != s[leader])
    return _run_rows(rows["filed"][order], rows["content"][order], d, _placed(s, rows["n"][order], later))


def _runs_of_texts(length: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            found = []
            for first, data, bounds in byte_chunks(batch.column(1)):
                part = string_runs(data, bounds, length, SEED_BYTES)
                part["doc"] = keys[first + part["doc"]]
                found.append(part)
            if found:
                yield _compared({name: np.concatenate([f[name] for f in found]) for name in found[0]})

    return runs


def _finer_runs(length: int, seed_bytes: int):
    """Of texts and their places: the open strings in runs by longer seeds, and the known repeats."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            none = np.zeros(0, dtype=np.int64)
            pieces, docs, starts, known_docs, known = [], [none], [none], [none], [none]
            for doc, body, of_text in zip(batch.column(0).to_numpy(), batch.column(1), batch.column(2)):
                place = np.sort(of_text.values.to_numpy())
                repeats = (place & 1).astype(bool)
                start, n = _merged(*_start_and_number(place[repeats]))
                known.append(_placed(start, n, 1))
                known_docs.append(np.full(len(start), doc))
                start, n = _merged(*_start_and_number(place[~repeats]))
                raw = body.as_py().encode() if len(start) else b""
                pieces.extend(raw[a : a + k - 1 + length] for a, k in zip(start.tolist(), n.tolist()))
                starts.append(start)
                docs.append(np.full(len(start), doc))
            passed = np.concatenate(known)
            yield _run_rows(np.zeros_like(passed), np.zeros_like(passed), np.concatenate(known_docs), passed)
            doc, start = np.concatenate(docs), np.concatenate(starts)
            for first, data, bounds in byte_chunks(pa.array(pieces, type=pa.large_binary())):
                part = string_runs(data, bounds, length, seed_bytes)
                piece = first + part["doc"]
                yield _compared({**part, "doc": doc[piece], "start": start[piece] + part["start"]})

    return runs


def _settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by ``filed``, content, text and place: the places that repeat an earlier one, and
    those still open because contents filed alike differ.

    Memory holds one batch and one run, however many are filed alike."""
    last = {name: np.zeros(0, dtype=np.int64) for name in _RUN_FIELDS}  # the first run of the newest content
    differs = False  # whether an earlier content is filed like it
    for batch in batches:
        own = {name: batch.column(i).to_numpy() for i, name in enumerate(_RUN_FIELDS)}
        known = (own["place"] & 1).astype(bool)
        yield _places(own["doc"][known], own["place"][known])
        rows = {name: np.concatenate([last[name], own[name][~known]]) for name in _RUN_FIELDS}
        filed, content, doc, place = rows.values()
        if not len(filed):
            continue
        head = np.append(True, (filed[1:] != filed[:-1]) | (content[1:] != content[:-1]))
        leader = np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))
        again = (doc != doc[leader]) | (place != place[leader])
        yield _places(doc[again], place[again] | 1)
        heads = {name: rows[name][head] for name in _RUN_FIELDS}
        alike = heads["filed"][1:] == heads["filed"][:-1]
        several = np.append(differs, alike)
        several[:-1] |= alike
        yield _places(heads["doc"][:-1][several[:-1]], heads["place"][:-1][several[:-1]])
        last, differs = {name: heads[name][-1:] for name in _RUN_FIELDS}, bool(several[-1])
    if differs:
        yield _places(last["doc"], last["place"])


def _places(doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(place)], names=["row_key", "place"])


def _places_by_text(runs: DataFrame) -> DataFrame:
    ordered = runs.repartition("filed").sortWithinPartitions("filed", "content", "doc", "place")
    return ordered.mapInArrow(_settled, "row_key long, place long").groupBy("row_key").agg(F.collect_list("place").alias("places"))


def repeated_places(texts: DataFrame, length: int) -> DataFrame:
    """``row_key`` and ``places``: where each text (``row_key``, ``body``) repeats something earlier, as
    numbers that hold a first string's start, how many follow, and a last bit that is 1 for repeats.

    Every step joins the same texts by their key, so that Spark moves them once for all steps."""
    found = _places_by_text(texts.mapInArrow(_runs_of_texts(length), _RUNS))
    for seed_bytes in ((SEED_BYTES + length) // 2, length):
        finer = texts.join(found, "row_key").select("row_key", "body", "places").mapInArrow(_finer_runs(length, seed_bytes), _RUNS)
        found = _places_by_text(finer)
    return found


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """``key``, ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes of every text.

    Earlier means a smaller key, or the same key and a smaller start. ``key`` is an integer that
    identifies a text: rows with the same key must be equal, and do not repeat each other. Texts
    without a key are neither searched nor changed. Strings never cross texts and are judged on
    the texts as given. Null and empty texts keep nothing and lose nothing. A cut may split a
    character, so what is kept stays binary."""

    @F.arrow_udf("struct<n_bytes: long, removed: array<struct<start: long, end: long>>, kept: binary>")
    def cleaned(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for body, of_text in zip(texts, places):
            raw, at, kept, removed = (body.as_py() or "").encode(), 0, [], []
            if of_text.is_valid:
                place = np.sort(of_text.values.to_numpy())
                start, n = _start_and_number(place[(place & 1).astype(bool)])
                for a, size in zip(*(part.tolist() for part in _merged(start, n - 1 + length))):
                    removed.append({"start": a, "end": a + size})
                    kept.append(raw[at:a])
                    at = a + size
            rows.append({"n_bytes": len(raw), "removed": removed, "kept": b"".join([*kept, raw[at:]])})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(rows, type=pa.struct([("n_bytes", pa.int64()), ("removed", pa.list_(span)), ("kept", pa.binary())]))

    own = docs.select(F.col(key).cast("long").alias("row_key"), F.col(text).alias("body"))
    keyed = own.where("row_key is not null")
    searched = keyed.join(repeated_places(keyed, length), "row_key", "left").select("row_key", "body", "places")
    return (
        searched.union(own.where("row_key is null").withColumn("places", F.lit(None).cast("array<long>")))
        .select(F.col("row_key").alias(key), cleaned("body", "places").alias("cleaned"))
        .select(key, "cleaned.*")
    )
