import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linewise.llm.packing import VOCABULARY, WordTokens, pack, place_pieces


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def words():
    return WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


UNITS = st.sampled_from(
    [" ", "  ", "   ", "\n", "\n ", " \n", "\t", "\r\n", "\x0b", "\x1c", "\x85", " ", " ", "​", "　"]
    + ["word", "Été", "straße", "'s", "'ll", "don't", "12", "３", "½", "...", "!?", "<|endoftext|>", "漢字", "🙂", "é"]
)


@settings(max_examples=400, deadline=None)
@given(st.lists(UNITS, max_size=12))
def test_word_cache_gives_the_ids_of_the_whole_text(tokenizer, words, units):
    text = "".join(units)
    ids = np.frombuffer(words.of(text), dtype="<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_first_fit_decreasing_matches_a_plain_search(lengths):
    used: list[int] = []
    expected = {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        sequence = next((s for s, n in enumerate(used) if n + lengths[i] <= 64), len(used))
        if sequence == len(used):
            used.append(0)
        expected[i] = (sequence, used[sequence])
        used[sequence] += lengths[i]
    assert dict(enumerate(place_pieces(lengths, 64))) == expected


def test_pieces_restore_every_text_and_fill_their_sequences(spark, tokenizer):
    texts = [None, "", "one", "one", "a long text " * 400, "zwei  Wörter\n"] + [f"text {i} " * (i % 50) for i in range(300)]
    docs = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "id long, text string, length string")
    rows = pack(docs, key="id", capacity=64, group_rows=100).collect()

    by_text: dict = {}
    for row in sorted(rows, key=lambda r: r["start"]):
        by_text.setdefault(row["id"], []).append(row)
    assert len(by_text) == len(texts)
    for i, text in enumerate(texts):
        pieces = by_text[i if i else None]
        ids = [n for p in pieces for n in np.frombuffer(p["tokens"], dtype="<u4").tolist()]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p["start"] for p in pieces] == [64 * k for k in range(len(pieces))]
        assert {p["doc_tokens"] for p in pieces} == {len(ids)}

    by_sequence: dict = {}
    for row in sorted(rows, key=lambda r: r["offset"]):
        assert row["offset"] == by_sequence.get(row["sequence_id"], 0)
        by_sequence[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(by_sequence.values()) <= 64
    assert sum(by_sequence.values()) > 0.9 * 64 * len(by_sequence)


def test_an_empty_table_gives_no_pieces(spark):
    assert pack(spark.createDataFrame([], "doc_id string, text string")).collect() == []
