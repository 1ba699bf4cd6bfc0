import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linewise.llm.perfect_hash import KeyedNumbers, PerfectHash
from linewise.llm.token_alignment import align_tokens

TEXTS = [
    None,
    "",
    " ",
    "one word",
    "Über größere Wörter, 漢字 und 🙂!",
    "  two  spaces ",
    "ends with a space ",
    "a tab\tand\nlines\n\n",
    "plain <s> text </s> <|endoftext|> <unk>",
    "holds the sign ▁ that stands for a space",
    "nul \x00 byte",
    "don't can't 12345 ...!?",
    "word " * 3000 + "end",
    "x" * 5000,
    "one word",
]


@settings(max_examples=100, deadline=None)
@given(st.sets(st.integers(0, 1 << 40), max_size=300))
def test_perfect_hash_numbers_every_key_once(keys):
    keys = np.array(sorted(keys), dtype=np.int64)
    assert sorted(PerfectHash(keys)(keys)) == list(range(len(keys)))
    found = KeyedNumbers(keys, keys * 2)
    at, known = found.find(keys)
    assert known.all() and (found.numbers[at] == keys * 2).all()
    assert not found.find(keys + (1 << 41))[1].any()


def plain_alignment(texts):
    """Every step by hand: tokens with their byte ranges, groups, and all overlapping occurrences."""
    import sentencepiece
    from tokenizers import Tokenizer
    from tokenizers.decoders import ByteLevel

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    assert ByteLevel().decode(["Ġa"]) == " a" and byte_of["Ġ"] == 32

    def bytes_b(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    rows = []
    for text in texts:
        a = tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        cut_a = [bytes(byte_of[c] for c in tokenizer.id_to_token(i)) for i in a]
        cut_b = [bytes_b(i) for i in b]
        data = (" " + text).encode() if text else b""
        if b"".join(cut_a) != data or b"".join(cut_b) != data:
            a, b, cut_a, cut_b = [], [], [], []
        ends_a, ends_b = np.cumsum([len(t) for t in cut_a]).tolist(), np.cumsum([len(t) for t in cut_b]).tolist()
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            next_i, next_j = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:next_i])) + "|" + ",".join(map(str, b[j:next_j])))
            i, j = next_i, next_j
        links, j = [], 0
        for i, end in enumerate(ends_a):
            start = end - len(cut_a[i])
            while ends_b[j] <= start:
                j += 1
            k = j
            while k < len(b) and ends_b[k] - len(cut_b[k]) < end:
                links.append((a[i], b[k]))
                k += 1
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
    counts = Counter(link for row in rows for link in row[3])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links), text)
        for n_a, n_b, n_groups, links, text in rows
    ]


@pytest.mark.parametrize("sent_pairs", [1 << 21, 20])
def test_alignment_equals_a_plain_one(spark, sent_pairs):
    docs = spark.createDataFrame([(i if i else None, t, 7) for i, t in enumerate(TEXTS)], "id long, text string, n_a int")
    found = align_tokens(docs.repartition(5), key="id", sent_pairs=sent_pairs).collect()
    assert {row[0]: tuple(row[1:]) for row in found} == dict(zip([None, *range(1, len(TEXTS))], plain_alignment(TEXTS)))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(docs).collect() == []


def test_counts_add_up_over_many_shards_and_branches(spark, monkeypatch):
    from linewise.llm import token_alignment

    monkeypatch.setattr(token_alignment, "SHARD_PAIRS", 50)
    monkeypatch.setattr(token_alignment, "FAN_IN", 2)
    rows = [(pair * 977, i + pair) for i in range(20) for pair in range(300)]
    partial = spark.createDataFrame(rows, "pair long, n long").repartition(20)
    counts, n_pairs = token_alignment.summed_counts(partial)
    assert n_pairs == 300
    assert {(r["pair"], r["n"]) for r in counts.collect()} == {(p * 977, sum(range(20)) + 20 * p) for p in range(300)}
