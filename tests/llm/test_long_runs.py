"""Runs of characters without a break, such as encoded data, are read in linear time."""

import time

import pytest

from linewise.llm.credentials import linked_parts
from linewise.llm.toxicity import fold, stems

# Made-up runs that hold no words and no credentials.
RUNS = ["1" * 200_000, "x" * 200_000, "a-" * 100_000 + ":", "a1" * 100_000, "a." * 100_000 + ":", "$" * 200_000, "=" * 200_000]


@pytest.mark.parametrize("run", RUNS, ids=lambda run: run[:2])
@pytest.mark.parametrize("read", [lambda t: stems(fold(t)), lambda t: linked_parts(t, 200)], ids=["toxicity", "credentials"])
def test_long_runs_take_linear_time(run, read):
    start = time.perf_counter()
    read(f"begin {run} end: 1")
    assert time.perf_counter() - start < 3


def test_digits_are_folded_inside_words_only():
    assert fold("B4D w0rd5 and 1234, 5 a1b2 $tup1d x@y") == "bad words and 1234, 5 aib2 stupid xay"
