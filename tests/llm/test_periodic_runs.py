"""Repetitions in small made-up texts, against a search that tries every period at every place."""

import random

import numpy as np
import pytest

from ledgerline.llm import periodic_runs


def every_run(words, least):
    smallest = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop > start and stop + period - start >= max(least, 2 * period):
                smallest.setdefault((start, stop + period - start), period)
            start = max(stop, start + 1)
    return sorted((start, length, period) for (start, length), period in smallest.items())


def left_over(words, runs):
    again = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in again)


@pytest.mark.parametrize("least", [2, 12])
def test_runs_match_every_period(least):
    rng = random.Random(5)
    for _ in range(400):
        symbols = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(1, 30))]
        symbols = (symbols[:rng.randint(1, 7)] * 9)[:rng.randint(0, 30)] + symbols
        assert sorted(map(tuple, periodic_runs.runs(np.array(symbols), least).tolist())) == every_run(symbols, least)


def test_documents_with_blanks_repeats_and_long_texts(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "one", "tick " * 5000, "a b " * 6, "a b " * 5 + "a", "Ö x " * 12]
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 6)):
            words += [rng.choice("abcdef") for _ in range(rng.randint(1, 12))] * rng.choice([1, 1, 2, 4])
        texts.append("\r\n".join(words))
    texts += texts[-2:]
    long = [rng.choice("abcdefghijkl") for _ in range(700)]
    texts.append(" ".join(rng.choices("xyz", k=3000)) + " " + " ".join(long * 3))
    rows = [(i // 2, t, "kept out", 1) for i, t in enumerate(texts)]  # ids occur twice
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed int")
    got = sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed)
                 for r in periodic_runs.collapse_repetitions(docs).collect())
    expected = []
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = every_run(words, 12)
        expected.append((i // 2, runs, left_over(words, runs)))
    assert got == sorted(expected)
    assert periodic_runs.collapse_repetitions(docs.limit(0)).count() == 0
