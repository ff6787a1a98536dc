"""Spelling variants of made-up words, against a comparison of every pair of words."""

import random

import pytest

from ledgerline.llm import spelling_variants as variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def by_all_pairs(counts):
    near = {a: [b for b in counts if one_edit_apart(a, b)] for a in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda b: (-counts[b], b), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return out


@pytest.mark.parametrize("share", [40, 30_000])
def test_near_words_match_all_pairs(spark, monkeypatch, share):
    monkeypatch.setattr(variants, "_SHARE", share)
    rng = random.Random(4)
    counts = {"".join(rng.choices("abé", k=rng.randint(2, 9))): rng.randint(1, 60) for _ in range(500)}
    counts |= {"a" * 200: 9, "a" * 201: 4, "a" * 100 + "b" + "a" * 99: 2, "ÿ÷×zz": 5, "ÿ÷×z": 1}
    words = spark.createDataFrame([(w, n, 1) for w, n in counts.items()] + [(None, 5, 1), ("lost", None, 1)],
                                  "word string, n long, share int")
    assert {tuple(r) for r in variants.spelling_variants(words).collect()} == by_all_pairs(counts)


def test_words_of_whole_texts_are_counted(spark):
    texts = [None, "", "Stream stream; STREAM 4", "stréam ÉCOLE École éCOLE", "école école école " + "long" * 2000, "tiny tiny tiny"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    assert {tuple(r) for r in variants.word_counts(docs).collect()} == {("stream", 3), ("école", 4)}
    assert variants.spelling_variants(variants.word_counts(docs.limit(0))).count() == 0
