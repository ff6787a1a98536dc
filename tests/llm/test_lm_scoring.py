"""The language model: its gradient, the unigram baseline by plain counting, and gains on texts held out."""

import collections
import math
import os
import random

import numpy as np

from ledgerline.llm import lm_scoring as lm

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_gradient_matches_differences():
    rng = np.random.default_rng(1)
    weights = np.concatenate([rng.normal(0, 0.3, rows * columns) for rows, columns in lm._SHAPES.values()])
    tokens, classes = rng.integers(0, 40, (2, lm.WINDOW)), rng.integers(0, lm._CLASSES, (2, lm.WINDOW))
    counted = (rng.random(tokens.shape) < 0.6).astype(int)

    def loss(w):
        m = lm.unpacked(w)
        logits = lm.hidden_layer(m, lm.attend(m, tokens)["joined"]) @ m["out"] + m["bias"]
        right = np.take_along_axis(logits, classes[..., None], 2)[..., 0]
        return ((np.log(np.exp(logits).sum(axis=2)) - right) * counted).sum() / counted.sum()

    gradient, at = lm.gradient(lm.unpacked(weights), tokens, classes, counted), 0
    for rows, columns in lm._SHAPES.values():
        for i in at + rng.integers(0, min(rows, 40) * columns, 4):
            step = np.zeros_like(weights)
            step[i] = 1e-4
            assert abs((loss(weights + step) - loss(weights - step)) / 2e-4 - gradient[i]) < 1e-5
        at += rows * columns


def test_each_word_is_scored_once_with_its_past():
    first = np.array([0, 1, 2, 2 + lm.WINDOW, 3 + 2 * lm.WINDOW, 900])
    places, scored = lm.context_windows(first[:-1], first[1:])
    assert sorted(places[scored].tolist()) == list(range(900))
    past = np.broadcast_to(np.arange(lm.WINDOW), places.shape)[scored]
    begin = first[np.searchsorted(first, places[scored], "right") - 1]
    assert (past >= np.minimum(places[scored] - begin, lm.WINDOW - lm.STEP)).all()


def test_scores_beat_the_baseline_on_texts_held_out(spark):
    rng = random.Random(8)
    tongues = [["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(300)] for letters in ("aeklmn", "iorstu")]
    texts = [" ".join(rng.choices(tongues[i % 2], k=60)) for i in range(900)]
    odd = [None, "", " \n", "Ünknown ünknown", "MAKE make", "x" * 3000, " ".join(rng.choices(tongues[0], k=9000))]
    docs = spark.createDataFrame([(i, t, 1.5, "mine") for i, t in enumerate(texts + odd)],
                                 "doc_id long, text string, score double, word string")
    model = lm.train(docs.filter("doc_id < 800"), VOCABULARY, train_every=1)
    got = lm.score_texts(docs.union(docs.filter("doc_id = 5")), model).collect()
    assert len(got) == len(texts + odd) + 1

    counts = collections.Counter(w for t in texts[:800] for w in [*t.split(), ""])
    total = counts.total() + len(counts) + 1
    for r in got:
        words = [*((texts + odd)[r.doc_id] or "").encode().lower().decode().split(), ""]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), counts.total())
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / total) for w in words), rel_tol=1e-9)
        assert r.score < 0
    held_out = [r for r in got if 800 <= r.doc_id < 900]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 10 * len(held_out)


def test_a_class_has_room_for_its_words_and_one_unknown(spark):
    docs = spark.createDataFrame([(i, "one two three two one") for i in range(60)], "doc_id long, text string")
    model = lm.train(docs, VOCABULARY)
    subwords = lm.Subwords(model.vocabulary)
    expected = np.ones(len(model.sizes))
    for word, n in {"one": 120, "two": 120, "three": 60, "": 60}.items():
        ids, _ = subwords.stream(lm._cut([word], subwords)[0][:1])
        expected[model.classes[ids[0]]] += n + 1
    assert model.sizes.tolist() == expected.tolist()


def test_every_text_trains_the_weights(spark):
    texts = ["one two three four five six seven"] * 4

    def weights(rows):
        return lm.train(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), VOCABULARY).weights

    before = weights(texts)
    for i in range(len(texts)):  # other word orders, equal counts
        changed = [" ".join(reversed(t.split())) if i == j else t for j, t in enumerate(texts)]
        assert not np.array_equal(weights(changed), before)


def test_no_training_texts(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    got = lm.score_texts(docs, lm.train(docs.limit(0), VOCABULARY)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got) == [(1, 3, 0, 0, 0.0), (2, 1, 0, 0, 0.0)]
    assert lm.score_texts(docs.limit(0), lm.train(docs, VOCABULARY)).count() == 0
