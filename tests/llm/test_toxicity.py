"""Nearest labelled examples against a full comparison, and odd inputs; all texts are made up."""

import numpy as np

from ledgerline.llm import toxicity

TEXTS = "doc_id long, text string"


def test_nearest_examples_equal_a_full_comparison():
    rng = np.random.default_rng(4)
    terms = [f"t{i}" for i in range(400)]
    chance = 1 / np.arange(2, 402)  # some terms in every other example, most in a few
    rows = [(held, rng.integers(1, 4, len(held))) for held in (np.flatnonzero(rng.random(400) < chance * 2) for _ in range(1500))]
    rows = [r for r in rows if len(r[0])]
    ids = rng.permutation(len(rows)).tolist()
    index = toxicity.BlockMaxIndex(terms, rng.random(400) + 0.1, ids, [0] * len(rows), rows, 0.1)
    every = np.zeros((len(rows), 400))
    for i, row in enumerate(rows):
        every[ids[i], row[0]] = index.weights(*row)
    queries = [*rows[:200], (np.array([399]), np.array([1])), (np.arange(400), np.ones(400))]
    for query, (places, cosines) in zip(queries, index.nearest(queries, 15), strict=True):
        vector = np.zeros(400)
        vector[query[0]] = index.weights(*query)
        true = every @ vector
        best = [i for i in np.lexsort((np.arange(len(true)), -true.round(6)))[:15] if true[i] > 0]
        assert np.allclose(cosines, true[best], atol=1e-5)
        assert np.allclose(true[index.ids[places]], true[best], atol=1e-5)


def test_equal_texts_take_the_label_of_the_smallest_id(spark):
    docs = spark.createDataFrame([(i, "same words here") for i in (5, 3, 9)] + [(20, "others")], TEXTS)
    labels = spark.createDataFrame([(5, 0), (3, 1), (9, 0), (20, 0)], "doc_id long, toxic int")
    index = toxicity.fit(docs, labels)
    assert dict(zip(index.ids.tolist(), index.labels.tolist(), strict=True)) == {3: 1.0, 20: 0.0}


def test_empty_tables_and_a_very_long_text(spark):
    docs = spark.createDataFrame([(1, "bad words"), (2, "fine words"), (3, "fine " * 200_000)], TEXTS)
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    index = toxicity.fit(docs, labels)
    assert toxicity.score_toxicity(docs.limit(0), index).count() == 0
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, index).collect()}
    assert got[3].evidence == [2] and got[3].score < got[1].score
    unlabelled = toxicity.fit(docs, labels.limit(0))
    assert {(r.score, len(r.evidence)) for r in toxicity.score_toxicity(docs, unlabelled).collect()} == {(0.0, 0)}
