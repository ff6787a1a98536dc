"""Vector operators against brute force on small made-up tables."""

import numpy as np

from ledgerline.llm.embedding_dedup import near_duplicate_vectors
from ledgerline.llm.top_k import top_inner_products, whole_components
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_vectors():
    """Random vectors, groups of close ones, exact copies, and unusable ones at the end."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    vectors = [c + rng.normal(size=16) * rng.choice([0, 0.05, 0.2]) for c in centres for _ in range(8)]
    rows = [(i, [float(np.float32(x)) for x in v], i % 3) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    return rows, [(1000 + 50 * i, v, 1) for i, v in enumerate(odd)] + [(2001, rows[0][1], None)]


def test_top_k_equals_sorting_all_products(spark):
    rows, odd = made_up_vectors()
    df = spark.createDataFrame(rows + odd, SCHEMA).select("vec_id", whole_components(F.col("embedding"), 256).alias("items"))
    got = top_inner_products(df, df.filter("vec_id % 50 = 0"), 5).collect()
    usable = [*rows, odd[1], odd[-1]]
    items = np.floor(256 * np.array([r[1] for r in usable])).astype(int)
    ids, want = np.array([r[0] for r in usable]), set()
    for i in np.flatnonzero(ids % 50 == 0):
        scores = items @ items[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        want |= {(int(ids[i]), k + 1, int(ids[j]), int(scores[j])) for k, j in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_near_duplicate_vectors_equal_all_pairs(spark):
    rows, odd = made_up_vectors()
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    vectors = np.array([r[1] for r in rows])
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    labels = np.array([r[2] for r in rows])
    links = (units @ units.T >= 0.93) & (labels[:, None] == labels)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.where(links, group[None, :], len(rows)).min(axis=1)
    assert [got[i].n_links for i in range(len(rows))] == (links.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(rows))] == group.tolist()
    assert all(got[r[0]].n_links == 0 and got[r[0]].kept for r in odd)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    items = empty.select("vec_id", whole_components(F.col("embedding"), 256).alias("items"))
    assert near_duplicate_vectors(empty).count() == 0 and top_inner_products(items, items, 5).count() == 0
