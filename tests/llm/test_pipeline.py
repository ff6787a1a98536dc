"""Each stage of the corpus pipeline on small made-up tables."""

import random

import pytest

import corpus_pipeline as cp

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row_key int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "s", len(t or ""), 7) for i, t, lang in rows], DOCS)


def text(rng, n=60):
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_ids_that_repeat(spark):
    rng = random.Random(5)
    a, b, c = (text(rng) for _ in range(3))
    docs = table(spark, [(1, a, "x"), (2, a + " end", "x"), (3, a, "x"), (3, b, "x"), (3, b, "x"), (4, c, "x"), (None, c, "x"), (None, None, "x")])
    got = cp.one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "", r.row_key) for r in got.collect()) == sorted([(1, a, 7), (3, b, 7), (4, c, 7), (0, c, 7), (0, "", 7)])


def test_lines_of_a_menu_leave_the_texts(spark):
    rng = random.Random(6)
    docs = table(spark, [(i, f"MENU\n{text(rng)}", "x") for i in range(12)])
    got = cp.without_boilerplate(spark, docs, "").collect()
    assert all("MENU" not in r.text and r.n_chars == len(r.text) for r in got) and len(got) == 12


def test_texts_without_a_clear_language_go(spark):
    rng = random.Random(7)
    vocabulary = {"en": "the house and some water for them".split(), "pt": "uma casa com muita gente boa aqui".split()}
    docs = table(spark, [*[(i, " ".join(rng.choices(vocabulary[lang], k=20)), lang) for i, lang in enumerate(["en", "pt"] * 20)],
                         (90, None, None), (91, "12 34", "en")])
    assert {r.doc_id for r in cp.clear_language(spark, docs, "").collect()} == set(range(40))


@pytest.mark.parametrize("name, stage", cp.STAGES)
def test_empty_tables(spark, name, stage):
    assert stage(spark, table(spark, [(1, "a", "en")]).filter("false"), "").count() == 0


def test_mix_and_tokens_keep_columns(spark):
    docs = table(spark, [(1, "one two", "en"), (2, None, None)])
    mixed = cp.mixed_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} == {1, 2}
    tokens = cp.encoded(spark, docs, "")
    assert tokens.count() == 2 and set(docs.columns) - {"text"} <= set(tokens.columns)
