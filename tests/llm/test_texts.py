"""Text operators on small made-up tables with nulls, blanks, ties, repeats and long texts."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerline.llm import bpe, language_id, line_dedup, minhash_dedup, passages, source_mixing, substring_dedup, toxicity
from ledgerline.llm.texthash import shingle_set

DOCS = "doc_id long, text string, lang string, source string, score int, label string"


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n)]


def table(spark, texts, sources=None):
    """Made-up documents; the last columns have names that operators use themselves."""
    rows = [(i, t, "en", (sources or ["s"] * len(texts))[i], 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    """Exact copies, edited copies, shared passages, blanks and one very long text."""
    rng = random.Random(3)
    out = [None, "", " \n ", "one", "ONE", "one two", "öß é", "a" * 3000]
    for _ in range(6):
        base = words(rng, 120)
        out += [" ".join(base)] * 2
        for edits in (1, 4, 9, 14, 25):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
            out.append(" ".join(copy))
    shared = " ".join(words(rng, 70))
    out += [" ".join(words(rng, 40)) + " " + shared + " " + " ".join(words(rng, 40)) for _ in range(8)]
    out.append(" ".join(words(rng, 30_000)))
    out.append("tick " * 400)
    return out


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(spark, texts, size):
    sets = [set(shingle_set(t, size).tolist()) for t in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r for r in minhash_dedup.near_duplicates(table(spark, texts), shingle_words=size).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert [got[i].kept for i in range(len(texts))] == [g == i for i, g in enumerate(group)]
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_repeated_bytes_match_a_scan_of_all_strings(spark, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        want[i] = (len(data), sum(gone), bytes(c for c, g in zip(data, gone, strict=True) if not g))
    got = substring_dedup.remove_repeats(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in got} == want


def test_shared_passages_are_found_and_clean_texts_left_alone(spark, texts):
    got = passages.shared_passages(table(spark, texts)).collect()
    first = next(i for i in range(len(texts)) if i > 49 and texts[i])
    later = {r.doc_id for r in got if r.source_id == first}
    assert later == set(range(first + 1, first + 8))
    assert all(30 <= r.start <= 48 and r.stop - r.start <= 70 for r in got if r.source_id == first)
    assert not {r.doc_id for r in got} & {*range(9), len(texts) - 2, len(texts) - 1}


def test_passages_whose_halves_are_older_are_found(spark):
    rng = random.Random(11)
    shared = words(rng, 60)
    around = [words(rng, 30) for _ in range(8)]
    middles = [shared[:30], shared[30:], shared, shared]
    docs = [" ".join(around[2 * i] + middle + around[2 * i + 1]) for i, middle in enumerate(middles)]
    got = passages.shared_passages(table(spark, docs)).collect()
    assert [(r.doc_id, r.source_id) for r in got] == [(3, 2)]
    assert (got[0].start, got[0].stop) == (30, 90)


def longest_alike(a, b):
    """Words of the longest stretch, at one distance in both texts, with single changed words at most."""
    best = 0
    for shift in range(-len(b), len(a)):
        begin, last = None, None
        for i in range(max(0, shift), min(len(a), len(b) + shift)):
            if a[i] == b[i - shift]:
                begin = i if begin is None or i - last > 2 else begin
                last = i
                best = max(best, i - begin + 1)
    return best


def test_edited_passages_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(13)
    docs = []  # made-up words, some changed on purpose for this test
    for every, length in [(8, 60), (10, 60), (12, 60), (43, 51), (99, 50), (99, 48), (8, 40), (99, 30)] * 3:
        shared = words(rng, length, "abcdefghijklmnop")
        edited = ["changed" + str(rng.random()) if i % every == every - 1 else w for i, w in enumerate(shared)]
        for middle in (shared, edited):
            docs.append(words(rng, 30, "abcdefghijklmnop") + middle + words(rng, 30, "abcdefghijklmnop"))
    want = {(b, a) for b in range(len(docs)) for a in range(b) if longest_alike(docs[a], docs[b]) >= 50}
    got = passages.shared_passages(table(spark, [" ".join(d) for d in docs])).collect()
    assert len(want) == 15 and {(r.doc_id, r.source_id) for r in got} == want


def test_edited_passages_of_later_holders_are_found(spark):
    rng = random.Random(17)
    docs = []  # made-up words; older documents hold all parts of each passage, but too short ones to be reported
    for _ in range(4):
        shared = words(rng, 64, "abcdefghijklmnop")
        edited = ["changed" + str(rng.random()) if i % 8 == 7 else w for i, w in enumerate(shared)]
        for middle in (*(shared[i:i + 16] for i in range(0, 64, 8)), shared, edited):
            docs.append(words(rng, 30, "abcdefghijklmnop") + middle + words(rng, 30, "abcdefghijklmnop"))
    want = {(b, a) for b in range(len(docs)) for a in range(b) if longest_alike(docs[a], docs[b]) >= 50}
    got = passages.shared_passages(table(spark, [" ".join(d) for d in docs])).collect()
    assert len(want) == 4 and sorted((r.doc_id, r.source_id) for r in got) == sorted(want)


def test_encoding_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(5)
    texts = [None, "", "Hello World's DON'T", "x<|endoftext|>y <|ENDOFTEXT|>", "ΑΣ İß é ① 漢字12", "a\x1cb c\x00", "ab" * 4000]
    texts += ["".join(rng.choices("abcdeinthr' ,.!1éΣßI漢\n\t́", k=60)) for _ in range(300)]
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe.encode_texts(table(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[i].n_tokens, got[i].ids) == (len(ids), " ".join(map(str, ids)))
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)


def test_only_tokens_that_end_at_a_place_are_tried():
    encoder = bpe.TrieEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(17)
    some = {"".join(rng.choices("abcdeinthr", k=rng.randint(1, 12))) for _ in range(300)}
    want = {w: encoder.merged([*w[:-1], w[-1] + encoder.end]) for w in some}
    assert encoder.encode_words(some) == want
    encoder.ids = {}  # what can end at each place is known by now, so the vocabulary isn't searched again
    assert encoder.encode_words(some) == want


def test_languages_of_held_out_texts(spark):
    rng = random.Random(7)
    letters = {"xx": "aeioulmnr", "yy": "stkpgdaeu"}
    rows = [(i, " ".join(words(rng, 40, letters[lang])), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 %", "yy"), (902, "ab", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs.filter("doc_id < 60 or doc_id >= 900"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert len(got) == 123 and all(0 <= r.lang_score <= 1 for r in got.values())
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[60:]) >= 58
    assert got[900].lang_pred == got[901].lang_pred == "und"


def test_boilerplate_lines_leave_only_their_own_site(spark):
    pages = [f"MENU\nown line {i}\n\nend {i}" for i in range(20)] + [f"MENU\nother {i}" for i in range(2)] + ["copy\nof a page"] * 30
    sites = ["a"] * 20 + [None] * 2 + ["a"] * 30
    got = {r.doc_id: r for r in line_dedup.remove_boilerplate(table(spark, [*pages, None], [*sites, "a"])).collect()}
    assert got[3].text == "own line 3\n\nend 3" and got[3].lines_removed == 1
    assert got[20].text == "other 0" and got[20].lines_removed == 1  # two pages make a site
    assert got[40].text == pages[40]  # a page stored thirty times is one page
    assert got[52].text is None and len(got) == 53


def test_small_sites_lose_their_boilerplate(spark):
    pages = [f"own text of page {i}\nFOOTER" for i in range(4)] + [f"text {i}" + "\nNOTICE" * (i < 7) for i in range(50)]
    got = line_dedup.remove_boilerplate(table(spark, pages, ["small"] * 4 + ["large"] * 50)).collect()
    assert {r.doc_id for r in got if r.lines_removed} == set(range(11))


@pytest.mark.parametrize("own", [1, 4, 12])
def test_menus_go_whatever_their_share_of_a_page(spark, own):
    menu = [f"menu entry {i} of the site" for i in range(8)]
    texts = ["\n".join(f"page {i} says {j} by itself" for j in range(own)) for i in range(60)]
    docs = table(spark, ["\n".join([*menu, t]) for t in texts]).withColumnRenamed("label", "_flags")
    got = line_dedup.remove_boilerplate(docs).collect()
    assert {r.doc_id: (r.text, r.lines_removed, r._flags) for r in got} == {i: (t, 8, "x") for i, t in enumerate(texts)}


def test_lines_of_edited_copies_are_no_boilerplate(spark):
    rng = random.Random(17)
    page = [" ".join(words(rng, 12)) for _ in range(8)]
    copies = []
    for i in range(40):  # made-up copies, each changed in one line for this test
        copies.append("\n".join([*page[:i % 8], f"edited line {i} " + page[i % 8], *page[i % 8 + 1:], "FOOTER"]))
    others = ["\n".join([*(" ".join(words(rng, 12)) for _ in range(4)), "FOOTER"]) for _ in range(60)]
    got = {r.doc_id: r.text for r in line_dedup.remove_boilerplate(table(spark, copies + others)).collect()}
    assert got == {i: text.removesuffix("\nFOOTER") for i, text in enumerate(copies + others)}


def test_mix_meets_targets(spark):
    texts = ["w " * 10] * 600 + ["w " * 10] * 300 + ["w " * 10] * 40 + [None]
    sources = ["a"] * 600 + ["b"] * 300 + ["c"] * 40 + [None]
    rows = source_mixing.with_copies(table(spark, texts, sources)).select("source", "mix.*").collect()
    target = {r.source: r.target for r in rows}
    # c stops at three times its 400 words; a and b share the other 8,200 as 1 to 2, and source null is empty
    assert target["c"] == 1200 and target[None] == 0
    assert abs(target["a"] - 8200 / 3) < 1e-6 and abs(target["b"] - 16400 / 3) < 1e-6
    for source in "abc":
        taken = sum(r["size"] * r.copies for r in rows if r.source == source)
        assert abs(taken - target[source]) < 0.15 * target[source]
    mixed = source_mixing.mix_sources(table(spark, texts, sources))
    assert mixed.columns == table(spark, ["x"]).columns and mixed.count() == sum(r.copies for r in rows)


def test_small_sources_meet_their_targets(spark):
    rng = random.Random(4)
    sizes = [[rng.choice([20, 60, 200, 400]) for _ in range(50)] for _ in range(20)]
    rows = [("w " * n, f"s{i:02}") for i, source in enumerate(sizes) for n in source]
    docs = table(spark, *zip(*rows, strict=True))
    got = source_mixing.with_copies(docs).select("doc_id", "source", "mix.*").collect()
    assert sorted(got) == sorted(source_mixing.with_copies(docs).select("doc_id", "source", "mix.*").collect())
    # targets by sharing out again and again what sources at three times their size can't take
    left, targets, open_ = float(sum(map(sum, sizes))), {}, dict(enumerate(map(sum, sizes)))
    while open_:
        level = left / sum(i % 3 + 1 for i in open_)
        full = [i for i, size in open_.items() if level * (i % 3 + 1) > 3 * size]
        for i in full or list(open_):
            targets[i] = 3.0 * open_[i] if full else level * (i % 3 + 1)
            left -= targets[i] if full else 0
            del open_[i]
    for i, target in targets.items():
        mine = [r for r in got if r.source == f"s{i:02}"]
        taken = sum(r["size"] * r.copies for r in mine)
        assert mine[0].target == pytest.approx(target)
        assert abs(taken - target) <= max(0.05 * target, 400)


def test_word_scores_sum_all_segmentations():
    rng = np.random.default_rng(2)
    names = ["a", "b", "ab", "ba", "abab", "aabbaabbaabbaabb"]
    starts, prefix = language_id._word_table(names)
    hashes = language_id.substring_hashes(prefix, starts[:-1], starts[1:])
    order = np.argsort(hashes)
    chances = rng.random((len(names) + 2, 2))
    chances[-2] = 0
    by_name = {names[i]: chances[place] for place, i in enumerate(order)}

    def total(word):
        if not word:
            return np.ones(2)
        pieces = [word[:n] for n in range(1, len(word) + 1)]
        return sum(by_name.get(p, chances[-1] if len(p) == 1 else 0) * total(word[len(p):]) for p in pieces if p in by_name or len(p) == 1)

    words_ = ["a", "ab", "abc", "babab", "aabbaabbaabbaabb", "caabbaabbaabbaabba", "b"]
    got = language_id.word_scores(words_, language_id.LanguageModel(["x", "y"], hashes[order], chances))
    assert np.allclose(got, [np.log(total(w)) for w in words_])


def test_without_labelled_texts_languages_are_undetermined(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, ["some words", None])
    model = language_id.train(docs.filter("false"), vocabulary)
    assert {(r.lang_pred, r.lang_score) for r in language_id.identify(docs, model).collect()} == {("und", 0.0)}
    assert language_id.identify(docs.filter("false"), language_id.train(docs, vocabulary)).count() == 0


def test_toxic_texts_are_found_by_their_neighbours(spark):
    rng = random.Random(9)
    marked = ["badword", "worseword", "worstword"]  # stand-ins for abusive words
    rows = []
    for i in range(300):
        toxic = int(i % 4 == 0)
        text = words(rng, 60) + (rng.sample(marked, 2) if toxic else [])
        rng.shuffle(text)
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", 1)], "doc_id long, text string, toxic int")
    index = toxicity.fit(docs.select("doc_id", "text"), docs.filter("doc_id < 200").select("doc_id", "toxic"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, index).collect()}
    assert all((got[i].score >= 0.5) == bool(toxic) for i, _, toxic in rows[200:])
    assert all(e < 200 for e in got[204].evidence) and got[900].score == got[901].score == pytest.approx(0.25, abs=0.02)


def test_rare_toxic_words_are_evidence(spark):
    rng = random.Random(15)
    rows = []
    for i in range(420):
        # stand-ins for abusive words, each in two examples and one text to score
        marked = [f"badword{'abcdefghijklmnopqrst'[i // 21]}"] * 3 if i % 21 in (0, 7, 14) else []
        rows.append((i, " ".join(words(rng, 40) + marked), int(bool(marked)), i % 21 == 14))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, held boolean")
    index = toxicity.fit(docs, docs.filter("not held").select("doc_id", "toxic"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs.filter("held"), index).collect()}
    assert len(got) == 20
    assert all({i - 14, i - 7} <= set(r.evidence[:2]) for i, r in got.items())


def test_empty_tables(spark):
    empty = table(spark, ["x"]).limit(0)
    for run in (minhash_dedup.near_duplicates, substring_dedup.remove_repeats, passages.shared_passages,
                line_dedup.remove_boilerplate, source_mixing.mix_sources):
        assert run(empty).count() == 0


def test_digest_is_that_of_the_kept_bytes(spark):
    got = substring_dedup.remove_repeats(table(spark, ["é", None]), digest=True).orderBy("doc_id").collect()
    assert [r.kept_sha256 for r in got] == [hashlib.sha256(t).hexdigest() for t in ("é".encode(), b"")]
