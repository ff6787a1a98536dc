"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Two such words agree in the first half of the shorter one or in its last half.  Words are dealt out by
these halves, so that near words meet, and each share of them is indexed by suffix rank in both
directions (a bidirectional FM-index over the delimited words).  A search matches one half exactly, from its
delimiter inwards, and extends across the other half with one error allowed.  As it never turns, it keeps the
interval of suffix ranks of one direction only.  Counts and best candidates are summed up where they are
found; pairs of words never leave a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stage

LEAST_LETTERS = 5
LEAST_COUNT = 3
LETTERS = "[A-Za-zÀ-ÿ]+"
_SHARE = 30_000  # words that one index holds, about
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column) -> Column:
    """The runs of letters of a text, A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, _CAPITALS, _CAPITALS.lower()), F.lit(LETTERS), 0)


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(word, n)``: words of at least 5 letters that all texts together hold at least 3 times."""
    return (docs.select(F.explode(letter_runs(F.col(text_col))).alias("word"))
            .filter(F.length("word") >= LEAST_LETTERS)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= LEAST_COUNT))


class SuffixRanks:
    """Suffix-rank intervals over delimited words; extending a match to the left is two binary searches."""

    def __init__(self, words: list[str]) -> None:
        text = np.frombuffer(("\0" + "\0".join(words) + "\0").encode("utf-32-le"), dtype=np.uint32)
        self.letters, codes = np.unique(text, return_inverse=True)
        ends = np.flatnonzero(codes == 0)
        n, self.delimiters = len(text), len(ends)
        rank = codes + self.delimiters
        rank[ends] = np.arange(self.delimiters)  # each delimiter ends the comparison of suffixes
        self.places, width = np.argsort(rank, kind="stable"), 1
        while True:
            further = np.zeros(n, dtype=np.int64)
            further[:n - width] = rank[width:] + 1
            key = rank * (n + self.delimiters + len(self.letters)) + further
            self.places = np.argsort(key, kind="stable")
            key = key[self.places]
            rank = np.empty(n, dtype=np.int64)
            rank[self.places] = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))
            if rank[self.places[-1]] == n - 1:
                break
            width *= 2
        self.size = n
        self.before = np.sort(codes[self.places - 1].astype(np.int64) * n + np.arange(n))
        self.word_at = np.zeros(n, dtype=np.int64)
        self.word_at[ends[:-1] + 1] = np.arange(len(words))

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the matches with one more letter before them."""
        at = letter * self.size
        return np.searchsorted(self.before, at + low), np.searchsorted(self.before, at + high)

    def whole_words(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(match, word)`` for the matches that begin where a word begins (one at most, if words are distinct)."""
        first, last = self.extend(low, high, np.zeros(len(low), dtype=np.int64))
        found = np.flatnonzero(last > first)
        return found, self.word_at[self.places[self.before[first[found]]]]


def near_words(index: SuffixRanks, asked: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
    """``(asked, word)`` numbers of words that a replaced or an inserted letter makes of the asked ones.

    ``asked`` holds words of one length as letter numbers, last letter first; the first ``exact`` of these
    columns match exactly.  Each pair is found once.
    """
    count, length = asked.shape
    letters = np.arange(1, len(index.letters))
    low, high = np.zeros(count, dtype=np.int64), np.full(count, index.delimiters)
    for k in range(exact):
        low, high = index.extend(low, high, asked[:, k])
    nobody = np.empty(0, dtype=np.int64)
    who, erred_low, erred_high = nobody, nobody, nobody
    for k in range(exact, length + 1):
        changed = np.repeat(np.arange(count), len(letters))
        letter = np.tile(letters, count)
        new_low, new_high = index.extend(low[changed], high[changed], letter)
        other = new_high > new_low
        if k < length:  # the letter that follows anyway: no replacement, and an insertion that comes again later
            other &= letter != asked[changed, k]
        changed, new_low, new_high = changed[other], new_low[other], new_high[other]
        who = np.concatenate([who, changed])
        erred_low, erred_high = np.concatenate([erred_low, new_low]), np.concatenate([erred_high, new_high])
        if k == length:
            break
        erred_low, erred_high = index.extend(erred_low, erred_high, asked[who, k])
        alive = erred_high > erred_low
        who = np.concatenate([who[alive], changed])
        erred_low = np.concatenate([erred_low[alive], new_low])
        erred_high = np.concatenate([erred_high[alive], new_high])
        low, high = index.extend(low, high, asked[:, k])
    found, word = index.whole_words(erred_low, erred_high)
    return who[found], word


def _search(share: pa.Table) -> pa.Table:
    """Near words of one share: per word their number and the most frequent one."""
    out = []
    for tail in (False, True):
        rows = share.filter(pc.equal(share["tail"], tail))
        counts = dict(zip(rows["word"].to_pylist(), rows["n"].to_pylist(), strict=True))
        if not counts:
            continue
        words = sorted(counts)
        n = np.array([counts[w] for w in words])
        index = SuffixRanks(words if tail else [w[::-1] for w in words])
        asking = rows.filter(rows["asks"])["word"].to_pylist()
        place = {w: i for i, w in enumerate(words)}
        source, target = [], []
        for length in sorted({len(w) for w in asking}):
            group = [w for w in asking if len(w) == length]
            text = np.frombuffer("".join(group).encode("utf-32-le"), dtype=np.uint32)
            asked = np.searchsorted(index.letters, text).reshape(-1, length)
            head = length // 2
            who, word = near_words(index, asked[:, ::-1] if tail else asked, length - head if tail else head)
            for a, b in zip(who.tolist(), word.tolist(), strict=True):
                if tail and group[a][:head] == words[b][:head]:
                    continue  # the search from the first half finds this pair
                source.append(place[group[a]])
                target.append(b)
                if len(words[b]) > length:
                    source.append(b)
                    target.append(source[-2])
        if source:
            a, b = np.array(source), np.array(target)
            order = np.lexsort((b, -n[b], a))
            a, b = a[order], b[order]
            first = np.flatnonzero(np.diff(a, prepend=-1))
            out.append(pa.table({"word": [words[i] for i in a[first]], "n_near": np.diff(np.append(first, len(a))),
                                 "best": [words[i] for i in b[first]], "best_n": n[b[first]]}))
    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("best", pa.string()), ("best_n", pa.int64())])
    return pa.concat_tables([t.cast(schema) for t in out]) if out else schema.empty_table()


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following the forms of ``(word, root)`` ends, twice as far with each pass."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = stage(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "forms")
        moved = forms.filter("moved").limit(1).count()
        forms = forms.drop("moved")
        if not moved:
            return forms


def spelling_variants(words: DataFrame) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` per row of ``words(word, n)``, whose words are distinct.

    ``n_near`` counts the words one inserted, deleted or replaced letter away.  The most frequent of them (of
    equals the first in code-point order) is the word's ``form`` if it occurs at least twice as often,
    else the form is null; ``root`` is reached by following forms and is the word itself without one.
    Every word takes part, of two letters or more and of any length; rows without a word or a count
    are left out, and other columns are ignored.
    """
    words = stage(words.select(F.col("word").cast("string").alias("word"), F.col("n").cast("long").alias("n"))
                  .filter((F.length("word") > 1) & F.col("n").isNotNull()), "words")
    length = F.length("word")
    # a pair belongs to the length of its shorter word
    meets = F.explode(F.array(*[F.struct(F.lit(tail).alias("tail"), F.lit(asks).alias("asks"), (length - less).alias("shorter"))
                                for tail in (False, True) for asks, less in ((True, 0), (False, 1))]))
    head = F.floor(F.col("shorter") / 2).cast("int")
    half = F.when(F.col("tail"), F.substring("word", F.length("word") - (F.col("shorter") - head) + 1, F.length("word"))).otherwise(
        F.substring("word", F.lit(1), head))
    shares = 4 * words.count() // _SHARE + 1
    found = (words.select("word", "n", meets.alias("m")).select("word", "n", "m.*")
             .withColumn("share", F.pmod(F.xxhash64("tail", "shorter", half), F.lit(shares)))
             .groupBy("share").applyInArrow(_search, "word string, n_near long, best string, best_n long"))
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("top"))
    chosen = -F.col("top.less") >= 2 * F.col("n")
    formed = stage(words.join(near, "word", "left")
                   .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                           F.when(chosen, F.col("top.best")).alias("form"), F.when(chosen, -F.col("top.less")).alias("form_n")),
                   "near_words")
    roots = _last_forms(formed.filter("form is not null").select("word", F.col("form").alias("root")))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
