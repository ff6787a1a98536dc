"""Fuzzy passages that documents share with earlier ones, by chaining common word runs.

Each text is sampled for seeds: of every ``WINDOW`` neighbouring runs of ``SEED_WORDS`` words, the one
with the smallest hash.  Texts that share ``SEED_WORDS + WINDOW - 1`` words in a row share a seed, so
a passage is found although every eighth word of it was changed.  At first every seed is matched with
its first document only, so a passage in thousands of documents gives one match each and never all pairs.

The first document of a seed may hold no more than a part of the passage.  So runs of nearly the
shortest passage's length are sampled and matched in the same way: any unedited passage holds such a
run, and the first document with that run holds enough of the passage to be reported.

Later holders can have an edited passage that the first documents of its seeds don't have.  So two seeds
that lie ``APART`` words from each other are looked up together, and all documents with both are compared,
except those whose passage was already found in an earlier document: of two such copies neither needs the other.

Within a pair of documents, matches that go forward in both are chained.  A match adds its words, a
gap costs a part of the words skipped in either text, and a Fenwick tree over the places in the
first document finds the best match to continue from in logarithmic time.  Between its matches a
chain is aligned word by word of position, so its similarity is the share of words that lie in a
matched run.  Both ends are then extended word by word, across changed words where equal ones
follow, before the passage's length is judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texthash import mix, prefix_hashes_of, substring_hashes, word_hashes
from ledgerline.session import stage

SEED_WORDS = 5
WINDOW = 3
LONG_WINDOW = 8  # of so many neighbouring long runs, one is sampled
APART = range(17, 28)  # a passage with every eighth word changed still has two seeds so far apart
NEAR = 10  # and one after at most so many words
GAP_COST = 0.25  # for each word skipped in either text
REACH = 16  # words by which each end of a chain can be extended


def _sampled(words: np.ndarray, size: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the sampled runs of ``size`` words; none for a shorter text."""
    if len(words) < size:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int32)
    prefix = prefix_hashes_of(words)
    starts = np.arange(len(words) - size + 1)
    runs = mix(substring_hashes(prefix, starts, starts + size) + np.uint64(size))
    width = min(window, len(runs))
    windows = np.lib.stride_tricks.sliding_window_view(runs, width)
    places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return runs[places].view(np.int64), places.astype(np.int32)


def seeds(text: str | None, long_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and word positions of a text's seeds, then of its runs of ``long_words`` words.

    The position ``p`` of a long run is given as ``-1 - p``.
    """
    words = word_hashes((text or "").encode())
    short, places = _sampled(words, SEED_WORDS, WINDOW)
    long, long_places = _sampled(words, long_words, LONG_WINDOW)
    return np.concatenate((short, long)), np.concatenate((places, ~long_places))


def _seed_lister(long_words: int):
    def list_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [seeds(t.as_py(), long_words) for t in part.column(1)]
                yield pa.record_batch([pa.array(np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])),
                                       pa.array(np.concatenate([f[0] for f in found])),
                                       pa.array(np.concatenate([f[1] for f in found]))], names=["doc_id", "seed", "place"])
    return list_seeds


def _as_seeds(here: np.ndarray, there: np.ndarray, long_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct matches of ``SEED_WORDS`` words, long runs cut into such matches."""
    long = here < 0
    if not long.any():
        return here, there
    steps = np.append(np.arange(0, long_words - SEED_WORDS, WINDOW), long_words - SEED_WORDS)
    cut = [np.concatenate((x[~long], (~x[long][:, None] + steps).ravel())) for x in (here, there)]
    return tuple(np.unique(np.stack(cut), axis=1))


def chains(here: np.ndarray, there: np.ndarray) -> list[list[int]]:
    """Split matches at places ``(here, there)`` into collinear chains, best chain first."""
    order = np.lexsort((-there, here)).tolist()
    ranks = (np.unique(there, return_inverse=True)[1] + 1).tolist()
    here, there = here.tolist(), there.tolist()
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (max(ranks) + 1)
    score, before = [0.0] * len(here), [-1] * len(here)
    for i in order:
        best, at = (float("-inf"), -1), ranks[i] - 1  # best chain that ends at a smaller place there
        while at:
            best = max(best, tree[at])
            at &= at - 1
        reach = GAP_COST * (here[i] + there[i])
        gain = best[0] - reach
        score[i] = SEED_WORDS + max(0.0, gain)
        before[i] = best[1] if gain > 0 else -1
        at = ranks[i]
        while at < len(tree):
            tree[at] = max(tree[at], (score[i] + reach, i))
            at += at & -at
    free, found = [True] * len(here), []
    for i in sorted(range(len(here)), key=lambda i: (-score[i], here[i])):
        chain = []
        while i >= 0 and free[i]:
            free[i] = False
            chain.append(i)
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def seed_pairs(seed: np.ndarray, place: np.ndarray, several: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys and both places of seeds ``APART`` words from each other; each document's keys once, by document.

    The upper half of a place numbers its document.  All seeds given occur in another document.  Only stretches that
    are long enough for a passage count, and of the two seeds one that ``several`` other documents have.
    """
    if not len(place):
        return place, place, place
    order = np.argsort(place)
    seed, place, several = seed[order].astype(np.int64), place[order], several[order]
    cuts = np.flatnonzero(np.diff(place) > NEAR) + 1
    first, last = np.append(0, cuts), np.append(cuts, len(place)) - 1
    dense = np.repeat(place[last] - place[first] >= APART[0], last - first + 1)
    seed, place, several = seed[dense], place[dense], several[dense]
    low, high = np.searchsorted(place, place + APART[0]), np.searchsorted(place, place + APART[-1], side="right")
    n = high - low
    a = np.repeat(np.arange(len(place)), n)
    b = np.arange(len(a)) + np.repeat(low - np.cumsum(n) + n, n)
    wanted = several[a] | several[b]
    a, b = a[wanted], b[wanted]
    keys, docs = (seed[a] << 32) ^ seed[b], place[a] >> 32
    order = np.lexsort((keys, docs))
    keys, docs, a, b = keys[order], docs[order], a[order], b[order]
    new = np.append(True, (np.diff(keys) != 0) | (np.diff(docs) != 0))[:len(keys)]
    return keys[new], place[a[new]], place[b[new]]


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the words before each listed place, nearest first, and of those after it."""
    for batch in batches:
        for at in range(batch.num_rows):
            words = word_hashes((batch.column(1)[at].as_py() or "").encode()).view(np.int64)
            start, stop = (batch.column(2)[at].values.field(i).to_numpy() for i in range(2))
            yield pa.record_batch([pa.array(np.full(len(start), batch.column(0)[at].as_py())), pa.array(start), pa.array(stop),
                                   pa.array([words[max(0, x - REACH):x][::-1] for x in start], pa.list_(pa.int64())),
                                   pa.array([words[x:x + REACH] for x in stop], pa.list_(pa.int64()))],
                                  names=["id", "from", "to", "before", "after"])


def extension(here: np.ndarray, there: np.ndarray) -> tuple[int, int]:
    """Words to extend by, and how many of them are equal: the most equal words less changed ones."""
    n = min(len(here), len(there))
    equal = here[:n] == there[:n]
    gain = np.cumsum(np.where(equal, 1, -1))
    if not n or gain.max() <= 0:
        return 0, 0
    by = int(gain.argmax()) + 1
    return by, int(equal[:by].sum())


PLACES = ["doc_id", "source_id", "start", "stop", "source_start", "source_stop"]


def _chained(doc: int, source: int, here: np.ndarray, there: np.ndarray, least: int) -> list[tuple[int, ...]]:
    """Places of the chains of ``least`` words or more between two documents, and their words in matches."""
    rows = []
    for chain in chains(here, there):
        x, y = here[chain], there[chain]
        if int(x[-1] - x[0]) + SEED_WORDS >= least:
            matched = int(np.minimum(np.minimum(np.diff(x), np.diff(y)), SEED_WORDS).sum()) + SEED_WORDS
            rows.append((doc, source, int(x[0]), int(x[-1]) + SEED_WORDS, int(y[0]), int(y[-1]) + SEED_WORDS, matched))
    return rows


def _first_linker(long_words: int, min_words: int, least: int):
    """Chains with the first documents of a document's seeds, then its pairs of seeds.

    A pair's ``source_id`` is the earlier document in which its passage was found, or else its own document.
    """
    def chained(docs: np.ndarray, of: np.ndarray, source: np.ndarray, here: np.ndarray, there: np.ndarray) -> Iterator[tuple]:
        order = np.lexsort((source, of))
        of, source, here, there = of[order], source[order], here[order], there[order]
        starts = np.flatnonzero(np.append(True, (np.diff(source) != 0) | (np.diff(of) != 0)))
        begin = np.where(here < 0, ~here, here)
        end = begin + np.where(here < 0, long_words, SEED_WORDS)
        enough = np.maximum.reduceat(end, starts) - np.minimum.reduceat(begin, starts) >= least
        for x, y in zip(starts[enough].tolist(), np.append(starts[1:], len(here))[enough].tolist(), strict=True):
            for row in _chained(int(docs[of[x]]), int(source[x]), *_as_seeds(here[x:y], there[x:y], long_words), least):
                yield int(of[x]), row

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (batch.slice(at, 500) for batch in batches for at in range(0, batch.num_rows, 500)):
            docs, lists = part.column(0).to_numpy(), part.column(1)
            of = np.repeat(np.arange(len(docs)), pc.list_value_length(lists).to_numpy())
            source, place, there, seed, several = (c.to_numpy(zero_copy_only=False) for c in lists.flatten().flatten())
            earlier, short = source < docs[of], place >= 0
            found = list(chained(docs, of[earlier], source[earlier], place[earlier], there[earlier])) if earlier.any() else []
            keys, a, b = seed_pairs(seed[short], (of[short] << 32) + place[short], several[short])
            copied = np.sort((of[~short] << 32) + ~place[~short])
            if len(copied):  # what lies within a copied run is found through the run's first document
                run = copied[np.maximum(np.searchsorted(copied, a, side="right") - 1, 0)]
                own = (a < run) | (b + SEED_WORDS > run + long_words)
                keys, a, b = keys[own], a[own], b[own]
            of = a >> 32
            a, b, found_in = a - (of << 32), b - (of << 32), docs[of]
            for i, (_, earlier_doc, x0, x1, *_) in found:
                if x1 - x0 >= min_words:
                    x, y = np.searchsorted(of, (i, i + 1))
                    found_in[x:y][(a[x:y] >= x0) & (b[x:y] + SEED_WORDS <= x1)] = earlier_doc
            none = pa.nulls(len(keys), pa.int64())
            pairs = [*map(pa.array, (docs[of], found_in, a, b)), none, none, none, pa.array(keys)]
            linked = [*(pa.array([row[i] for _, row in found], pa.int64()) for i in range(7)), pa.nulls(len(found), pa.int64())]
            yield pa.record_batch([pa.concat_arrays(c) for c in zip(linked, pairs, strict=True)], names=[*PLACES, "matched", "key"])
    return link


def _later_linker(least: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, source, cell in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
                a, b, there_a, there_b = (cell.values.field(i).to_numpy() for i in range(4))
                here, there = np.unique(np.stack((np.append(a, b), np.append(there_a, there_b))), axis=1)
                rows += _chained(doc, source, here, there, least)
            yield pa.record_batch([pa.array([r[i] for r in rows], pa.int64()) for i in range(7)], names=[*PLACES, "matched"])
    return link


def _later_holders(pairs: DataFrame) -> DataFrame:
    """Places that two documents have in common, by document and earlier document.

    One of the two has its passage from no earlier document, so a group of copies is never compared with itself.
    """
    same_key = Window.partitionBy("key")
    shared = (pairs.withColumns({"low": F.min("doc_id").over(same_key), "high": F.max("doc_id").over(same_key)})
              .filter("low < high").select("key", F.struct(F.col("doc_id").alias("id"), F.col("source_id").alias("found_in"),
                                                           F.col("start").alias("a"), F.col("stop").alias("b")).alias("x")))
    other = shared.withColumnRenamed("x", "y")
    return (shared.filter("x.found_in = x.id").join(other, "key")
            .filter("x.id > y.id or x.id < y.id and y.found_in < y.id")
            .select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).filter("x.found_in != y.id")
            .groupBy(F.col("x.id").alias("doc_id"), F.col("y.id").alias("source_id"))
            .agg(F.collect_list(F.struct("x.a", "x.b", F.col("y.a").alias("there_a"), F.col("y.b").alias("there_b"))).alias("places")))


def _extender(min_words: int):
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            rows = []
            for doc, source, x0, x1, y0, y1, matched, later, before, after, before_there, after_there in zip(*columns, strict=True):
                (left, more), (right, most) = extension(before, before_there), extension(after, after_there)
                x0, x1, y0, y1 = x0 - left, x1 + right, y0 - left, y1 + right
                if x1 - x0 >= min_words:
                    rows.append((doc, source, x0, x1, y0, y1, (matched + more + most) / max(x1 - x0, y1 - y0), later))
            kinds = [pa.int64()] * 6 + [pa.float64(), pa.bool_()]
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                  names=[*PLACES, "similarity", "later"])
    return extend


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """One row per passage of a document that an earlier document holds too, perhaps with edits.

    Columns: ``doc_id``, ``source_id`` (the earlier document), first and past-the-end word in both
    (``start``, ``stop``, ``source_start``, ``source_stop``) and ``similarity`` (0 to 1).  A passage has
    at least ``min_words`` words, changed ones between equal ones included.  Texts are whole, ASCII
    case is ignored; null or short texts have no passages, and rows without an id are left out.
    """
    long_words = max(SEED_WORDS, min_words - LONG_WINDOW + 1)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    # what differs between neighbouring rows lies side by side, so that shuffled rows compress better
    listed = texts.filter("doc_id is not null").mapInArrow(_seed_lister(long_words), "doc_id long, seed long, place int")
    same_seed = Window.partitionBy("seed")  # one shuffle serves all three
    source_place = F.min(F.when(F.col("doc_id") == F.col("source_id"), F.col("place"))).over(same_seed)
    between = F.max(F.when(F.col("doc_id") < F.col("last_id"), F.col("doc_id"))).over(same_seed)
    matches = (listed.withColumns({"source_id": F.min("doc_id").over(same_seed), "last_id": F.max("doc_id").over(same_seed)})
               .filter("source_id < last_id").withColumns({"source_place": source_place, "several": between > F.col("source_id")})
               .filter("doc_id > source_id or place >= 0").withColumn("seed", F.expr("cast(seed & 2147483647 as int)")).groupBy("doc_id")
               .agg(F.collect_list(F.struct("source_id", "place", "source_place", "seed", "several")).alias("matches")))
    least = min_words - 2 * REACH
    columns = ", ".join(f"{c} long" for c in [*PLACES, "matched"])
    first = stage(matches.mapInArrow(_first_linker(long_words, min_words, least), columns + ", key long"), "chains", free_shuffles=True)
    later = _later_holders(first.filter("key is not null")).mapInArrow(_later_linker(least), columns)
    linked = (first.filter("key is null").drop("key").withColumn("later", F.lit(False))
              .union(stage(later, "later_chains", free_shuffles=True).withColumn("later", F.lit(True))))
    places = (linked.select("doc_id", "start", "stop")
              .union(linked.select("source_id", "source_start", "source_stop")).distinct()
              .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("places")))
    around = stage(texts.join(places, "doc_id").select("doc_id", "text", "places")
                   .mapInArrow(_surroundings, "id long, from long, to long, before array<long>, after array<long>")
                   .dropDuplicates(["id", "from", "to"]), "surroundings", free_shuffles=True)
    there = around.select(*[F.col(c).alias(f"{c}_there") for c in around.columns])
    ends = (linked.join(around, [F.col("doc_id") == F.col("id"), F.col("start") == F.col("from"), F.col("stop") == F.col("to")])
            .join(there, [F.col("source_id") == F.col("id_there"), F.col("source_start") == F.col("from_there"),
                          F.col("source_stop") == F.col("to_there")])
            .select(*PLACES, "matched", "later", "before", "after", "before_there", "after_there"))
    found = ends.mapInArrow(_extender(min_words), ", ".join(f"{c} long" for c in PLACES) + ", similarity double, later boolean")
    known = F.collect_list(F.when(~F.col("later"), F.struct("start", "stop"))).over(Window.partitionBy("doc_id", "source_id"))
    return (found.withColumn("known", known)
            .filter(~F.col("later") | ~F.exists("known", lambda x: (x["start"] < F.col("stop")) & (F.col("start") < x["stop"])))
            .select(*PLACES, "similarity"))
