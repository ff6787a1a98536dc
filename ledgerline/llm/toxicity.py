"""Toxicity scores from the nearest labelled examples under a weighted TF-IDF cosine.

A bounded sample of labelled documents serves as examples, and all their terms form the vocabulary.
Terms count the more, the less often documents hold them and the more their frequency differs between
the labels: cosines over plain TF-IDF find texts on the same subject, toxic or not.  Examples lie
in blocks with the largest weight of every term, so a query knows how close a block can come at best
and skips those that can't improve its nearest examples.  Terms that many examples hold lie in full rows
instead, and one matrix product adds them up for a whole batch of texts before any block is looked at.  The
result is exact.  The nearest examples vote with their cosine, against a small weight for the overall
share of toxic examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texthash import letter_runs
from ledgerline.session import stage

SAMPLE_DOCS = 8000
NEIGHBOURS = 15
PRIOR_WEIGHT = 0.5
_BLOCK = 256
_COMMON = 16  # a term that one in so many examples holds has a full row
_BATCH = 500
_LEAST_TIE = 0.01  # so that texts without any term tied to the labels can be compared


def _joined_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``[start, stop)``, one range after the other."""
    sizes = stops - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class BlockMaxIndex:
    """Exact nearest examples by cosine.  ``rows``: per example its terms' numbers and counts."""

    def __init__(self, terms: list[str], importance: np.ndarray, ids: list[int], labels: list[int],
                 rows: list[tuple[np.ndarray, np.ndarray]], prior: float) -> None:
        self.terms, self.importance, self.prior = terms, importance, prior
        order = sorted(range(len(rows)), key=lambda i: (rows[i][0].tolist(), ids[i]))  # alike examples side by side
        self.ids, self.labels = np.array(ids, dtype=np.int64)[order], np.array(labels, dtype=float)[order]
        rows = [rows[i] for i in order]
        term = np.concatenate([r[0] for r in rows] or [np.empty(0, dtype=np.int64)])
        place = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r[0]) for r in rows])
        weight = np.concatenate([self.weights(*r) for r in rows] or [np.empty(0)])
        by_term = np.argsort(term, kind="stable")
        term, self.places, self.held = term[by_term], place[by_term], weight[by_term].astype(np.float32)
        # a cell is one term in one block: its examples lie side by side
        cell = term.astype(np.int64) * (len(rows) // _BLOCK + 1) + self.places // _BLOCK
        self.cells = np.append(np.flatnonzero(np.diff(cell, prepend=-1)), len(cell))
        begins = self.cells[:-1]
        self.cell_blocks = self.places[begins] // _BLOCK
        self.most = np.maximum.reduceat(self.held, begins) if len(begins) else np.empty(0)
        self.term_cells = np.searchsorted(term[begins], np.arange(len(terms) + 1))

    def weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Normalised weights of a text's terms."""
        raw = (1 + np.log(counts)) * self.importance[terms]
        return raw / np.sqrt((raw * raw).sum())

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """Each term's row among the common terms (-1: none), and these rows: the term's weight in every example.

        The last block is filled up with zeros.  Rows are made where they are used, not sent with the index.
        """
        begins = self.cells[self.term_cells]
        held_by = np.diff(begins)
        terms = np.flatnonzero(held_by * _COMMON >= len(self.ids)) if len(self.ids) else np.empty(0, dtype=np.int64)
        number = np.full(len(self.terms), -1)
        number[terms] = np.arange(len(terms))
        rows = np.zeros((len(terms), -(-len(self.ids) // _BLOCK) * _BLOCK))
        at = _joined_ranges(begins[terms], begins[terms + 1])
        rows[np.repeat(number[terms], held_by[terms]), self.places[at]] = self.held[at]
        return number, rows

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text, places and cosines of the ``k`` nearest examples with any term in common, nearest first."""
        number, rows = self.common
        weights = [self.weights(*text) for text in texts]
        queries = np.zeros((len(texts), len(rows)))
        for query, (terms, _), weight in zip(queries, texts, weights, strict=True):
            at = number[terms]
            query[at[at >= 0]] = weight[at >= 0]
        return [self._nearest(terms[number[terms] < 0], weight[number[terms] < 0], cosines, k)
                for (terms, _), weight, cosines in zip(texts, weights, queries @ rows, strict=True)]

    def _nearest(self, terms: np.ndarray, weights: np.ndarray, cosines: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Add the rarer ``terms`` to what common terms gave every example, and pick the nearest."""
        starts, stops = self.term_cells[terms], self.term_cells[terms + 1]
        cells = _joined_ranges(starts, stops)
        query = np.repeat(weights, stops - starts)
        blocks = self.cell_blocks[cells]
        bounds = cosines.reshape(-1, _BLOCK).max(axis=1) + np.bincount(blocks, query * self.most[cells], minlength=len(cosines) // _BLOCK)
        least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0.0  # cosines can only grow
        at = (bounds >= least - 1e-6)[blocks]
        begins, ends = self.cells[cells[at]], self.cells[cells[at] + 1]
        held = _joined_ranges(begins, ends)
        cosines += np.bincount(self.places[held], np.repeat(query[at], ends - begins) * self.held[held], minlength=len(cosines))
        least = np.partition(cosines, -k)[-k] if len(cosines) > k else 0.0
        found = np.flatnonzero(cosines > max(0.0, least - 1e-6))
        best = found[np.lexsort((self.ids[found], -cosines[found].round(6)))[:k]]
        return best, cosines[best]

    def score(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[float, list[int]]]:
        """Per text, the share of toxic votes and the examples that voted."""
        out = [(self.prior, [])] * len(texts)
        known = [i for i, (terms, _) in enumerate(texts) if len(terms)]
        for i, (places, cosines) in zip(known, self.nearest([texts[i] for i in known], NEIGHBOURS), strict=True):
            votes = cosines @ self.labels[places] + PRIOR_WEIGHT * self.prior
            out[i] = float(votes / (cosines.sum() + PRIOR_WEIGHT)), self.ids[places].tolist()
        return out


def _term_counts(texts: pa.Array, terms: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text, the numbers of the vocabulary's terms it holds and how often."""
    words, begins = letter_runs(texts)
    numbers = pc.fill_null(pc.index_in(words.dictionary, value_set=terms), -1).to_numpy(zero_copy_only=False)
    found = numbers[words.indices.to_numpy()]
    at = np.flatnonzero(found >= 0)
    cuts = np.searchsorted(at, begins)
    return [np.unique(found[at[a:b]], return_counts=True) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _document_frequencies(texts: DataFrame, terms: pa.Array) -> np.ndarray:
    """How many texts hold each term, and last the number of texts."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(terms) + 1, dtype=np.int64)
        for batch in batches:
            seen[-1] += batch.num_rows
            for at in range(0, batch.num_rows, _BATCH):
                for held, _ in _term_counts(batch.column(0).slice(at, _BATCH), terms):
                    seen[held] += 1
        used = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(used), pa.array(seen[used])], names=["term", "n"])

    found = texts.mapInArrow(tally, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(len(terms) + 1, dtype=np.int64)
    out[found["term"].to_numpy()] = found["n"].to_numpy()
    return out


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> BlockMaxIndex:
    """An index of at most about ``sample_docs`` labelled documents, picked by a hash of their ids.

    Rows without an id, text or label are left out.  Equal texts count once, with the label of the smallest
    id (toxic, if that id has both labels).  What reaches the
    driver is the sampled examples' terms and counts.  Document frequencies come from all of ``docs``.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna()
    share = min(1.0, sample_docs / max(1, labels.count()))
    draw = F.pmod(F.xxhash64("id", F.lit("toxicity")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = F.broadcast(labels.filter(draw < share))  # no more rows than the sample size allows
    examples = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna().join(sample, "id")
                .groupBy("text").agg(F.min(F.struct("id", (-F.col("label")).alias("clean"))).alias("row"))
                .select("row.id", (-F.col("row.clean")).alias("label"), "text"))
    examples = stage(examples, "examples")
    totals = examples.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("toxic")).first()
    n, toxic = totals["n"], totals["toxic"]
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
    used = (examples.select("label", F.explode(words).alias("term")).groupBy("term")
            .agg(F.count(F.lit(1)).alias("df"), F.sum("label").alias("hits")))

    def part(seen, among, share_of):  # one cell of the likelihood ratio
        return F.when(seen > 0, seen * F.log(seen / F.greatest(share_of * among / F.lit(max(n, 1)), F.lit(1e-9)))).otherwise(F.lit(0.0))

    df, hits = F.col("df"), F.col("hits")
    ratio = 2 * (part(hits, F.lit(toxic), df) + part(df - hits, F.lit(n - toxic), df)
                 + part(toxic - hits, F.lit(toxic), n - df) + part(n - toxic - df + hits, F.lit(n - toxic), n - df))
    vocabulary = (used.select("term", F.greatest(ratio, F.lit(_LEAST_TIE)).alias("ratio"))
                  .orderBy(F.desc("ratio"), "term").toArrow())
    value_set = vocabulary["term"].combine_chunks()
    seen = _document_frequencies(docs.select(F.col(text_col).cast("string")).dropna(), value_set)
    importance = np.log1p(seen[-1] / np.maximum(seen[:-1], 1)) * np.sqrt(vocabulary["ratio"].to_numpy())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _term_counts(batch.column(2), value_set)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array([r[0] for r in rows], pa.list_(pa.int32())),
                                   pa.array([r[1] for r in rows], pa.list_(pa.int32()))], names=["id", "label", "terms", "counts"])

    rows = (examples.select(F.col("id").cast("long"), "label", "text")
            .mapInArrow(count, "id long, label int, terms array<int>, counts array<int>")
            .filter(F.size("terms") > 0).toArrow().combine_chunks())
    held = [[x.values.to_numpy() for x in rows[name]] for name in ("terms", "counts")]
    return BlockMaxIndex(value_set.to_pylist(), importance, rows["id"].to_pylist(), rows["label"].to_pylist(),
                         list(zip(*held, strict=True)), toxic / max(n, 1))


def score_toxicity(docs: DataFrame, index: BlockMaxIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, evidence)`` for every row: 0 to 1, and the ids of the examples that voted.

    A null or empty text, or one without any known term, gets the share of toxic examples and no
    evidence.  Whole texts are read; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        value_set = pa.array(index.terms, pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                part = batch.slice(at, _BATCH)
                found = index.score(_term_counts(part.column(1), value_set))
                yield pa.record_batch([part.column(0), pa.array([f[0] for f in found], pa.float64()),
                                       pa.array([f[1] for f in found], pa.list_(pa.int64()))], names=["doc_id", "score", "evidence"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, score double, evidence array<long>")
