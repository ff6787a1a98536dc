"""Finds stretches of a text that repeat the same words over and over, and keeps one round of each.

Equal six-word sequences first narrow a text to the stretches that can hold a repetition at all; for
ordinary prose none are left.  For each stretch, suffix trees of its words and of their reversal (built by
Ukkonen's method) give how far two places agree forwards and backwards: the tour visits the leaves in order,
and the least branching depth between two leaves is the length that their suffixes share.  Every repetition has
a Lyndon word as its period, and the longest Lyndon word at a place ends where the next smaller suffix
begins, so one candidate per place and order, extended both ways, finds all repetitions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12  # of a repetition
_SEED = LEAST_WORDS // 2  # a repetition agrees with itself, one period on, over at least half its words
_BATCH = 200
_MIX = np.uint64(0x9E3779B97F4A7C15)


def leaf_tour(symbols: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all suffixes in sorted order, and the length each shares with the one before it.

    ``symbols`` ends with a symbol that is smaller than all others and occurs once.
    """
    n = len(symbols)
    start, stop, link, kids = [0], [0], [0], [{}]
    node = edge = length = pending = 0
    for i, symbol in enumerate(symbols):
        pending += 1
        unlinked = 0
        while pending:
            if not length:
                edge = i
            below = kids[node]
            child = below.get(symbols[edge])
            if child is None:
                below[symbols[edge]] = len(start)
                start.append(i)
                stop.append(n)
                link.append(0)
                kids.append(None)
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                begin = start[child]
                span = stop[child] - begin
                if length >= span:
                    node, edge, length = child, edge + span, length - span
                    continue
                if symbols[begin + length] == symbol:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                middle = len(start)
                start += (begin, i)
                stop += (begin + length, n)
                link += (0, 0)
                start[child] = begin + length
                kids += ({symbols[begin + length]: child, symbol: middle + 1}, None)
                below[symbols[edge]] = middle
                if unlinked:
                    link[unlinked] = middle
                unlinked = middle
            pending -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - pending + 1
    order, shared = [], []
    todo = [(0, 0, 0)]
    while todo:
        node, depth, branched = todo.pop()
        depth += stop[node] - start[node]
        below = kids[node]
        if below is None:
            order.append(n - depth)
            shared.append(branched)
            continue
        children = [below[s] for s in sorted(below, reverse=True)]
        todo += [(child, depth, depth) for child in children[:-1]]
        todo.append((children[-1], depth, branched))
    return np.array(order), np.array(shared)


class CommonExtension:
    """How many symbols two suffixes share, in constant time per pair."""

    def __init__(self, symbols: list[int]) -> None:
        order, shared = leaf_tour(symbols)
        self.rank = np.empty(len(order), dtype=np.int64)
        self.rank[order] = np.arange(len(order))
        self.least = [shared.astype(np.int32)]
        while 2 << (len(self.least) - 1) <= len(order):
            half, row = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(row[:-half], row[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Shared length of the suffixes at ``a`` and at ``b``, which differ pair by pair."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            row = self.least[k]
            out[at] = np.minimum(row[low[at] + 1], row[high[at] + 1 - (1 << k)])
        return out


def _next_beyond(rank: list[int]) -> list[int]:
    """Per place, the next place of smaller rank (the last place has the smallest)."""
    out, open_places = [0] * len(rank), []
    for i, r in enumerate(rank):
        while open_places and rank[open_places[-1]] > r:
            out[open_places.pop()] = i
        open_places.append(i)
    return out


def runs(symbols: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All repetitions of a sequence as rows ``start, length, period``, by start and period.

    A repetition spans at least ``least`` symbols and two periods, and no neighbour continues it.
    """
    n = len(symbols)
    if n < least:
        return np.empty((0, 3), dtype=np.int64)
    plain = symbols.tolist()
    after, before = CommonExtension([*plain, -1]), CommonExtension([*plain[::-1], -1])
    ranks = after.rank.tolist()
    smaller = np.array(_next_beyond(ranks)[:n])
    greater = np.array(_next_beyond([-r for r in ranks])[:n])
    here = np.arange(n)
    a = np.concatenate([here, here[greater > 0]])
    b = np.concatenate([smaller, greater[greater > 0]])
    forwards = after(a, b)
    backwards = before(n - a, n - b)  # the reversed suffix at n - a ends just before a
    length = b - a + forwards + backwards
    found = np.stack([a - backwards, length, b - a], axis=1)[length >= np.maximum(least, 2 * (b - a))]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def stretches(symbols: np.ndarray, owner: np.ndarray) -> list[tuple[int, int]]:
    """Ranges that can hold repetitions: each place lies in a sequence of six that its range holds twice.

    ``owner`` numbers the texts that ``symbols`` joins; no range reaches across two.
    """
    part = owner.astype(np.int64)
    size = len(symbols) - _SEED + 1
    if size < 1:
        return []
    keys = np.zeros(size, dtype=np.uint64)
    for j in range(_SEED):
        keys = (keys + symbols[j:j + size].astype(np.uint64) + np.uint64(1)) * _MIX
        keys ^= keys >> np.uint64(29)
    inside = np.flatnonzero(part[:size] == part[_SEED - 1:])
    while True:
        mixed = (keys[inside] + part[inside].astype(np.uint64)) * _MIX
        order = np.argsort(mixed)
        same = mixed[order[1:]] == mixed[order[:-1]]
        twice = np.zeros(len(inside) + 1, dtype=bool)
        twice[order[1:][same]] = True
        twice[order[:-1][same]] = True
        kept = inside[twice[:-1]]
        edges = np.zeros(len(symbols) + 1, dtype=np.int64)
        np.add.at(edges, kept, 1)
        np.add.at(edges, kept + _SEED, -1)
        covered = np.concatenate(([False], np.cumsum(edges[:-1]) > 0, [False]))
        breaks = np.flatnonzero(np.diff(owner)) + 1  # neighbouring texts can both be covered up to their border
        cut = np.zeros(len(covered) - 1, dtype=bool)
        cut[breaks] = True
        begins = np.flatnonzero(covered[1:] & (~covered[:-1] | cut))
        ends = np.flatnonzero(covered[:-1] & (~covered[1:] | cut))
        if len(kept) == len(inside):
            return [(int(b), int(e)) for b, e in zip(begins, ends, strict=True) if e - b >= LEAST_WORDS]
        part = np.cumsum(np.bincount(begins, minlength=len(symbols)))
        inside = kept


def repetitions(texts: list[str]) -> list[tuple[np.ndarray, bytes]]:
    """Per text its repetitions (see :func:`runs`) in words, and the words left, joined by spaces."""
    codes: dict[bytes, int] = defaultdict(count().__next__)
    words = [t.encode().split() for t in texts]  # at ASCII white space only
    sizes = np.array([len(w) for w in words])
    symbols = np.fromiter((codes[w] for ws in words for w in ws), dtype=np.int64, count=sizes.sum())
    owner = np.repeat(np.arange(len(texts)), sizes)
    first = np.cumsum(sizes) - sizes
    found = defaultdict(list)
    for begin, end in stretches(symbols, owner):
        text = owner[begin]
        here = runs(symbols[begin:end])
        here[:, 0] += begin - first[text]
        found[text].append(here)
    out = []
    for i, ws in enumerate(words):
        rows = np.concatenate(found[i]) if i in found else np.empty((0, 3), dtype=np.int64)
        if len(rows):
            edges = np.zeros(len(ws) + 1, dtype=np.int64)
            np.add.at(edges, rows[:, 0] + rows[:, 2], 1)
            np.add.at(edges, rows[:, 0] + rows[:, 1], -1)
            ws = [w for w, again in zip(ws, np.cumsum(edges[:-1]).tolist(), strict=True) if not again]
        out.append((rows, b" ".join(ws)))
    return out


def collapse_repetitions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, runs, collapsed)`` per row: its repetitions, and the text with one round of each.

    ``runs`` lists ``start``, ``length`` and ``period`` in words (runs of characters without ASCII white
    space), by start and then period.  A repetition has a smallest period, spans two periods and at least 12
    words, and can't be extended.  ``collapsed`` leaves out every word that comes after the first period of
    any repetition and joins the others by one space.  A null or blank text has no words: no runs and
    an empty text.  Repeated rows give repeated results, and other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                part = batch.slice(at, _BATCH)
                found = repetitions([t or "" for t in part.column(1).to_pylist()])
                rows = np.concatenate([r for r, _ in found])
                ends = np.cumsum([0] + [len(r) for r, _ in found]).astype(np.int32)
                fields = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["start", "length", "period"])
                yield pa.record_batch([part.column(0), pa.ListArray.from_arrays(ends, fields),
                                       pa.array([left.decode() for _, left in found], pa.string())],
                                      names=["doc_id", "runs", "collapsed"])

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
