"""Remove every byte that lies in a long string which also starts earlier in the table.

Suffixes are compared by prefix polynomial hashes and only by their first ``LENGTH`` bytes, which is
all that decides whether a string repeats:

1. Every window of ``LENGTH`` bytes picks the seed (a shorter string) with the smallest hash inside
   it.  Equal windows pick equal seeds, so only strings around seeds that occur more than once go on.
   Neighbouring windows mostly share a seed: a text has about one such run per 40 bytes.
2. A run whose whole string occurred in an earlier document is removed at once.
3. Of the rest, one run stands for each different string.  Its suffixes are grouped by the 81 bytes
   around the seed that they have in common, sorted stably by hash, and equal neighbours are compared
   byte by byte; all but the earliest of equal suffixes are removed.

Positions, not texts, move between tasks until the third step.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texthash import mix, prefix_hashes, substring_hashes
from ledgerline.session import stage

LENGTH = 100
SEED = 20
_SPREAD = LENGTH - SEED + 1  # places of a seed in a window
_QUARTER = 21  # suffixes with their seed in one quarter of those places share 80 bytes or more
_SEGMENT = 1 << 23

RUN_TYPE = "seed long, string long, doc_id long, start int, last int, place int"


def seed_runs(data: bytes) -> tuple[np.ndarray, ...]:
    """Runs of windows with one seed: seed hash, hash of the run's string, first and last window, seed place."""
    if len(data) < LENGTH:
        return (np.empty(0, dtype=np.uint64),) * 2 + (np.empty(0, dtype=np.int64),) * 3
    prefix = prefix_hashes(data)
    seeds = substring_hashes(prefix, np.arange(len(data) - SEED + 1), np.arange(SEED, len(data) + 1))
    starts, lasts, places = [], [], []
    for at in range(0, len(data) - LENGTH + 1, _SEGMENT):  # the place must fit in 24 bits beside the hash
        part = seeds[at:at + _SEGMENT + _SPREAD - 1]
        least = (part & ~np.uint64(0xFFFFFF)) | np.arange(len(part), dtype=np.uint64)
        width = 1
        while width < _SPREAD:  # smallest of ever wider ranges
            step = min(width, _SPREAD - width)
            least = np.minimum(least[:len(least) - step], least[step:])
            width += step
        chosen = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        change = np.flatnonzero(np.diff(chosen)) + 1
        first = np.concatenate(([0], change))
        starts.append(first + at)
        lasts.append(np.concatenate((change, [len(chosen)])) - 1 + at)
        places.append(chosen[first] + at)
    start, last, place = (np.concatenate(x) for x in (starts, lasts, places))
    strings = mix(substring_hashes(prefix, start, last + LENGTH) + (last - start).astype(np.uint64))
    return seeds[place], strings, start, last, place


def _list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["seed", "string", "doc_id", "start", "last", "place"]
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            found = [seed_runs((t.as_py() or "").encode()) for t in part.column(1)]
            ids = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
            seed, string, start, last, place = (np.concatenate([f[i] for f in found]) for i in range(5))
            yield pa.record_batch([pa.array(seed.view(np.int64)), pa.array(string.view(np.int64)), pa.array(ids),
                                   *(pa.array(x.astype(np.int32)) for x in (start, last, place))], names=names)


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Strings of suffixes around the seeds of each text, one row per quarter of the seed's places."""
    names = ["core", "doc_id", "start", "ahead", "bytes"]
    for batch in batches:
        for row in range(batch.num_rows):
            doc, data = batch.column(0)[row].as_py(), batch.column(1)[row].as_py().encode()
            start, last, place = (batch.column(2)[row].values.field(i).to_numpy().astype(np.int64) for i in range(3))
            prefix, out = prefix_hashes(data), []
            for quarter in range(-(-_SPREAD // _QUARTER)):
                near, far = quarter * _QUARTER, min((quarter + 1) * _QUARTER, _SPREAD) - 1
                a, b = np.maximum(start, place - far), np.minimum(last, place - near)
                use = a <= b
                core = substring_hashes(prefix, np.maximum(place[use] - near, 0), np.minimum(place[use] - far + LENGTH, len(data)))
                out.append((mix(core + np.uint64(quarter)), a[use], place[use] - a[use], b[use]))
            core, a, ahead, b = (np.concatenate([o[i] for o in out]) for i in range(4))
            yield pa.record_batch([pa.array(core.view(np.int64)), pa.array(np.full(len(a), doc)), pa.array(a.astype(np.int32)),
                                   pa.array(ahead.astype(np.int32)),
                                   pa.array([data[x:y + LENGTH] for x, y in zip(a, b, strict=True)], pa.binary())], names=names)


def repeated_suffixes(docs: np.ndarray, starts: np.ndarray, strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(doc, start)`` of suffixes whose first LENGTH bytes also start earlier among ``strings``.

    ``starts`` are the strings' own places in their documents.
    """
    sizes = np.array([len(s) for s in strings], dtype=np.int64)
    counts = sizes - LENGTH + 1
    data = b"".join(strings)
    first = np.repeat(np.cumsum(sizes) - sizes, counts)
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at, doc, start = first + within, np.repeat(docs, counts), np.repeat(starts, counts) + within
    hashes = substring_hashes(prefix_hashes(data), at, at + LENGTH)
    order = np.lexsort((start, doc, hashes))
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    a, b = order[same], order[same + 1]
    other = (doc[a] != doc[b]) | (start[a] != start[b])
    text = np.frombuffer(data, dtype=np.uint8)
    equal = np.concatenate([(text[at[a[i:i + 4096], None] + np.arange(LENGTH)]
                             == text[at[b[i:i + 4096], None] + np.arange(LENGTH)]).all(axis=1)
                            for i in range(0, len(a), 4096)] or [np.empty(0, dtype=bool)])
    return doc[b[equal & other]], start[b[equal & other]]


def _sort_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def results(table: pa.Table) -> pa.RecordBatch:
        core = table.column(0).to_numpy()
        alike = np.zeros(len(core), dtype=bool)
        alike[1:] = core[1:] == core[:-1]
        alike[:-1] |= alike[1:]
        table = table.filter(pa.array(alike))
        doc, start = repeated_suffixes(table.column(1).to_numpy(), table.column(2).to_numpy(), table.column(4).to_pylist())
        # neighbouring suffixes make one interval
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order].astype(np.int64)
        new = np.flatnonzero(np.concatenate(([True], (np.diff(doc) != 0) | (np.diff(start) > 1)))[:len(doc)])
        ends = np.concatenate((new[1:], [len(doc)]))[:len(new)] - 1
        return pa.record_batch([pa.array(doc[new]), pa.array(start[new].astype(np.int32)),
                                pa.array((start[ends] + LENGTH).astype(np.int32))], names=["doc_id", "start", "stop"])

    waiting: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([waiting, table]) if waiting else table
        core = table.column(0).to_numpy()
        cut = int(np.searchsorted(core, core[-1]))
        if cut:
            yield results(table.slice(0, cut))
        waiting = table.slice(cut)
    if waiting:
        yield results(waiting)


def repeated_intervals(texts: DataFrame) -> DataFrame:
    """``(doc_id, start, stop)``: byte intervals of ``texts(doc_id, text)`` that repeat earlier strings.

    Intervals may overlap.
    """
    runs = texts.mapInArrow(_list_runs, RUN_TYPE)
    again = runs.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("seed")
    runs = stage(runs.join(again, "seed"), "runs")
    firsts = (runs.groupBy("string").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select("string", "first_doc"))
    placed = stage(runs.join(firsts, "string", "left").withColumn("known", F.coalesce(F.col("doc_id") > F.col("first_doc"), F.lit(False))), "runs")
    whole = placed.filter("known").select("doc_id", "start", (F.col("last") + LENGTH).alias("stop"))

    fresh = placed.filter("not known")
    varied = fresh.groupBy("seed").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("seed")
    wanted = (fresh.join(varied, "seed", "left_semi").groupBy("doc_id")
              .agg(F.collect_list(F.struct("start", "last", "place")).alias("runs")))
    blocks = (texts.join(wanted, "doc_id").select("doc_id", "text", "runs")
              .mapInArrow(_cut_blocks, "core long, doc_id long, start int, ahead int, bytes binary")
              .repartition("core").sortWithinPartitions("core"))
    return whole.union(blocks.mapInArrow(_sort_blocks, "doc_id long, start int, stop int"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: what is left of every text in UTF-8.

    A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier: in a document
    with a smaller id, or further ahead in the same one.  Overlaps count, matches never cross
    documents, and strings are judged on the input.  ``n_spans`` counts the removed stretches.  With
    ``digest`` the last column is ``kept_sha256`` instead of the bytes.  Null texts count as empty;
    ids are unique whole numbers, and a row without an id is kept as it is.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    known = texts.filter("doc_id is not null")  # both joins read one shuffle of these texts
    spans = (repeated_intervals(known).groupBy("doc_id")
             .agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    name, kind = ("kept_sha256", pa.string()) if digest else ("kept", pa.binary())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part, found = batch.slice(at, 500), []
                for text, spans in zip(part.column(1), part.column(2), strict=True):
                    data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                    depth = np.zeros(len(data) + 1, dtype=np.int32)
                    if spans.is_valid:
                        np.add.at(depth, spans.values.field(0).to_numpy(), 1)
                        np.add.at(depth, spans.values.field(1).to_numpy(), -1)
                    gone = np.cumsum(depth[:-1]) > 0
                    kept = data[~gone].tobytes()
                    found.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                                  hashlib.sha256(kept).hexdigest() if digest else kept))
                yield pa.record_batch([part.column(0), *(pa.array([f[i] for f in found], pa.int64()) for i in range(3)),
                                       pa.array([f[3] for f in found], kind)], names=["doc_id", "n_bytes", "n_removed", "n_spans", name])

    nameless = texts.filter("doc_id is null").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return (nameless.select("doc_id", "text", "spans").union(known.join(spans, "doc_id", "left").select("doc_id", "text", "spans"))
            .mapInArrow(cut, f"doc_id long, n_bytes long, n_removed long, n_spans long, {name} {'string' if digest else 'binary'}"))
