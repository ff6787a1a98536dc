"""Near-duplicate vectors: E8 lattice hashing in several tables, confirmed by cosine.

Each table projects unit vectors to eight random directions and decodes the result to the E8
lattice, which is D8 together with D8 shifted by one half.  A vector enters two cells: the nearest
point of each half, one being its own cell and the other the neighbouring cell it is closest to.
Vectors at a cosine of 0.93 miss each other in all tables with probability 5e-4.

Vectors of one cell are compared as matrix blocks.  A pair counts only in the first cell that its
two vectors share, so links are counted exactly without listing pairs; a block hands on counts and,
for each group that it finds, links to the group's smallest id.  A cell with more than
``BLOCK_ROWS`` vectors is split into blocks that meet each other in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.texthash import mix
from ledgerline.session import stage

TABLES = 14
CELL_SIZE = 0.5
BLOCK_ROWS = 1024


def lattice_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest point of D8 and of D8 + 1/2 for each row, both doubled to whole numbers."""
    halves = []
    for shift in (0.0, 0.5):
        near = np.rint(points - shift)
        error = points - shift - near
        odd = np.flatnonzero(near.sum(axis=1).astype(np.int64) & 1)  # D8 has even sums: round one the other way
        worst = np.abs(error[odd]).argmax(axis=1)
        near[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
        halves.append((2 * (near + shift)).astype(np.int64))
    return halves[0], halves[1]


def cells(units: np.ndarray) -> np.ndarray:
    """The cells of each unit vector: two per table, in the same places for every vector."""
    rng = np.random.default_rng(8)
    out = []
    for table in range(TABLES):
        directions = rng.normal(size=(units.shape[1], 8)) / 8 ** 0.5
        for half, points in enumerate(lattice_points(units @ directions / CELL_SIZE + rng.uniform(0, 2, size=8))):
            key = np.full(len(units), 2 * table + half, dtype=np.uint64)
            for column in points.T.astype(np.uint64):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
            out.append(key.view(np.int64))
    return np.stack(out, axis=1)


def _units(items: pa.Array, rows: int) -> np.ndarray:
    vectors = items.flatten().to_numpy().reshape(rows, -1)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares of tiny or huge components stay finite
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _enter_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 2048):
            part = batch.slice(at, 2048)
            found = cells(_units(part.column(2), part.num_rows))
            yield pa.record_batch([part.column(0), part.column(1), pa.array(list(found), pa.list_(pa.int64()))],
                                  names=["vec_id", "label", "cells"])


def _compare(ids: np.ndarray, units: np.ndarray, keys: np.ndarray, place: int, sides: np.ndarray, crossing: bool,
             least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(id, links, smallest id of its group)`` for the linked vectors of one block."""
    left, right = (np.flatnonzero(sides), np.flatnonzero(~sides)) if crossing else (np.arange(len(ids)),) * 2
    a, b = np.nonzero(units[left] @ units[right].T >= least)
    a, b = left[a], right[b]
    if not crossing:
        a, b = a[a < b], b[a < b]
    new = ~(keys[a, :place] == keys[b, :place]).any(axis=1)
    a, b = a[new], b[new]
    links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
    group, before = ids.copy(), None
    while before is None or (group != before).any():
        before = group.copy()
        np.minimum.at(group, a, before[b])
        np.minimum.at(group, b, before[a])
    linked = np.flatnonzero(links)
    return ids[linked], links[linked], group[linked]


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", least: float = 0.93) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors with equal labels are linked when their cosine is at least ``least``.  ``component_id`` is
    the smallest id reachable through links and ``kept`` marks that vector.  Rows with a null label,
    and vectors that are null, empty, all zero or hold a null or non-finite component, have no
    links and are kept.  Vectors of one table have one length; ids are unique whole numbers, and a
    row without an id is kept with a null component.
    """
    def usable(vector: Column) -> Column:
        return (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                & F.exists(vector, lambda x: x != 0))

    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("items"))
    # The test stays inside the column so that no filter runs before nulls are out.
    sound = rows.withColumn("items", F.when(usable(F.col("items")), F.col("items"))).dropna()
    entered = (sound.mapInArrow(_enter_cells, sound.select("vec_id", "label", F.array(F.lit(0).cast("long")).alias("cells")).schema)
               .select("vec_id", "label", F.posexplode("cells").alias("place", "cell")))
    entered = stage(entered, "cells")
    sizes = (entered.groupBy("label", "place", "cell").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
             .withColumn("parts", F.ceil(F.col("n") / BLOCK_ROWS).cast("int")))
    own = F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")
    blocks = (entered.join(sizes, ["label", "place", "cell"])
              .select("vec_id", "place", F.xxhash64("label", "place", "cell").alias("cell"), own.alias("own"),
                      F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
              .join(sound.select("vec_id", "items"), "vec_id")
              .select("cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      "place", "own", "vec_id", "items")
              .repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results(table: pa.Table) -> pa.RecordBatch:
            cell, low, high, place, side, ids = (table.column(i).to_numpy() for i in range(6))
            units = _units(table.column(6).combine_chunks(), len(ids))
            keys = cells(units)
            edges = np.flatnonzero((np.diff(cell) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)) + 1
            found = []
            for a, b in zip([0, *edges], [*edges, len(ids)], strict=True):
                if b - a > 1:
                    found.append(_compare(ids[a:b], units[a:b], keys[a:b], place[a], side[a:b] == low[a], low[a] < high[a], least))
            columns = [np.concatenate([f[i] for f in found]) if found else np.empty(0, dtype=np.int64) for i in range(3)]
            return pa.record_batch([pa.array(c.astype(np.int64)) for c in columns], names=["vec_id", "links", "first"])

        waiting: pa.Table | None = None  # rows of a block that may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([waiting, table]) if waiting else table
            last = [table.column(i)[-1].as_py() for i in range(3)]
            same = np.all([table.column(i).to_numpy() == v for i, v in enumerate(last)], axis=0)
            cut = len(same) - int(same.sum())
            if cut:
                yield results(table.slice(0, cut))
            waiting = table.slice(cut)
        if waiting:
            yield results(waiting)

    found = stage(blocks.mapInArrow(compare, "vec_id long, links long, first long"), "links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("first").alias("b")))
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(parts, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
