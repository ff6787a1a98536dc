"""Exact nearest vectors by inner product over a bit-sliced index.

Components are whole numbers.  A block of vectors is stored as slices: one bitmap over the block for
every bit of every component.  A query's scores are the sum of slices shifted by the set bits of its
own components, computed for the whole block at once by carry-save addition of bitmaps.  The best
rows are then picked from the most significant slice of the sum downward; rows that tie on every
slice go to the smallest ids.

Blocks of vectors meet blocks of queries, so a task holds one of each whatever the table's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import stage

BLOCK_ROWS = 16_384
QUERY_ROWS = 512


class SlicedBlock:
    """Bitmaps of a block of vectors, ordered by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order]
        self.low = vectors.min()
        self.bits = max(1, int(vectors.max() - self.low).bit_length())
        self.words = -(-len(ids) // 64)
        shifted = np.zeros((self.words * 64, vectors.shape[1]), dtype=np.int64)
        shifted[:len(ids)] = vectors - self.low
        self.slices = np.stack([self._bitmap((shifted >> b) & 1) for b in range(self.bits)], axis=1)
        self.live = self._bitmap((np.arange(self.words * 64) < len(ids))[:, None])[0]

    @staticmethod
    def _bitmap(flags: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(np.packbits(flags.T.astype(np.uint8), axis=1, bitorder="little")).view(np.uint64)

    def sums(self, query: np.ndarray) -> tuple[list[np.ndarray], int]:
        """Slices of the scores, least significant first, and what to add to read them as scores.

        With components ``low + y``, a negative factor ``-f`` uses ``-f * y = f * (~y) - f * most``, so
        all that is added is positive.
        """
        factor = np.abs(query)
        most = (1 << self.bits) - 1
        offset = int(query.sum() * self.low) - int(factor[query < 0].sum()) * most
        waiting: list[list[np.ndarray]] = [[] for _ in range(self.bits + int(factor.max(initial=0)).bit_length() + 32)]
        for shift in range(int(factor.max(initial=0)).bit_length()):
            chosen = (factor >> shift) & 1 == 1
            for bit in range(self.bits):
                plus, minus = self.slices[chosen & (query > 0), bit], ~self.slices[chosen & (query < 0), bit]
                waiting[shift + bit] += [x for x in (plus, minus) if len(x)]
        out = []
        for place, rows in enumerate(waiting):
            if not rows:
                if not any(waiting[place:]):
                    break
                out.append(np.zeros(self.words, dtype=np.uint64))
                continue
            column = np.concatenate(rows)
            while len(column) > 1:  # three bitmaps of one weight make one of it and one of the next
                n = len(column) // 3 * 3
                a, b, c = (column[:n:3], column[1:n:3], column[2:n:3]) if n else (column[:1], column[1:2], 0)
                odd = a ^ b
                waiting[place + 1].append(a & b | odd & c if n else a & b)
                column = np.concatenate((odd ^ c, column[n:])) if n else odd
            out.append(column[0])
        return out, offset

    def top(self, query: np.ndarray, k: int, without: int | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` rows other than ``without``."""
        slices, offset = self.sums(query)
        surely, maybe = np.zeros_like(self.live), self.live.copy()
        own = np.flatnonzero(self.ids == without) if without is not None else ()
        for i in own:
            maybe[i // 64] &= ~np.uint64(1 << int(i) % 64)
        for bits in reversed(slices):
            better = surely | (maybe & bits)
            n = int(np.bitwise_count(better).sum())
            if n > k:
                maybe &= bits
            else:
                surely, maybe = better, maybe & ~bits
                if n == k:
                    break
        sure, tied = (np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (surely, maybe))
        rows = np.concatenate((sure, tied[:k - len(sure)]))
        scores = np.full(len(rows), offset, dtype=np.int64)
        for place, bits in enumerate(slices):
            scores += ((bits[rows // 64] >> (rows % 64).astype(np.uint64)) & np.uint64(1)).astype(np.int64) << place
        return self.ids[rows], scores


def whole_components(vector: Column, factor: int) -> Column:
    """``floor(factor * x)`` of every component, or null if the vector or a component isn't a finite number."""
    doubles = F.transform(vector, lambda x: x.cast("double"))
    usable = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable & (F.size(vector) > 0), F.transform(doubles, lambda x: F.floor(x * factor).cast("long")))


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` highest inner products, or all there are.

    Both tables hold ``vec_id`` and ``items`` (whole numbers, equally many in every row).  Null items
    take no part, a row never finds its own id, and ties go to the smaller id.
    """
    def numbered(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
        rows = rows.select("vec_id", "items").dropna()
        blocks = max(1, -(-rows.count() // size))
        return rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")), blocks

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        items = table.column("items").combine_chunks()
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()),
                         "ids": pa.array([table.column("vec_id").to_numpy().tobytes()], pa.binary()),
                         "items": pa.array([items.flatten().to_numpy().tobytes()], pa.binary())})

    packed = "block int, ids binary, items binary"
    rows, _ = numbered(vectors, BLOCK_ROWS)
    asked, query_blocks = numbered(queries, QUERY_ROWS)
    rows = stage(rows.groupBy("block").applyInArrow(pack, packed), "blocks")
    asked = stage(asked.groupBy("block").applyInArrow(pack, packed), "queries")
    meetings = (rows.select("ids", "items", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("block"))
                .join(asked.withColumnsRenamed({"ids": "query_ids", "items": "query_items"}), "block")
                .select("ids", "items", "query_ids", "query_items"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, items, query_ids, query_items = (np.frombuffer(c[row].as_buffer(), dtype=np.int64) for c in batch.columns)
                block = SlicedBlock(ids, items.reshape(len(ids), -1))
                found = [block.top(q, k, i) for i, q in zip(query_ids, query_items.reshape(len(query_ids), -1), strict=True)]
                yield pa.record_batch([pa.array(np.repeat(query_ids, [len(f[0]) for f in found])),
                                       pa.array(np.concatenate([f[0] for f in found])),
                                       pa.array(np.concatenate([f[1] for f in found]))], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (meetings.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
