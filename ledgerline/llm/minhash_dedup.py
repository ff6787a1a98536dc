"""Near-duplicate documents: banded MinHash candidates, odd-sketch screening, exact confirmation.

1. Each text becomes its set of word shingles.  Documents with equal sets form one class, and only
   the class's smallest id goes on, so exact copies never meet each other.
2. A class has ``BANDS * ROWS`` MinHash samples.  Classes that agree on a whole band share a bucket.
   At a similarity of 0.8 a pair misses every bucket with probability 3e-6.
3. An odd sketch folds the samples into a parity bitmap: sample ``i`` flips one bit.  Equal samples
   cancel, so the population count of the XOR of two sketches estimates how far two sets differ.
   Pairs whose estimate lies five standard errors beyond the threshold are dropped.
4. The rest are confirmed on their full shingle sets.

Groups are joined before pairs are listed: in each of a few passes every bucket names a leader, and
a class is compared with the closest (by sketch) of its buckets' leaders outside its own component.
Buckets that still hold several components may yet have links across them.  There the members
outside the bucket's largest component are matched with the others inside the join itself, by a
parity bitmap of the whole set: two bitmaps never differ in more bits than the sets do in shingles,
so only pairs that may be similar enough leave the join, and none of them is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.texthash import mix, shingle_set
from ledgerline.session import stage

BANDS, ROWS = 32, 5
SKETCH_BITS = 512
SCREEN_ERRORS = 5.0
SET_BITS = 1024
PASSES = 2
_SLICE = 4096

SIGNATURE_SCHEMA = ("doc_id long, n_shingles long, set_a long, set_b long, "
                    "bands array<long>, sketch array<long>, parity array<long>")


def _samples(values: np.ndarray) -> np.ndarray:
    """MinHash samples of a set of 64-bit hashes: the minimum under each of BANDS*ROWS permutations."""
    n = BANDS * ROWS
    seeds = mix(np.arange(1, 2 * n + 1, dtype=np.uint64)).astype(np.uint32)
    flips, factors = seeds[:n, None], seeds[n:, None] | np.uint32(1)
    short = (values >> np.uint64(32)).astype(np.uint32)
    best = np.full(n, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), _SLICE):
        np.minimum(best, ((short[None, at:at + _SLICE] ^ flips) * factors).min(axis=1), out=best)
    return best


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity bitmap of (position, sample) pairs, as 64-bit words."""
    keys = mix(samples.astype(np.uint64) + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32)))
    return _parity(keys, SKETCH_BITS)


def _parity(keys: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap in which every key flips one bit, as 64-bit words."""
    flips = np.bincount((keys % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def _signature(values: np.ndarray) -> tuple:
    if not len(values):
        return 0, None, None, None, None, None
    samples = _samples(values)
    rows = samples.reshape(BANDS, ROWS).astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)
    for j in range(ROWS):
        keys = mix(keys + rows[:, j] + np.uint64(0x9E3779B97F4A7C15))
    sums = [int(mix(values ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64)) for salt in (17, 71)]
    return len(values), *sums, keys.view(np.int64), odd_sketch(samples), _parity(values, SET_BITS)


def _signer(shingle_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                            ("set_b", pa.int64()), ("bands", pa.list_(pa.int64())), ("sketch", pa.list_(pa.int64())),
                            ("parity", pa.list_(pa.int64()))])
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [_signature(shingle_set(t.as_py(), shingle_words)) for t in part.column(1)]
                columns = list(zip(*found, strict=True))
                yield pa.record_batch([part.column(0)] + [pa.array(c, type=f.type) for c, f in
                                                          zip(columns, list(schema)[1:], strict=True)], schema=schema)
    return sign


def _set_writer(shingle_words: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(t.as_py(), shingle_words).tobytes() for t in part.column(1)]
                yield pa.record_batch([part.column(0), pa.array(sets, type=pa.binary())], names=["doc_id", "items"])
    return write


def _confirmer(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.record_batch([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def _differing_bits(x: str, y: str, size: int = SKETCH_BITS) -> Column:
    bits = [F.bit_count(F.col(x)[i].bitwiseXOR(F.col(y)[i])) for i in range(size // 64)]
    return sum(bits[1:], bits[0])


def _most_bits(percent: int) -> int:
    """Differing sketch bits beyond which a pair's similarity is surely below the threshold.

    ``d`` of the samples differ, which makes ``2 d`` flips; both ``d`` and where flips land vary.
    """
    n, s = BANDS * ROWS, percent / 100
    left = np.exp(-4 * n * (1 - s) / SKETCH_BITS)
    expected = SKETCH_BITS / 2 * (1 - left)
    error = ((2 * left) ** 2 * n * s * (1 - s) + expected) ** 0.5
    return int(expected + SCREEN_ERRORS * error)


def _screened(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sketches are close enough, with the bits that differ."""
    sketches = classes.select("doc_id", "sketch")
    return (pairs.join(sketches.withColumnsRenamed({"doc_id": "a", "sketch": "sketch_a"}), "a")
            .join(sketches.withColumnsRenamed({"doc_id": "b", "sketch": "sketch_b"}), "b")
            .select("a", "b", _differing_bits("sketch_a", "sketch_b").alias("bits"))
            .filter(F.col("bits") <= _most_bits(percent)))


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are similar enough as full sets.

    The wanted ids are written first: while their table is small, it is sent to the texts, not shuffled with them.
    """
    pairs = stage(pairs, "pairs")
    wanted = stage(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "wanted")
    sets = stage(texts.join(wanted, "doc_id", "left_semi")
                 .mapInArrow(_set_writer(shingle_words), "doc_id long, items binary"), "sets")
    return (pairs.join(sets.withColumnsRenamed({"doc_id": "a", "items": "items_a"}), "a")
            .join(sets.withColumnsRenamed({"doc_id": "b", "items": "items_b"}), "b")
            .select("a", "b", "items_a", "items_b")
            .mapInArrow(_confirmer(percent), "a long, b long"))


def _across_parts(placed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of one bucket but different parts whose sets may be similar enough.

    Sets of ``n`` and ``m`` shingles are similar enough when at most ``(n + m) * (100 - percent) /
    (100 + percent)`` shingles are in only one of them.  Pairs within a bucket's largest part, the bulk
    of a large group of copies, are never looked at.
    """
    largest = (placed.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("bucket").agg(F.max(F.struct("n", "part"))["part"].alias("largest"), F.count(F.lit(1)).alias("parts"))
               .filter("parts > 1").select("bucket", "largest"))
    members = stage(placed.join(largest, "bucket").join(classes.select("doc_id", "n_shingles", "parity"), "doc_id"), "members")
    others = members.select("bucket", *[F.col(c).alias(f"other_{c}") for c in ("doc_id", "part", "n_shingles", "parity")])
    few = (_differing_bits("parity", "other_parity", SET_BITS) * (100 + percent)
           <= (F.col("n_shingles") + F.col("other_n_shingles")) * (100 - percent))
    return (members.filter("part <> largest").join(others, "bucket")
            .filter("other_part = largest or other_part > part").filter(few)
            .select(F.col("doc_id").alias("a"), F.col("other_doc_id").alias("b")).distinct())


def _placed(buckets: DataFrame, parts: DataFrame | None) -> DataFrame:
    """Bucket members with the component they belong to so far."""
    if parts is None:
        return buckets.withColumn("part", F.col("doc_id"))
    return (buckets.join(parts, buckets["doc_id"] == parts["node"], "left")
            .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("part")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Two documents are linked when ``100 * |A and B| >= percent * |A or B|`` over their sets of
    distinct ``shingle_words``-word shingles (ASCII case ignored).  ``component_id`` is the smallest
    id that a document reaches through links and ``kept`` marks that document.  A text with fewer
    words is one shingle; a null or blank text has none, links with nothing and is kept.  Ids are
    whole numbers; rows that share an id count as one document, and rows without an id are kept
    with a null component.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = stage(texts.mapInArrow(_signer(shingle_words), SIGNATURE_SCHEMA), "signatures")
    sets = (signed.filter("n_shingles > 0 and doc_id is not null")
            .groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")))
    classes = stage(signed.join(sets.withColumnRenamed("first_id", "doc_id"), ["set_a", "set_b", "doc_id"], "left_semi")
                    .select("doc_id", "n_shingles", "bands", "sketch", "parity").dropDuplicates(["doc_id", "bands"]), "classes")
    buckets = classes.select("doc_id", F.explode("bands").alias("bucket"))
    several = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    buckets = stage(buckets.join(several, "bucket", "left_semi"), "buckets")

    links, parts = None, None
    for turn in range(PASSES):
        placed = _placed(buckets, parts)
        leaders = (placed.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("doc_id", F.lit(turn)), "doc_id", "part")).alias("lead"))
                   .select("bucket", F.col("lead.doc_id").alias("leader"), F.col("lead.part").alias("leader_part")))
        pairs = (placed.join(leaders, "bucket").filter("part <> leader_part")
                 .select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct())
        closest = _screened(pairs, classes, percent).groupBy("b").agg(F.min_by("a", "bits").alias("a"))
        found = stage(_confirmed(closest.select("a", "b"), texts, shingle_words, percent), "links")
        links = links.union(found) if links else found
        parts = connected_components(links)

    placed = stage(_placed(buckets, parts), "placed")
    open_pairs = _across_parts(placed, classes, percent)
    late = _confirmed(_screened(open_pairs, classes, percent).select("a", "b"), texts, shingle_words, percent)
    parts = connected_components(links.union(late))

    component = (sets.join(parts, sets["first_id"] == parts["node"], "left")
                 .select("set_a", "set_b", F.coalesce("component", "first_id").alias("class_component")))
    return (signed.select("doc_id", "n_shingles", "set_a", "set_b").join(component, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
