"""1-based positions within groups, without sorting a whole group in one task.

``row_number()`` over ``partitionBy(company_id)`` sends every line of a company to one task.  When
one company holds a large share of all lines that task becomes the job.  Here the order is cut
into blocks instead: lines are counted per (group, sort key, block of the integer tie-break), the
counts -- a small table -- give each block's offset with a running sum, and ``row_number`` runs only
inside a block, which holds at most ``block_rows`` lines.  The position is offset plus row number.
The result is exact and equals ``row_number()`` over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_ROWS = 1 << 20


def _ordered(col: Column, direction: str) -> Column:
    if direction == "asc":
        return col.asc_nulls_first()
    if direction == "desc":
        return col.desc_nulls_last()
    raise ValueError(f"unknown sort direction {direction!r}")


def with_positions(df: DataFrame, by: Sequence[str], order: Sequence[tuple[str, str]],
                   tiebreak: str, out: str = "position",
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``out``: the rank of each row within ``by`` ordered by ``order`` then ``tiebreak``.

    ``order`` lists (column, "asc" | "desc") pairs; "desc" puts nulls last.  ``tiebreak`` must be
    an integer column that is unique within ``by`` + ``order`` and sorts ascending.

    Rows are hashed on the block key and numbered inside their block.  A second read of the input
    counts each block; that one-row-per-block table gets running offsets per group and is joined
    back on the same key.  Nullable sort keys are carried as (is-null, text) pairs so
    the block key is never null and the join needs no null-safe rewrite.
    """
    by = list(by)
    block_key = list(by)
    tagged = df.withColumn("_block", F.floor(F.col(tiebreak) / F.lit(block_rows)))
    for i, (c, _) in enumerate(order):
        tagged = (tagged.withColumn(f"_z{i}", F.col(c).isNull())
                  .withColumn(f"_k{i}", F.coalesce(F.col(c).cast("string"), F.lit(""))))
        block_key += [f"_z{i}", f"_k{i}"]
    block_key.append("_block")

    in_block = Window.partitionBy(*block_key)
    ranked = (tagged.withColumn("_rn", F.row_number().over(in_block.orderBy(F.col(tiebreak).asc())))
              .withColumn("_n", F.count(F.lit(1)).over(in_block)))
    blocks = ranked.filter(F.col("_rn") == 1).select(*block_key, *[c for c, _ in order], "_n")
    running = (Window.partitionBy(*by)
               .orderBy(*[_ordered(F.col(c), d) for c, d in order], F.col("_block").asc())
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select(*block_key, F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    joined = ranked.join(offsets, block_key, "inner")
    return joined.select(*df.columns, (F.col("_offset") + F.col("_rn")).cast("long").alias(out))
