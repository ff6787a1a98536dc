"""Mix documents so that each source takes a wanted share of all words.

Words are summed per source, every source gets a target, and ``target / source words`` is its
repetition rate: each document is emitted ``floor(rate)`` times, plus once more when a draw hashed
from the document falls below the rate's fraction.  Single draws miss the target of a source with few
documents by far, so ``TRIALS`` series of draws are summed up and each source uses the series that comes
nearest its target.  All of it is DataFrame expressions; what is shuffled per source are partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import stage

WORD = r"[^\x20\x09-\x0D]+"
# A plan of at most this many sources (some tens of bytes each) is sent to every task; a larger
# one is joined by source.
BROADCAST_SOURCES = 50_000
TRIALS = 32


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: float) -> DataFrame:
    """``(source, source_size, target)`` from one ``(source, source_size)`` row per source.

    Weights go to the sources in code-point order, null last, and repeat.  The total size is shared
    by weight; a target stops at ``most`` times its source's size and the excess is shared again.
    Sources stop in order of size per weight, so the final share per weight is the first one, in
    that order, that its own source can still take.  From there on the computed shares only fall,
    which makes it the largest of those that fit.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.lit(list(weights)), ((place - 1) % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    levels = weighed.withColumn("level", level)
    share = F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(everything)
    return levels.select("source", "source_size",
                         F.least("most", F.coalesce(share * F.col("weight"), F.col("most"))).alias("target"))


def _draw(key: Column, series: Column | int, seed: int) -> Column:
    """A number from 0 to 1 for a document's key in one series of draws."""
    series = F.lit(series) if isinstance(series, int) else series
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), series, key), 11) / F.lit(float(1 << 53))


def nearest_series(sized: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """``plan`` with the series of draws that brings each source's words nearest its target; ties to the first."""
    fraction = F.col("mix.rate") - F.floor("mix.rate")
    extra = [F.sum(F.when(_draw(F.col("key"), i, seed) < fraction, F.col("size"))).alias(f"extra_{i}") for i in range(TRIALS)]
    summed = sized.join(plan, sized["source"].eqNullSafe(F.col("mix.source"))).groupBy("mix").agg(*extra)
    wanted = F.col("mix.source_size") * fraction
    misses = F.array(*[F.struct(F.abs(F.coalesce(f"extra_{i}", F.lit(0)) - wanted).alias("miss"), F.lit(i).alias("series")) for i in range(TRIALS)])
    return summed.select(F.struct("mix.*", F.array_min(misses)["series"].alias("series")).alias("mix"))


def with_copies(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: float = 3.0, seed: int = 1,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with a struct column ``mix``: size, source_size, target and copies of each document.

    Sizes are words; a null text has none and an empty source has target 0 and no copies.  A null
    source is a source of its own.  Draws depend on the seed, the id and the text, so reruns
    agree, and equal rows get equally many copies.  A column called ``mix`` in ``docs`` is replaced.
    """
    docs = docs.drop("mix")
    key = F.xxhash64(F.col(id_col), F.col(text_col))
    sized = stage(docs.select(F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), key.alias("key")), "document_sizes")
    plan = stage(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "source_targets")
    few = plan.count() <= BROADCAST_SOURCES
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    plan = plan.select(F.struct("source", "source_size", "target", rate.alias("rate")).alias("mix"))
    plan = stage(nearest_series(sized, F.broadcast(plan) if few else plan, seed), "source_series")
    rate = F.col("mix.rate")
    copies = F.floor(rate) + F.when(_draw(key, F.col("mix.series"), seed) < rate - F.floor(rate), 1).otherwise(0)
    return docs.join(F.broadcast(plan) if few else plan, docs[source_col].eqNullSafe(F.col("mix.source"))).withColumn(
        "mix", F.struct(word_count(F.col(text_col)).alias("size"), "mix.source_size", "mix.target",
                        copies.cast("long").alias("copies")))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as its source's rate asks, with its own columns.

    Options are those of :func:`with_copies`.  An empty table gives an empty table.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    repeated = with_copies(docs, **options).filter("mix.copies > 0")
    return (repeated.withColumn("mix", F.explode(F.array_repeat(F.lit(True), F.col("mix.copies").cast("int"))))
            .select(*columns))
