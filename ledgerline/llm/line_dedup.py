"""Remove the lines that a large part of a site's pages carry: menus, notices, footers.

For every site, the pages holding a line are divided by the site's page total; a line above the
ratio is boilerplate and leaves every page of that site.  Pages with equal text count once, and so do
pages that share most of their text in lines: a page that was stored many times, edited here and
there, doesn't turn its own text into boilerplate.

Such pages are found by drawing ``DRAWS`` lines from each page, long lines more likely, in a way that
alike pages mostly draw the same line.  A page is compared with one page for each line it drew, so the
work grows with the number of pages, however many are alike.

A site can hold at most ``(average lines of a page) / ratio`` such lines, so its list of line hashes
stays short however many pages it has, and removal needs no shuffle of texts by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.session import stage

BROADCAST_LINES = 200_000
DRAWS = 12


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _keys(text: Column) -> Column:
    """Hashes of the text's lines, surrounding white space left out; blank lines are null."""
    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(" \t\r"))
        return F.when(bare != "", F.xxhash64(bare))
    return F.transform(_lines(text), key)


def _weighted_lines(text: Column) -> Column:
    """Distinct lines that aren't blank: hash and number of characters."""
    def line(bare: Column) -> Column:
        return F.struct(F.xxhash64(bare).alias("line"), F.length(bare).alias("size"))
    bare = F.transform(_lines(text), lambda x: F.btrim(x, F.lit(" \t\r")))
    return F.transform(F.array_distinct(F.filter(bare, lambda x: x != "")), line)


def _size(lines: Column) -> Column:
    return F.aggregate(lines, F.lit(0).cast("long"), lambda total, x: total + x["size"])


def _drawn(lines: Column, draw: int) -> Column:
    """One of the lines: the earliest arrival when each line arrives at a rate of its size."""
    def arrival(x: Column) -> Column:
        chance = (F.pmod(F.xxhash64(x["line"], F.lit(draw)), F.lit(1 << 40)) + 1) / F.lit(float((1 << 40) + 1))
        return F.struct((-F.log(chance) / x["size"]).alias("at"), x["line"].alias("line"))
    return F.array_min(F.transform(lines, arrival))["line"]


def alike_pages(pages: DataFrame) -> DataFrame:
    """``(node, component)`` for the pages of ``pages(site, page, lines)`` that share most of their text with another."""
    draws = F.array(*[F.struct(F.lit(i).alias("draw"), _drawn(F.col("lines"), i).alias("line")) for i in range(DRAWS)])
    drawn = stage(pages.filter(F.size("lines") > 0).select("site", "page", F.explode(draws).alias("by"))
                  .select(F.xxhash64("site", "by.draw", "by.line").alias("bucket"), "page"), "drawn_lines")
    first = (drawn.groupBy("bucket").agg(F.min("page").alias("first"), F.max("page").alias("last"))
             .filter("first < last").select("bucket", "first"))
    pairs = drawn.join(first, "bucket").filter("page <> first").select("page", "first").distinct()
    mine = pages.select("page", F.col("lines").alias("a"))
    other = pages.select(F.col("page").alias("first"), F.col("lines").alias("b"))
    links = (pairs.join(mine, "page").join(other, "first")
             .filter(2 * _size(F.array_intersect("a", "b")) > F.greatest(_size(F.col("a")), _size(F.col("b")))))
    return connected_components(links.select(F.col("page").alias("a"), F.col("first").alias("b")))


def own_lines(pages: DataFrame) -> DataFrame:
    """``pages`` without the lines that more than half of a site's pages hold.

    A long menu would make all pages of its site alike, so pages are compared by the rest of their text.  A site
    has few such lines: no more than two average pages.
    """
    sizes = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages")).withColumnRenamed("site", "of")
    common = (pages.select("site", F.explode("lines.line").alias("line")).groupBy("site", "line")
              .agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
              .join(sizes, F.col("site").eqNullSafe(F.col("of"))).filter("2 * n > pages")
              .groupBy(F.col("site").alias("of")).agg(F.collect_list("line").alias("common")))
    mine = F.filter("lines", lambda x: ~F.coalesce(F.array_contains("common", x["line"]), F.lit(False)))
    return (pages.join(common, F.col("site").eqNullSafe(F.col("of")), "left")
            .select("site", "page", mine.alias("lines")))


def boilerplate_lines(docs: DataFrame, site: Column, text: Column, ratio: float, min_pages: int) -> DataFrame:
    """``(site, lines)``: the hashes of each site's boilerplate lines."""
    pages = (docs.filter(text.isNotNull())
             .select(site.alias("site"), F.xxhash64(site, text).alias("page"), _weighted_lines(text).alias("lines"))
             .groupBy("site", "page").agg(F.first("lines").alias("lines")))
    pages = stage(pages, "page_lines")
    alike = alike_pages(own_lines(pages)).withColumnRenamed("node", "page")
    grouped = pages.join(alike, "page", "left").select("site", F.coalesce("component", "page").alias("page"), "lines")
    totals = grouped.groupBy("site").agg(F.count_distinct("page").alias("pages"))
    counts = (grouped.select("site", "page", F.explode("lines.line").alias("line")).distinct().groupBy("site", "line")
              .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_pages))
    return (counts.join(totals.withColumnRenamed("site", "of"), F.col("site").eqNullSafe(F.col("of")))
            .filter(F.col("n") > F.lit(ratio) * F.col("pages"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def remove_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text", ratio: float = 0.1,
                       min_pages: int = 2) -> DataFrame:
    """``docs`` with boilerplate lines taken out of the text and counted in ``lines_removed``.

    A line goes when more than ``ratio`` of its site's different pages, and at least ``min_pages``,
    hold it.  Pages are one if they share most of their text, lines on more than half of the site's pages left
    aside.  Rows are never dropped: a page of nothing but boilerplate keeps an empty text, a null
    text stays null, and pages with a null site form a site of their own.  Blank lines stay.  A
    column called ``lines_removed`` in ``docs`` is replaced.
    """
    docs = docs.drop("lines_removed")
    found = stage(boilerplate_lines(docs, F.col(site_col), F.col(text_col), ratio, min_pages), "boilerplate")
    if found.agg(F.coalesce(F.sum(F.size("lines") + 1), F.lit(0))).first()[0] <= BROADCAST_LINES:
        found = F.broadcast(found)
    found = found.select(F.struct("site", "lines").alias("lines_removed"))
    listed = F.col("lines_removed.lines")
    flags = F.transform(_keys(F.col(text_col)), lambda k: F.coalesce(F.array_contains(listed, k), F.lit(False)))
    kept = F.filter(_lines(F.col(text_col)), lambda line, i: ~F.get("lines_removed", i))
    out = (docs.join(found, docs[site_col].eqNullSafe(F.col("lines_removed.site")), "left")
           .withColumn("lines_removed", F.when(listed.isNotNull(), flags))
           .withColumn(text_col, F.when(F.array_contains("lines_removed", True), F.array_join(kept, "\n"))
                       .otherwise(F.col(text_col))))
    removed = F.coalesce(F.size(F.filter("lines_removed", lambda x: x)), F.lit(0))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns], F.greatest(removed, F.lit(0)).alias("lines_removed"))
