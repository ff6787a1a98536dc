"""Connected components of a link table, computed with joins on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the smallest node it can reach.

    Every pass gives each node the smallest label among its neighbours and then follows that label
    once more, so labels travel twice as far with each pass.  Labels are written to the shared
    folder after each pass: nothing is gathered on the driver and a lost executor costs a re-read.
    An empty link table gives an empty result.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node"))
                   .agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"])
                .groupBy("a").agg(F.min("component").alias("seen")))
        lower = (labels.join(near, labels["node"] == near["a"])
                 .select("node", F.col("component").alias("old"), F.least("component", "seen").alias("next")))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        passed = stage(lower.join(jump, "next", "left")
                       .select("node", F.coalesce("further", "next").alias("reached"), "next", "old")
                       .select("node", F.least("reached", "next").alias("component"), "old"), "labels")
        changed = passed.filter("component <> old").limit(1).count()
        labels = passed.select("node", "component")
        if not changed:
            return labels
