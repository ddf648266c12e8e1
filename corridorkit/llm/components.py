"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corridorkit.llm.shared import stored


def hung_on_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links from neighbours of each node to the smallest node around it.

    ``larger_only``: neighbours above the node move and the rest stay; otherwise those below it and the node itself.
    """
    if larger_only:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = around.join(low, "a").where(F.col("b") > F.col("a") if larger_only else F.lit(True))
    made = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not larger_only:
        made = made.union(low.select("a", F.col("low").alias("b")))
    return made.where("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with its ``root``, the smallest node that links ``a``, ``b`` lead to.

    Alternates between hanging larger and smaller neighbours on the smallest node around
    until every component is a star. Each turn is a written table, so a lost executor costs
    that turn at most.
    """
    now = stored(links.where("a != b").distinct(), "links")
    state = None
    while True:
        now = stored(hung_on_smallest(hung_on_smallest(now, True), False), "links")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b").distinct())
        state = seen
