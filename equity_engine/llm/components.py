"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equity_engine.llm.frames import stored


def _point_at_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them and the node itself.

    With `both_ways`, each node's larger neighbours are linked; otherwise the node and its smaller ones.
    """
    if both_ways:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = links.groupBy(F.col("a").alias("n")).agg(F.min(F.least("a", "b")).alias("least"))
        out = links.filter("b > a").join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy(F.col("a").alias("n")).agg(F.min("b").alias("least"))
        out = links.join(least, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        out = out.union(least.select(F.col("n").alias("a"), F.col("least").alias("b")))
    return out.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """a, b for every linked node but the least of its component, which is b.

    Alternates between linking large and small neighbours to the least one until
    nothing changes, which takes about as many rounds as the logarithm of the
    largest component. No task ever holds a node's whole neighbourhood.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links, seen = stored(links, "components"), None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return links
        seen = mark
        links = stored(_point_at_least(_point_at_least(links, True), False), "components")
