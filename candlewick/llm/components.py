"""Connected components of a large graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (its smallest node) of every node in ``links`` (a, b).

    Each pass points a node's larger neighbours at its smallest one, then its smaller
    neighbours too, so paths shrink by half or more and every component ends as a star. A
    node with very many links costs one aggregated row; Spark splits its side of the joins.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select("b", "a").toDF("a", "b"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(small.union(lowest.select("a", "low").toDF("a", "b")).distinct(), "links")
        # An unchanged set of links: as many, with the same sum of hashes.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select("b").distinct()
    return links.toDF("node", "component").union(roots.select("b", "b").toDF("node", "component"))
