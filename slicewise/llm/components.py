"""Connected components of an undirected graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicewise.sources.store import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns ``a`` and ``b``) with the smallest node it reaches.

    Returns ``node, component``. Nulls and self-loops are ignored; repeated
    edges do no harm. Each round hooks every node's neighbours onto the
    smallest node next to it, first upward and then downward, until each
    component is a star, which takes about as many rounds as the logarithm of
    the longest path. Minima are combined before the shuffle, so a node with
    very many edges costs one row per task.
    """
    ordered = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links, before = cut_lineage(ordered(edges.na.drop(subset=["a", "b"]))), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        turned = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        both = links.select(F.inline(F.array(F.struct("a", "b"), turned)))  # a union would read the links twice
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        upward = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = ordered(upward.union(low.select("a", F.col("low").alias("b"))))
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        downward = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = cut_lineage(ordered(downward.union(low.select("a", F.col("low").alias("b")))))
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
