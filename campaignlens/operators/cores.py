"""The dense core of a graph, by peeling off weakly linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dense_core(links: DataFrame, least: int) -> DataFrame:
    """The links between the nodes of the largest set in which each has ``least`` links or more.

    ``links`` holds each pair of linked nodes once, as ``a`` and ``b``. Every round drops all
    nodes with too few links left, until none is; a node that goes can make others go. Only
    counts per node are shuffled. Needs ``spark.checkpoint.dir``.
    """
    links = links.select("a", "b").checkpoint()
    left = links.count()
    while left:
        degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
        strong = degrees.where(F.col("links") >= least).select("node")
        links = (
            links.join(strong.withColumnRenamed("node", "a"), "a", "left_semi")
            .join(strong.withColumnRenamed("node", "b"), "b", "left_semi")
            .select("a", "b")
            .checkpoint()
        )
        before, left = left, links.count()
        if before == left:
            break
    return links
