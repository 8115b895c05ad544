"""Connected components of records linked through shared values.

Records are linked when they share a value (a phone, a national id). Instead of
emitting every pair of records that share a value, each value is a hub node of a
bipartite graph, so the edges are one per (record, value).

Every round offers each record, and the record that its label names, the smallest label
found at the record's values; then every label is replaced by its label's own label
(pointer jumping), which doubles the distance a label travels, so a long chain needs few
rounds. All reductions are grouped minimums, partially aggregated before the shuffle, and
the minimum per value is checkpointed before it is joined back, so adaptive execution can
split the join when one value is shared by very many records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(
    nodes: DataFrame | None, edges: DataFrame, node_col: str = "node", value_col: str = "value"
) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has ``node_col``; ``edges`` has ``node_col`` and ``value_col`` (non-null).
    Without ``nodes``, only nodes that have an edge are returned. Runs until no label
    changes, however long the chains are. Returns ``node_col``, ``component``. Needs
    ``spark.checkpoint.dir`` to be set.
    """
    edges = edges.select(F.col(node_col).alias("node"), F.col(value_col).alias("value")).distinct().checkpoint()
    labels = edges.groupBy("node").agg(F.min("node").alias("component")).checkpoint()
    changed = True
    while changed:
        linked = edges.join(labels, "node")
        by_value = linked.groupBy("value").agg(F.min("component").alias("offer")).checkpoint()
        offers = (
            linked.join(by_value, "value")
            .where(F.col("offer") < F.col("component"))
            .select(F.explode(F.array("node", "component")).alias("node"), "offer")
            .groupBy("node")
            .agg(F.min("offer").alias("offer"))
        )
        # least() ignores nulls, so a node without an offer keeps its label.
        hooked = (
            labels.join(offers, "node", "left")
            .select("node", F.col("component").alias("before"), F.least("component", "offer").alias("component"))
            .checkpoint()
        )
        changed = not hooked.where(F.col("component") != F.col("before")).isEmpty()
        if changed:
            parents = hooked.select(F.col("node").alias("component"), F.col("component").alias("parent"))
            labels = hooked.join(parents, "component").select("node", F.col("parent").alias("component")).checkpoint()
    labels = labels.select(F.col("node").alias(node_col), "component")
    if nodes is None:
        return labels
    return nodes.select(node_col).join(labels, node_col, "left").select(
        node_col, F.coalesce("component", node_col).alias("component")
    )
