"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lograft.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: long) with the smallest node it can reach.

    Returns (node, component).  Each round a node takes the smallest label
    among its neighbours and then the label of that label, so distances halve;
    rounds end when no label changes.  Only minima are gathered per node, so a
    node with very many neighbours is merged before the shuffle.
    """
    pairs = edges.where("a <> b").select("a", "b")
    pairs = materialize(pairs.union(pairs.select("b", "a")).distinct())
    labels = materialize(pairs.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                         .select("node", F.least("node", "m").alias("component")))
    while True:
        near = (pairs.join(labels, pairs.b == labels.node)
                .groupBy(F.col("a").alias("near_node")).agg(F.min("component").alias("near")))
        hooked = materialize(labels.join(near, F.col("node") == F.col("near_node"))
                             .select("node", F.least("component", "near").alias("component"),
                                     (F.col("near") < F.col("component")).alias("changed")))
        if not hooked.where("changed").head(1):
            return hooked.select("node", "component")
        of_label = hooked.select(F.col("node").alias("label"), F.col("component").alias("further"))
        labels = materialize(hooked.join(of_label, F.col("component") == F.col("label"))
                             .select("node", F.least("component", "further").alias("component")))
