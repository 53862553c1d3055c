"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import staged


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``edges (a, b)``: the smallest node it can reach.

    In each round a node takes the smallest label among itself and its neighbours, then its
    label's own label, so chains shrink by halves. Labels are written out after every round
    and the rounds end when none changes. A node with very many edges costs no task more
    than its share, since least labels are found before the shuffle.
    """
    both = staged(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))),
                  "edges")
    labels = staged(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component")).select(
        F.col("a").alias("node"), "component"), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        taken = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        own = labels.select(F.col("node").alias("via"), F.col("component").alias("further"))
        after = staged(taken.join(own, F.col("component") == F.col("via")).select(
            "node", "old", F.least("component", "further").alias("component")), "labels")
        labels = after.select("node", "component")
        if after.filter("component != old").isEmpty():
            return labels
