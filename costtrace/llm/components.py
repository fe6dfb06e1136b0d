"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costtrace.sources.sinks import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of `edges` (a, b); a component is named by its smallest id.

    Each round points every node at its smallest neighbour and contracts the edges
    accordingly, so nodes with many links are summed up, never gathered, and long chains
    shrink by half or more a round.  A round's tables are written to the shared folder.
    """
    edges = materialize(edges.where("a <> b").select("a", "b").distinct(), "edges")
    labels = materialize(edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
                         .withColumn("component", F.col("id")), "components")
    while not edges.isEmpty():
        up = materialize(edges.select("a", "b").union(edges.select("b", "a"))
                         .groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("up")), "parents")
        labels = materialize(labels.join(up, F.col("component") == F.col("a"), "left")
                             .select("id", F.coalesce("up", "component").alias("component")), "components")
        edges = materialize(edges.join(up.select("a", F.col("up").alias("x")), "a")
                            .join(up.select(F.col("a").alias("b"), F.col("up").alias("y")), "b")
                            .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "edges")
    return labels
