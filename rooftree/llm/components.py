"""Join-based connected components, using the parent-connect approach of Liu and Tarjan (2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftree.session import written


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by the smallest node (the root).

    Every node takes its smallest neighbour as its parent. Each iteration links it to its
    grandparent and rewires its other edges to the parents of their endpoints, until every component
    is a star. Path lengths halve with each iteration. High-degree nodes are only used as
    aggregation keys, or as keys of joins that Spark can split to handle skew.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    parent = F.col("parent")
    while True:
        cols = F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias(
            "neighbour"
        )
        edges = pairs.select(*cols).where(node != neighbour).distinct()
        parents = edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        joined = written(
            edges.join(parents, "node")
            .join(parents.toDF("neighbour", "beyond"), "neighbour", "left")
            .hint("rebalance")
        )
        if not joined.where(
            (neighbour != parent) | F.col("beyond").isNotNull()
        ).count():
            return joined.select("node", parent.alias("component"))
        pairs = joined.select(
            F.when(neighbour == parent, node).otherwise(parent).alias("one"),
            F.coalesce("beyond", "neighbour").alias("other"),
        )
