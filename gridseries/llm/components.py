"""Connected components using the alternating small-star/large-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.llm.scratch import store_with_metrics
from gridseries.operators.skew import skew_join_aggregates


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its component. Root nodes have no output row.

    ``edges`` has two columns of node ids. Each iteration uses min aggregations and joins that Spark can split across
    tasks, so node degree is unlimited. Each iteration is materialized, so executor loss recomputes at most one.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    ).filter("node > root")
    while True:
        min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
        # Small-star: link each node and its other smaller neighbours to its minimum neighbour.
        is_relinked = F.col("root") != F.col("lowest")
        small_star = skew_join_aggregates(edges, min_neighbours, ["node"]).select(
            F.when(is_relinked, F.col("root")).otherwise(F.col("node")).alias("node"),
            F.col("lowest").alias("root"),
            is_relinked.alias("moved"),
        )
        # Large-star: link each node's larger neighbours to its minimum neighbour.
        parents = small_star.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("lowest")
        )
        large_star = skew_join_aggregates(
            small_star, parents, ["root"], "left"
        ).withColumn("root", F.coalesce("lowest", "root"))
        has_changed = F.bool_or(F.col("moved") | F.col("lowest").isNotNull()).alias(
            "moved"
        )
        edges, metrics = store_with_metrics(
            large_star.groupBy("node", "root").agg(has_changed),
            moved=F.count_if("moved"),
        )
        edges = edges.drop("moved")
        if not metrics["moved"]:
            return edges
