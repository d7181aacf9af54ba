"""Connected components by alternating star contraction.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). The number of iterations
is logarithmic in the component size. Each iteration is materialized to shared storage, so losing an
executor requires recomputing at most one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citydesk.operators.joins import skew_join
from citydesk.workspace import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Given edges (left, right), map each ``node`` to ``root``, its component's smallest node.

    Root nodes have no row of their own.
    """
    edges_df = pairs_df.filter(F.col("left") != F.col("right")).select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("root"),
    )
    edges_df = materialize(edges_df.withColumn("moved", F.lit(True)), "components")
    while not edges_df.filter("moved").isEmpty():
        edges_df = materialize(_small_star(_shortcut_edges(edges_df)), "components")
    return edges_df.select("node", "root")


def _shortcut_edges(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if lower."""
    parents_df = edges_df.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("parent")
    )
    return (
        skew_join(edges_df, parents_df, ["root"])
        .groupBy("node", F.coalesce("parent", "root").alias("root"))
        .agg(F.bool_or(F.col("parent").isNotNull()).alias("moved"))
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    edges_df = edges_df.withColumn(
        "least", F.min("root").over(Window.partitionBy("node"))
    )
    needs_reparenting = F.col("root") != F.col("least")
    return edges_df.select(
        F.when(needs_reparenting, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("least").alias("root"),
        (F.col("moved") | needs_reparenting).alias("moved"),
    )
