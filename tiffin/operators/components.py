"""Connected components by alternating large-star and small-star passes.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of passes
grows with the logarithm of a component's size, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from tiffin.operators.keyed import join_lookup
from tiffin.storage.scratch import materialize, materialize_and_count


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node in its component.

    Root nodes have no row of their own in the result.
    """
    endpoint_cols = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    edges = edges.filter(col("high") != col("low"))
    while True:
        edges = materialize(edges.distinct())
        symmetric_edges = edges.union(edges.select("low", "high")).toDF(
            "node", "neighbour"
        )
        neighbourhoods = symmetric_edges.groupBy("node").agg(
            least("node", F.min("neighbour")).alias("least"), count("*").alias("degree")
        )
        # At convergence, every node with a smaller neighbour has degree 1.
        is_unconverged = (col("least") < col("node")) & (col("degree") > 1)
        neighbourhoods, unconverged_count = materialize_and_count(
            neighbourhoods, is_unconverged
        )
        if not unconverged_count:
            return edges.toDF("node", "root")
        edges = _small_star(_large_star(edges, neighbourhoods))


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum node in that endpoint's neighbourhood."""
    joined = join_lookup(
        edges, neighbourhoods.withColumnRenamed("node", "low"), ["low"]
    )
    return materialize(joined.select("high", col("least").alias("low")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return join_lookup(edges, min_neighbours, ["high"]).select(
        high.alias("high"), col("least").alias("low")
    )
