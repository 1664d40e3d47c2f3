"""Connected components using alternating large-star and small-star steps.

See Kiveris et al. (2014), "Connected components in MapReduce and beyond". Each step is a partial
aggregation and an equi-join, so no task has to collect a node's full adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.workspace import materialize, scratch_tables


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` must have the columns ``high`` and ``low``, with ``high > low``.
    """
    with scratch_tables(edges.sparkSession) as save:
        while True:
            edges = save(edges.select("high", "low").distinct())
            nodes = _summarize_neighbourhoods(edges)
            if nodes.filter("least < node AND degree > 1").isEmpty():
                return materialize(edges.toDF("node", "root"))
            edges = _small_star(_large_star(edges, nodes))


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's degree and the minimum of the node and its neighbours."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"), F.count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = nodes.selectExpr("node AS low", "least")
    return edges.join(min_neighbours, "low").selectExpr("high", "least AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = edges.join(min_neighbours, "high")
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")
