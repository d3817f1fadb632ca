"""Find the connected components of a graph with the large-star/small-star algorithm.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations grows only logarithmically with component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.groups import with_group_minimum
from candlemill.sources.stored import IterationCheckpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its component, the ``root``.

    ``edges`` holds undirected edges in two columns of the same type. Nodes with no edge to another
    node are omitted.
    """
    pairs = edges.toDF("one", "other").filter("one <> other")
    directed_edges = pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    checkpoint = IterationCheckpoint(edges.sparkSession)
    current_edges = checkpoint.replace(directed_edges.distinct())
    while not _is_all_stars(current_edges):
        current_edges = checkpoint.replace(_small_stars(_large_stars(current_edges)))
    return current_edges.unionByName(
        current_edges.selectExpr("root AS node", "root").distinct()
    )


def _large_stars(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.toDF("hub", "spoke").union(edges.select("root", "node"))
    with_minimum = with_group_minimum(symmetric_edges, "smallest", "spoke", ["hub"])
    larger_neighbours = with_minimum.filter("spoke > hub")
    return larger_neighbours.selectExpr(
        "spoke AS node", "least(smallest, hub) AS root"
    ).distinct()


def _small_stars(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_minimum = with_group_minimum(edges, "smallest", "root", ["node"])
    rewired = with_minimum.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return rewired.distinct()


def _is_all_stars(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other incoming or outgoing edge."""
    nodes = edges.selectExpr("node", "true AS points").union(
        edges.selectExpr("root", "false")
    )
    not_converged = F.bool_or("points") & (F.count("*") > 1)
    return (
        nodes.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
