"""Connected components via the large-star/small-star algorithm, using only DataFrame operations.

See Kiveris et al., "Connected components in MapReduce and beyond", 2014. The number of edges never grows, and the
algorithm converges in O(log^2 n) iterations, where n is the size of the largest component.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from nutriq.llm.scratch import Store


def _large_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return links.join(least.withColumnRenamed("node", "peer"), "peer").selectExpr(
        "node", "least AS peer"
    )


def _small_star(links: DataFrame, least: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    return links.join(least, "node").selectExpr(
        "if(peer = least, node, peer) AS node", "least AS peer"
    )


def connected_components(links: DataFrame, checkpoint: Store) -> DataFrame:
    """Return each `node` with the smallest node in its connected component as `peer`.

    `links` is an edge list with non-null `node` and `peer` columns. The smallest node of a component has no output row
    of its own. Both sides of every join are checkpointed, so adaptive query execution can split the skewed partitions
    caused by high-degree nodes.
    """
    links = links.filter("node != peer").selectExpr(
        "greatest(node, peer) AS node", "least(node, peer) AS peer"
    )
    for step in cycle((_large_star, _small_star)):
        links = checkpoint(links.distinct())
        edges_by_node = links.selectExpr(
            "stack(2, node, peer, peer, node) AS (node, peer)"
        ).groupBy("node")
        least = checkpoint(
            edges_by_node.agg(
                expr("least(node, min(peer)) AS least"), count("*").alias("degree")
            )
        )
        if least.filter("least < node AND degree > 1").isEmpty():
            return links
        links = step(links, least)
