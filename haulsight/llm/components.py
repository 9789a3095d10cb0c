"""Large-star/small-star connected components (Kiveris et al., "Connected components in MapReduce and beyond").

The number of iterations grows logarithmically with component size, even for a chain. No step collects a node's
neighbours: each uses a partially aggregated minimum and a join that Spark can split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, greatest, least

from haulsight.llm.staging import stage, stage_as_table


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, the smallest node reachable via the two-column ``input_edges``.

    The smallest node of each component is omitted. Edges are undirected and may contain duplicates.
    """
    pairs = input_edges.toDF("one", "other").filter("one != other")
    edges = pairs.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("parent")
    )
    while True:
        edges = stage_as_table(edges.distinct(), "components")
        # Large star: connect each node's larger neighbours to its smallest neighbour.
        grandparents = _get_min_parents(edges).toDF("parent", "grandparent")
        large_star_edges = stage(edges.join(grandparents, "parent", "left"))
        n_edges, n_updated = large_star_edges.agg(
            count("*"), count("grandparent")
        ).first()
        if not n_updated and n_edges == grandparents.count():
            return edges.toDF("node", "component")
        # Small star: connect each node and its smaller neighbours to the smallest of them.
        large_star_edges = large_star_edges.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )
        joined = large_star_edges.join(_get_min_parents(large_star_edges), "node")
        edges = joined.select(explode(array("node", "parent")), "least").toDF(
            "node", "parent"
        )
        edges = edges.filter("node != parent")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return stage(edges.groupBy("node").agg(F.min("parent").alias("least")))
