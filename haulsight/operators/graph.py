"""Shortest paths and connected components in spatial graphs.

Traversing one edge per Spark job would take as many jobs as the longest path has edges. Instead, nodes are
partitioned into map tiles, whose size bounds their node and edge counts. Each iteration runs a tile to
convergence within one task, and only updates that cross a tile boundary require another iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from haulsight.operators.joins import broadcast_if_small
from haulsight.operators.rows import union_all
from haulsight.session import materialize, pickle_module_by_value

pickle_module_by_value(__name__)

_UNREACHED = np.iinfo(np.int64).max


def _relax_tile_edges(edges: pa.Table, offers: pa.Table) -> pa.Table:
    """Relax the edges starting in one tile until convergence, using ``offers`` as the initial distances."""
    node_id_arrays = [
        column.to_numpy() for column in (edges["start"], edges["end"], offers["node"])
    ]
    nodes, node_indices = np.unique(np.concatenate(node_id_arrays), return_inverse=True)
    src, dst, seed_indices = np.split(
        node_indices, [edges.num_rows, 2 * edges.num_rows]
    )
    cost = edges["cost"].to_numpy()

    distances = np.full(len(nodes), _UNREACHED)
    reached = np.zeros(len(nodes), dtype=bool)
    distances[seed_indices], reached[seed_indices] = offers["value"].to_numpy(), True
    active = reached[src]
    while active.any():
        prev_distances = distances.copy()
        prev_reached = reached.copy()
        np.minimum.at(
            distances, dst[active], prev_distances[src[active]] + cost[active]
        )
        reached[dst[active]] = True
        active = ((distances < prev_distances) | (reached & ~prev_reached))[src]

    unique_dst, first_edge = np.unique(dst, return_index=True)
    incoming_edges = edges.take(first_edge[reached[unique_dst]])
    return pa.table(
        {
            "node": incoming_edges["end"],
            "tile": incoming_edges["end_tile"],
            "value": distances[unique_dst[reached[unique_dst]]],
            "from_tile": incoming_edges["start_tile"],
        }
    )


def shortest_path_costs(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``value`` for each reachable ``node``: a seed's value plus the path cost from that seed.

    ``seeds`` has one row per ``node`` with its ``tile`` and ``value``. ``edges`` has ``start``, ``start_tile``,
    ``end``, ``end_tile`` and a non-negative ``cost``. All columns are bigints.
    """
    edges = materialize(edges.select("start", "start_tile", "end", "end_tile", "cost"))
    distances = materialize(
        seeds.select("node", "tile", "value", lit(True).alias("pending"))
    )
    while not distances.filter("pending").isEmpty():
        frontier = distances.filter("pending").drop("pending")
        active_tiles = broadcast_if_small(
            frontier.select(col("tile").alias("start_tile")).distinct()
        )
        relaxed = (
            edges.join(active_tiles, "start_tile", "semi")
            .groupBy("start_tile")
            .cogroup(frontier.groupBy("tile"))
            .applyInArrow(
                _relax_tile_edges,
                "node bigint, tile bigint, value bigint, from_tile bigint",
            )
            .select(
                "node",
                "tile",
                "value",
                (col("tile") != col("from_tile")).alias("pending"),
            )
        )
        candidates = union_all([distances.withColumn("pending", lit(False)), relaxed])
        best = candidates.groupBy("node", "tile").agg(
            F.min(struct("value", "pending")).alias("best")
        )
        distances = materialize(best.select("node", "tile", "best.*"))
    return distances.select("node", "value")


def connected_components(nodes: DataFrame, undirected_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the minimum node ID in its connected component.

    ``nodes`` has ``node`` and ``tile``; ``undirected_edges`` are unweighted.
    """
    swapped = undirected_edges.select(
        col("end").alias("start"),
        col("end_tile").alias("start_tile"),
        col("start").alias("end"),
        col("start_tile").alias("end_tile"),
    )
    edges = swapped.unionByName(undirected_edges.select(*swapped.columns)).withColumn(
        "cost", lit(0).cast("bigint")
    )
    return shortest_path_costs(
        nodes.withColumn("value", col("node")), edges
    ).withColumnRenamed("value", "component")
