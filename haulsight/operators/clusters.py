"""Single-linkage clustering of points, using a grid to avoid all-pairs comparison (Gunawan, 2013)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from haulsight.functions import vectors
from haulsight.operators.graph import connected_components
from haulsight.operators.joins import broadcast_if_small, lookup_join
from haulsight.operators.proximity import (
    TOLERANCE_METRES,
    NeighbourSearch,
    replicate_into_cells,
)
from haulsight.session import materialize, run_concurrently

# Just under 1 / sqrt(3) of the linkage distance, so that any two points in a cell are linked.
_CELL_SIDE_RATIO = 0.577
_BLOCK_CELLS = 8
_TILE_CELLS = 512


def with_clusters(points: DataFrame, key: str, radius_metres: float) -> DataFrame:
    """Add ``cluster``: the minimum ``key`` reachable from each point in hops of at most ``radius_metres``.

    ``points`` has ``lon``, ``lat`` and the unique bigint ``key``. Each grid cell becomes a single graph node,
    so the graph scales with the area covered rather than the number of points.
    """
    cell_size = _CELL_SIDE_RATIO * vectors.chord_metres(radius_metres)
    indexed_points = points.withColumn("spot", vectors.from_degrees("lon", "lat"))
    indexed_points = indexed_points.withColumn(
        "cell", vectors.grid_cell("spot", cell_size)
    )
    extreme_points = (
        agg_fn("spot", f"spot.{axis}")
        for axis in vectors.AXES
        for agg_fn in (min_by, max_by)
    )
    cells = materialize(
        indexed_points.groupBy("cell")
        .agg(
            F.min(key).alias("node"),
            array_distinct(array(*extreme_points)).alias("outposts"),
            vectors.bbox_min("spot").alias("low"),
            vectors.bbox_max("spot").alias("high"),
        )
        .withColumn("tile", xxhash64(vectors.grid_cell("low", _TILE_CELLS * cell_size)))
    )
    members = lookup_join(indexed_points, cells.select("cell", "node"), ["cell"])
    edges = _find_linked_cells(
        _find_candidate_cell_pairs(cells, radius_metres, _BLOCK_CELLS * cell_size),
        members,
        radius_metres,
    )
    clusters = connected_components(cells, materialize(edges)).withColumnRenamed(
        "component", "cluster"
    )
    return lookup_join(members, clusters, ["node"]).select(*points.columns, "cluster")


def _reach(radius_metres: float) -> float:
    return vectors.chord_metres(radius_metres) + TOLERANCE_METRES


def _find_candidate_cell_pairs(
    cells: DataFrame, radius_metres: float, block_size: float
) -> DataFrame:
    """Return the cell pairs that may be linked, flagged ``settled`` if their extreme points confirm the link."""
    left = cells.select(
        struct("*").alias("home"), vectors.grid_cell("low", block_size).alias("block")
    )
    margin = (1 + _CELL_SIDE_RATIO) * _reach(radius_metres)
    right = replicate_into_cells(
        cells.select(struct("*").alias("guest")),
        "block",
        "guest.low",
        "guest.high",
        margin,
        block_size,
    )
    in_range = vectors.min_bbox_distance(
        "home.low", "home.high", "guest.low", "guest.high"
    ) <= _reach(radius_metres)
    pairs = left.join(right, "block").filter(
        (col("home.node") < col("guest.node")) & in_range
    )
    is_confirmed = vectors.any_within(
        "home.outposts",
        "guest.outposts",
        vectors.chord_metres(radius_metres) - TOLERANCE_METRES,
    )
    return pairs.select(
        col("home.node").alias("start"),
        col("home.tile").alias("start_tile"),
        col("guest.node").alias("end"),
        col("guest.tile").alias("end_tile"),
        struct("home.low", "home.high").alias("start_box"),
        struct("guest.low", "guest.high").alias("end_box"),
        is_confirmed.alias("settled"),
    )


def _find_linked_cells(
    candidates: DataFrame, members: DataFrame, radius_metres: float
) -> DataFrame:
    """Return the edges between linked cells.

    The few unconfirmed pairs are resolved by a neighbour search over the points in range of the other cell's
    bounding box.
    """
    edge_cols = ("start", "start_tile", "end", "end_tile")
    candidates = materialize(candidates)
    unconfirmed = broadcast_if_small(candidates.filter("NOT settled"))

    def select_boundary_points(node_col: str, other_bbox_col: str) -> DataFrame:
        distance = vectors.min_bbox_distance(
            "spot", "spot", f"{other_bbox_col}.low", f"{other_bbox_col}.high"
        )
        in_range = members.join(unconfirmed, col("node") == col(node_col)).filter(
            distance <= _reach(radius_metres)
        )
        return materialize(
            in_range.select(
                *edge_cols, "lon", "lat", col("node").alias("owner")
            ).distinct()
        )

    probes, targets = run_concurrently(
        members.sparkSession,
        lambda: select_boundary_points("start", "end_box"),
        lambda: select_boundary_points("end", "start_box"),
    )
    matches = NeighbourSearch(radius_metres, on=["start", "end"]).pairs(probes, targets)
    return (
        candidates.filter("settled")
        .select(*edge_cols)
        .unionByName(matches.select("probe.*").select(*edge_cols).distinct())
    )
