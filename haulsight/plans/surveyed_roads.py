"""Match positions to surveyed road centre lines and aggregate traffic per road."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    struct,
    try_divide,
    xxhash64,
)

from haulsight.functions import vectors
from haulsight.functions.geo import great_circle_metres, is_valid_line, parse_linestring
from haulsight.functions.numbers import sum_where
from haulsight.operators.joins import fits_broadcast, lookup_join
from haulsight.operators.proximity import replicate_into_cells
from haulsight.operators.rows import with_pushdown_barrier
from haulsight.operators.sequence import with_previous
from haulsight.plans.movement import is_moving
from haulsight.plans.steps import fixes, with_speeds
from haulsight.session import materialize

MAX_OFFSET_METRES = 25.0

_CELL_METRES = 100.0
_TIE_TOLERANCE_METRES = 0.001


class RoadIndex:
    """Spatial index mapping each 3D grid cell to the valid centre-line arcs within ``max_offset`` metres of it.

    Candidate arcs for a position come from one equi-join on its cell, and the nearest is selected without a shuffle.
    """

    def __init__(self, surveys: DataFrame, max_offset: float = MAX_OFFSET_METRES):
        self._max_offset = max_offset
        lines = with_pushdown_barrier(
            surveys, "corners", parse_linestring("centre_line")
        ).filter(is_valid_line("corners"))
        vertex_pairs_sql = "inline(transform(slice(corners, 2, size(corners)), (b, i) -> struct(corners[i] AS a, b AS b)))"
        arcs = materialize(
            lines.selectExpr("road_id", vertex_pairs_sql).select(
                "road_id",
                vectors.from_degrees("a.lon", "a.lat").alias("start"),
                vectors.from_degrees("b.lon", "b.lat").alias("end"),
                great_circle_metres("a.lon", "a.lat", "b.lon", "b.lat").alias("metres"),
            )
        )
        self.lengths = arcs.groupBy("road_id").agg(
            F.sum("metres").alias("length_metres")
        )
        self._cells = materialize(self._by_cell(arcs))
        self._small = fits_broadcast(self._cells)

    def _by_cell(self, arcs: DataFrame) -> DataFrame:
        """Group arcs by grid cell, using segments at most one cell long that deviate under 1 mm from their chords."""
        arcs = (
            arcs.withColumns(
                {
                    "onwards": vectors.heading("start", "end"),
                    "back": vectors.heading("end", "start"),
                }
            )
            .withColumn("pole", vectors.cross_product("start", "onwards"))
            .withColumns(
                {name: vectors.normalize(name) for name in ("onwards", "back", "pole")}
            )
            .withColumn(
                "piece", explode(sequence(lit(0), floor(col("metres") / _CELL_METRES)))
            )
        )
        segments = arcs.select(
            struct("road_id", "start", "end", "onwards", "back", "pole").alias("arc"),
            vectors.point_along_arc(
                "start", "onwards", f"piece * {_CELL_METRES}d"
            ).alias("near"),
            vectors.point_along_arc(
                "start", "onwards", f"least((piece + 1) * {_CELL_METRES}d, metres)"
            ).alias("far"),
        )
        replicated = replicate_into_cells(
            segments, "cube", "near", "far", self._max_offset + 1, _CELL_METRES
        )
        return replicated.groupBy(xxhash64("cube").alias("cell")).agg(
            collect_set("arc").alias("arcs")
        )

    def with_road(self, points: DataFrame) -> DataFrame:
        """Add the nearest ``road_id`` to rows with ``lon`` and ``lat``; null if no road is within ``max_offset``.

        Ties within one millimetre, such as duplicate surveys of a road, resolve to the lowest ``road_id``.
        """
        keyed_points = points.withColumn("spot", vectors.from_degrees("lon", "lat"))
        keyed_points = keyed_points.withColumn(
            "cell", xxhash64(vectors.grid_cell("spot", _CELL_METRES))
        )
        distances_sql = f"transform(arcs, arc -> struct({vectors.distance_to_arc_sql('spot', 'arc')} AS metres, arc.road_id))"
        nearby = expr(
            f"filter({distances_sql}, road -> road.metres <= {self._max_offset}d)"
        )
        candidates = with_pushdown_barrier(
            lookup_join(keyed_points, self._cells, ["cell"], small=self._small),
            "near",
            nearby,
        )
        nearest_sql = f"filter(near, road -> road.metres <= array_min(near.metres) + {_TIE_TOLERANCE_METRES}d)"
        return candidates.select(
            *points.columns, expr(f"array_min({nearest_sql}.road_id) AS road_id")
        )


def aggregate_road_traffic(
    log: DataFrame, surveys: DataFrame, max_offset: float = MAX_OFFSET_METRES
) -> DataFrame:
    """Return reading and machine counts, distance driven and mean speed for each road with a valid centre line."""
    index = RoadIndex(surveys, max_offset)
    lag_columns = ("timestamp", "lon", "lat", "road_id")
    track = with_previous(
        log,
        "id",
        ["timestamp"],
        lag_columns,
        first_by="log_id",
        keep=fixes,
        derive=index.with_road,
    )
    is_moving_on_road = is_moving() & (col("previous_road_id") == col("road_id"))
    by_machine = (
        with_speeds(track.filter("road_id IS NOT NULL"))
        .groupBy("road_id", "id")
        .agg(
            count("*").alias("readings"),
            sum_where(is_moving_on_road, col("metres")).alias("metres"),
            sum_where(is_moving_on_road, col("seconds")).alias("seconds"),
        )
    )
    by_road = by_machine.groupBy("road_id").agg(
        F.sum("readings").alias("readings"),
        count("*").alias("machines"),
        F.sum("metres").alias("driven_metres"),
        try_divide(F.sum("metres"), F.sum("seconds")).alias("mean_speed"),
    )
    roads = surveys.select("road_id", "site", "closed").join(index.lengths, "road_id")
    return roads.join(by_road, "road_id", "left").fillna(
        0, ["readings", "machines", "driven_metres"]
    )
