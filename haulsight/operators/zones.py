"""Point-in-polygon as two equi-joins: on grid cell to find candidate zones, then on latitude band for their edges."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, collect_list, explode, expr, lit

from haulsight.functions.geo import is_valid_ring, parse_polygon_ring
from haulsight.operators.rows import with_pushdown_barrier
from haulsight.session import BROADCAST_BYTES, materialize

ZONE_COLUMNS = ("zone_id", "site", "kind", "speed_limit")

# Cells per degree. A zone is indexed in the finest grid in which it spans at most _MAX_CELLS_ACROSS cells.
_GRID_RESOLUTIONS = (16.0, 1 / 2, 1 / 64)
_MAX_CELLS_ACROSS = 8
_BANDS_PER_VERTEX = 2
_MAX_BANDS = 1024
_EDGE_COLUMNS = ("edge0", "edge1", "edge2", "edge3")
_EDGE_BYTES = 64
_CELL_BYTES = 160

# The edges of a ring, each oriented from south to north.
_EDGES_SQL = """zip_with(
    slice(ring, 1, size(ring) - 1),
    slice(ring, 2, size(ring) - 1),
    (one, next) -> if(
        one.lat <= next.lat,
        struct(one.lon AS lon1, one.lat AS lat1, next.lon AS lon2, next.lat AS lat2),
        struct(next.lon AS lon1, next.lat AS lat1, one.lon AS lon2, one.lat AS lat2)))"""
# The grid cells that intersect a zone's bounding box.
_GRID_XS_SQL = "sequence(floor(west * grid), floor(east * grid))"
_GRID_YS_SQL = "sequence(floor(south * grid), floor(north * grid))"


def parse_zone_boundaries(zones: DataFrame) -> DataFrame:
    """Parse each boundary into ``ring``, ``west``, ``east``, ``south`` and ``north``, dropping zones where it is invalid."""
    rings = with_pushdown_barrier(zones, "ring", parse_polygon_ring("boundary")).filter(
        is_valid_ring("ring")
    )
    return rings.selectExpr(
        *ZONE_COLUMNS,
        "ring",
        "array_min(ring.lon) AS west",
        "array_max(ring.lon) AS east",
        "array_min(ring.lat) AS south",
        "array_max(ring.lat) AS north",
    )


def _band_index_sql(lat: str) -> str:
    """Return SQL for the index of the zone's band that contains ``lat``. The index is non-decreasing in latitude."""
    return f"floor(coalesce(try_divide({lat} - south, north - south), 0) * bands)"


def _ray_crossing_sql(edge: str) -> str:
    """Return SQL for a ray-casting test: -1 if the edge passes east of the point, 0 if through it, otherwise 1."""
    lon1, lat1, lon2, lat2 = (
        f"{edge}.{name}" for name in ("lon1", "lat1", "lon2", "lat2")
    )
    cross_product = (
        f"({lon2} - {lon1}) * (lat - {lat1}) - (lon - {lon1}) * ({lat2} - {lat1})"
    )
    return f"""CASE
        WHEN {edge} IS NULL OR lat < {lat1} OR lat > {lat2} OR lon > greatest({lon1}, {lon2}) THEN 1
        WHEN lon < least({lon1}, {lon2}) OR {cross_product} > 0 THEN if(lat < {lat2}, -1, 1)
        WHEN {cross_product} = 0 THEN 0
        ELSE 1
    END"""


def _is_inside() -> Column:
    """Test whether the point is in the zone by the even-odd rule, counting the boundary as inside.

    A band's first edges are unrolled into separate columns, because Spark has no codegen for loops over arrays.
    """
    remaining_sign = f"if(size(more_edges) = 0, 1, aggregate(more_edges, 1, (sign, edge) -> sign * {_ray_crossing_sql('edge')}))"
    return expr(
        " * ".join([*map(_ray_crossing_sql, _EDGE_COLUMNS), remaining_sign]) + " <= 0"
    )


class ZoneIndex:
    """Spatial index of zones for :meth:`join`. It is broadcast if its estimated size is within the threshold."""

    def __init__(self, zones: DataFrame):
        extent = "greatest(east - west, north - south)"
        grid_cases = (
            f"WHEN {extent} * {grid}d <= {_MAX_CELLS_ACROSS} THEN {grid}d"
            for grid in _GRID_RESOLUTIONS
        )
        polygons = parse_zone_boundaries(zones).selectExpr(
            "* EXCEPT (ring)",
            f"CASE {' '.join(grid_cases)} END AS grid",
            f"least(size(ring) * {_BANDS_PER_VERTEX}, {_MAX_BANDS}) AS bands",
            f"{_EDGES_SQL} AS edges",
        )
        polygons = materialize(polygons)
        self._grids, join_hint = self._measure(polygons)

        x_cells = polygons.selectExpr(
            "* EXCEPT (edges)", f"explode({_GRID_XS_SQL}) AS grid_x"
        )
        self._cover = join_hint(
            x_cells.selectExpr("*", f"explode({_GRID_YS_SQL}) AS grid_y")
        )

        bands = (
            polygons.withColumn("edge", explode("edges"))
            .selectExpr(
                "zone_id",
                "edge",
                f"explode(sequence({_band_index_sql('edge.lat1')}, {_band_index_sql('edge.lat2')})) AS band",
            )
            .groupBy("zone_id", "band")
            .agg(collect_list("edge").alias("edges"))
        )
        unrolled_edges = (
            f"get(edges, {index}) AS {name}" for index, name in enumerate(_EDGE_COLUMNS)
        )
        remaining_edges = (
            f"slice(edges, {len(_EDGE_COLUMNS) + 1}, size(edges)) AS more_edges"
        )
        self._bands = join_hint(
            bands.selectExpr("zone_id", "band", *unrolled_edges, remaining_edges)
        )

    @staticmethod
    def _measure(
        polygons: DataFrame,
    ) -> tuple[list[float], Callable[[DataFrame], DataFrame]]:
        """Return the grid resolutions in use and a join hint based on the estimated size of the index."""
        cell_bytes = f"bigint(octet_length(concat_ws('', site, kind)) + {_CELL_BYTES})"
        band_edge_count = f"aggregate(edges, 0L, (total, edge) -> total + {_band_index_sql('edge.lat2')} - {_band_index_sql('edge.lat1')} + 1)"
        zone_bytes = f"{cell_bytes} * size({_GRID_XS_SQL}) * size({_GRID_YS_SQL}) + {_EDGE_BYTES} * {band_edge_count}"
        grids, index_bytes = polygons.selectExpr(
            "collect_set(grid)", f"sum({zone_bytes})"
        ).first()
        can_broadcast = (index_bytes or 0) <= BROADCAST_BYTES.get(polygons.sparkSession)
        return sorted(grids or _GRID_RESOLUTIONS[:1]), (
            broadcast if can_broadcast else lambda rows: rows
        )

    def join(self, points: DataFrame) -> DataFrame:
        """Join points to the zones containing their ``lon`` and ``lat``: one row per match, with the zone's columns."""
        return (
            points.withColumn("grid", explode(lit(self._grids)))
            .selectExpr(
                "*", "floor(lon * grid) AS grid_x", "floor(lat * grid) AS grid_y"
            )
            .join(self._cover, ["grid", "grid_x", "grid_y"])
            .filter("lon >= west AND lon <= east AND lat >= south AND lat <= north")
            .selectExpr("*", f"{_band_index_sql('lat')} AS band")
            .join(self._bands, ["zone_id", "band"])
            .filter(_is_inside())
            .select(*points.columns, *ZONE_COLUMNS)
        )
