"""Expressions for well-known text (WKT) points, linestrings and polygons, and for great-circle distances."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, floor, when

from haulsight.functions.numbers import JSON_NUMBER, ColumnOrName, column

EARTH_RADIUS_METRES = 6_371_010.0
HALF_CIRCUMFERENCE_METRES = math.pi * EARTH_RADIUS_METRES

_COORDINATE_PAIR_PATTERN = f"{JSON_NUMBER} {JSON_NUMBER}"
# Always validate with a regex before casting: a failed ``try_cast`` costs 100x as much as a successful one.
_IS_POINT_SQL = rf"location RLIKE r'\APOINT\({_COORDINATE_PAIR_PATTERN}\)\z'"


def _coordinates_in_range_sql(point: str) -> str:
    return f"(abs({point}.lon) <= 180 AND abs({point}.lat) <= 90)"


def _parse_coordinates_sql(text: str) -> str:
    """Build SQL that parses a ``lon lat`` pair, with or without parentheses, into a struct."""
    lon = (
        f"try_cast(substring_index(substring_index({text}, ' ', 1), '(', -1) AS double)"
    )
    lat = (
        f"try_cast(substring_index(substring_index({text}, ' ', -1), ')', 1) AS double)"
    )
    return f"struct({lon} AS lon, {lat} AS lat)"


def wkt_point(lon: str, lat: str) -> Column:
    """Format coordinates as ``POINT(lon lat)``, with enough precision to round-trip the doubles."""
    return expr(f"concat('POINT(', string({lon}), ' ', string({lat}), ')')")


def has_valid_location() -> Column:
    """Check that ``location`` matches ``POINT(lon lat)`` exactly and both coordinates are in range."""
    return expr(
        f"if({_IS_POINT_SQL}, {_coordinates_in_range_sql(_parse_coordinates_sql('location'))}, false)"
    )


def _parse_location_sql() -> str:
    return f"if({_IS_POINT_SQL}, {_parse_coordinates_sql('location')}, NULL)"


def with_coordinates(rows: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` from ``location``; both are null unless it is a valid point."""
    coordinates = {
        name: expr(f"if({_coordinates_in_range_sql('point')}, point.{name}, NULL)")
        for name in ("lon", "lat")
    }
    return (
        rows.withColumn("point", expr(_parse_location_sql()))
        .withColumns(coordinates)
        .drop("point")
    )


def located(rows: DataFrame) -> DataFrame:
    """Filter to rows with a valid ``location`` and add its ``lon`` and ``lat``."""
    # Use a generator so Catalyst doesn't inline the parse expression into the filter and evaluate it twice.
    parsed_df = rows.selectExpr("*", f"inline(array({_parse_location_sql()}))")
    return parsed_df.filter(_coordinates_in_range_sql("struct(lon, lat)"))


def parse_polygon_ring(polygon: str) -> Column:
    """Parse ``POLYGON((lon lat, ...))`` into an array of vertex structs; malformed vertices are null."""
    return _parse_vertices(
        rf"regexp_extract({polygon}, r'\APOLYGON\(\(([^)]*)\)\)\z', 1)"
    )


def parse_linestring(linestring: str) -> Column:
    """Parse ``LINESTRING(lon lat, ...)`` into an array of vertex structs; malformed vertices are null."""
    return _parse_vertices(
        rf"regexp_extract({linestring}, r'\ALINESTRING\(([^)]*)\)\z', 1)"
    )


def _parse_vertices(text: str) -> Column:
    pairs = f"split({text}, ', ')"
    return expr(
        rf"transform({pairs}, pair -> if(pair RLIKE r'\A{_COORDINATE_PAIR_PATTERN}\z', {_parse_coordinates_sql('pair')}, NULL))"
    )


def is_valid_line(vertices: str) -> Column:
    """Check that a line has at least two vertices, all non-null and in range."""
    return expr(
        f"size({vertices}) >= 2 AND forall({vertices}, corner -> {_coordinates_in_range_sql('corner')} IS TRUE)"
    )


def is_valid_ring(ring: str) -> Column:
    """Check that a ring is closed and has at least four vertices, all non-null and in range."""
    all_vertices_valid = (
        f"forall({ring}, corner -> {_coordinates_in_range_sql('corner')} IS TRUE)"
    )
    return expr(
        f"size({ring}) >= 4 AND {all_vertices_valid} AND get({ring}, 0) = get({ring}, size({ring}) - 1)"
    )


def great_circle_metres(lon1: str, lat1: str, lon2: str, lat2: str) -> Column:
    """Return the haversine distance between two points, or null if any coordinate is null."""
    lat_term = f"pow(sin(radians({lat2} - {lat1}) / 2), 2)"
    lon_term = f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    metres = (
        f"asin(sqrt(least({lat_term} + {lon_term}, 1))) * {2 * EARTH_RADIUS_METRES}d"
    )
    return expr(f"if({lon1} + {lat1} + {lon2} + {lat2} IS NULL, NULL, {metres})")


def wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude into [-180, 180], assuming it is at most 360 degrees out of range."""
    return (
        when(degrees > 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )


def interpolate(
    lon1: ColumnOrName,
    lat1: ColumnOrName,
    lon2: ColumnOrName,
    lat2: ColumnOrName,
    fraction: Column,
) -> tuple[Column, Column]:
    """Linearly interpolate between two points at ``fraction``, crossing the antimeridian if that is shorter."""
    lon1, lat1, lon2, lat2 = map(column, (lon1, lat1, lon2, lat2))
    return (
        wrap_longitude(lon1 + wrap_longitude(lon2 - lon1) * fraction),
        lat1 + (lat2 - lat1) * fraction,
    )


def grid_cell_index(degrees: ColumnOrName, cells_per_degree: Column | float) -> Column:
    """Return the index of the grid cell containing a longitude or latitude."""
    return floor(column(degrees) * cells_per_degree).cast("int")
