"""Vector operations on Earth-centred ``struct<x, y, z>`` coordinates in metres. Arguments are column names.

A grid on these coordinates has no discontinuity at the antimeridian and no distortion at the poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import atan2, degrees, expr, hypot, sqrt, struct

from haulsight.functions.geo import EARTH_RADIUS_METRES, HALF_CIRCUMFERENCE_METRES

AXES = ("x", "y", "z")


def _map_axes(template: str) -> Column:
    """Build a point by evaluating the SQL ``template`` for each axis, with ``#`` as the axis placeholder."""
    return expr(
        "struct("
        + ", ".join(f"{template} AS #".replace("#", axis) for axis in AXES)
        + ")"
    )


def _sum_axes_sql(template: str) -> str:
    return " + ".join(template.replace("#", axis) for axis in AXES)


def _length(template: str) -> Column:
    return sqrt(expr(_sum_axes_sql(f"({template}) * ({template})")))


def from_degrees(lon: str, lat: str) -> Column:
    radius = f"{EARTH_RADIUS_METRES}d"
    xy_radius = f"cos(radians({lat})) * {radius}"
    x = f"{xy_radius} * cos(radians({lon}))"
    y = f"{xy_radius} * sin(radians({lon}))"
    return expr(f"struct({x} AS x, {y} AS y, sin(radians({lat})) * {radius} AS z)")


def to_degrees(point: str) -> dict[str, Column]:
    x, y, z = (f"{point}.{axis}" for axis in AXES)
    return {"lon": degrees(atan2(y, x)), "lat": degrees(atan2(z, hypot(x, y)))}


def chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    half_angle = min(arc_metres, HALF_CIRCUMFERENCE_METRES) / (2 * EARTH_RADIUS_METRES)
    return 2 * EARTH_RADIUS_METRES * math.sin(half_angle)


def distance(point: str, other: str) -> Column:
    return _length(f"{point}.# - {other}.#")


def between(start: str, end: str, fraction: str) -> Column:
    """Linearly interpolate from ``start`` to ``end`` at ``fraction``."""
    return _map_axes(f"{start}.# + ({end}.# - {start}.#) * {fraction}")


def nearest_point_fraction(point: str, start: str, end: str) -> Column:
    """Project ``point`` onto the segment from ``start`` to ``end`` and return its position, clamped to [0, 1]."""
    dot_product = _sum_axes_sql(f"({point}.# - {start}.#) * ({end}.# - {start}.#)")
    squared_length = _sum_axes_sql(f"({end}.# - {start}.#) * ({end}.# - {start}.#)")
    return expr(f"least(greatest(try_divide({dot_product}, {squared_length}), 0), 1)")


def heading(start: str, end: str) -> Column:
    """Return the unnormalized tangent vector at ``start`` along the shorter great-circle arc to ``end``."""
    radial_factor = f"({_sum_axes_sql(f'({end}.# - {start}.#) * {start}.#')}) / {EARTH_RADIUS_METRES**2}d"
    return _map_axes(f"{end}.# - {start}.# - {start}.# * {radial_factor}")


def normalize(vector: str) -> Column:
    """Scale a vector to unit length; the zero vector is unchanged."""
    return _map_axes(
        f"nvl(try_divide({vector}.#, sqrt({_sum_axes_sql(f'{vector}.# * {vector}.#')})), 0)"
    )


def point_along_arc(start: str, direction: str, metres: str) -> Column:
    """Return the point at great-circle distance ``metres`` from ``start`` along the unit vector ``direction``."""
    angle = f"({metres}) / {EARTH_RADIUS_METRES}d"
    return _map_axes(
        f"{start}.# * cos({angle}) + {direction}.# * {EARTH_RADIUS_METRES}d * sin({angle})"
    )


def distance_to_arc_sql(point: str, arc: str) -> str:
    """Build SQL for the great-circle distance from ``point`` to the nearest point on ``arc``.

    ``arc`` is a struct of the endpoints ``start`` and ``end``, their respective unit tangents ``onwards`` and
    ``back``, and the ``pole`` of its great circle. The last three are zero vectors if the endpoints coincide.
    """

    def projection_sql(endpoint: str, direction: str) -> str:
        return _sum_axes_sql(f"({point}.# - {arc}.{endpoint}.#) * {arc}.{direction}.#")

    squared_distances = (
        _sum_axes_sql(f"pow({point}.# - {arc}.{endpoint}.#, 2)")
        for endpoint in ("start", "end")
    )
    cross_track_angle = f"asin(least(abs({projection_sql('start', 'pole')}) / {EARTH_RADIUS_METRES}d, 1))"
    endpoint_angle = f"2 * asin(least(sqrt(least({', '.join(squared_distances)})) / {2 * EARTH_RADIUS_METRES}d, 1))"
    projects_onto_arc = f"{projection_sql('start', 'onwards')} > 0 AND {projection_sql('end', 'back')} > 0"
    return f"if({projects_onto_arc}, {cross_track_angle}, {endpoint_angle}) * {EARTH_RADIUS_METRES}d"


def cross_product(left: str, right: str) -> Column:
    cyclic_axes = zip(AXES, "yzx", "zxy")
    return struct(
        *(
            expr(f"{left}.{a} * {right}.{b} - {left}.{b} * {right}.{a} AS {axis}")
            for axis, a, b in cyclic_axes
        )
    )


def grid_cell(point: str, cell_size: float) -> Column:
    """Return the indices of the cubic grid cell containing ``point``, given edge length ``cell_size``."""
    return _map_axes(f"floor({point}.# / {cell_size}d)")


def grid_cells_around(
    corner: str, opposite_corner: str, axis: str, margin: float, cell_size: float
) -> Column:
    """Return the indices along ``axis`` of grid cells within ``margin`` of the given bounding box."""
    bounds = f"{corner}.{axis}, {opposite_corner}.{axis}"
    first = f"(least({bounds}) - {margin}d) / {cell_size}d"
    last = f"(greatest({bounds}) + {margin}d) / {cell_size}d"
    return expr(f"sequence(floor({first}), floor({last}))")


def bbox_min(point: str) -> Column:
    """Aggregate points into the minimum corner of their bounding box."""
    return _map_axes(f"min({point}.#)")


def bbox_max(point: str) -> Column:
    """Aggregate points into the maximum corner of their bounding box."""
    return _map_axes(f"max({point}.#)")


def min_bbox_distance(
    left_min: str, left_max: str, right_min: str, right_max: str
) -> Column:
    """Return the minimum distance between two bounding boxes."""
    return _length(
        f"greatest({left_min}.# - {right_max}.#, {right_min}.# - {left_max}.#, 0)"
    )


def max_distance_to_bbox(point: str, min_corner: str, max_corner: str) -> Column:
    """Return the maximum distance from ``point`` to any point in a bounding box."""
    return _length(f"greatest({point}.# - {min_corner}.#, {max_corner}.# - {point}.#)")


def any_within(left_points: str, right_points: str, metres: float) -> Column:
    """Check whether any point in ``left_points`` is at most ``metres`` from any point in ``right_points``."""
    squared_distance = _sum_axes_sql("(one.# - other.#) * (one.# - other.#)")
    return expr(
        f"exists({left_points}, one -> exists({right_points}, other -> sqrt({squared_distance}) <= {metres}d))"
    )
