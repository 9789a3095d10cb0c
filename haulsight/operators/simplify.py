"""Douglas-Peucker trajectory simplification by time-synchronised distance (Meratnia and de By, 2004)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros

from haulsight.functions.geo import EARTH_RADIUS_METRES
from haulsight.functions.times import DAY, MICROS_PER_SECOND, period_index
from haulsight.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Errors this close to the maximum count as ties, so that rounding can't determine which row is kept.
_TIE_TOLERANCE_METRES = 1e-6


def _interpolation_errors(time, lon, lat, indices, left, right) -> np.ndarray:
    """Return the metres from each point to its position interpolated linearly in time between ``left`` and ``right``."""
    fraction = (time[indices] - time[left]) / (time[right] - time[left])
    delta_lon = lon[right] - lon[left]
    delta_lon -= 360 * np.sign(delta_lon) * (np.abs(delta_lon) > 180)
    interp_lon = lon[left] + delta_lon * fraction
    interp_lat = lat[left] + (lat[right] - lat[left]) * fraction
    lat_term = np.sin(np.radians(lat[indices] - interp_lat) / 2) ** 2
    lon_term = np.sin(np.radians(lon[indices] - interp_lon) / 2) ** 2
    haversine = (
        lat_term
        + np.cos(np.radians(interp_lat)) * np.cos(np.radians(lat[indices])) * lon_term
    )
    return 2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(np.minimum(haversine, 1)))


def _thin(rows: pa.Table, is_subtrack_start: np.ndarray, tolerance: float) -> pa.Table:
    """Simplify complete subtracks. Each vectorised pass splits every span whose error exceeds ``tolerance``."""
    time, lon, lat = (rows[name].to_numpy() for name in ("micros", "lon", "lat"))
    keep_mask = is_subtrack_start | np.append(is_subtrack_start[1:], True)
    candidates = np.flatnonzero(~keep_mask)
    while len(candidates):
        anchors = np.flatnonzero(keep_mask)
        next_anchor = np.searchsorted(anchors, candidates)
        errors = _interpolation_errors(
            time, lon, lat, candidates, anchors[next_anchor - 1], anchors[next_anchor]
        )
        _, span_starts, span_ids = np.unique(
            next_anchor, return_index=True, return_inverse=True
        )
        max_errors = np.maximum.reduceat(errors, span_starts)[span_ids]
        exceeds_tolerance = max_errors > tolerance
        max_error_idx = np.flatnonzero(
            exceeds_tolerance & (errors >= max_errors - _TIE_TOLERANCE_METRES)
        )
        first_per_span = np.unique(span_ids[max_error_idx], return_index=True)[1]
        keep_mask[candidates[max_error_idx[first_per_span]]] = True
        candidates = candidates[exceeds_tolerance & ~keep_mask[candidates]]
    return rows.filter(keep_mask)


def simplify(track: DataFrame, tolerance: float, max_gap_seconds: int) -> DataFrame:
    """Keep the rows needed to reconstruct all others to within ``tolerance`` metres by interpolating in time.

    ``track`` has one row per ``id`` and ``timestamp``, with ``lon`` and ``lat``. It is split into subtracks at UTC
    midnight and at long gaps, so a task holds at most one Arrow batch and one day of one machine in memory.
    """

    def simplify_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            rows = pa.Table.from_batches([*pending_batches, batch])
            machine_id, day, time = (
                rows[name].to_numpy() for name in ("id", "day", "micros")
            )
            breaks = (
                (machine_id[1:] != machine_id[:-1])
                | (np.diff(day) != 0)
                | (np.diff(time) > max_gap_seconds * MICROS_PER_SECOND)
            )
            is_subtrack_start = np.append(True, breaks)
            last_start = np.flatnonzero(is_subtrack_start)[-1]
            if last_start:
                yield from _thin(
                    rows[:last_start], is_subtrack_start[:last_start], tolerance
                ).to_batches()
            pending_batches = rows[last_start:].to_batches()
        if pending_batches:
            rows = pa.Table.from_batches(pending_batches)
            yield from _thin(
                rows, np.arange(rows.num_rows) == 0, tolerance
            ).to_batches()

    with_time_keys = track.withColumns(
        {"day": period_index("timestamp", DAY), "micros": unix_micros("timestamp")}
    )
    ordered = with_time_keys.repartition("id", "day").sortWithinPartitions(
        "id", "micros"
    )
    return ordered.mapInArrow(simplify_partition, ordered.schema).drop("day", "micros")
