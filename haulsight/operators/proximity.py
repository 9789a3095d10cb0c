"""Exact neighbour search on the sphere that avoids all-pairs joins in dense areas.

Points are indexed on a 3D grid. Probes are joined directly to a cell's targets only if the cell is sparse.
Dense cells are recursively subdivided into smaller boxes. Each probe tracks ``bound``, an upper bound on the
distance to its nearest neighbours, and descends only into boxes that can still affect its result.

A ``cell`` is identified by a hash, so cells of all levels can share one join on a bigint key. Hash collisions
between distant cells are harmless, because the distance filter removes the extra pairs.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from haulsight.functions import vectors
from haulsight.functions.geo import great_circle_metres
from haulsight.functions.numbers import floor_divide
from haulsight.functions.times import MICROS_PER_SECOND
from haulsight.operators.joins import broadcast_if_small
from haulsight.operators.rows import union_all
from haulsight.session import CELL_POINTS, materialize

# Rounding error in Cartesian metres is a thousand times smaller than this, so pruning never drops a valid pair.
TOLERANCE_METRES = 1e-5

_SPLIT_FACTOR = 4
_MIN_BOX_METRES = 1e-3
# A bound covers a few whole boxes and all their targets are returned, so dense boxes are split down to this count.
_BOX_POINTS = 64


def replicate_into_cells(
    df: DataFrame,
    cell_col: str,
    corner: str,
    opposite_corner: str,
    margin: float,
    cell_size: float,
) -> DataFrame:
    """Replicate each row into every grid cell within ``margin`` of its bounding box, adding it as ``cell_col``."""
    for axis in vectors.AXES:
        df = df.withColumn(
            axis,
            explode(
                vectors.grid_cells_around(
                    corner, opposite_corner, axis, margin, cell_size
                )
            ),
        )
    return df.withColumn(cell_col, struct(*vectors.AXES)).drop(*vectors.AXES)


@dataclass(frozen=True)
class NeighbourSearch:
    """Find the ``wanted`` nearest owners within ``radius`` metres of each probe, excluding the probe's own.

    Probes and targets have ``lon``, ``lat`` and ``owner``; probes also need columns that uniquely identify them.
    Rows match only if their ``on`` columns are equal and, if ``seconds`` is set, their ``timestamp`` values
    differ by at most that much. With ``counting``, all targets in range are also counted.
    The initial cells are ``cell_radii`` radii wide: wider cells mean less probe replication but more
    candidates per probe.
    """

    radius: float
    wanted: int = 1
    on: Sequence[str] = ()
    seconds: int | None = None
    counting: bool = False
    cell_radii: int = 4

    def __post_init__(self):
        if self.counting and self.seconds is not None:
            raise ValueError(
                "whole boxes are counted at once, so a count can't be limited in time; use `on`"
            )

    def near_any(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Return the targets that share a cell with any probe. Use as a prefilter when there are few probes."""
        probe_cells = materialize(
            self._place_probes(probes).select(*self._cell).distinct()
        )
        candidates = self._place_targets(targets).join(
            broadcast_if_small(probe_cells), self._cell, "semi"
        )
        return candidates.select("target.*").select(*targets.columns)

    def pairs(self, probes: DataFrame, targets: DataFrame) -> DataFrame:
        """Return pairs in range as the structs ``probe`` and ``target``, with ``metres`` and ``weight``.

        The result includes the closest target of each of the ``wanted`` nearest owners, with ties going to the
        lower owner, and may include other pairs. With ``counting``, a probe's weights sum to the number of
        targets in its range, and ``metres`` is null for pairs that only contribute to the count.
        Both inputs are read more than once, so they should be cheap to recompute or materialized.
        """
        active_probes = self._place_probes(probes)
        points = self._place_targets(targets)
        cell_size = self._side
        sparse_probes = []
        sparse_points = []
        contained_boxes = []
        for level in count():
            dense_cells = (
                self._crowds(active_probes, points, are_boxes=level > 1)
                if cell_size > _MIN_BOX_METRES
                else None
            )
            if dense_cells is None:
                break
            sparse_probes.append(active_probes.join(dense_cells, self._cell, "anti"))
            sparse_points.append(points.join(dense_cells, self._cell, "anti"))
            active_probes = active_probes.join(dense_cells, self._cell, "semi")
            points = materialize(
                points.join(dense_cells.filter("probes > 0"), self._cell, "semi")
            )
            if level == 0:
                active_probes, points = self._separate_trails(active_probes, points)
            else:
                cell_size /= _SPLIT_FACTOR
                box_pairs, points = self._split(
                    active_probes,
                    self._thin(points) if level == 1 else points,
                    cell_size,
                )
                active_probes = box_pairs.filter("open").select(*active_probes.columns)
                contained_boxes.append(box_pairs.filter("NOT open"))

        leaf_probes = union_all([*sparse_probes, active_probes]).drop("trail")
        candidates = leaf_probes.join(union_all([*sparse_points, points]), self._cell)
        return self._in_range(
            union_all(
                df.select(*candidates.columns) for df in (candidates, *contained_boxes)
            )
        )

    @property
    def _cell(self) -> list[str]:
        return ["cell", *self.on]

    @property
    def _reach(self) -> float:
        return vectors.chord_metres(self.radius) + TOLERANCE_METRES

    @property
    def _side(self) -> float:
        return self.cell_radii * self._reach

    @property
    def _micros(self) -> int:
        return (self.seconds or 0) * MICROS_PER_SECOND

    def _in_time(self) -> Column:
        return expr(f"abs(probe.at - target.at) <= {self._micros}")

    def _matters(self, chord: Column) -> Column:
        return chord <= (self._reach if self.counting else col("bound"))

    def _may_be_out_of_range(self, chord: Column) -> Column:
        return chord > self._reach - 2 * TOLERANCE_METRES

    def _period(self, micros: Column) -> Column:
        return floor_divide(micros, max(self._micros, 1))

    def _packed(self, df: DataFrame, struct_name: str) -> DataFrame:
        micros = (
            lit(0).cast("bigint") if self.seconds is None else unix_micros("timestamp")
        )
        row_struct = struct(
            *df.columns,
            vectors.from_degrees("lon", "lat").alias("spot"),
            micros.alias("at"),
        )
        return df.select(*self.on, row_struct.alias(struct_name))

    def _place_targets(self, targets: DataFrame) -> DataFrame:
        cell = xxhash64(
            *self.on,
            self._period(col("target.at")),
            vectors.grid_cell("target.spot", self._side),
        )
        return self._packed(targets, "target").withColumns(
            {"cell": cell, "weight": lit(1).cast("bigint")}
        )

    def _place_probes(self, probes: DataFrame) -> DataFrame:
        """Replicate each probe into every time bucket and grid cell that overlaps its search range."""
        probe_micros = col("probe.at")
        periods = sequence(
            self._period(probe_micros - self._micros),
            self._period(probe_micros + self._micros),
        )
        bucketed = self._packed(probes, "probe").withColumn("period", explode(periods))
        return replicate_into_cells(
            bucketed, "cube", "probe.spot", "probe.spot", self._reach, self._side
        ).select(
            xxhash64(*self.on, "period", "cube").alias("cell"),
            *self.on,
            "probe",
            lit(self._reach).alias("bound"),
            lit(None).cast("bigint").alias("trail"),
        )

    def _crowds(
        self, probes: DataFrame, points: DataFrame, are_boxes: bool
    ) -> DataFrame | None:
        """Return the dense cells, or None if there are none.

        A cell is dense if it has too many targets and a direct join would exceed ``CELL_POINTS`` squared pairs.
        """
        limit = CELL_POINTS.get(points.sparkSession)
        cell_keys = self._cell
        max_targets = (
            min(limit, _BOX_POINTS) if are_boxes and not self.counting else limit
        )
        has_extent = vectors.bbox_min("target.spot") != vectors.bbox_max("target.spot")
        can_split = has_extent if are_boxes else lit(True)
        target_counts = points.groupBy(*cell_keys).agg(
            F.count("*").alias("targets"), can_split.alias("can_split")
        )
        oversized = materialize(
            target_counts.filter(f"targets > {max_targets} AND can_split").drop(
                "can_split"
            )
        )
        if oversized.isEmpty():
            return None
        probe_counts = (
            probes.join(broadcast_if_small(oversized), cell_keys, "semi")
            .groupBy(*cell_keys)
            .agg(F.count("*").alias("probes"))
        )
        pair_count = col("targets").cast("double") * coalesce("probes", lit(1))
        dense_cells = materialize(
            oversized.join(probe_counts, cell_keys, "left").filter(
                pair_count > limit**2
            )
        )
        return None if dense_cells.isEmpty() else broadcast_if_small(dense_cells)

    def _separate_trails(
        self, probes: DataFrame, points: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Move each owner with too many points in a cell to a dedicated cell.

        The owner's own probes skip that cell unless counting. Each probe replica that searches it records the
        cell's owner in ``trail``.
        """
        points = points.withColumn("owner", col("target.owner"))
        owner_counts = points.groupBy(*self._cell, "owner").count()
        hot_owners = owner_counts.filter(
            col("count") > CELL_POINTS.get(points.sparkSession)
        )
        owner_cells = hot_owners.select(
            *self._cell, "owner", xxhash64("cell", "owner").alias("trail_cell")
        )
        owner_cells = broadcast_if_small(materialize(owner_cells))
        probe_replicas = probes.join(owner_cells, self._cell)
        if not self.counting:
            probe_replicas = probe_replicas.filter("NOT owner <=> probe.owner")
        probe_replicas = probe_replicas.withColumns(
            {"cell": col("trail_cell"), "trail": col("owner")}
        )
        reassigned = points.join(
            owner_cells, [*self._cell, "owner"], "left"
        ).withColumn("cell", coalesce("trail_cell", "cell"))
        return probes.unionByName(
            probe_replicas.select(*probes.columns)
        ), reassigned.drop("owner", "trail_cell")

    def _thin(self, points: DataFrame) -> DataFrame:
        """Deduplicate targets with the same location and timestamp, which subdivision cannot separate.

        Ties go to the lowest owners, so only the first ``wanted + 1`` targets by owner are kept; the extra one
        allows for the probe's own owner. The first target carries the total weight of the group.
        """
        dedup_keys = [*self._cell, "target.lon", "target.lat", "target.at"]
        distinct_targets = points.groupBy(*self._cell, "target").agg(
            F.sum("weight").alias("weight")
        )
        rank = row_number().over(
            Window.partitionBy(*dedup_keys).orderBy("target.owner")
        )
        secondary_targets = distinct_targets.withColumn("place", rank).filter(
            col("place").between(2, self.wanted + 1)
        )
        primary_targets = distinct_targets.groupBy(*dedup_keys).agg(
            min_by("target", "target.owner").alias("target"),
            F.sum("weight").alias("weight"),
        )
        retained = (
            primary_targets,
            secondary_targets.withColumn("weight", lit(0).cast("bigint")),
        )
        return materialize(union_all(df.select(*points.columns) for df in retained))

    def _split(
        self, probes: DataFrame, points: DataFrame, box_size: float
    ) -> tuple[DataFrame, DataFrame]:
        """Subdivide cells into boxes of ``box_size`` and pair each probe with the boxes that can affect its result."""
        box_points = points.withColumn(
            "box", xxhash64("cell", vectors.grid_cell("target.spot", box_size))
        )
        boxes = box_points.groupBy(*self._cell, "box").agg(
            vectors.bbox_min("target.spot").alias("low"),
            vectors.bbox_max("target.spot").alias("high"),
            F.min("target.at").alias("first_at"),
            F.max("target.at").alias("last_at"),
            F.sum("weight").alias("weight"),
            # Keep one representative target per box.
            F.min("target").alias("target"),
        )
        box_pairs = self._judge(
            probes.join(broadcast_if_small(materialize(boxes)), self._cell)
        )
        box_pairs, box_points = (
            df.withColumn("cell", col("box")) for df in (box_pairs, box_points)
        )
        return materialize(
            box_pairs.select(*probes.columns, "target", "weight", "open")
        ), box_points.drop("box")

    def _judge(self, box_pairs: DataFrame) -> DataFrame:
        """Tighten each probe's ``bound`` using the box representatives, then flag the boxes to search as ``open``."""
        overlaps_in_time = col("probe.at").between(
            col("first_at") - self._micros, col("last_at") + self._micros
        )
        is_eligible = self._in_time() & ~col("target.owner").eqNullSafe(
            col("probe.owner")
        )
        pruning_cols = {
            "nearest": vectors.min_bbox_distance(
                "probe.spot", "probe.spot", "low", "high"
            ),
            "farthest": vectors.max_distance_to_bbox("probe.spot", "low", "high"),
            "offer": when(
                is_eligible,
                vectors.distance("probe.spot", "target.spot") + TOLERANCE_METRES,
            ),
            "search": xxhash64("probe", "trail"),
        }
        candidates = (
            box_pairs.withColumns(pruning_cols)
            .filter(overlaps_in_time & self._matters(col("nearest")))
            .repartition("search")
        )
        search_keys = ("search", "probe", "trail")
        if self.wanted > 1:
            # A candidate distance is a valid bound only once enough distinct owners lie within it.
            owner_window = Window.partitionBy(*search_keys, "target.owner").orderBy(
                asc_nulls_last("offer")
            )
            is_nearest_for_owner = row_number().over(owner_window) == 1
            owner_count = F.count("offer").over(
                Window.partitionBy(*search_keys).orderBy("offer")
            )
            for condition in (
                is_nearest_for_owner,
                (owner_count >= self.wanted) | isnotnull("trail"),
            ):
                candidates = candidates.withColumn(
                    "offer", when(condition, col("offer"))
                )
        bounded = candidates.withColumn(
            "bound",
            least("bound", F.min("offer").over(Window.partitionBy(*search_keys))),
        )
        may_contain_neighbour = col("nearest") <= col("bound")
        if self.counting:
            return bounded.withColumn(
                "open",
                may_contain_neighbour | self._may_be_out_of_range(col("farthest")),
            )
        return bounded.filter(may_contain_neighbour).withColumn("open", lit(True))

    def _in_range(self, candidates: DataFrame) -> DataFrame:
        """Filter pairs by the cheaper chord distance, computing great-circle distance only where needed."""
        chord = vectors.distance("probe.spot", "target.spot")
        needs_great_circle = (chord <= col("bound")) | self._may_be_out_of_range(chord)
        metres = when(
            needs_great_circle,
            great_circle_metres("probe.lon", "probe.lat", "target.lon", "target.lat"),
        )
        in_range = ~self._may_be_out_of_range(chord) | (metres <= self.radius)
        matches = candidates.filter(self._matters(chord) & self._in_time() & in_range)
        return matches.select("probe", "target", metres.alias("metres"), "weight")
