"""Shortest routes between many pairs of road segments."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from haulsight.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The four endpoint combinations of a route: (exit of the source segment, entry of the target segment).
ENDPOINT_PAIRS = (
    ("start", "start"),
    ("start", "end"),
    ("end", "start"),
    ("end", "end"),
)

_DISTANCES_PER_BATCH = 2**22


class _RoadGraph:
    """Undirected road graph in compressed sparse row (CSR) form, with nodes numbered from 0."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, metres: np.ndarray):
        sources = np.concatenate([starts, ends])
        order = np.argsort(sources, kind="stable")
        self._degrees = np.bincount(sources)
        self._first_road = np.cumsum(self._degrees) - self._degrees
        self._arrivals = np.concatenate([ends, starts])[order]
        self._metres = np.tile(metres, 2)[order]

    def distances(
        self, sources: np.ndarray, targets: np.ndarray, cutoffs: np.ndarray
    ) -> np.ndarray:
        """Return the shortest distance from each source to its target, or infinity if no path is within its cutoff."""
        lengths = np.full(len(sources), np.inf)
        unique_sources, search_ids = np.unique(sources, return_inverse=True)
        batch_size = max(1, _DISTANCES_PER_BATCH // len(self._degrees))
        for offset in range(0, len(unique_sources), batch_size):
            in_batch = search_ids // batch_size == offset // batch_size
            batch_sources = unique_sources[offset : offset + batch_size]
            lengths[in_batch] = self._search(
                batch_sources,
                search_ids[in_batch] - offset,
                targets[in_batch],
                cutoffs[in_batch],
            )
        return np.where(lengths <= cutoffs, lengths, np.inf)

    def _search(
        self,
        sources: np.ndarray,
        search_ids: np.ndarray,
        targets: np.ndarray,
        cutoffs: np.ndarray,
    ) -> np.ndarray:
        """Relax edges for all searches at once, hop by hop. Each stops when none of its target distances can improve."""
        n_nodes = len(self._degrees)
        dist = np.full(len(sources) * n_nodes, np.inf)
        target_idx = search_ids * n_nodes + targets
        frontier = np.arange(len(sources)) * n_nodes + sources
        dist[frontier] = 0
        while len(frontier):
            bounds = np.zeros(len(sources))
            np.maximum.at(bounds, search_ids, np.minimum(dist[target_idx], cutoffs))
            degrees = self._degrees[frontier % n_nodes]
            edge_offsets = self._first_road[frontier % n_nodes] - (
                np.cumsum(degrees) - degrees
            )
            edges = np.repeat(edge_offsets, degrees) + np.arange(degrees.sum())
            parents = np.repeat(frontier, degrees)
            neighbours = parents - parents % n_nodes + self._arrivals[edges]
            metres = dist[parents] + self._metres[edges]
            improved = (metres < dist[neighbours]) & (
                metres <= bounds[parents // n_nodes]
            )
            np.minimum.at(dist, neighbours[improved], metres[improved])
            frontier = np.unique(neighbours[improved])
        return dist[target_idx]


def _route_district(requests: pa.Table, segments: pa.Table) -> pa.Table:
    _, node_ids = np.unique(
        [segments["start"].to_numpy(), segments["end"].to_numpy()], return_inverse=True
    )
    nodes = dict(zip(("start", "end"), node_ids.reshape(2, -1)))
    metres = segments["metres"].to_numpy()
    routes = requests.select(["from_segment", "to_segment"])
    from_idx, to_idx = (
        pc.index_in(column, segments["segment_id"]).to_numpy()
        for column in routes.columns
    )
    distances = _RoadGraph(nodes["start"], nodes["end"], metres).distances(
        np.concatenate([nodes[from_end][from_idx] for from_end, _ in ENDPOINT_PAIRS]),
        np.concatenate([nodes[to_end][to_idx] for _, to_end in ENDPOINT_PAIRS]),
        np.tile(requests["reach"].to_numpy(), len(ENDPOINT_PAIRS)),
    )
    for (from_end, to_end), lengths in zip(
        ENDPOINT_PAIRS, distances.reshape(len(ENDPOINT_PAIRS), -1)
    ):
        routes = routes.append_column(
            f"{from_end}_{to_end}", pa.array(lengths, mask=np.isinf(lengths))
        )
    return routes.append_column("from_metres", pa.array(metres[from_idx]))


def route_lengths(requests: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each request's ``from_metres`` and its route length for each of ``ENDPOINT_PAIRS``, e.g. ``start_end``.

    ``requests`` are distinct pairs of ``from_segment`` and ``to_segment``, with a ``district`` and a ``reach``,
    the cutoff above which a length is null. ``segments`` are undirected, have ``segment_id``, ``start``, ``end``
    and ``metres``, and are replicated to every ``district`` that can reach them. A task's input is therefore
    bounded by the area around its district, regardless of traffic volume. Requests whose ``to_segment`` isn't
    listed for their district are dropped.
    """
    segment_keys = segments.selectExpr("district", "segment_id AS to_segment")
    requests = requests.join(segment_keys, segment_keys.columns, "semi").select(
        "district", "from_segment", "to_segment", "reach"
    )
    length_fields = ", ".join(
        f"{from_end}_{to_end} double" for from_end, to_end in ENDPOINT_PAIRS
    )
    schema = (
        f"from_segment bigint, to_segment bigint, {length_fields}, from_metres double"
    )
    segments_by_district = segments.withColumnRenamed(
        "district", "listed_under"
    ).groupBy("listed_under")
    return (
        requests.groupBy("district")
        .cogroup(segments_by_district)
        .applyInArrow(_route_district, schema)
    )
