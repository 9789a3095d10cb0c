"""Extract the main text of web pages with site style trees (Yi, Liu and Li, "Eliminating noisy information in
web pages for data mining", 2003).

The layouts of a host's pages are merged into one tree, in which boxes with the same path share a node. Template
boilerplate is identical across pages, whereas authored content varies. Entropy measures this variation:

* The *presentation* importance of a box is the entropy of its styles (its sequences of children).
* The *content* importance of a box's own text is 1 minus the mean entropy of its blocks across pages.
* The *composite* importance of a box combines its presentation importance with its children's composite importance.

Entropies use the node's page count as the logarithm base, so all three scores range from 0 to 1. The underlying
counts use partial aggregation and scores are propagated bottom-up with joins, so a very large host does not
overload a single task.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
    xxhash64,
)

from haulsight.llm.arrays import map_to_tuples, iter_rows
from haulsight.llm.main_text import extract_main_text
from haulsight.llm.page_layout import DIGITS, Layout, parse_layout
from haulsight.llm.staging import stage, stage_as_table
from haulsight.llm.url_filter import url_host
from haulsight.operators.joins import broadcast_if_small, fits_broadcast, lookup_join

THRESHOLD = 0.3

# Attenuation factor from the paper: the more styles a box has, the more its presentation outweighs its children.
_ATTENUATION = 0.9
# Statistics from fewer pages than this are unreliable, because the pages may all be duplicates.
_SUFFICIENT_PAGE_COUNT = 4
# Nodes on at least this fraction of a host's pages are joined to all its pages. They number at most 100 times the nodes
# of its average page. Rarer nodes are joined only to the pages that contain them. This value does not affect results.
_MIN_WIDESPREAD_FRACTION = 0.01
# Bare ``div`` and ``td`` siblings can only be distinguished by position. From this index on, they share one node.
_MAX_INDEXED_SIBLINGS = 12
# In blocks of these lengths, numbers are treated as template-generated dates and counters. Shorter blocks,
# such as table cells, are excluded because a number may be their only content.
_TEMPLATED_BLOCK_LENGTHS = range(16, 200)
_TEXT_LABEL = "#text"
_PAGES_PER_BATCH = 256
_MAX_BUFFERED_COUNTS = 100_000
_NODE_COLUMNS = ("host", "node", "parent", "depth", "label")
_COUNT_SCHEMA = """
    host string, node bigint, parent bigint, depth int, label string,
    feature bigint, block_length int, n_siblings int, pages bigint"""
_PACKED_NODE_DTYPE = np.dtype([("node", "<i8"), ("importance", "<f4")])


def build_style_trees(pages: DataFrame) -> DataFrame:
    """Build a style tree for each host in ``pages``, which has ``url`` and ``html`` columns.

    Returns one row per node with ``host``, ``node``, ``parent``, ``depth``, ``label``, ``pages``, the node's own
    ``importance``, its ``composite`` importance, and ``branch``, the maximum composite importance in its subtree.
    A box's own text is stored as its ``#text`` child. A tree includes every node found on at least four pages, or
    on all pages of a smaller host. Single-page hosts and pages without a host produce no tree.
    """
    with_hosts = pages.select(
        url_host(col("url")).alias("host"), col("html").cast("binary")
    ).filter("host != ''")
    counts = map_to_tuples(with_hosts, _count_features, _COUNT_SCHEMA)
    features = counts.groupBy(*_NODE_COLUMNS, "feature", "block_length").agg(
        F.sum("pages").alias("pages"),
        F.sum(col("pages") / col("n_siblings")).alias("weight"),
    )
    is_style = col("block_length") == 0
    node_stats = features.groupBy(*_NODE_COLUMNS).agg(
        F.sum(when(is_style, col("pages"))).alias("pages"),
        count_if(is_style).alias("n_styles"),
        F.round(F.sum(when(is_style, col("weight"))), 6).alias("weight"),
        F.sum(when(is_style, col("pages") * log("pages"))).alias("style_sum"),
        try_divide(
            F.sum(col("block_length") * log("pages")), F.sum("block_length")
        ).alias("block_mean"),
    )
    redundancy = coalesce("block_mean", col("style_sum") / col("pages")) / log("pages")
    metrics = (
        "pages",
        "n_styles",
        "weight",
        F.round(1 - redundancy, 6).alias("importance"),
    )
    nodes = stage(node_stats.filter("pages > 1").select(*_NODE_COLUMNS, *metrics))
    return _compute_composite_importance(
        _with_host_page_count(nodes).filter(
            col("pages") >= least("host_pages", lit(_SUFFICIENT_PAGE_COUNT))
        )
    )


def extract_text(
    pages: DataFrame, trees: DataFrame | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Extract each page's main text, returning ``page_id``, ``url`` and ``text`` (one block per line).

    A branch is pruned if its importance is below ``threshold`` times that of the article's highest-scoring part;
    see :mod:`haulsight.llm.main_text` for the other removal rules. ``trees`` may come from an earlier crawl and is
    built from ``pages`` by default. ``text`` is empty if ``html`` is null or everything is pruned. Duplicate rows
    are preserved.
    """
    trees = build_style_trees(pages) if trees is None else trees
    is_widespread = (
        col("pages") >= _MIN_WIDESPREAD_FRACTION * col("host_pages")
    ).alias("widespread")
    nodes = stage_as_table(
        _with_host_page_count(trees).select("host", "node", "branch", is_widespread),
        "style-branches",
    )
    keyed_pages = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        col("html").cast("binary"),
    ).withColumns({"host": url_host(col("url")), "digest": xxhash64("html")})
    with_trees = lookup_join(
        keyed_pages, _packed(nodes.filter("widespread"), ["host"], "tree"), ["host"]
    )
    rare_nodes = nodes.filter("NOT widespread").drop("widespread")
    if not rare_nodes.isEmpty():
        rare_nodes_by_page = _packed(
            _join_page_digests(rare_nodes, keyed_pages), ["host", "digest"], "own"
        )
        merged_tree = concat("tree", coalesce("own", lit(b"")))
        with_trees = lookup_join(
            with_trees, rare_nodes_by_page, ["host", "digest"]
        ).withColumn("tree", merged_tree)
    with_trees = with_trees.select("page_id", "url", "html", "tree")
    prune = partial(_prune_boilerplate, threshold=threshold)
    return map_to_tuples(
        with_trees, prune, "page_id bigint, url string, text string", _PAGES_PER_BATCH
    )


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _parse_layout(html: bytes | None) -> Layout:
    return parse_layout((html or b"").decode(errors="replace"))


def _node_ids(layout: Layout) -> list[int]:
    """Return each box's node ID, a hash of the labels on its path from the root."""
    node_ids = [0] * len(layout.boxes)
    for index, box in enumerate(layout.boxes):
        sibling_index = 0
        for child in box.children:
            label = layout.boxes[child].label
            if label in ("div", "td"):
                sibling_index = min(sibling_index + 1, _MAX_INDEXED_SIBLINGS)
                label = f"{label} {sibling_index}"
            node_ids[child] = _hash(label, node_ids[index])
    return node_ids


def _extract_features(layout: Layout) -> set[tuple]:
    """Return each node's style on this page (marked by a block length of 0) and its distinct text blocks."""
    node_ids = _node_ids(layout)
    node_info = {0: (0, 0, 0, "page")}
    children: dict[int, dict[int, None]] = defaultdict(dict)

    def add_node(node_id: int, parent_id: int, label: str) -> tuple:
        children[parent_id][node_id] = None
        return node_info.setdefault(
            node_id, (node_id, parent_id, node_info[parent_id][2] + 1, label)
        )

    for node_id, box in zip(node_ids[1:], layout.boxes[1:]):
        add_node(node_id, node_ids[box.parent], box.label)
    features = set()
    for block in layout.blocks:
        text = (
            DIGITS.sub("0", block.text)
            if len(block.text) in _TEMPLATED_BLOCK_LENGTHS
            else block.text
        )
        features.add(
            (
                *add_node(
                    _hash(_TEXT_LABEL, node_ids[block.box]),
                    node_ids[block.box],
                    _TEXT_LABEL,
                ),
                _hash(text),
                len(text),
                1,
            )
        )
    for node_id, info in node_info.items():
        features.add(
            (
                *info,
                _hash(str(list(children[node_id]))),
                0,
                max(1, len(children[info[1]])),
            )
        )
    return features


def _count_features(batches) -> Iterator[tuple]:
    counts: Counter[tuple] = Counter()
    for host, html in iter_rows(batches):
        counts.update(
            (host, *feature) for feature in _extract_features(_parse_layout(html))
        )
        if len(counts) >= _MAX_BUFFERED_COUNTS:
            yield from ((*feature, n_pages) for feature, n_pages in counts.items())
            counts.clear()
    yield from ((*feature, n_pages) for feature, n_pages in counts.items())


def _with_host_page_count(nodes: DataFrame) -> DataFrame:
    return lookup_join(
        nodes,
        nodes.filter("depth = 0").selectExpr("host", "pages AS host_pages"),
        ["host"],
    )


def _compute_composite_importance(nodes: DataFrame) -> DataFrame:
    """Compute composite importance bottom-up by aggregating its complement, ``1 - composite``.

    Each child is weighted by its mean share of its parent's children. Children too rare to be included in the
    tree are treated as having an importance of 1.
    """
    blend = when(col("label") == _TEXT_LABEL, 0.0).otherwise(
        F.pow(lit(_ATTENUATION), "n_styles")
    )
    nodes = stage_as_table(nodes.withColumn("blend", blend), "style-nodes")
    height = nodes.agg(F.max("depth")).first()[0] or 0
    base_columns = (*_NODE_COLUMNS, "pages", "importance")
    parents = nodes.selectExpr("host", "node AS parent", "blend / pages AS uptake")
    complements = nodes.join(parents, ["host", "parent"]).selectExpr(
        *base_columns,
        "(1 - blend) * (1 - importance) AS value",
        "weight * uptake AS factor",
    )
    composite = F.round(greatest(1 - col("value"), lit(0.0)), 12)
    scored_nodes = _aggregate_descendants(complements, F.sum, height).select(
        *base_columns,
        composite.alias("composite"),
        composite.alias("value"),
        lit(1.0).alias("factor"),
    )
    return _aggregate_descendants(scored_nodes, F.max, height).selectExpr(
        *base_columns, "composite", "value AS branch"
    )


def _aggregate_descendants(
    nodes: DataFrame, agg_fn: Callable[[str], Column], height: int
) -> DataFrame:
    """Aggregate ``value`` over each node's subtree, scaling each descendant by every ``factor`` along its path.

    Pointer jumping doubles the number of levels covered on each pass, so a tree of depth 1,000 takes ten passes.
    """
    nodes = nodes.withColumn("above", when(col("depth") > 0, col("parent")))
    for _ in range(height.bit_length()):
        contributions = nodes.filter("above IS NOT NULL").selectExpr(
            "host", "above AS node", "factor * value AS value"
        )
        values = nodes.select("host", "node", "value").unionByName(contributions)
        aggregated = values.groupBy("host", "node").agg(agg_fn("value").alias("value"))
        ancestors = nodes.selectExpr(
            "host", "node AS above", "above AS next_above", "factor AS next_factor"
        )
        updated = (
            nodes.drop("value")
            .join(ancestors, ["host", "above"], "left")
            .join(aggregated, ["host", "node"])
        )
        updated = updated.withColumns(
            {"above": col("next_above"), "factor": col("factor") * col("next_factor")}
        )
        nodes = stage_as_table(updated.select(*nodes.columns), "style-nodes")
    return nodes


def _join_page_digests(nodes: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each node to the ``digest`` of every page that contains it.

    Digest collisions are harmless: colliding pages also receive each other's nodes but never look them up.
    """
    hosts = broadcast_if_small(stage(nodes.select("host").distinct()))
    matched_pages = pages.join(hosts, "host", "left_semi").select(
        "host", "digest", "html"
    )
    node_lists = map_to_tuples(
        matched_pages,
        _list_nodes,
        "host string, digest bigint, nodes array<bigint>",
        _PAGES_PER_BATCH,
    )
    page_nodes = stage_as_table(node_lists, "page-nodes").select(
        "host", "digest", explode("nodes").alias("node")
    )
    return lookup_join(
        page_nodes, nodes, ["host", "node"], fits_broadcast(nodes)
    ).filter("branch IS NOT NULL")


def _list_nodes(batches) -> Iterator[tuple]:
    for host, digest, html in iter_rows(batches):
        layout = _parse_layout(html)
        node_ids = _node_ids(layout)
        yield host, digest, list(
            {
                *node_ids,
                *(_hash(_TEXT_LABEL, node_ids[block.box]) for block in layout.blocks),
            }
        )


def _packed(nodes: DataFrame, keys: list[str], output_column: str) -> DataFrame:
    grouped = nodes.groupBy(*keys).agg(collect_set(struct("node", "branch")))
    return stage(
        map_to_tuples(
            grouped,
            _pack_nodes,
            f"{nodes.select(*keys).schema.toDDL()}, {output_column} binary",
        )
    )


def _pack_nodes(batches) -> Iterator[tuple]:
    for *keys, nodes in iter_rows(batches):
        yield *keys, np.array(
            [tuple(node.values()) for node in nodes], _PACKED_NODE_DTYPE
        ).tobytes()


def _prune_boilerplate(batches, threshold: float) -> Iterator[tuple]:
    """Yield each page's main text. Nodes missing from the style tree inherit their parent's branch importance."""
    for page_id, url, html, packed_tree in iter_rows(batches):
        tree = dict(np.frombuffer(packed_tree or b"", _PACKED_NODE_DTYPE).tolist())
        layout = _parse_layout(html)
        node_ids = _node_ids(layout)
        branch_scores = [tree.get(0, 1.0)]
        for node_id, box in zip(node_ids[1:], layout.boxes[1:]):
            branch_scores.append(tree.get(node_id, branch_scores[box.parent]))
        importance = [
            tree.get(_hash(_TEXT_LABEL, node_id), score)
            for node_id, score in zip(node_ids, branch_scores)
        ]
        yield page_id, url, extract_main_text(layout, importance, threshold)
