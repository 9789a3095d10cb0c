"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Similar pairs (*links*) are found by T-occurrence search (:mod:`haulsight.llm.divide_skip`) over the inverted lists
of a *tile* of a few hundred documents. Spark co-locates every similar pair in at least one tile:

1. Exact deduplication: identical texts are represented by the smallest ``doc_id``.
2. Prefix filtering: under any fixed global ordering, two similar sets share a shingle in their first
   ``1 - threshold`` fraction. Rare shingles sort first, so most documents share no prefix shingle and are pruned.
3. Grouping: a shared shingle's *leader* is the smallest ``doc_id`` with that shingle in its prefix. A document
   is assigned to the group of each of its leaders. Near-duplicates mostly share the same few leaders, so each
   text is shuffled only a few times.
4. Tiling: a small group forms one tile. An oversized group is split into blocks, with one tile per block pair.

Shingles are compared by 64-bit hash, and exact duplicates are detected by SHA-256.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from haulsight.llm.arrays import (
    HASH_MULTIPLIER,
    split_batches,
    map_to_columns,
    map_to_tuples,
    lengths_to_offsets,
    sorted_distinct,
    iter_rows,
)
from haulsight.llm.components import find_connected_components
from haulsight.llm.divide_skip import InvertedLists
from haulsight.llm.staging import stage
from haulsight.llm.tables import select_texts_with_id
from haulsight.llm.words import WHITE_SPACE, split_words
from haulsight.operators.joins import lookup_join

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TILE_DOCUMENTS = 256

# Fraction of a document's shingles counted beyond the required prefix, so the most frequent can be skipped.
_EXTRA_PROBE_FRACTION = 0.2
_NUM_PIVOTS = 16
_FAN_OUT = 1024
_TILE_KEYS = ("leader", "first_block", "second_block")


@dataclass(frozen=True)
class _Similarity:
    words: int
    threshold: Fraction

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order."""
        tokens = split_words(texts, WHITE_SPACE)
        hashes = tokens.hashes()
        weights = np.full(self.words, HASH_MULTIPLIER, np.uint64).cumprod()
        shingles = hashes * weights[0]
        for shift in range(1, self.words):
            shingles[:-shift] += hashes[shift:] * weights[shift]
        for start, end in pairwise(tokens.offsets.tolist()):
            if end - start >= self.words:
                yield sorted_distinct(shingles[start : end - self.words + 1])
            else:
                yield (hashes[start:end] * weights[: end - start]).cumsum()[-1:]

    def least_partner_size(self, size: int) -> int:
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def required_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-(size + other_sizes) * numerator // (numerator + denominator))


class JaccardJoin:
    """Find documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle produces a
    single shingle of all its words. A text that is null or has no words produces no shingles and matches
    nothing, not even an identical text. Duplicate rows count once, and rows with a null ``doc_id`` are ignored.

    The constructor eagerly runs the stages shared by all outputs. ``tile_documents`` does not affect the results.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        threshold: float = THRESHOLD,
        tile_documents: int = TILE_DOCUMENTS,
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle_words must be positive and threshold above 0 and at most 1"
            )
        self._similarity = _Similarity(
            shingle_words, Fraction(threshold).limit_denominator(10**6)
        )
        self._tile_documents = tile_documents
        texts = select_texts_with_id(documents)

        digests = stage(
            texts.selectExpr(
                "doc_id", "unhex(sha2(nvl(text, ''), 256)) AS digest"
            ).distinct()
        )
        representatives = stage(
            digests.groupBy("digest").agg(F.min("doc_id").alias("representative"))
        )
        self._copies = digests.join(representatives, "digest").drop("digest")
        distinct_texts = _join_texts(
            representatives.selectExpr("representative AS doc_id"), texts
        )
        probes = self._probes(distinct_texts, 1 - threshold + _EXTRA_PROBE_FRACTION)
        self._sizes = stage(
            probes.selectExpr("doc_id AS representative", "n_shingles").distinct()
        )

        members, self._crowds = self._groups(probes)
        texts = stage(_join_texts(members, texts))
        if not self._crowds.isEmpty():
            # Short texts that share a passage can form an oversized group if too few of their rarer shingles
            # were counted. Counting all shingles for only those documents splits the group.
            oversized_members = members.join(self._crowds, "leader", "left_semi")
            regrouped, _ = self._groups(
                self._probes(_join_texts(oversized_members, texts), 1)
            )
            members = stage(
                members.join(self._crowds, "leader", "left_anti")
                .unionByName(regrouped)
                .distinct()
            )
            self._crowds = self._crowded_groups(members)
        self._members = stage(
            texts.join(
                lookup_join(members, self._crowds, ["leader"]).hint("shuffle_hash"),
                "doc_id",
            )
        )

    def membership(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``representative``.

        The representative is the smallest ``doc_id`` with the same text. A document without shingles represents itself.
        """
        with_sizes = stage(self._copies).join(self._sizes, "representative")
        return with_sizes.selectExpr(
            "doc_id",
            "n_shingles",
            "if(n_shingles > 0, representative, doc_id) AS representative",
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives: ``doc_id``, a greater ``other_id``, ``overlap`` and ``jaccard``.

        The output is quadratic in the size of a near-duplicate cluster. :meth:`components` avoids that cost.
        """
        n_blocks = self._blocks(col("crowd"))
        members = self._members.withColumns(
            {"block": _assign_block(n_blocks), "n_blocks": n_blocks, "n_open": n_blocks}
        )
        find_pairs = partial(_find_similar_pairs, similarity=self._similarity)
        schema = "doc_id bigint, other_id bigint, overlap bigint, jaccard double"
        return map_to_tuples(
            _partition_by_tile(_build_block_pairs(members)), find_pairs, schema
        ).distinct()

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, the number of other documents it matches, including exact duplicates.

        Exact duplicates are counted without generating pairs. Distinct texts cost the same as in :meth:`links`.
        """
        members = stage(self.membership())
        copy_counts = stage(
            members.groupBy("representative").agg(F.count("*").alias("copies"))
        )
        symmetric_edges = expr(
            "stack(2, doc_id, other_id, other_id, doc_id) AS (representative, partner)"
        )
        neighbors = (
            stage(self.links())
            .select(symmetric_edges)
            .join(copy_counts.toDF("partner", "copies"), "partner")
        )
        partial_counts = neighbors.drop("partner").unionByName(
            copy_counts.withColumn("copies", col("copies") - 1)
        )
        totals = stage(
            partial_counts.groupBy("representative").agg(
                F.sum("copies").alias("n_links")
            )
        )
        return members.join(totals, "representative").select("doc_id", "n_links")

    def components(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest ID in its connected component."""
        roots = self._roots(self._blocks_with_pivots())
        if not self._crowds.isEmpty():
            roots = roots.unionByName(
                self._roots(_build_block_pairs(self._around_main_component(roots)))
            )
        components = find_connected_components(roots.select("doc_id", "root")).toDF(
            "representative", "component"
        )
        labeled = stage(self.membership()).join(components, "representative", "left")
        return labeled.selectExpr(
            "doc_id", "n_shingles", "nvl(component, representative) AS component_id"
        )

    def _probes(self, texts: DataFrame, counted_share: float) -> DataFrame:
        choose_probes = partial(
            _choose_probes, similarity=self._similarity, counted_share=counted_share
        )
        return stage(
            map_to_columns(
                texts,
                choose_probes,
                "doc_id bigint, n_shingles bigint, spare int, probes array<bigint>",
            )
        )

    def _groups(self, probes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the candidate group memberships (``leader``, ``doc_id``) and the oversized groups."""
        postings = probes.select(
            "doc_id", "n_shingles", "spare", explode("probes").alias("shingle")
        )
        shared_shingles = stage(postings.groupBy("shingle").count().filter("count > 1"))
        frequency_window = Window.partitionBy("doc_id").orderBy(
            desc("count"), "shingle"
        )
        prefixes = (
            postings.join(shared_shingles.hint("shuffle_hash"), "shingle")
            .withColumn("rank", dense_rank().over(frequency_window))
            .filter("rank > spare")
        )
        # Similar sets have similar sizes. Also emit each set in every size class that a smaller match could fall in.
        min_size = greatest(
            floor(col("n_shingles") * float(self._similarity.threshold)), lit(1)
        )
        size_classes = sequence(floor(log2(min_size)), floor(log2("n_shingles")))
        prefixes = stage(
            prefixes.select(
                "doc_id", "shingle", explode(size_classes).alias("size_class")
            )
        )

        join_keys = ["shingle", "size_class"]
        id_ranges = prefixes.groupBy(join_keys).agg(
            F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
        )
        leaders = stage(id_ranges.filter("leader < last").drop("last"))
        members = stage(
            prefixes.join(leaders, join_keys).select("leader", "doc_id").distinct()
        )
        return members, self._crowded_groups(members)

    def _crowded_groups(self, members: DataFrame) -> DataFrame:
        group_sizes = members.groupBy("leader").agg(F.count("*").alias("crowd"))
        return stage(group_sizes.filter(col("crowd") > self._tile_documents))

    def _blocks(self, n_documents: Column) -> Column:
        return coalesce(ceil(n_documents / self._tile_documents), lit(1))

    def _blocks_with_pivots(self) -> DataFrame:
        """Build one tile per block, replicating a few pivots to all blocks of an oversized group to connect them."""
        n_blocks = self._blocks(col("crowd"))
        is_pivot = pmod(xxhash64("doc_id"), "crowd") < min(
            _NUM_PIVOTS, self._tile_documents // 2
        )
        members = self._members.withColumn("goes_first", is_pivot.eqNullSafe(True))
        pivots = _replicate_rows(members.filter("goes_first"), "first_block", n_blocks)
        non_pivots = members.filter("NOT goes_first").withColumn(
            "first_block", _assign_block(n_blocks)
        )
        return non_pivots.unionByName(pivots).withColumn(
            "second_block", col("first_block")
        )

    def _around_main_component(self, roots: DataFrame) -> DataFrame:
        """Assign members of oversized groups to blocks, of which only the first ``n_open`` still need comparing.

        The remaining blocks hold the largest known component. In a near-duplicate cluster it covers all or
        nearly all members, so the work is linear rather than quadratic in the cluster size.
        """
        roots = stage(
            lookup_join(roots, self._crowds, ["leader"])
            .filter("crowd IS NOT NULL")
            .distinct()
        )
        largest = F.max(struct("count", "root")).alias("main")
        main_components = stage(
            roots.groupBy("leader", "root").count().groupBy("leader").agg(largest)
        )
        main_members = (
            lookup_join(roots, main_components, ["leader"])
            .filter("root = main.root")
            .select("leader", "doc_id", "root")
        )
        members = lookup_join(
            self._members.filter("crowd IS NOT NULL"), main_components, ["leader"]
        )
        n_open = self._blocks(col("crowd") - col("main.count"))
        n_main = self._blocks(col("main.count"))
        block = when(col("root").isNull(), _assign_block(n_open)).otherwise(
            n_open + _assign_block(n_main)
        )
        return (
            members.filter(n_open > 0)
            .join(main_members, ["leader", "doc_id"], "left")
            .withColumns(
                {"block": block, "n_blocks": n_open + n_main, "n_open": n_open}
            )
        )

    def _roots(self, tiles: DataFrame) -> DataFrame:
        find_components = partial(_find_tile_components, similarity=self._similarity)
        return stage(
            map_to_tuples(
                _partition_by_tile(tiles),
                find_components,
                "leader bigint, doc_id bigint, root bigint",
            )
        )


def deduplicate_by_component(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Keep one full row for the smallest ``doc_id`` in each component, plus all rows with a null ``doc_id``."""
    components = JaccardJoin(documents, shingle_words, threshold).components()
    duplicate_ids = stage(components.filter("doc_id != component_id").select("doc_id"))
    rows = documents.select("doc_id", struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    ranked = rows.join(duplicate_ids, "doc_id", "left_anti").withColumn(
        "copy", row_number
    )
    return ranked.filter("copy = 1 OR doc_id IS NULL").select("row.*")


def _join_texts(documents: DataFrame, texts: DataFrame) -> DataFrame:
    """Filter ``texts`` to the IDs in ``documents``, using a shuffle hash join to avoid sorting the texts."""
    return texts.join(
        documents.select("doc_id").hint("shuffle_hash"), "doc_id", "left_semi"
    )


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "doc_id"), n_blocks)


def _replicate_rows(df: DataFrame, index_col: str, count: Column) -> DataFrame:
    """Replicate each row with ``index_col`` set to 0 through ``count - 1``.

    Rows are exploded in two steps to spread a large fan-out across tasks.
    """
    chunks = df.withColumn(
        index_col, explode(sequence(lit(0), count - 1, lit(_FAN_OUT)))
    )
    indices = sequence(col(index_col), least(col(index_col) + _FAN_OUT, count) - 1)
    return chunks.repartition("leader", "doc_id", index_col).withColumn(
        index_col, explode(indices)
    )


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Build a tile for each block pair in a group, including self-pairs, with at least one block below ``n_open``."""
    paired = _replicate_rows(
        members, "partner", expr("if(block < n_open, n_blocks, n_open)")
    )
    return paired.withColumns(
        {
            "first_block": least("block", "partner"),
            "second_block": greatest("block", "partner"),
            "goes_first": col("block") < col("partner"),
        }
    )


def _partition_by_tile(tiles: DataFrame) -> DataFrame:
    rows = tiles.select(*_TILE_KEYS, "goes_first", "doc_id", "text")
    return rows.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, desc("goes_first"), "doc_id"
    )


def _choose_probes(
    batches, similarity: _Similarity, counted_share: float
) -> Iterator[list]:
    """Yield each set's candidate prefix shingles and ``spare``, the number in excess of the prefix length.

    The global ordering starts with shingles whose hash is in the lowest ``counted_share`` of the range, sorted by
    document frequency. The rest are sorted by hash, so they don't need to be counted.
    """
    max_hash = np.uint64(min(int(counted_share * 2**64), 2**64 - 1))
    for batch in split_batches(batches, "text"):
        sizes, extra_counts, probes = [], [], []
        for shingles in similarity.sets(batch["text"]):
            prefix_length = (
                len(shingles) - similarity.least_partner_size(len(shingles)) + 1
            )
            n_extra = max(
                0, int(shingles.searchsorted(max_hash, "right")) - prefix_length
            )
            sizes.append(len(shingles))
            extra_counts.append(n_extra)
            probes.append(shingles[: prefix_length + n_extra])
        offsets = lengths_to_offsets([len(doc_probes) for doc_probes in probes]).astype(
            np.int32
        )
        yield [
            batch["doc_id"],
            sizes,
            extra_counts,
            pa.ListArray.from_arrays(offsets, np.concatenate(probes).view(np.int64)),
        ]


def _iter_tiles(
    batches, similarity: _Similarity
) -> Iterator[tuple[int, tuple[int, ...], InvertedLists, list[int]]]:
    """Yield each tile's leader, document IDs, inverted index and per-document candidate counts.

    A document with candidate count ``n`` is compared with the first ``n`` documents in the tile.
    """
    rows = (
        (row[:3], *row[3:], shingles)
        for batch in split_batches(batches, "text")
        for row, shingles in zip(
            iter_rows([batch.drop_columns("text")]), similarity.sets(batch["text"])
        )
    )
    for (leader, first_block, second_block), members in groupby(rows, itemgetter(0)):
        _, goes_first, doc_ids, sets = zip(*members)
        n_first = sum(goes_first)
        cross_block_counts = [0] * n_first + [n_first] * (len(sets) - n_first)
        yield leader, doc_ids, InvertedLists(sets), (
            list(range(len(sets)))
            if first_block == second_block
            else cross_block_counts
        )


def _apply_length_filter(
    index: InvertedLists, query: int, n_candidates: int, similarity: _Similarity
):
    """Return the minimum overlap for each candidate and a mask of the pairs large enough to reach it."""
    size = index.sizes[query]
    candidate_sizes = index.sizes[:n_candidates]
    min_overlaps = similarity.required_overlap(size, candidate_sizes)
    return min_overlaps, min_overlaps <= np.minimum(size, candidate_sizes)


def _find_similar_pairs(batches, similarity: _Similarity) -> Iterator[tuple]:
    for _, doc_ids, index, candidate_counts in _iter_tiles(batches, similarity):
        for query, n_candidates in enumerate(candidate_counts):
            min_overlaps, is_eligible = _apply_length_filter(
                index, query, n_candidates, similarity
            )
            if not is_eligible.any():
                continue
            for other, overlap in index.search(
                query, min_overlaps, np.flatnonzero(is_eligible).tolist()
            ):
                if doc_ids[other] != doc_ids[query]:
                    union_size = index.sizes[query] + index.sizes[other] - overlap
                    yield *sorted(
                        (doc_ids[query], doc_ids[other])
                    ), overlap, overlap / union_size


def _find_tile_components(batches, similarity: _Similarity) -> Iterator[tuple]:
    """Label each document with the first document of its component in the tile, skipping already connected pairs."""
    for leader, doc_ids, index, candidate_counts in _iter_tiles(batches, similarity):
        roots = np.arange(len(doc_ids))
        for query, n_candidates in enumerate(candidate_counts):
            min_overlaps, is_eligible = _apply_length_filter(
                index, query, n_candidates, similarity
            )
            if not is_eligible.any():
                continue
            candidates = np.flatnonzero(is_eligible).tolist()
            for other, _ in index.search(query, min_overlaps, candidates):
                new_root, old_root = sorted((roots[query], roots[other]))
                roots[roots == old_root] = new_root
                candidates[:] = np.flatnonzero(
                    is_eligible & (roots[:n_candidates] != new_root)
                ).tolist()
        yield from (
            (leader, doc_id, doc_ids[root])
            for doc_id, root in zip(doc_ids, roots.tolist())
        )
