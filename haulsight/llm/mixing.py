"""Sample sources according to target weights and distribute the mixture across shuffled shards.

Each source's documents are shuffled and concatenated into a stream of words that repeats every epoch. A document
is sampled if its midpoint falls before the source's target word count. Documents are therefore never split, repeat
counts within a source differ by at most one, and each source is within half a document of its target.

The sampled stream is split into blocks. A splitting tree (:mod:`haulsight.llm.splitting_tree`) gives each shard an
exact quota of each source's blocks, a permutation selects the blocks, and each shard is shuffled independently.
No task sorts or windows a whole source, or all sources, and everything runs in Spark SQL.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    dense_rank,
    explode,
    expr,
    greatest,
    least,
    lit,
    rank,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from haulsight.llm.splitting_tree import permute_index, split_quotas
from haulsight.llm.staging import stage
from haulsight.operators.joins import fits_broadcast, join_null_safe
from haulsight.session import target_parallelism

MAX_REPEATS = 3
BLOCK_WORDS = 2**13
SHARD_WORDS = 2**21

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BUCKETS_PER_TASK = 8
# Unlike sums of doubles, sums of decimals don't depend on row order.
_WEIGHT_DECIMAL_TYPE = "decimal(38, 18)"

# Maps a source's name and zero-based index (in code point order, nulls last) to its weight.
WeightFunction = Callable[[Column, Column], Column]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that looks up weights by source name. The ``None`` key matches a null source."""
    entries = [
        lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]

    def get_weight(source: Column, source_index: Column) -> Column:
        named_weight = try_element_at(
            create_map(*entries).cast("map<string, double>"), source
        )
        return when(source.isNull(), weights.get(None, default)).otherwise(
            coalesce(named_weight, lit(default))
        )

    return get_weight


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a function that cycles through the weights in ``pattern``, for sources in code point order, nulls last."""

    def get_weight(source: Column, source_index: Column) -> Column:
        return lit([float(weight) for weight in pattern])[source_index % len(pattern)]

    return get_weight


class Mixture:
    """A weighted mixture of ``documents`` (``doc_id``, ``source``, ``text``) with ``share`` times their word count.

    Each source's target is proportional to ``weights`` and capped at ``max_repeats`` times its size. The excess
    is redistributed to the other sources by weight. Sources without a positive weight are excluded.

    A document's size is its word count, split on ASCII whitespace. A null source is treated as a regular source.
    Documents with no words, including null text, are never sampled. Duplicate rows count once, and rows with a
    null ``doc_id`` are ignored. The result is deterministic for a given ``seed``, regardless of partitioning.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: WeightFunction,
        share: float = 1.0,
        max_repeats: int = MAX_REPEATS,
        block_words: int = BLOCK_WORDS,
        shard_words: int = SHARD_WORDS,
        seed: int = 0,
    ) -> None:
        if share < 0 or min(max_repeats, block_words, shard_words) < 1:
            raise ValueError(
                "share must not be negative, and the repeats and sizes must be positive"
            )
        self._documents = documents
        self._block_words = block_words
        self._seed = seed
        word_count = (
            coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
            .cast("bigint")
            .alias("size")
        )
        doc_sizes = documents.filter("doc_id IS NOT NULL").select(
            "doc_id", col("source").cast("string"), word_count
        )
        self._sized = stage(doc_sizes.distinct())

        sources = _numbered(
            self._sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        targets = _with_targets(sources, weights, share, max_repeats)
        self.sources = targets.withColumn("n_blocks", ceil(col("target") / block_words))
        self._sources = (
            broadcast(self.sources) if fits_broadcast(self.sources) else self.sources
        )
        self.n_shards = max(
            1,
            math.ceil(
                round(self.sources.agg(F.sum("target")).first()[0] or 0) / shard_words
            ),
        )

    def placements(self) -> DataFrame:
        """Return one row per sampled copy of a document: ``doc_id``, zero-based ``epoch`` and ``shard``."""
        quotas = split_quotas(self.sources, self.n_shards, self._seed).repartition(
            self._tasks(), "shard"
        )
        draw = explode(sequence("first_draw", col("first_draw") + col("n_draws") - 1))
        block = permute_index(
            col("draw"), col("n_blocks"), xxhash64(lit(self._seed), "source_number")
        )
        draws = quotas.join(self._sources, "source_number").withColumn("draw", draw)
        block_shards = stage(
            draws.select("source_number", block.alias("block"), "shard")
        )
        return (
            self._taken()
            .join(block_shards, ["source_number", "block"])
            .select("doc_id", "epoch", "shard")
        )

    def usage(self) -> DataFrame:
        """Return per-document usage: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``shards``.

        ``target`` is the source's target. ``taken`` is the document's word count in the mixture, including repeats.
        ``shards`` lists the shard of each copy.
        """
        shards = (
            self.placements()
            .groupBy("doc_id")
            .agg(sort_array(collect_list("shard")).alias("shards"))
        )
        joined = join_null_safe(self._sized, self._sources, "source").join(
            shards, "doc_id", "left"
        )
        return joined.withColumn("shards", coalesce("shards", array())).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * size("shards")).alias("taken"),
            "shards",
        )

    def rows(self) -> DataFrame:
        """Return the sampled documents with ``shard``, zero-based ``position`` within the shard, and ``epoch``.

        Input columns with those three names are replaced. Each shard is in a single partition, sorted by position.
        """
        documents = self._documents.drop("shard", "position", "epoch")
        packed = documents.select("doc_id", struct("*").alias("row"))
        sharded = packed.join(stage(self.placements()).hint("shuffle_hash"), "doc_id")
        sample_key = ("epoch", "doc_id")
        shard_window = Window.partitionBy("shard").orderBy(
            xxhash64(lit(self._seed), *sample_key), *sample_key
        )
        return (
            sharded.withColumn("position", dense_rank().over(shard_window) - 1)
            .withColumn(
                "is_first_copy",
                row_number().over(shard_window) == rank().over(shard_window),
            )
            .filter("is_first_copy")
            .select("row.*", "shard", "position", "epoch")
        )

    def _tasks(self) -> int:
        return target_parallelism(self._sized.sparkSession)

    def _taken(self) -> DataFrame:
        """Return each sample's ``doc_id``, ``epoch``, ``source_number`` and the ``block`` containing its midpoint."""
        doc_offsets = join_null_safe(self._with_words_before(), self._sources, "source")
        # Double the offsets so that every document's midpoint is an integer.
        midpoints = doc_offsets.withColumn(
            "middle", 2 * col("words_before") + col("size")
        )
        last_epoch = expr("(ceil(2 * target) - 1 - middle) div (2 * source_size)")
        epochs = midpoints.filter("middle < 2 * target").withColumn(
            "epoch", explode(sequence(lit(0), last_epoch))
        )
        block = expr(f"(2 * epoch * source_size + middle) div {2 * self._block_words}")
        return epochs.select(
            "doc_id", col("epoch").cast("int"), "source_number", block.alias("block")
        )

    def _with_words_before(self) -> DataFrame:
        """Compute word offsets in each shuffled source with a two-stage prefix sum: across buckets, then within."""
        sort_key = xxhash64(lit(self._seed), "doc_id")
        bucket = shiftright(
            sort_key, 64 - (self._tasks() * _BUCKETS_PER_TASK).bit_length()
        )
        non_empty_docs = join_null_safe(
            self._sized.filter("size > 0"), self._sources, "source"
        )
        bucketed = non_empty_docs.select(
            "doc_id", "source", "size", "source_number", bucket.alias("bucket")
        )

        bucket_totals = bucketed.groupBy("source_number", "bucket").agg(
            F.sum("size").alias("words")
        )
        bucket_offset = F.sum("words").over(
            Window.partitionBy("source_number").orderBy("bucket")
        ) - col("words")
        running_total = F.sum("size").over(
            Window.partitionBy("source_number", "bucket").orderBy(sort_key, "doc_id")
        )
        return bucketed.join(
            bucket_totals.withColumn("words", bucket_offset),
            ["source_number", "bucket"],
        ).select(
            "doc_id",
            "source",
            "size",
            (col("words") + running_total - col("size")).alias("words_before"),
        )


def _numbered(sources: DataFrame) -> DataFrame:
    """Add a one-based ``source_number`` in code point order, nulls last. Each task numbers one range partition."""
    sort_key = col("source").asc_nulls_last()
    partitioned = sources.repartitionByRange(
        target_parallelism(sources.sparkSession), sort_key
    )
    # Range boundaries come from sampling, so checkpoint to keep them stable.
    partitioned = stage(partitioned.withColumn("range", spark_partition_id()))
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets = broadcast(
        partitioned.groupBy("range").count().select("range", offset.alias("before"))
    )
    source_number = col("before") + row_number().over(
        Window.partitionBy("range").orderBy(sort_key)
    )
    return partitioned.join(offsets, "range").select(
        *sources.columns, source_number.cast("int").alias("source_number")
    )


def _with_targets(
    sources: DataFrame, weights: WeightFunction, share: float, max_repeats: int
) -> DataFrame:
    """Add ``weight`` and ``target`` to a DataFrame with one numbered row per source."""
    weight = weights(col("source"), col("source_number") - 1)
    weighted_sources = stage(
        sources.withColumn(
            "weight", greatest(weight, lit(0)).cast(_WEIGHT_DECIMAL_TYPE)
        )
    )
    cap = col("source_size") * max_repeats
    target = least(
        cap, col("weight") * _solve_words_per_weight(weighted_sources, cap, share)
    )
    return weighted_sources.withColumns(
        {"weight": col("weight").cast("double"), "target": target}
    )


def _solve_words_per_weight(
    weighted_sources: DataFrame, cap: Column, share: float
) -> float:
    """Solve for the words per unit weight at which the targets, ``least(cap, scale * weight)``, sum to the mix size.

    Each iteration runs one aggregation and redistributes the remaining word budget among uncapped sources. This is
    Newton's method on a concave function: the scale never decreases, and after a few iterations no more sources
    reach their cap.
    """
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = (col("weight") > 0) & (cap <= col("weight") * scale)
        n_capped, total_words, capped_words, uncapped_weight = weighted_sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return scale
        scale = max(
            scale, (share * total_words - capped_words) / float(uncapped_weight)
        )
        prev_n_capped = n_capped
