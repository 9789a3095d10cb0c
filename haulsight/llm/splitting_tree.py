"""Allocate each source's blocks to output shards, simulating a global random shuffle using only counts.

If all blocks were shuffled and split in two, the per-source block counts in the first part would follow the
multivariate hypergeometric distribution. The root of a binary tree over the shards therefore samples those counts
and assigns them to its left child and the remainder to its right child. Each child repeats this recursively.
Every source keeps its exact quota, and shard sizes differ by at most one block.

Each row holds one node's allocations for a bounded *group* of sources. Merging categories preserves the
distribution, so a node with several groups samples hierarchically: first across groups, then within each group.

Sampling uses only Spark SQL expressions, and random numbers are derived from hashes, so task retries are
deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    ceil,
    col,
    collect_list,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from haulsight.llm.staging import stage, stage_as_table
from haulsight.operators.rows import with_pushdown_barrier
from haulsight.session import target_parallelism

SOURCES_PER_GROUP = 256

_LEVELS_PER_PASS = 6
_TAIL_DEVIATIONS = 9
_SHUFFLE_ROUNDS = 32


def uniform(*keys: Column) -> Column:
    """Return a uniform pseudorandom number in the open interval (0, 1), determined only by ``keys``."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / 2**52


def hypergeometric(
    total: Column, successes: Column, draws: Column, key: Column
) -> Column:
    """Sample the success count in ``draws`` draws without replacement from ``total`` items with ``successes`` successes.

    Uses the Gumbel-max trick: iterate over the possible counts, update the log probability by the ratio of
    consecutive terms, and take the argmax after adding Gumbel noise. Tails beyond double precision are truncated.
    """
    mean = draws.cast("double") * successes / total
    half_width = _TAIL_DEVIATIONS * (sqrt(mean * (1 - successes / total)) + 3)
    min_count = greatest(lit(0), draws + successes - total, floor(mean - half_width))
    max_count = least(successes, draws, ceil(mean + half_width))

    def update_argmax(acc: Column, count: Column) -> Column:
        score = acc["log_weight"] - log(-log(uniform(key, count)))
        ratio = (
            (successes - count)
            / (count + 1)
            * (draws - count)
            / (total - successes - draws + count + 1)
        )
        return struct(
            (acc["log_weight"] + log(ratio)).alias("log_weight"),
            greatest(score, acc["score"]).alias("score"),
            when(score > acc["score"], count).otherwise(acc["count"]).alias("count"),
        )

    initial = struct(
        lit(0.0).alias("log_weight"),
        lit(float("-inf")).alias("score"),
        min_count.alias("count"),
    )
    return aggregate(sequence(min_count, max_count), initial, update_argmax)["count"]


def multivariate_hypergeometric(
    sizes: Column, total: Column, draws: Column, key: Column
) -> Column:
    """Sample per-category counts for ``draws`` draws, given category ``sizes`` that sum to ``total``.

    Takes one univariate sample per category, conditioned on the counts of the preceding categories.
    """

    def sample_category(acc: Column, size: Column) -> Column:
        def update_state(count: Column) -> Column:
            return struct(
                (acc["total"] - size).alias("total"),
                (acc["draws"] - count).alias("draws"),
                array_append(acc["counts"], count).alias("counts"),
            )

        # Wrap the sample in an array so that it is evaluated only once, although it is referenced twice.
        sample = hypergeometric(
            acc["total"], size, acc["draws"], xxhash64(key, F.size(acc["counts"]))
        )
        return transform(array(sample), update_state)[0]

    initial = struct(
        total.alias("total"),
        draws.alias("draws"),
        array().cast("array<bigint>").alias("counts"),
    )
    return aggregate(sizes, initial, sample_category)["counts"]


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and supports any size.
    """

    def maybe_swap(position: Column, round_number: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_number), size) - position, size)
        return when(
            xxhash64(key, round_number, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index, maybe_swap)


def split_quotas(
    quotas: DataFrame, n_shards: int, seed: int, group_sources: int = SOURCES_PER_GROUP
) -> DataFrame:
    """Split ``quotas``, which has a zero-based ``source_number`` and its ``n_blocks``, across ``n_shards`` shards.

    Returns ``shard``, ``source_number``, ``first_draw`` and ``n_draws``. A source's rows partition the draw range
    ``0 .. n_blocks - 1``. No intermediate row holds more than ``group_sources`` sources. Like ``seed``, that limit
    affects the sampled values but not their distribution.
    """
    if group_sources < 2:
        raise ValueError("a group must be able to hold two sources")
    shares = quotas.filter("n_blocks > 0").selectExpr(
        "source_number", "0L AS first_draw", "n_blocks AS n_draws"
    )
    max_source_number = shares.agg(F.max("source_number")).first()[0] or 0
    n_tiers = 1
    while group_sources**n_tiers <= max_source_number:
        n_tiers += 1

    nodes = _group_quotas(
        shares.withColumns({"shard": lit(0), "n_shards": lit(n_shards)}), group_sources
    )
    for level in range((n_shards - 1).bit_length()):
        if n_tiers > 1:
            nodes = stage_as_table(nodes, "splitting-tree")
        elif level and level % _LEVELS_PER_PASS == 0:
            nodes = stage(nodes).repartition(
                target_parallelism(nodes.sparkSession), "shard"
            )
        nodes = _split_nodes(_with_draws(nodes, seed, n_tiers, group_sources))
    return nodes.select("shard", inline("shares"))


def _group_quotas(shares: DataFrame, group_sources: int) -> DataFrame:
    group = expr(f"source_number div {group_sources}").alias("group")
    sorted_shares = sort_array(
        collect_list(struct("source_number", "first_draw", "n_draws"))
    )
    return shares.groupBy("shard", "n_shards", group).agg(sorted_shares.alias("shares"))


def _with_draws(
    nodes: DataFrame, seed: int, n_tiers: int, group_sources: int
) -> DataFrame:
    """Add ``to_left``, the left child's allocation from each share. With one tier, each node has a single group."""
    sizes = col("shares.n_draws")
    group_keys = ["shard", "n_shards", "group"]
    nodes = with_pushdown_barrier(
        nodes, "total", aggregate(sizes, lit(0).cast("bigint"), lambda acc, x: acc + x)
    )
    if n_tiers == 1:
        nodes = nodes.withColumn(
            "left_total",
            expr("CAST(total AS decimal(20)) * (n_shards div 2) div n_shards"),
        )
    else:
        groups = nodes.selectExpr(
            "shard",
            "n_shards",
            "group AS source_number",
            "0L AS first_draw",
            "total AS n_draws",
        )
        group_draws = _with_draws(
            _group_quotas(groups, group_sources), seed, n_tiers - 1, group_sources
        )
        left_totals = inline(arrays_zip("shares.source_number", "to_left")).alias(
            "group", "left_total"
        )
        nodes = nodes.repartition(target_parallelism(nodes.sparkSession), *group_keys)
        nodes = nodes.join(
            group_draws.select("shard", "n_shards", left_totals), group_keys
        )
    key = xxhash64(lit(seed), lit(n_tiers), *group_keys)
    to_left = multivariate_hypergeometric(sizes, col("total"), col("left_total"), key)
    return with_pushdown_barrier(nodes, "to_left", to_left)


def _split_nodes(nodes: DataFrame) -> DataFrame:
    """Split each node's range of ``n_shards`` shards starting at ``shard``. A leaf becomes its own right child."""
    left_shards = expr("int(n_shards div 2)")

    def left_share(share: Column, count: Column) -> Column:
        return share.withField("n_draws", count)

    def right_share(share: Column, count: Column) -> Column:
        return share.withField("first_draw", share["first_draw"] + count).withField(
            "n_draws", share["n_draws"] - count
        )

    def build_child(shard: Column, n_shards: Column, share_fn) -> Column:
        shares = F.filter(
            zip_with("shares", "to_left", share_fn), lambda share: share["n_draws"] > 0
        )
        return struct(
            shard.alias("shard"), n_shards.alias("n_shards"), shares.alias("shares")
        )

    left = build_child(col("shard"), left_shards, left_share)
    right = build_child(
        col("shard") + left_shards, col("n_shards") - left_shards, right_share
    )
    return nodes.select("group", inline(array(left, right))).filter("size(shares) > 0")
