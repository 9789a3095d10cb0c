import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit

from haulsight.llm.mixing import Mixture, named_weights, cyclic_weights
from haulsight.llm.splitting_tree import (
    multivariate_hypergeometric,
    permute_index,
    split_quotas,
)
from tests.building import make_df, records, collect_sorted_tuples
from tests.llm.corpus import table, with_clashing_columns


def make_sized_documents(spark, sizes_by_source):
    doc_specs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return table(
        spark,
        "documents",
        [(n, "w " * size, None, source) for n, (source, size) in enumerate(doc_specs)],
    )


def test_draws_follow_the_multivariate_hypergeometric_distribution(spark):
    sizes, draws, trials = (3, 5, 4), 5, 20_000
    sample_col = multivariate_hypergeometric(
        expr("array(3L, 5L, 4L)"), expr("12L"), expr("5L"), col("id")
    )
    outcomes = spark.range(trials).groupBy(sample_col.alias("counts")).count().collect()
    expected = [
        trials * math.prod(map(math.comb, sizes, counts)) / math.comb(12, draws)
        for counts, _ in outcomes
    ]
    assert sum(expected) == pytest.approx(trials) and all(
        sum(counts) == draws for counts, _ in outcomes
    )
    chi_square = sum(
        (f_obs - f_exp) ** 2 / f_exp for (_, f_obs), f_exp in zip(outcomes, expected)
    )
    assert chi_square < 2.5 * len(outcomes)


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permutations_are_one_to_one(spark, size):
    indices = [
        row[0]
        for row in spark.range(size)
        .select(permute_index(col("id"), lit(size), lit(7)))
        .collect()
    ]
    assert sorted(indices) == list(range(size)) and (
        size < 3 or indices != sorted(indices)
    )


@pytest.mark.parametrize("n_shards", [1, 7, 150])
def test_split_quotas_assigns_each_draw_once_and_balances_shards(spark, n_shards):
    quotas = {1: 3_000_000, 2: 40_000, 3: 2, 4: 0}
    leaves = split_quotas(
        make_df(spark, "source_number int, n_blocks bigint", list(quotas.items())),
        n_shards,
        seed=1,
    )
    source_draws, shard_draws = Counter(), Counter()
    for source, first_draw, n_draws, shard in collect_sorted_tuples(
        leaves, "source_number", "first_draw", "n_draws", "shard"
    ):
        assert first_draw == source_draws[source]
        source_draws[source] += n_draws
        shard_draws[shard] += n_draws
        assert (
            abs(n_draws - quotas[source] / n_shards)
            < 6 * math.sqrt(quotas[source] / n_shards) + 2
        )
    assert source_draws == Counter(quotas)
    assert (
        sorted(shard_draws) == list(range(n_shards))
        and max(shard_draws.values()) - min(shard_draws.values()) <= 1
    )


def test_split_across_many_source_groups_matches_global_shuffle_distribution(spark):
    n_sources, quota, n_shards = 400, 90, 3
    quotas = make_df(
        spark,
        "source_number int, n_blocks bigint",
        [(source, quota) for source in range(n_sources)],
    )
    leaves = split_quotas(quotas, n_shards, seed=1, group_sources=8)
    source_draws = Counter()
    shard_draws = Counter()
    sum_of_squares = 0
    for source, first_draw, n_draws, shard in collect_sorted_tuples(
        leaves, "source_number", "first_draw", "n_draws", "shard"
    ):
        assert first_draw == source_draws[source]
        source_draws[source] += n_draws
        shard_draws[shard] += n_draws
        sum_of_squares += (n_draws - quota / n_shards) ** 2
    assert source_draws == dict.fromkeys(range(n_sources), quota)
    assert shard_draws == dict.fromkeys(range(n_shards), n_sources * quota // n_shards)
    chi_square = sum_of_squares / (quota / n_shards)
    degrees_of_freedom = (n_sources - 1) * (n_shards - 1)
    assert abs(chi_square - degrees_of_freedom) < 4 * math.sqrt(2 * degrees_of_freedom)


def test_targets_are_capped_and_excess_is_redistributed(spark):
    # With a 1000-word budget, "B" and the null source hit their caps first; their excess then pushes "a" to its cap.
    docs = make_sized_documents(
        spark, {"B": [10], "a": [50, 50], "é": [10] * 87, None: [20, 0]}
    )
    mixture = Mixture(docs, cyclic_weights((5, 2, 1)))
    targets = {row["source"]: row["target"] for row in records(mixture.sources)}
    assert targets == pytest.approx({"B": 30, "a": 300, "é": 610, None: 60})
    sampled_words = [
        n_words
        for _, n_words in collect_sorted_tuples(mixture.usage(), "doc_id", "taken")
    ]
    assert sampled_words[:3] + sampled_words[-2:] == [30, 150, 150, 60, 0] and Counter(
        sampled_words[3:-2]
    ) == {10: 61, 0: 26}


def reference_targets(sizes, weights, words):
    """Compute targets by water-filling: cap one over-allocated source at a time and redistribute the rest."""
    targets, uncapped = dict.fromkeys(sizes, 0), {
        source for source in sizes if weights[source] > 0
    }
    while uncapped:
        level = words / sum(weights[source] for source in uncapped)
        capped = next(
            (
                source
                for source in uncapped
                if level * weights[source] > 3 * sizes[source]
            ),
            False,
        )
        if capped is False:
            return targets | {source: level * weights[source] for source in uncapped}
        targets[capped], words, uncapped = (
            3 * sizes[capped],
            words - 3 * sizes[capped],
            uncapped - {capped},
        )
    return targets


@pytest.mark.parametrize("share", [0, 1, 1.9, 50])
def test_targets_match_reference_for_many_skewed_sources(spark, share):
    rng, pattern = random.Random(3), (5, 0.1, 0, 1)
    names = [
        *sorted({f"{rng.choice('aZé𐐀ｚ')}{rng.randrange(10**4)}" for _ in range(300)}),
        None,
    ]
    sizes = {name: int(2 ** rng.uniform(-1, 11)) for name in names}
    weights = {name: pattern[i % len(pattern)] for i, name in enumerate(names)}
    docs = make_sized_documents(spark, {name: [size] for name, size in sizes.items()})
    sources = records(Mixture(docs, cyclic_weights(pattern), share).sources)
    assert {row["source"]: row["source_number"] for row in sources} == {
        name: n for n, name in enumerate(names, 1)
    }
    expected = reference_targets(sizes, weights, share * sum(sizes.values()))
    assert {row["source"]: row["target"] for row in sources} == pytest.approx(expected)


def test_mixture_meets_targets_in_shuffled_shards_regardless_of_partitioning(spark):
    rng = random.Random(1)
    doc_counts = {"web": 900, "books": 150, "code": 200, "spam": 50}
    docs = make_sized_documents(
        spark,
        {
            source: [rng.randint(1, 40) for _ in range(n)]
            for source, n in doc_counts.items()
        },
    )
    options = {
        "weights": named_weights({"web": 4, "books": 2, "code": 2}),
        "block_words": 50,
        "shard_words": 4000,
    }
    mixture = Mixture(docs, **options)
    mix = records(mixture.rows())

    word_counts, shards = Counter(), defaultdict(list)
    for row in mix:
        word_counts[row["source"]] += len(row["text"]) // 2
        shards[row["shard"]].append(row)
    assert all(
        abs(word_counts[row["source"]] - row["target"]) <= 20
        for row in records(mixture.sources)
    )
    assert word_counts["spam"] == 0 and len(
        {(row["doc_id"], row["epoch"]) for row in mix}
    ) == len(mix)
    assert len(shards) == mixture.n_shards == 7
    for shard in shards.values():
        assert [row["position"] for row in shard] == list(range(len(shard)))
        assert 0.3 < sum(row["source"] == "web" for row in shard) / len(shard) < 0.7

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 37)
    repartitioned_placements = Mixture(
        other_session.createDataFrame(docs.toArrow()).repartition(5), **options
    ).placements()
    assert collect_sorted_tuples(repartitioned_placements) == sorted(
        (row["doc_id"], row["epoch"], row["shard"]) for row in mix
    )


def test_mixture_edge_cases(spark):
    docs = [
        (1, "a b", None, "s"),
        (1, "a b", None, "s"),
        (2, None, None, "s"),
        (3, " ", None, "t"),
        (None, "x"),
    ]
    docs = with_clashing_columns(
        table(spark, "documents", [*docs, (4, "w\n" * 500_000, None, "s")]),
        "shard",
        "size",
    )
    mixture = Mixture(docs, cyclic_weights([1]))
    usage = collect_sorted_tuples(mixture.usage(), "doc_id", "size", "taken")
    assert usage == [(1, 2, 2), (2, 0, 0), (3, 0, 0), (4, 500_000, 500_000)]
    assert collect_sorted_tuples(
        mixture.rows(), "doc_id", "size", "shard", "epoch"
    ) == [(1, "extra", 0, 0), (4, "extra", 0, 0)]
    assert Mixture(table(spark, "documents", []), named_weights({})).rows().count() == 0
