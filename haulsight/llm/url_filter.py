"""Allow or block URLs using host and path rules.

Each URL is expanded into lookup *expressions*: each host suffix concatenated with each path prefix. A rule
matches if and only if it equals one of them, so matching is an equi-join. The first join uses a short SHA-256
prefix, which is small enough to broadcast for millions of rules and filters out nearly all expressions. The
remaining candidates are verified against the full digest.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from haulsight.llm.staging import stage
from haulsight.operators.joins import broadcast_if_small

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for :func:`classify_urls` from ``(verdict, host, path)`` tuples."""
    schema = pa.schema(
        {"verdict": pa.string(), "host": pa.string(), "path": pa.string()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, rule)) for rule in rules], schema)
    )


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if absent."""
    return _lower_ascii(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?``, ``#`` or the end; empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Classify each page's ``url``, returning ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains if the URL's path
    starts with the rule's path; a null or empty rule path matches any. The longest rule takes precedence, with
    ties going to block rules and then to the longer host. Rules without a host or a known verdict are ignored.

    If no rule matches, as for a null URL, ``rule`` is null and the verdict is ``default``.
    """
    rules = _filter_valid_rules(rules)
    urls = pages.select(
        "page_id",
        url_host(col("url")).alias("host"),
        url_path(col("url")).alias("path"),
    )
    expressions = _with_lookup_expressions(urls, rules).withColumn(
        "digest", _digest(col("expression"))
    )
    prefix = substring("digest", 1, prefix_bytes)

    rule_prefixes = broadcast_if_small(rules.select(prefix.alias("prefix")).distinct())
    candidates = expressions.withColumn("prefix", prefix).join(
        rule_prefixes, "prefix", "left_semi"
    )
    matches = candidates.join(
        broadcast_if_small(rules.select("digest", "precedence")), "digest"
    )
    best_matches = stage(
        matches.groupBy(struct(*urls.columns).alias("url")).agg(
            F.max("precedence").alias("winner")
        )
    )
    classified = urls.select(struct(*urls.columns).alias("url")).join(
        best_matches, "url", "left"
    )
    return classified.select(
        "url.*",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Normalize the rules, drop invalid ones, and compute ``digest`` and ``precedence``.

    Hosts must not contain a slash and non-empty paths must start with one, so their concatenation is unambiguous.
    """
    host = _lower_ascii(col("host")).alias("host")
    path = coalesce("path", lit("")).alias("path")
    rule = concat("host", "path")
    precedence = struct(
        length(rule),
        col("verdict") == BLOCK,
        length("host"),
        rule.alias("rule"),
        "verdict",
    )
    return (
        rules.select("verdict", host, path)
        .filter(col("verdict").isin(ALLOW, BLOCK))
        .filter(
            "host != '' AND NOT contains(host, '/') AND (path = '' OR startswith(path, '/'))"
        )
        .select(
            "host",
            "path",
            _digest(rule).alias("digest"),
            precedence.alias("precedence"),
        )
    )


def _with_lookup_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into one row per lookup ``expression``.

    Only host label counts and path lengths that occur in the rules are used, which limits fan-out for very long
    URLs. The number of distinct counts and lengths is bounded by the length of the longest rule.
    """
    is_directory = col("path").endswith("/")
    rule_sizes = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(when(is_directory, length("path"))),
        collect_set(when(~is_directory, length("path"))),
    ).first()
    label_counts, dir_lengths, other_lengths = (
        f"CAST(array({str(sizes)[1:-1]}) AS array<int>)" for sizes in rule_sizes
    )
    host_suffixes_sql = f"array_distinct(transform({label_counts}, n -> substring_index(host, '.', -n)))"
    path_lengths_sql = f"""concat(
        filter({dir_lengths}, n -> substring(path, n, 1) = '/'), filter({other_lengths}, n -> n <= length(path)))"""
    return (
        urls.withColumn("suffix", explode(expr(host_suffixes_sql)))
        .withColumn("cut", explode(expr(path_lengths_sql)))
        .select(
            *urls.columns, expr("concat(suffix, left(path, cut))").alias("expression")
        )
    )
