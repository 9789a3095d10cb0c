"""Queries that run the text operators on a directory of tables, each with the signature ``name(spark, data_dir)``."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from haulsight.llm import (
    chat_format,
    decontamination,
    quality,
    style_tree,
    substring_dedup,
    url_filter,
)
from haulsight.llm.jaccard_join import JaccardJoin
from haulsight.llm.language_id import LanguageProfiles
from haulsight.llm.mixing import Mixture, cyclic_weights
from haulsight.llm.positional_index import PositionalIndex
from haulsight.llm.tables import repartition_if_small, read_table

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL that defines the expected output of the named query."""
    return (files("haulsight.llm") / "sql" / f"{name}.sql").read_text()


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and hash the IDs of the matching items."""
    index = PositionalIndex.build(_documents(spark, data_dir))
    return decontamination.measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by a duplicated 400-byte substring, and hash the remaining text.

    A repeated phrase of over fifty words is often too short to be removed. ``n_phrase_bytes`` counts the bytes in
    such phrases, whether or not they are removed.
    """
    documents = _documents(spark, data_dir)
    digests = substring_dedup.remove_spans(
        documents, substring_dedup.find_repeated_spans(documents)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    phrase_spans = substring_dedup.find_repeated_phrase_spans(documents)
    phrase_bytes = phrase_spans.groupBy("doc_id").agg(
        F.sum(col("end") - col("start")).alias("n_phrase_bytes")
    )
    return digests.join(phrase_bytes, "doc_id", "left").fillna(0, "n_phrase_bytes")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest ID in each document's connected component, linking at 3-word shingle Jaccard >= 0.9."""
    return JaccardJoin(
        _documents(spark, data_dir), shingle_words=3, threshold=0.9
    ).components()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing site boilerplate, ads and comments."""
    texts = style_tree.extract_text(
        repartition_if_small(read_table(spark, data_dir, "pages"))
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of documents from training to measure accuracy."""
    documents = _documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predicted = LanguageProfiles.learn(documents.filter(~held_out)).predict("text")
    return documents.select("doc_id", predicted.alias("found")).select(
        "doc_id", held_out.alias("held_out"), "found.*"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a minimum-cost role repair to each conversation and format it as ChatML with training spans."""
    return chat_format.format_conversations(
        read_table(spark, data_dir, "conversations")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and shards in a mixture whose source weights cycle through 5, 2, 1."""
    usage = Mixture(_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)).usage()
    return usage.withColumn(
        "shards", array_join(col("shards").cast("array<string>"), ",")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest matching rule in ``URL_RULES`` for each page's URL, and whether the page is allowed."""
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"),
        url_filter.create_rule_table(spark, URL_RULES),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality and toxicity probabilities, and whether to keep it."""
    return quality.score_quality(
        _documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )
