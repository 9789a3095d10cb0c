"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except
the last preserve their input columns, including extra ones, and all accept an empty DataFrame. ``doc_id``
identifies a document: the first stage drops rows where it is null, and repeated rows are treated as duplicates,
of which one is kept.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from haulsight.llm.decontamination import drop_contaminated
from haulsight.llm.jaccard_join import deduplicate_by_component
from haulsight.llm.language_id import LanguageProfiles
from haulsight.llm.mixing import Mixture, cyclic_weights
from haulsight.llm.queries import SOURCE_WEIGHTS
from haulsight.llm.substring_dedup import without_repeats
from haulsight.llm.tables import repartition_if_small, read_table
from haulsight.session import new_scratch_path, get_session

# Remove a repeated passage if it reaches either threshold. 200 bytes is about fifty three-letter words.
MIN_REPEAT_BYTES = 200
MIN_REPEAT_WORDS = 51


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's language labels.

    Documents with null text or no letters are dropped. If no document has a ``lang``, all others are kept.
    """
    docs = repartition_if_small(docs.filter("doc_id IS NOT NULL"))
    profiles = LanguageProfiles.learn(docs)
    return (
        profiles.keep_recognised(docs)
        if profiles.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` per connected component (Jaccard similarity >= 0.8 on five-word shingles)."""
    return deduplicate_by_component(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once, recompute ``n_chars``, and drop documents left blank."""
    deduplicated_df = without_repeats(docs, MIN_REPEAT_BYTES, MIN_REPEAT_WORDS).filter(
        col("text").rlike(r"\S")
    )
    return deduplicated_df.withColumn("n_chars", length("text").cast("bigint"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the mix, with its ``shard``, ``position`` and ``epoch``."""
    return Mixture(docs, cyclic_weights(SOURCE_WEIGHTS)).rows()


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared scratch storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        stage_fn(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{stage_name}")
        docs = spark.read.parquet(f"{scratch_dir}/{stage_name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to a training mix."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "out", help="new folder for the mix, with a folder for each shard"
    )
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.data).write.partitionBy("shard").parquet(
        args.out
    )


if __name__ == "__main__":
    main()
