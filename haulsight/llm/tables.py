"""Schemas and helpers for the text tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulsight.session import is_estimated_small

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table that is expected to have at least the columns in ``SCHEMAS[name]``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small for multiple input splits, since text processing is expensive per byte."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_estimated_small(df)
        else df
    )


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null ID because results cannot reference them."""
    return documents.select(
        col("doc_id").cast("bigint"), col("text").cast("string")
    ).filter("doc_id IS NOT NULL")
