"""Detect benchmark contamination in training documents by searching a positional index of the documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    sort_array,
)

from haulsight.llm.positional_index import PositionalIndex

WINDOW_WORDS = 10


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Searches for every n-gram of ``window`` words in an item, or for the whole item if it is shorter.
    ``slop`` is the number of inserted words allowed. Returns one row per ``doc_id``, even if it was duplicated:

    * ``n_words``: the word count, 0 for null or empty text.
    * ``n_hit``: the number of words covered by any match, each counted once.
    * ``item_ids``: the distinct matching item ids, as sorted strings. Items with a null id match but aren't listed.
    * ``contaminated``: whether any word matched. Always false for an empty benchmark.
    """
    matches = index.search(benchmark, window, slop, once_per_item=True)
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(
        col("end") - greatest("start", F.max("end").over(preceding_window)), lit(0)
    )
    hits = (
        matches.withColumn("new_words", new_words)
        .groupBy("doc_id")
        .agg(
            F.sum("new_words").alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
    )
    documents = (
        index.word_counts().groupBy("doc_id").agg(F.max("n_words").alias("n_words"))
    )
    return documents.join(hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns. Rows with a null ``doc_id`` are kept."""
    report = measure_contamination(
        PositionalIndex.build(documents), benchmark, window, slop
    )
    return documents.join(report.filter("contaminated"), "doc_id", "left_anti")
