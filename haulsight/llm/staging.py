"""Materialize the intermediate results of multi-pass operators."""

from threading import Lock

from pyspark.sql import DataFrame

from haulsight.session import new_scratch_path, materialize

_RELEASE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTING_LOCK = Lock()


def stage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and let Spark clean up its upstream shuffle files immediately.

    Stage an aggregate before joining it to a skewed table. Spark splits a join's skewed partitions only if both
    sides come directly from a shuffle, and an aggregate on the join key would reuse its existing partitioning.
    """
    conf = df.sparkSession.conf
    with _SETTING_LOCK:
        previous_value = conf.get(_RELEASE_SHUFFLE_FILES)
        conf.set(_RELEASE_SHUFFLE_FILES, "true")
        try:
            # A DataFrame captures this setting when it is created.
            df_with_cleanup = df.select("*")
        finally:
            conf.set(_RELEASE_SHUFFLE_FILES, previous_value)
    return materialize(df_with_cleanup)


def stage_as_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory and read it back.

    Use this in loops. A checkpoint inherits its plan's size estimate, which a self-join squares on every iteration
    until multiplying the estimates dominates planning time. Reading from Parquet resets the estimate to the actual size.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
