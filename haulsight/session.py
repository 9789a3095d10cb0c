"""Spark session setup, library settings and shared storage for intermediate results."""

import sys
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MEBIBYTE = 2**20
_MAX_CONCURRENT_ACTIONS = 8


@dataclass(frozen=True)
class Setting:
    """An integer tuning option, configurable with ``--conf``. Settings never affect results."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


SMALL_INPUT_BYTES = Setting("spark.haulsight.smallInputBytes", 16 * _MEBIBYTE)
MIN_SLICE_ROWS = Setting("spark.haulsight.minSliceRows", 5_000)
BROADCAST_BYTES = Setting("spark.haulsight.broadcastBytes", 64 * _MEBIBYTE)
CELL_POINTS = Setting("spark.haulsight.cellPoints", 512)
BACKLOG_BYTES_PER_CORE = Setting("spark.haulsight.backlogBytesPerCore", 32 * _MEBIBYTE)
# If set, fixes the micro-batch size regardless of cluster size.
BACKLOG_BATCH_BYTES = Setting("spark.haulsight.backlogBatchBytes", 0)


def get_session(
    name: str = "haulsight", master: str | None = None, conf: dict | None = None
) -> SparkSession:
    """Get or create a session. Cluster size and shuffle partition count are left to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Enlarge the codegen cache because daily runs and micro-batches repeat the same plans.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(name).config(map=defaults | (conf or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="haulsight-")
    if active_dir is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/haulsight/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def is_estimated_small(df: DataFrame) -> bool:
    """Return whether the optimizer estimates that ``df`` fits in a single task. Does not trigger a job.

    The estimate may be wrong, so use it to skip skew mitigation but never to justify a broadcast.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) < SMALL_INPUT_BYTES.get(df.sparkSession)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Checkpoint a large ``df`` because skew mitigation reads it several times. Small inputs skip both steps."""
    return df if is_estimated_small(df) else materialize(df)


def target_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a shuffle stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to improve core utilization.

    Waits for all actions to finish, then returns their results or raises the first error in submission order.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
