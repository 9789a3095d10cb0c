"""Speeding and fuel-theft alerts from the stored log."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.plans import fuel_theft, movement, speeding, speeding_loads
from haulsight.plans.fuel_loads import FuelDiffLoad, TheftCarryOver
from haulsight.session import new_scratch_path
from haulsight.sources.inputs import InputTables


def step_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance, elapsed time and speed between each machine's consecutive readings.

    One row per log step; the metrics are null on a machine's first row. Speeding alerts are a filter on this
    table, so use it to investigate disputed alerts.
    """
    return speeding.step_speeds(InputTables(spark, data_dir).log())


def speeding_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the speeding table from the whole log.

    One row per log step above 40 m/s. Unlike the daily load, it misses no alerts at day boundaries, so it can
    repair the table after an outage or a speed limit change.
    """
    return speeding.backfill(
        InputTables(spark, data_dir).log(), new_scratch_path(spark, "speeding")
    )


def daily_speeding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the speeding table incrementally, using its latest alert as the high watermark.

    Runs once per load day. One row per alert, with the ``run_day`` that detected it and that run's starting
    ``high_watermark``. Late readings below the watermark are never evaluated.
    """
    job = speeding_loads.HighWatermarkLoad(
        spark, new_scratch_path(spark, "speeding-load")
    )
    job.catch_up(InputTables(spark, data_dir).log())
    return job.speeding.read()


def speeding_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily speeding load against a full recomputation.

    One row per mismatched reading; ``finding`` is ``missed`` or ``spurious``. Measures the accuracy lost by using
    the cheaper incremental load.
    """
    return speeding_loads.audit_speeding_alerts(
        InputTables(spark, data_dir).log(), daily_speeding_load(spark, data_dir)
    )


def speeding_late_row_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily inserts, updates and deletes that correct the speeding table for late readings.

    A late reading becomes the predecessor of another, which may insert, update or delete an alert. One row per run
    and changed alert. After each run, the table matches a backfill of all data loaded so far.
    """
    job = speeding_loads.LateRowUpsert(
        spark, new_scratch_path(spark, "speeding-upsert")
    )
    job.catch_up(InputTables(spark, data_dir).log())
    return job.changes.read().drop("location")


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize speeding alerts into one row per episode.

    An episode ends when a machine raises no alert for more than a minute. Each row has the first and last alert,
    the alert count and the maximum speed.
    """
    return speeding.merge_speeding_episodes(InputTables(spark, data_dir).log())


def speeding_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten machines of each type by speeding alert count.

    Helps prioritize training or repairs. ``place`` is the 1-based rank, with ties broken by lowest id, and
    ``share`` is the machine's fraction of all alerts for its type.
    """
    return speeding.rank_speeding_machines(InputTables(spark, data_dir).log())


def fuel_theft_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fuel-theft table from the whole log, in event-time order.

    One row per log step where the fuel level drops by more than 10; both levels must be finite. This is the
    authoritative historical record, since it does not depend on arrival order.
    """
    return fuel_theft.backfill(
        InputTables(spark, data_dir).log(), new_scratch_path(spark, "fuel-theft")
    )


def daily_fuel_diff_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fuel change table in nightly batches.

    Each run processes the loaded readings timestamped since the start of its day. One row per run and reading,
    with no threshold applied. Here ``fuel_diff`` is the fuel used, so a drop is positive.
    """
    job = FuelDiffLoad(spark, new_scratch_path(spark, "fuel-diffs"))
    job.catch_up(InputTables(spark, data_dir).log())
    return job.fuel_diffs.read()


def fuel_theft_daily_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fuel theft incrementally from each day's batch and the stored latest readings.

    Each run processes one day's rows regardless of log size, and still detects drops that span midnight. One row
    per alert; ``carried`` is true if the previous reading came from an earlier run.
    """
    job = TheftCarryOver(spark, new_scratch_path(spark, "theft-carry-over"))
    job.catch_up(InputTables(spark, data_dir).log())
    return job.fuel_theft.read()


def theft_persistence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each theft alert's fuel loss persisted over the next two minutes.

    Fuel slosh and loose contacts cause transient drops that look like theft. One row per alert; ``verdict`` is
    ``lasting``, ``recovered``, or ``unknown`` if no fuel reading followed.
    """
    return fuel_theft.classify_loss_persistence(InputTables(spark, data_dir).log())


def theft_circumstances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of theft alerts by machine type, hour of day and preceding reporting gap.

    Shows when thefts occur and which types are targeted. Each row has alert and machine counts and total fuel lost.
    ``left_out`` is the grouping ID: a bitmask of the rolled-up dimensions (type = 4, hour = 2, gap = 1).
    """
    return fuel_theft.theft_alert_cube(InputTables(spark, data_dir).log())


def theft_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find theft alerts that are caused or masked by out-of-order messages.

    One row per message that triggers an alert in arrival order, event-time order or both. Shows whether waiting
    for late data is worth the added latency.
    """
    return fuel_theft.audit_arrival_order(InputTables(spark, data_dir).messages())


def fleet_alert_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize theft and speeding alerts per machine, joined to its equipment record.

    An overview for fleet managers: one row per machine with timestamped readings, including both alert counts,
    total fuel lost and maximum speed.
    """
    inputs = InputTables(spark, data_dir)
    return fuel_theft.machine_scorecard(inputs.log(), inputs.equipment())


def speeding_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish real speeding from GPS errors and clock jitter.

    One row per ``speeding_backfill`` alert; ``cause`` is ``spike``, ``clock``, ``jump`` or ``driving``.
    Only ``driving`` requires follow-up with the operator.
    """
    return movement.speeding_causes(InputTables(spark, data_dir).log())


def theft_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest theft thresholds against inspector verdicts, reporting alert count, precision and recall.

    One row per candidate threshold, to weigh inspector workload against missed thefts.
    """
    inputs = InputTables(spark, data_dir)
    return fuel_theft.backtest_thresholds(inputs.log(), inputs.theft_reviews())
