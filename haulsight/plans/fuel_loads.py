"""Nightly loads of fuel changes and theft alerts."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulsight.functions.times import is_on_day, start_of_day
from haulsight.operators.rows import last_per, union_all
from haulsight.plans.daily import DailyJob, list_load_days, filter_by_load_range
from haulsight.plans.fuel_theft import theft_alerts
from haulsight.plans.steps import LOG_ORDER, log_steps
from haulsight.session import run_concurrently
from haulsight.sources.inputs import SCHEMAS
from haulsight.sources.tables import AppendTable, DailyTable, MergeTable
from haulsight.thresholds import THEFT_DROP_THRESHOLD


class FuelDiffLoad(DailyJob):
    """Store the fuel used since the previous reading, for every reading timestamped on or after the run day.

    Unlike in the alert tables, ``fuel_diff`` here is the previous level minus the current, so a drop is positive.
    Rerunning a day overwrites that day's rows.
    """

    SCHEMA = (
        "run_day date, log_id bigint, timestamp timestamp, id bigint, location string, "
        "fuel_level double, fuel_diff double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.fuel_diffs = DailyTable(spark, f"{folder}/fuel_diffs", self.SCHEMA)

    def run(self, log: DataFrame, day: dt.date) -> None:
        readings = filter_by_load_range(log, through=day).filter(
            col("timestamp") >= start_of_day(day)
        )
        fuel_used = col("previous_fuel_level") - col("fuel_level")
        self.fuel_diffs.replace_day(
            log_steps(readings).withColumns(
                {"run_day": lit(day), "fuel_diff": fuel_used}
            ),
            day,
        )

    def catch_up(self, log: DataFrame) -> None:
        """Backfill all load days concurrently, since the runs are independent."""
        run_concurrently(
            log.sparkSession,
            *(partial(self.run, log, day) for day in list_load_days(log)),
        )


class TheftCarryOver(DailyJob):
    """Raise theft alerts incrementally from each day's load, carrying over each machine's latest reading as state.

    Rows that have no machine ID or aren't timestamped on their load day are quarantined for a backfill.
    """

    ALERTS = (
        "log_id bigint, run_day date, id bigint, timestamp timestamp, fuel_level double, "
        "fuel_diff double, carried boolean"
    )

    def __init__(
        self, spark: SparkSession, folder: str, threshold: float = THEFT_DROP_THRESHOLD
    ):
        self.fuel_theft = AppendTable(spark, f"{folder}/fuel_theft", self.ALERTS)
        self.set_aside = AppendTable(spark, f"{folder}/set_aside", SCHEMAS["iot_log"])
        self._last_readings = MergeTable(
            spark,
            f"{folder}/last_readings",
            "id bigint, timestamp timestamp, log_id bigint, fuel_level double",
            lambda rows: last_per(rows, ["id"], LOG_ORDER),
        )
        self.threshold = threshold

    def run(self, log: DataFrame, day: dt.date) -> None:
        daily_load = filter_by_load_range(log, since=day, through=day)
        is_valid = col("id").isNotNull() & is_on_day("timestamp", day)
        run_concurrently(
            log.sparkSession,
            lambda: self.fuel_theft.append(
                self._alerts(daily_load.filter(is_valid), day), day
            ),
            lambda: self.set_aside.append(
                daily_load.filter(~is_valid.eqNullSafe(True)), day
            ),
            lambda: self._last_readings.merge(
                daily_load.filter(is_valid), day.toordinal()
            ),
        )

    def _alerts(self, readings: DataFrame, day: dt.date) -> DataFrame:
        previous_readings = self._last_readings.read(before=day.toordinal())
        alerts = theft_alerts(union_all([readings, previous_readings]), self.threshold)
        return alerts.withColumns(
            {
                "run_day": lit(day),
                "carried": col("previous_timestamp") < start_of_day(day),
            }
        )
