"""Base class and load-date filters shared by the daily jobs."""

import datetime as dt
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from haulsight.functions.times import end_of_day, start_of_day, utc_day

# Optional partition column of the log, holding the UTC day of ``loaded_at``.
LOAD_DAY = "load_day"


def filter_by_load_range(
    log: DataFrame, through: dt.date, since: dt.date | None = None
) -> DataFrame:
    """Return the rows loaded from ``since`` (unbounded if None) to ``through``, both days inclusive.

    If the log is partitioned by ``LOAD_DAY``, only the partitions of those days are read.
    """
    rows = log.filter(col("loaded_at") < end_of_day(through))
    if since is not None:
        rows = rows.filter(col("loaded_at") >= start_of_day(since))
    if LOAD_DAY in log.columns:
        day = col(LOAD_DAY)
        rows = rows.filter(
            day <= through if since is None else day.between(since, through)
        )
    return rows


def filter_by_load_days(log: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Return the rows loaded on any of ``days``. All other days are pruned, including those in between."""
    day_ranges = [
        list(group)
        for _, group in groupby(
            enumerate(sorted(days)), lambda entry: entry[1].toordinal() - entry[0]
        )
    ]
    predicates = (
        (col("loaded_at") >= start_of_day(group[0][1]))
        & (col("loaded_at") < end_of_day(group[-1][1]))
        for group in day_ranges
    )
    rows = log.filter(reduce(or_, predicates, lit(False)))
    return (
        rows.filter(col(LOAD_DAY).isin(list(days))) if LOAD_DAY in log.columns else rows
    )


def list_load_days(log: DataFrame) -> list[dt.date]:
    """Return the log's distinct UTC load days in order. Only one row per daily run is collected, whatever the log's size."""
    return sorted(
        row[0] for row in log.select(utc_day("loaded_at")).distinct().collect()
    )


class DailyJob(ABC):
    """A job scheduled after each UTC midnight. Runs are idempotent: rerunning a completed or interrupted one is safe."""

    @abstractmethod
    def run(self, log: DataFrame, day: dt.date) -> None:
        """Process the log as of the end of ``day``."""

    def catch_up(self, log: DataFrame) -> None:
        """Backfill by running the job for every load day in the log."""
        for day in list_load_days(log):
            self.run(log, day)
