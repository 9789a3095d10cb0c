"""Fuel level and consumption queries."""

from pyspark.sql import DataFrame, SparkSession

from haulsight.plans import consumption, gauges
from haulsight.sources.inputs import InputTables


def refuel_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each refuel event and the amount of fuel added.

    Filling a tank spans several readings, so a refuel is a run of gauge steps that each rise by more than 1 and
    together by more than 10. The amounts can be reconciled against fuel invoices.
    """
    return gauges.detect_refuels(InputTables(spark, data_dir).log())


def daily_fuel_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fuel balance per machine and day: opening, added, burned, lost and closing.

    Each gauge step is classified as ``added`` if the level rises, ``lost`` if it drops by more than 10 and
    ``burned`` otherwise, so the totals always reconcile.
    """
    return gauges.daily_balance(InputTables(spark, data_dir).log())


def slow_siphon_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gradual fuel siphoning where each drop stays under the theft threshold.

    One row per gauge reading that is more than 10 below the first level in the trailing five-minute window,
    where no single step since that level would have raised an alert.
    """
    return gauges.detect_slow_siphons(InputTables(spark, data_dir).log())


def stuck_fuel_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gauges that reported a constant level for at least ten minutes.

    A running engine always consumes fuel, so such a gauge is faulty or tampered with and would mask a theft. One
    row per stuck period.
    """
    return gauges.detect_stuck_gauges(InputTables(spark, data_dir).log())


def fuel_level_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gauge reading with its exponentially smoothed level.

    Reduces noise for charts. Weights decay with a one-minute time constant, and the average resets after a refuel
    or a gap longer than five minutes.
    """
    return gauges.smooth_fuel_levels(InputTables(spark, data_dir).log())


def fuel_efficiency_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fuel consumption per hour and per kilometre by type and brand.

    Useful for comparing manufacturers before a purchase. Only burn steps are included, so refuels and thefts don't
    distort the rates. ``level`` is ``brand``, ``type`` or ``fleet``.
    """
    return consumption.efficiency_rollup(InputTables(spark, data_dir).log())


def fuel_burn_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each machine's hourly burn rate with the median for its type.

    One row per machine and type; ``outlier`` flags rates above 1.5 times the median. This reveals leaks and
    repeated small thefts that never raise an alert.
    """
    return consumption.find_burn_outliers(InputTables(spark, data_dir).log())


def fuel_range_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each machine's remaining operating hours on its current fuel.

    One row per machine: its latest fuel level divided by its hourly burn rate. Used to prioritize fuel deliveries.
    """
    return consumption.estimate_fuel_range(InputTables(spark, data_dir).log())
