"""Column expressions for fuel level readings."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def is_fuel_level_in_range() -> Column:
    """Check that ``fuel_level`` is within the valid gauge range of 0 to 100."""
    return col("fuel_level").between(0, 100)


def arrival_fuel_diff() -> Column:
    """Return the fuel level change from the previous message in arrival order; a drop is negative.

    If the two messages arrived out of order, the sign is flipped so that the change follows event time.
    """
    fuel_diff = col("fuel_level") - col("previous_fuel_level")
    return when(col("timestamp") < col("previous_timestamp"), -fuel_diff).otherwise(
        fuel_diff
    )
