"""Thresholds shared across jobs."""

# Alert thresholds: fuel level change in percent of tank capacity, and speed in metres per second.
THEFT_DROP_THRESHOLD = -10.0
SPEED_LIMIT = 40.0

# Approximate interval between tracker messages while a machine is operating.
REPORTING_INTERVAL_SECONDS = 15

# A longer gap between messages means the tracker was off; activity during the gap is unknown.
MAX_GAP_SECONDS = 300

# Speeds below the first value are GPS drift on a parked machine; speeds above the second indicate a bad GPS fix.
MOVING_SPEED_THRESHOLD = 0.5
MAX_PLAUSIBLE_SPEED = 100.0

# A fuel level increase above this value counts as a refill.
REFILL_THRESHOLD = 10.0
