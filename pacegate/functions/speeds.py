"""Column expressions for computing and classifying speeds. All speeds are in km/h."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

# Thresholds for labelling a violation's speed as unusually high or low.
HIGH_SPEED = 150
LOW_SPEED = 10

# A speed is a spike or a drop when it falls outside these multiples of the preceding rolling mean.
ROLLING_ROWS = 10
SPIKE_FACTOR = 1.5
DROP_FACTOR = 0.6


def finite(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = col(number) if isinstance(number, str) else number
    return when(F.abs(number) < math.inf, number)


def exceeds(speed: Column, limit: Column) -> Column:
    """Return whether a speed is strictly above a limit; false if either is null."""
    return coalesce(speed > limit, lit(False))


def mean_speed(first: Column, second: Column) -> Column:
    """Return the mean of two readings, or null if it is not finite."""
    return finite((first + second) / 2)


def distance_speed(distance_km: Column, travel_seconds: Column) -> Column:
    """Return the speed from distance and travel time, or null if the travel time is zero."""
    return try_divide(distance_km, travel_seconds / 3600)


def speed_band(
    speed: Column, high: float = HIGH_SPEED, low: float = LOW_SPEED
) -> Column:
    """Classify a speed as 'high', 'low' or 'normal'."""
    return when(speed > high, "high").when(speed < low, "low").otherwise("normal")


def classify_speed_anomaly(speed: Column, previous_mean: Column) -> Column:
    """Classify a speed as 'spike', 'drop' or null, relative to the preceding rolling mean."""
    return when(speed > SPIKE_FACTOR * previous_mean, "spike").when(
        speed < DROP_FACTOR * previous_mean, "drop"
    )
