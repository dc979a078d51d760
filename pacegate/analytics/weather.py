"""Speeding rates in dry and rainy weather."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    max_by,
    row_number,
    when,
)

from pacegate.detection.segments import filter_finite_readings
from pacegate.functions.speeds import finite
from pacegate.functions.times import period_number, add_duration
from pacegate.operators.joins import broadcast_if_small, broadcast_or_salted_lookup
from pacegate.operators.ordered import (
    RunningAggregate,
    dimension_with_running_aggregates,
)
from pacegate.storage.files import checkpoint

# A weather reading is valid until the next one, up to this maximum age.
MAX_READING_AGE = timedelta(hours=3)


def with_nearest_station(cameras: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``station_km`` of each camera's nearest station, breaking ties by lower position."""
    stations = readings.select(
        "station_km", col("station_km").alias("position_km")
    ).distinct()
    with_neighbours = dimension_with_running_aggregates(
        cameras.unionByName(stations, allowMissingColumns=True),
        ["position_km", "camera_id"],
        below=RunningAggregate(F.max, "station_km", "earlier"),
        above=RunningAggregate(F.min, "station_km", "later"),
    )
    camera_km = col("position_km")
    prev_km = col("below")
    next_km = col("above")
    nearest_km = when(next_km - camera_km < camera_km - prev_km, next_km).otherwise(
        coalesce(prev_km, next_km)
    )
    return with_neighbours.dropna(subset="camera_id").select(
        *cameras.columns, nearest_km.alias("station_km")
    )


def _build_validity_intervals(readings: DataFrame) -> DataFrame:
    """Build a validity interval for each reading in every time bucket it can overlap.

    The intervals of a station and bucket are contiguous, and the outer bounds are open (null), so
    a passage matches exactly one.
    """
    deduplicated = readings.groupBy("station_km", "observed_at").agg(
        max_by("rain_mm", "reading_id").alias("rain_mm")
    )
    period = period_number("observed_at", MAX_READING_AGE)
    station_window = Window.partitionBy("station_km", "period").orderBy("observed_at")
    return deduplicated.withColumn("period", explode(array(period, period + 1))).select(
        "station_km",
        "period",
        "observed_at",
        when(row_number().over(station_window) > 1, col("observed_at")).alias("since"),
        lead("observed_at").over(station_window).alias("until"),
        when(col("rain_mm") > 0, "rain").otherwise("dry").alias("weather"),
    )


def weather_effect(
    passages: DataFrame, cameras: DataFrame, readings: DataFrame
) -> DataFrame:
    """Aggregate traffic, mean speed and speeding by camera and weather at its nearest station."""
    valid_readings = readings.withColumns(
        {name: finite(name) for name in ("station_km", "rain_mm")}
    )
    valid_readings = valid_readings.dropna()
    camera_stations = broadcast_if_small(
        with_nearest_station(cameras, valid_readings), sized_like=cameras
    )
    enriched = filter_finite_readings(passages.dropna(subset="passed_at")).join(
        camera_stations, "camera_id"
    )
    bucketed = enriched.withColumn(
        "period", period_number("passed_at", MAX_READING_AGE)
    )

    passed_at = col("passed_at")
    in_interval = coalesce(
        (passed_at >= col("since")) & (passed_at < col("until")), lit(True)
    )
    is_current = (passed_at >= col("observed_at")) & (
        passed_at < add_duration("observed_at", MAX_READING_AGE)
    )
    weather = when(is_current, col("weather")).otherwise("unknown")
    n_speeding = count_if(col("speed_reading") > col("speed_limit"))
    return (
        broadcast_or_salted_lookup(
            bucketed,
            checkpoint(_build_validity_intervals(valid_readings)),
            ["station_km", "period"],
        )
        .filter(in_interval)
        .groupBy("camera_id", weather.alias("weather"))
        .agg(
            count("*").alias("n_passages"),
            n_speeding.alias("n_speeding"),
            (n_speeding / count("*")).alias("speeding_share"),
            avg("speed_reading").alias("avg_speed"),
        )
    )
