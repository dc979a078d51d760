"""Reports on stored violations and on traffic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pacegate.analytics import (
    counts,
    coverage,
    drives,
    hotspots,
    panels,
    safety,
    signs,
    sketches,
    speeds,
    traffic,
    vehicles,
    weather,
)
from pacegate.functions.speeds import HIGH_SPEED, LOW_SPEED
from pacegate.records.entries import FACT_COLUMNS, select_entry_fields
from pacegate.sources.dataset import Dataset
from pacegate.storage.tables import OutputFolder


def hourly_hotspots(
    spark: SparkSession, data_dir: str, *, threshold: int = hotspots.HOTSPOT_THRESHOLD
) -> DataFrame:
    """Find camera-hours whose violation count exceeds a threshold.

    Each violation is attributed to its start hour and to the camera where it ends.
    """
    dataset = Dataset(spark, data_dir)
    return hotspots.find_hotspots(dataset.documents, dataset.cameras, threshold)


def emerging_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cameras whose violation count increases over consecutive hours.

    Each row is a run of two or more rising hours, an early signal for dispatching a patrol.
    """
    dataset = Dataset(spark, data_dir)
    return hotspots.find_rising_runs(
        hotspots.count_by_camera_hour(dataset.documents, dataset.cameras)
    )


def hotspot_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unusually busy camera-hours that are adjacent along the road or in time.

    An hour is unusually busy when its count is more than twice the camera's mean. Each row is one
    connected component, with its extent in hours and kilometres.
    """
    dataset = Dataset(spark, data_dir)
    return hotspots.find_corridors(
        hotspots.count_by_camera_hour(dataset.documents, dataset.cameras),
        dataset.cameras,
    )


def minute_count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations per minute and flag minutes in which the count more than doubles.

    Empty minutes are skipped, as on the live panel, so the previous count may be much older.
    """
    return counts.detect_minute_spikes(Dataset(spark, data_dir).documents)


def hourly_count_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly violation counts with the previous hour and a trailing ten-hour window.

    Empty hours produce no row but count as zero. An increase from zero is not a spike.
    """
    return counts.detect_hourly_spikes(Dataset(spark, data_dir).documents)


def cameras_behind_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each road-wide hourly spike to the cameras whose counts increased.

    A spike is an hour in which the count more than doubles. Each camera's share is its fraction of
    the summed increases, so an hour's shares add up to 1.
    """
    dataset = Dataset(spark, data_dir)
    hourly_counts = hotspots.count_by_camera_hour(dataset.documents, dataset.cameras)
    return hotspots.attribute_spikes_to_cameras(
        hourly_counts, counts.detect_hourly_spikes(dataset.documents)
    )


def violation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show daily, weekly and monthly trends in violations and offending vehicles.

    Each row includes the previous period's count. Weeks begin on Monday.
    """
    return counts.compute_violation_trends(
        Dataset(spark, data_dir).documents_with("violation_type")
    )


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each holiday's violation count with non-holidays on the same weekday.

    The baseline covers up to four weeks on either side. A ``lift`` above 1 means a busier holiday.
    """
    dataset = Dataset(spark, data_dir)
    return counts.holiday_effect(dataset.documents_with(), dataset.holidays)


def stored_count_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = panels.PANEL_BARS,
    minutes: int = 1,
) -> DataFrame:
    """Build the violations-per-minute panel from stored data, for use while the feed is down.

    As on the live panel, entries are deduplicated on id, time and speed, so a replay under a new
    id is counted again.
    """
    points = select_entry_fields(
        Dataset(spark, data_dir).documents, *panels.POINT_COLUMNS
    )
    valid_points = points.dropna(subset="timestamp_start")
    bar_interval = timedelta(minutes=minutes)
    return panels.count_panel(
        panels.in_latest_bars(valid_points, size, bar_interval), size, bar_interval
    )


def stored_speed_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = panels.PANEL_SPEEDS,
    high: float = HIGH_SPEED,
    low: float = LOW_SPEED,
) -> DataFrame:
    """Build the latest-speeds panel from stored data, for use while the feed is down.

    Duplicates are handled as in ``stored_count_panel``.
    """
    points = select_entry_fields(
        Dataset(spark, data_dir).documents, *panels.POINT_COLUMNS
    )
    valid_points = points.dropna(subset=["timestamp_start", "measured_speed"])
    return panels.speed_panel(
        panels.in_latest_bars(valid_points, size), size, high, low
    )


def daily_speed_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each day's violation speeds: min, max, mean, percentiles and bands."""
    return speeds.summarise_by_day(Dataset(spark, data_dir).documents)


def speed_percentiles_by_camera(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact speed percentiles for all traffic at each camera, alongside its speed limit."""
    dataset = Dataset(spark, data_dir)
    return speeds.summarise_by_camera(dataset.passages, dataset.cameras)


def rolling_speed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the speed panel's spike and drop detection over the full violation history.

    All violations form one time series. Each speed is compared with the mean of the previous ten.
    """
    return speeds.detect_rolling_anomalies(Dataset(spark, data_dir).documents)


def reckless_hours_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise speeding frequency and severity by weekday and hour."""
    return speeds.summarise_by_hour_of_week(Dataset(spark, data_dir).documents)


def count_speed_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate hourly violation counts with speed for each camera.

    Uses each hour's 90th percentile speed. The coefficient requires at least three hours of data.
    """
    dataset = Dataset(spark, data_dir)
    return speeds.correlate_speed_with_count(dataset.documents, dataset.cameras)


def repeat_offenders(
    spark: SparkSession, data_dir: str, *, more_than: int = vehicles.REPEAT_THRESHOLD
) -> DataFrame:
    """Rank repeat offenders to prioritise enforcement.

    Violations stored again under a new id are deduplicated.
    """
    return vehicles.rank_repeat_offenders(
        Dataset(spark, data_dir).documents_with(*FACT_COLUMNS), more_than
    )


def cloned_plate_suspects(
    spark: SparkSession,
    data_dir: str,
    *,
    max_speed: float = vehicles.MAX_POSSIBLE_SPEED,
) -> DataFrame:
    """Find suspected cloned plates by detecting impossible travel between cameras.

    Each row is a pair of consecutive readings that implies an impossible speed. The plate is
    probably on two vehicles, so its notices should be reviewed first.
    """
    dataset = Dataset(spark, data_dir)
    return vehicles.detect_impossible_travel(
        dataset.passages, dataset.cameras, max_speed
    )


def vehicle_trips(
    spark: SparkSession, data_dir: str, *, gap_minutes: float = 30
) -> DataFrame:
    """Sessionize each vehicle's passages into trips of any length and summarise each trip.

    A trip ends when the vehicle is not seen for longer than ``gap_minutes``.
    """
    dataset = Dataset(spark, data_dir)
    return vehicles.sessionize_trips(
        dataset.passages, dataset.cameras, timedelta(minutes=gap_minutes)
    )


def segment_travel_times(
    spark: SparkSession, data_dir: str, *, window_minutes: float = 10
) -> DataFrame:
    """Measure match rates and travel times per segment and day, to evaluate the matching window.

    Travel time is measured to the vehicle's first reading at the end camera within the window.
    """
    dataset = Dataset(spark, data_dir)
    return traffic.compute_travel_times(
        dataset.passages, dataset.cameras, timedelta(minutes=window_minutes)
    )


def camera_violation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank camera sites by the fraction of their traffic that is speeding.

    Unlike a raw count, the rate is not biased towards busy sites. Cameras with no data rank last.
    """
    dataset = Dataset(spark, data_dir)
    return traffic.compute_violation_rates(dataset.passages, dataset.cameras)


def camera_silences(
    spark: SparkSession, data_dir: str, *, minutes: float = 60
) -> DataFrame:
    """Find gaps in which a camera recorded no passages.

    Each gap lies between two consecutive passages. No match through the camera can complete in it.
    """
    dataset = Dataset(spark, data_dir)
    return traffic.find_passage_gaps(
        dataset.passages, dataset.cameras, timedelta(minutes=minutes)
    )


def camera_miss_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    min_speed: float = drives.MIN_DRIVING_SPEED,
    max_speed: float = vehicles.MAX_POSSIBLE_SPEED,
) -> DataFrame:
    """Measure the fraction of passing vehicles whose plate each camera fails to read.

    A vehicle counts as passing a camera if it was seen at both neighbouring sites, with an average
    speed between ``min_speed`` and ``max_speed``. Co-located cameras share the same metrics, and
    the rate is null for cameras at either end of the road.
    """
    dataset = Dataset(spark, data_dir)
    speed_range = drives.PlausibleSpeedRange(min_speed, max_speed)
    return coverage.compute_miss_rates(dataset.passages, dataset.cameras, speed_range)


def notices_by_tolerance(
    spark: SparkSession, data_dir: str, *, max_tolerance: int = coverage.MAX_TOLERANCE
) -> DataFrame:
    """Count the notices and vehicles that remain at each tolerance, in km/h over the limit.

    A notice is a distinct reading with a plate and a timestamp, strictly above limit plus tolerance.
    """
    dataset = Dataset(spark, data_dir)
    return coverage.count_notices_by_tolerance(
        dataset.passages, dataset.cameras, max_tolerance
    )


def weather_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare speeds and speeding rates in dry and rainy weather at each camera.

    Each passage is as-of joined to the nearest station's latest reading under three hours old.
    """
    dataset = Dataset(spark, data_dir)
    return weather.weather_effect(
        dataset.passages, dataset.cameras, dataset.weather_readings
    )


def route_crash_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    min_speed: float = drives.MIN_DRIVING_SPEED,
    max_speed: float = vehicles.MAX_POSSIBLE_SPEED,
) -> DataFrame:
    """Rank all segments by crashes, violations and driving risk indicators.

    Drives below ``min_speed`` are treated as interrupted, and drives or readings above
    ``max_speed`` as implausible. Both are counted separately. Without a crashes table, the ranking
    uses only the driving indicators.
    """
    dataset = Dataset(spark, data_dir)
    speed_range = drives.PlausibleSpeedRange(min_speed, max_speed)
    return safety.rank_segments_by_crash_risk(
        dataset.documents,
        dataset.passages,
        dataset.cameras,
        dataset.crashes,
        speed_range,
    )


def crash_black_spots(
    spark: SparkSession, data_dir: str, *, metres: int = 500
) -> DataFrame:
    """Find the stretch of each segment with the most crashes, as a candidate camera or sign site.

    ``share`` is the stretch's fraction of the segment's crashes, and ``lift`` is its ratio to the
    share expected under a uniform distribution.
    """
    dataset = Dataset(spark, data_dir)
    return safety.find_black_spots(dataset.crashes, dataset.cameras, metres)


def signage_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    min_speed: float = drives.MIN_DRIVING_SPEED,
    max_speed: float = vehicles.MAX_POSSIBLE_SPEED,
) -> DataFrame:
    """Estimate the effect of each speed limit change and each recorded sign type on speeding.

    Effects are in km/h and in fractions of traffic, relative to a control group without signs.
    Observations outside ``min_speed`` to ``max_speed`` are counted in ``n_set_aside``.
    """
    dataset = Dataset(spark, data_dir)
    speed_range = drives.PlausibleSpeedRange(min_speed, max_speed)
    tables = dataset.documents, dataset.passages, dataset.cameras
    return signs.estimate_limit_change_effects(*tables, speed_range).unionByName(
        signs.estimate_recorded_sign_effects(*tables, dataset.road_signs, speed_range),
        allowMissingColumns=True,
    )


def approx_distinct_vehicles(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store a sketch per camera and day, then estimate distinct vehicles by day, week and month.

    Sketches for other dates in ``output`` are retained and included, so runs can be incremental.
    """
    dataset = Dataset(spark, data_dir)
    daily_sketches = sketches.build_daily_plate_sketches(
        dataset.passages, dataset.cameras
    )
    table = OutputFolder(spark, output).table_for(
        "plate_sketches", daily_sketches, "passed_date"
    )
    table.replace_dates(daily_sketches)
    return sketches.estimate_distinct_vehicles(table.read())


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per camera and day without sorting the readings."""
    dataset = Dataset(spark, data_dir)
    return sketches.estimate_speed_percentiles(dataset.passages, dataset.cameras)


def approx_frequent_offenders(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find plates with a large share of all violations (heavy hitters), in fixed memory.

    Returns every plate with at least ``share`` of the violations, and none with under half of that.
    """
    return sketches.find_frequent_offenders(
        Dataset(spark, data_dir).documents_with(), share
    )
