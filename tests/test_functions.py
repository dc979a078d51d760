import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from pacegate.functions import parsing, speeds, times
from pacegate.session import overridden
from tests.builders import at, frame
from tests.results import rows


def evaluate_column_function(spark, function, data_type, inputs):
    """Apply a column function to each input and return the results in input order."""
    input_df = frame(spark, f"place INT, value {data_type}", list(enumerate(inputs)))
    result_df = input_df.select("place", function(col("value")).alias("result"))
    return [result for _, result in rows(result_df)]


def assert_function_outputs(spark, function, data_type, cases):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, data_type, cases)))
        == cases
    )


def test_file_timestamps_are_parsed_strictly_as_utc(spark):
    valid = {
        "2024-01-31T08:00:00": at("08:00"),
        "2024-01-31T08:00:00Z": at("08:00"),
        "2024-01-31T08:00:00.5": at("08:00:00.500"),
        "2024-01-31T23:59:59.999999Z": at("23:59:59.999999"),
    }
    invalid = [None, "", "2024-01-31", "2024-01-31 08:00:00", "2024-01-31T08:00"]
    invalid += ["2023-02-29T08:00:00", "2024-01-31T24:00:00", "2024-01-31T08:00:60"]
    invalid += [
        "2024-01-31T08:00:00.1234567",
        "2024-01-31T08:00:00+00:00",
        "2024-01-31T08:00:00\n",
    ]
    assert_function_outputs(
        spark, parsing.file_time, "STRING", valid | dict.fromkeys(invalid)
    )


def test_message_timestamp_parsing_applies_utc_offset(spark):
    valid = {
        "2024-01-31T08:00:00": at("08:00"),
        "2024-01-31T08:00": at("08:00"),
        "2024-01-31T16:00+08:00": at("08:00"),
        "2024-01-31T16:00:00.000001+08:00": at("08:00:00.000001"),
        "2024-01-30T23:00:00-0330": at("02:30"),
        "2024-01-31T08:00:00.123456789Z": at("08:00:00.123456"),
    }
    invalid = [None, "", "now", "2024", "1706688000", "2024-02-30T08:00:00Z"]
    invalid += ["2024-01-31T08:00:00+25:00", "2024-01-31T08:00:00 Europe/Paris"]
    assert_function_outputs(
        spark, parsing.message_time, "STRING", valid | dict.fromkeys(invalid)
    )


def test_number_parsers_accept_only_plain_decimal_notation(spark):
    integer_cases = {"007": 7, "9" * 18: 10**18 - 1} | dict.fromkeys(
        ["9" * 19, "-1", "1.0", " 1", "٣", ""]
    )
    assert_function_outputs(spark, parsing.whole_number, "STRING", integer_cases)
    decimal_cases = {"-1.50": -1.5, "88": 88.0} | dict.fromkeys(
        ["1e2", ".5", "5.", "+1", "NaN", "1d"]
    )
    assert_function_outputs(spark, parsing.decimal_number, "STRING", decimal_cases)


@pytest.mark.parametrize(
    "text", ["20240131", "2024-1-31", "2024-02-30", "2024-W05-3", "31/01/24"]
)
def test_date_parameter_rejects_invalid_dates_and_formats(text):
    with pytest.raises(ValueError):
        parsing.parse_date_parameter(text)


def test_time_parameter_defaults_to_utc():
    assert parsing.parse_time_parameter("2024-01-31T08:00:00") == at("08:00")
    assert parsing.parse_time_parameter("2024-01-31T10:00:00+02:00") == at("08:00")


@pytest.mark.parametrize("zone", ["UTC", "America/St_Johns"])
def test_time_functions_use_utc_in_any_session_timezone_and_before_epoch(spark, zone):
    timestamps = [at("23:59:59.999999"), datetime(1969, 12, 31, 0, 30, tzinfo=UTC)]

    def evaluate(function):
        return evaluate_column_function(spark, function, "TIMESTAMP", timestamps)

    with overridden(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(times.utc_date) == [date(2024, 1, 31), date(1969, 12, 31)]
        assert evaluate(times.utc_hour) == [23, 0]
        assert evaluate(times.clock_text) == ["23:59:59", "00:30:00"]
        assert list(map(datetime.fromisoformat, evaluate(times.iso_text))) == timestamps
        hours = evaluate(lambda timestamp: times.floor_time(timestamp, times.HOUR))
        assert hours == [at("23:00"), datetime(1969, 12, 31, tzinfo=UTC)]


def test_speeding_requires_finite_speed_strictly_above_limit(spark):
    def is_speeding(speed):
        return speeds.exceeds(speeds.finite(speed), lit(110))

    readings = [110.1, 110.0, None, math.nan, math.inf]
    assert evaluate_column_function(spark, is_speeding, "DOUBLE", readings) == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_speed_band_and_anomaly_thresholds_are_exclusive(spark):
    bands = {150.1: "high", 150.0: "normal", 10.0: "normal", 9.9: "low"}
    assert_function_outputs(spark, speeds.speed_band, "DOUBLE", bands)
    anomalies = {150.1: "spike", 150.0: None, 60.0: None, 59.9: "drop"}
    assert_function_outputs(
        spark,
        lambda speed: speeds.classify_speed_anomaly(speed, lit(100)),
        "DOUBLE",
        anomalies,
    )


def test_overridden_settings_are_restored_after_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxRecordsPerFile": 5,
    }
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), overridden(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert spark.conf.getAll == original_conf
