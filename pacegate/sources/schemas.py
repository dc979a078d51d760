"""Explicit schemas for the input tables. Schema inference is never used."""

CAMERAS_SCHEMA = "camera_id BIGINT, latitude DOUBLE, longitude DOUBLE, position_km DOUBLE, speed_limit INT"

PASSAGES_SCHEMA = (
    "event_id STRING, batch_id BIGINT, car_plate STRING, camera_id BIGINT, passed_at TIMESTAMP, "
    "speed_reading DOUBLE, producer_id STRING, sent_at TIMESTAMP"
)

MESSAGES_SCHEMA = (
    "msg_id BIGINT, topic STRING, msg_key STRING, payload STRING, received_at TIMESTAMP"
)

FEED_MESSAGES_SCHEMA = "msg_id BIGINT, payload STRING, received_at TIMESTAMP"

CAMERA_FILE_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_text STRING"

VEHICLE_REGISTRATIONS_SCHEMA = (
    "row_no BIGINT, car_plate STRING, owner_name STRING, owner_addr STRING, vehicle_type STRING, "
    "registration_date STRING"
)

HISTORIC_VIOLATIONS_SCHEMA = (
    "row_no BIGINT, violation_id STRING, car_plate STRING, camera_id_start STRING, "
    "camera_id_end STRING, timestamp_start STRING, timestamp_end STRING, speed_reading STRING"
)

# speed_limit is the limit in effect at detection time. It is null for entries stored without one.
ENTRY_TYPES = {
    "violation_id": "STRING",
    "violation_type": "STRING",
    "camera_id_start": "BIGINT",
    "camera_id_end": "BIGINT",
    "timestamp_start": "TIMESTAMP",
    "timestamp_end": "TIMESTAMP",
    "measured_speed": "DOUBLE",
    "speed_limit": "INT",
}


def documents_with(*fields: str) -> str:
    """Return the stored document schema with entries pruned to the given fields."""
    entry_schema = ", ".join(f"{field} {ENTRY_TYPES[field]}" for field in fields)
    base_schema = "doc_id BIGINT, car_plate STRING, violation_date DATE"
    return f"{base_schema}, violations ARRAY<STRUCT<{entry_schema}>>"


VIOLATION_DOCS_SCHEMA = documents_with(*ENTRY_TYPES)

_ENTRY_SCHEMA = ", ".join(
    f"{field} {data_type}" for field, data_type in ENTRY_TYPES.items()
)
VIOLATIONS_SCHEMA = f"car_plate STRING, violation_date DATE, {_ENTRY_SCHEMA}"

HOLIDAYS_SCHEMA = "holiday_date DATE, holiday_name STRING"

WEATHER_READINGS_SCHEMA = (
    "reading_id BIGINT, station_km DOUBLE, observed_at TIMESTAMP, rain_mm DOUBLE"
)

CRASHES_SCHEMA = (
    "report_id BIGINT, crashed_at TIMESTAMP, position_km DOUBLE, severity STRING"
)

ROAD_SIGNS_SCHEMA = "sign_id BIGINT, position_km DOUBLE, sign_kind STRING, put_up_on DATE, taken_down_on DATE"
