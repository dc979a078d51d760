"""Builders for test rows and tables. All plates, owners and messages are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pacegate.records.entries import with_violation_id
from pacegate.sources import schemas
from pacegate.sources.camera_messages import TOPICS

SCHEMAS = {
    "cameras": schemas.CAMERAS_SCHEMA,
    "passages": schemas.PASSAGES_SCHEMA,
    "camera_messages": schemas.MESSAGES_SCHEMA,
    "camera_file_lines": schemas.CAMERA_FILE_LINES_SCHEMA,
    "vehicle_registrations": schemas.VEHICLE_REGISTRATIONS_SCHEMA,
    "historic_violations": schemas.HISTORIC_VIOLATIONS_SCHEMA,
    "violation_docs": schemas.VIOLATION_DOCS_SCHEMA,
    "feed_messages": schemas.FEED_MESSAGES_SCHEMA,
    "holidays": schemas.HOLIDAYS_SCHEMA,
    "weather_readings": schemas.WEATHER_READINGS_SCHEMA,
    "crashes": schemas.CRASHES_SCHEMA,
    "road_signs": schemas.ROAD_SIGNS_SCHEMA,
}

FILES_PER_TABLE = 3
TICK = timedelta(microseconds=1)
DAY = date(2024, 1, 31)

# One camera per feed, a kilometre apart, with a lower speed limit at the last camera.
CAMERAS = [
    (1, 10.0, 20.0, 50.0, 110),
    (2, 11.0, 22.0, 51.0, 110),
    (3, 12.0, 24.0, 52.0, 90),
]
CAMERA_ID_BY_FEED = {"A": 1, "B": 2, "C": 3}

Rows = list[dict] | list[tuple]


def at(time_of_day: str, days: int = 0) -> datetime:
    """Return the UTC timestamp for ``time_of_day`` on ``DAY``, offset by ``days``."""
    return datetime.fromisoformat(f"{DAY}T{time_of_day}").replace(
        tzinfo=UTC
    ) + timedelta(days=days)


def build_arrow_table(schema: str, rows: Rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(build_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write each table under ``data_dir``, split round-robin across several Parquet files."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        for part in range(FILES_PER_TABLE):
            table = build_arrow_table(SCHEMAS[name], rows[part::FILES_PER_TABLE])
            pq.write_table(table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")
    return str(data_dir)


def passage(
    plate: str | None, feed: str, timestamp: datetime, speed: float | None, **overrides
) -> dict:
    """Build a passage row, defaulting to the feed's camera and no send delay."""
    return {
        "event_id": f"{plate}/{feed}/{timestamp}",
        "batch_id": 1,
        "car_plate": plate,
        "camera_id": CAMERA_ID_BY_FEED.get(feed),
        "passed_at": timestamp,
        "speed_reading": speed,
        "producer_id": feed,
        "sent_at": timestamp,
        **overrides,
    }


def run(plate: str, start: datetime, *speeds: float) -> list[dict]:
    """Build one passage per speed on feeds A, B and C in order, a minute apart."""
    return [
        passage(plate, feed, start + timedelta(minutes=index), speed)
        for index, (feed, speed) in enumerate(zip("ABC", speeds))
    ]


def camera_messages(passages: list[dict]) -> list[dict]:
    """Build one camera message per passage, with ``received_at`` set to its ``sent_at``."""

    def build_payload(row: dict) -> str:
        fields = ("event_id", "batch_id", "car_plate", "camera_id", "speed_reading")
        timestamp = row["passed_at"] and row["passed_at"].isoformat()
        return json.dumps(
            {**{field: row[field] for field in fields}, "timestamp": timestamp}
        )

    return [
        {
            "msg_id": msg_id,
            "topic": TOPICS.get(row["producer_id"], "camera_event_other"),
            "msg_key": row["car_plate"],
            "payload": build_payload(row),
            "received_at": row["sent_at"],
        }
        for msg_id, row in enumerate(passages)
    ]


def entry(
    violation_id: str | None, start: datetime, speed: float = 130.0, **overrides
) -> dict:
    """Build a violation entry, defaulting to an instantaneous violation at camera 1."""
    return {
        "violation_id": violation_id,
        "violation_type": "instantaneous",
        "camera_id_start": 1,
        "timestamp_start": start,
        "measured_speed": speed,
        **overrides,
    }


def build_feed_payload(plate: str | None, entries: list[dict | None]) -> str:
    """Build a JSON document in the violation feed's format."""

    def to_feed_format(fields: dict) -> dict:
        renamed = {
            name.replace("violation_type", "type"): value
            for name, value in fields.items()
        }
        return {
            name: {"$date": value.isoformat()} if isinstance(value, datetime) else value
            for name, value in renamed.items()
        }

    violations = [fields and to_feed_format(fields) for fields in entries]
    return json.dumps(
        to_feed_format(
            {"car_plate": plate, "date": at("00:00"), "violations": violations}
        )
    )


def violations(spark: SparkSession, *events: tuple[str, datetime]) -> DataFrame:
    """Build a DataFrame of instantaneous violations from (plate, timestamp) pairs."""
    rows = [
        entry(None, ts, car_plate=plate, violation_date=ts.date())
        for plate, ts in events
    ]
    return with_violation_id(frame(spark, schemas.VIOLATIONS_SCHEMA, rows))
