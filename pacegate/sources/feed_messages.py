"""Parsing and serialization of violation feed messages, each a daily document in extended JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    from_json,
    posexplode,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from pacegate.functions.parsing import message_time, whole_number
from pacegate.functions.speeds import finite
from pacegate.functions.times import date_start, iso_text, utc_date
from pacegate.sources.json_objects import (
    STRICT_JSON_OPTIONS,
    parse_json_object,
    valid_json_or_null,
)

TOPIC = "violation_feed"

# Read fields as VARIANT to preserve their JSON types. As STRING, an object would be
# indistinguishable from a string, and a string containing an entry's JSON from an actual entry.
_DOCUMENT_SCHEMA = "car_plate VARIANT, date VARIANT, violations ARRAY<VARIANT>"


def _get_variant_field(variant: Column, name: str) -> Column:
    return try_variant_get(variant, f"$['{name}']", "variant")


def _parse_text(field: Column) -> Column:
    is_nested = schema_of_variant(field).rlike("^(OBJECT|ARRAY)")
    return when(~is_nested, field.try_cast("string"))


def _parse_speed(field: Column) -> Column:
    is_number = schema_of_variant(field).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, finite(field.try_cast("double")))


def _parse_time(field: Column) -> Column:
    return message_time(try_variant_get(field, "$['$date']", "string"))


def _serialize_time(timestamp: Column) -> Column:
    return when(timestamp.isNotNull(), struct(iso_text(timestamp).alias("$date")))


def _parse_camera_id(field: Column) -> Column:
    data_type = schema_of_variant(field)
    return when(data_type == "BIGINT", field.try_cast("bigint")).when(
        data_type == "STRING", whole_number(field.try_cast("string"))
    )


def _parse_entry(entry: Column, index: Column) -> Column:
    """Parse an entry into a struct that sorts by start time, then by position in the document."""
    return struct(
        _parse_time(_get_variant_field(entry, "timestamp_start")).alias(
            "timestamp_start"
        ),
        (index + 1).alias("entry_no"),
        _parse_text(_get_variant_field(entry, "violation_id")).alias("violation_id"),
        _parse_text(_get_variant_field(entry, "type")).alias("violation_type"),
        _parse_camera_id(_get_variant_field(entry, "camera_id_start")).alias(
            "camera_id_start"
        ),
        _parse_camera_id(_get_variant_field(entry, "camera_id_end")).alias(
            "camera_id_end"
        ),
        _parse_time(_get_variant_field(entry, "timestamp_end")).alias("timestamp_end"),
        _parse_speed(_get_variant_field(entry, "measured_speed")).alias(
            "measured_speed"
        ),
    )


def _serialize_entry(entry: Column) -> Column:
    return struct(
        entry["violation_id"].alias("violation_id"),
        entry["violation_type"].alias("type"),
        entry["camera_id_start"].alias("camera_id_start"),
        entry["camera_id_end"].alias("camera_id_end"),
        _serialize_time(entry["timestamp_start"]).alias("timestamp_start"),
        _serialize_time(entry["timestamp_end"]).alias("timestamp_end"),
        finite(entry["measured_speed"]).alias("measured_speed"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Decode batch or streaming messages into one typed row per entry with a valid start time.

    ``entry_no`` is the entry's position in its document and ``seq`` its position in time order.
    Both are computed within the message's row, so no shuffle is needed.
    """
    valid_json = valid_json_or_null(col("payload"))
    documents = messages.select(
        "msg_id",
        "received_at",
        "payload",
        parse_json_object(valid_json, _DOCUMENT_SCHEMA),
    )
    # An entry with duplicate keys is not a valid variant and nulls the whole array, so fall back
    # to parsing each entry separately.
    raw_entries = from_json(
        valid_json, "violations ARRAY<STRING>", STRICT_JSON_OPTIONS
    )["violations"]
    variants = coalesce(
        "violations", transform(raw_entries, lambda entry: try_parse_json(entry))
    )
    valid_entries = F.filter(
        transform(variants, _parse_entry),
        lambda entry: entry["timestamp_start"].isNotNull(),
    )
    entries = documents.select(
        "msg_id",
        "received_at",
        _parse_text(col("car_plate")).alias("car_plate"),
        utc_date(_parse_time(col("date"))).alias("violation_date"),
        posexplode(sort_array(valid_entries)).alias("index", "entry"),
    )
    return entries.select("*", (col("index") + 1).alias("seq"), "entry.*").drop(
        "index", "entry"
    )


def payload() -> Column:
    """Serialize a stored document as a JSON message payload."""
    return to_json(
        struct(
            col("doc_id").cast("string").alias("_id"),
            "car_plate",
            _serialize_time(date_start("violation_date")).alias("date"),
            transform(array_compact("violations"), _serialize_entry).alias(
                "violations"
            ),
        )
    )
