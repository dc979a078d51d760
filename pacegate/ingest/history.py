"""Import the file of historical average-speed violations."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, trim, when

from pacegate.functions.parsing import (
    decimal_number,
    file_time,
    evaluate_once,
    whole_number,
)
from pacegate.functions.times import utc_date
from pacegate.records.entries import (
    AVERAGE,
    VIOLATION_COLUMNS,
    daily_records,
    with_violation_id,
)
from pacegate.records.store import ViolationStore
from pacegate.storage.tables import OutputFolder, cached

log = logging.getLogger(__name__)

_FIELD_PARSERS = {
    "camera_id_start": whole_number,
    "camera_id_end": whole_number,
    "timestamp_start": file_time,
    "timestamp_end": file_time,
    "speed_reading": decimal_number,
}


def _typed_column(field: str) -> Column:
    return col(f"typed_{field}")


def _validate_rows(raw_df: DataFrame) -> DataFrame:
    """Add a typed column for each field and a rejection ``reason`` for invalid rows."""
    typed_columns = {
        f"typed_{field}": parser(trim(field))
        for field, parser in _FIELD_PARSERS.items()
    }
    reason = when(col("car_plate").isNull(), "no plate")
    for field in _FIELD_PARSERS:
        reason = reason.when(
            (trim(field) != "") & _typed_column(field).isNull(), f"invalid {field}"
        )
    reason = reason.when(
        _typed_column("timestamp_start").isNull(), "no timestamp_start"
    )
    return raw_df.select("*", evaluate_once(**typed_columns)).withColumn(
        "reason", reason
    )


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return rows with no plate, no start time or an unparseable field, with the ``reason``."""
    return (
        _validate_rows(raw_df)
        .filter(col("reason").isNotNull())
        .select(*raw_df.columns, "reason")
    )


def violations(raw_df: DataFrame) -> DataFrame:
    """Convert valid rows to deduplicated violations with new IDs, dated by their start time."""
    typed_columns = [_typed_column(field).alias(field) for field in _FIELD_PARSERS]
    valid_df = (
        _validate_rows(raw_df)
        .filter(col("reason").isNull())
        .select("car_plate", *typed_columns)
    )
    violations_df = valid_df.distinct().withColumns(
        {
            "violation_date": utc_date("timestamp_start"),
            "violation_type": lit(AVERAGE),
            "measured_speed": col("speed_reading"),
            "speed_limit": lit(None).cast("int"),
        }
    )
    return with_violation_id(violations_df).select(*VIOLATION_COLUMNS)


def import_history(
    raw_df: DataFrame, output: OutputFolder, keep_stored: bool = False
) -> ViolationStore:
    """Save rejected rows, then overwrite the violation store, or merge if ``keep_stored``."""
    output.save("rejected_history", get_rejected_rows(raw_df))
    store = ViolationStore(output)
    if keep_stored:
        n_loaded = store.merge(violations(raw_df))
    else:
        with cached(violations(raw_df)) as violations_df:
            n_loaded = violations_df.count()
            store.replace(daily_records(violations_df))
    log.info("Loaded %d past violations", n_loaded)
    return store
