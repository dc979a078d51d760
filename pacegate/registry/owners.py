"""Derive vehicle owners from registrations. Plates are matched exactly; file order breaks ties."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from pacegate.functions.parsing import file_time, evaluate_once
from pacegate.operators.joins import broadcast_or_salted_lookup
from pacegate.operators.ordered import RunningAggregate, with_running_aggregates
from pacegate.sources.dataset import Dataset
from pacegate.storage.files import checkpoint
from pacegate.storage.tables import OutputFolder, Table

log = logging.getLogger(__name__)

OWNER_COLUMNS = ["owner_name", "owner_addr", "vehicle_type"]

REGISTRY_SCHEMA = (
    "car_plate STRING, owner_name STRING, owner_addr STRING, vehicle_type STRING, "
    "registration_date TIMESTAMP"
)


def _rejection_reason() -> Column:
    return when(col("car_plate").isNull(), "no plate").when(
        file_time(col("registration_date")).isNull(), "invalid date"
    )


def get_valid_registrations(registrations: DataFrame) -> DataFrame:
    """Parse registration dates and return the rows that have a plate and a valid date."""
    parsed_date = evaluate_once(registration_date=file_time(col("registration_date")))
    parsed = registrations.select("row_no", "car_plate", *OWNER_COLUMNS, parsed_date)
    return parsed.dropna(subset=["car_plate", "registration_date"])


def get_rejected_registrations(registrations: DataFrame) -> DataFrame:
    """Return the raw rows with a missing plate or invalid date, adding a rejection ``reason``."""
    return registrations.withColumn("reason", _rejection_reason()).dropna(
        subset="reason"
    )


def get_current_owners(
    registrations: DataFrame, columns: Sequence[str] = OWNER_COLUMNS
) -> DataFrame:
    """Return each plate's latest registration, with its date and the requested ``columns``."""
    sort_key = struct("registration_date", bitwise_not("row_no"))
    latest = max_by(struct(*columns, "registration_date"), sort_key).alias("latest")
    return (
        get_valid_registrations(registrations)
        .groupBy("car_plate")
        .agg(latest)
        .select("car_plate", "latest.*")
    )


def deduplicate_registrations(registrations: DataFrame) -> DataFrame:
    """Deduplicate valid registrations by plate and date, keeping the first in file order."""
    key_columns = ["car_plate", "registration_date"]
    first = min_by(struct(*OWNER_COLUMNS), "row_no").alias("first")
    return (
        get_valid_registrations(registrations)
        .groupBy(*key_columns)
        .agg(first)
        .select(*key_columns, "first.*")
    )


def build_ownership_periods(registrations: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping ownership periods for each plate (SCD Type 2)."""
    ordered = with_running_aggregates(
        deduplicate_registrations(registrations),
        ["car_plate"],
        ["registration_date"],
        n_earlier=RunningAggregate(F.sum, lit(1), "earlier"),
        valid_to=RunningAggregate(F.min, "registration_date", "later"),
    )
    return ordered.select(
        "car_plate",
        (coalesce("n_earlier", lit(0)) + 1).cast("int").alias("period_no"),
        col("registration_date").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
        *OWNER_COLUMNS,
    )


def build_load_report(registrations: DataFrame) -> DataFrame:
    """Return a one-row summary of the load outcomes if the rows were applied in file order.

    Only plates with multiple accepted rows can have updates, so only those are sorted.
    """
    valid_date = when(col("car_plate").isNotNull(), file_time(col("registration_date")))
    parsed = registrations.select("row_no", "car_plate", valid_date.alias("date"))
    count_exprs = count("*").alias("n_rows"), count("date").alias("n_accepted")
    plate_counts = checkpoint(parsed.groupBy("car_plate").agg(*count_exprs))

    duplicate_plates = plate_counts.filter(col("n_accepted") > 1)
    update_candidates = broadcast_or_salted_lookup(
        parsed, duplicate_plates, ["car_plate"], "inner", fact_count="n_rows"
    )
    in_file_order = with_running_aggregates(
        update_candidates.select(*parsed.columns),
        ["car_plate"],
        ["row_no"],
        latest=RunningAggregate(F.max, "date", "earlier"),
    )
    n_updated = lit(in_file_order.filter(col("date") > col("latest")).count()).cast(
        "long"
    )
    n_rows, n_accepted = (zeroifnull(F.sum(name)) for name in ("n_rows", "n_accepted"))
    n_inserted = count_if(col("n_accepted") > 0)
    return plate_counts.agg(
        n_rows.alias("n_rows"),
        (n_rows - n_accepted).alias("n_rejected"),
        n_inserted.alias("n_inserted"),
        n_updated.alias("n_updated"),
        (n_accepted - n_inserted - n_updated).alias("n_ignored"),
    )


def get_registry_table(output: OutputFolder) -> Table:
    """Return the registry table in the given output folder."""
    return output.table("vehicle_registry", REGISTRY_SCHEMA)


def read_registry(
    dataset: Dataset, columns: Sequence[str] = OWNER_COLUMNS
) -> DataFrame:
    """Read the dataset's registry table, or derive it from registrations if it does not exist."""
    table = get_registry_table(OutputFolder(dataset.spark, dataset.folder))
    if table.exists():
        return table.read().select("car_plate", *columns, "registration_date")
    return get_current_owners(dataset.registrations, columns)


def store_registry(registrations: DataFrame, output: OutputFolder) -> DataFrame:
    """Overwrite the registry table, quarantine rejected rows, and return the registry."""
    table = get_registry_table(output)
    table.replace(get_current_owners(registrations))
    output.save("rejected_registrations", get_rejected_registrations(registrations))
    log.info(
        "Loaded the registry: %s", build_load_report(registrations).first().asDict()
    )
    return table.read()


def upsert_registrations(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the registry with ``updates`` upserted and a ``merge_action`` for each plate."""

    def nest_registration(owners: DataFrame, alias: str) -> DataFrame:
        return owners.select(
            "car_plate", struct(*OWNER_COLUMNS, "registration_date").alias(alias)
        )

    old, new = col("old"), col("new")
    is_newer = new["registration_date"] > old["registration_date"]
    action = (
        when(old.isNull(), "inserted").when(is_newer, "updated").otherwise("unchanged")
    )
    return (
        nest_registration(registry, "old")
        .join(
            nest_registration(get_current_owners(updates), "new"), "car_plate", "full"
        )
        .withColumn("kept", when(old.isNull() | is_newer, new).otherwise(old))
        .select("car_plate", "kept.*", action.alias("merge_action"))
    )


def update_registry(updates: DataFrame, output: OutputFolder) -> DataFrame:
    """Upsert ``updates`` into the registry table and return the merge result for every plate."""
    table = get_registry_table(output)
    table.recover()
    merged = checkpoint(upsert_registrations(table.read(), updates))
    table.revise(merged)
    return merged
