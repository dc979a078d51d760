"""Join violations and passages to vehicle owners."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    regexp_replace,
    struct,
    try_divide,
    upper,
    when,
)

from pacegate.operators.components import connected_components
from pacegate.operators.joins import salted_lookup
from pacegate.operators.ordered import RunningAggregate, with_running_aggregates
from pacegate.records import lookups
from pacegate.records.entries import ENTRY_COLUMNS, explode_entries, entry_count
from pacegate.registry.owners import OWNER_COLUMNS, deduplicate_registrations
from pacegate.storage.files import checkpoint

# Expected values of a registration's vehicle_type.
VEHICLE_TYPES = ["Sedan", "SUV", "Coupe", "Hatchback", "Truck"]

ADDRESSEE_COLUMNS = ["owner_name", "owner_addr"]


def with_current_owner(documents: DataFrame, registry: DataFrame) -> DataFrame:
    """Enrich each entry with its plate's current owner, looked up once per document."""
    return explode_entries(salted_lookup(documents, registry, ["car_plate"])).select(
        "doc_id",
        "entry_no",
        "car_plate",
        "violation_date",
        "violation_id",
        "violation_type",
        col("registration_date").isNotNull().alias("is_registered"),
        *OWNER_COLUMNS,
    )


def get_plate_history(
    documents: DataFrame, registry: DataFrame, plate: str
) -> DataFrame:
    """Return a plate's entries with its current owner. Assumes at most one registry row per plate."""
    owner = broadcast(registry.filter(col("car_plate") == plate))
    history = lookups.find_entries_by_plate(documents, plate).join(
        owner, "car_plate", "left"
    )
    return history.select(*ENTRY_COLUMNS, *ADDRESSEE_COLUMNS)


def with_owner_at_time(documents: DataFrame, registrations: DataFrame) -> DataFrame:
    """As-of join each entry that has a start time to the registration in effect at that time.

    Entries and registrations are unioned and ordered by time per plate, and the latest
    registration is forward-filled. This avoids joining an entry to every registration of its plate.
    """
    notice_columns = [
        "doc_id",
        "entry_no",
        "car_plate",
        "violation_id",
        "timestamp_start",
    ]
    entries = (
        explode_entries(documents)
        .dropna(subset="timestamp_start")
        .select(*notice_columns)
    )
    ownership_changes = deduplicate_registrations(registrations).select(
        "car_plate",
        col("registration_date").alias("timestamp_start"),
        struct("registration_date", *ADDRESSEE_COLUMNS).alias("registration"),
    )
    # Registrations have a null doc_id, so they sort before entries with the same timestamp.
    timeline = with_running_aggregates(
        entries.unionByName(ownership_changes, allowMissingColumns=True),
        ["car_plate"],
        ["timestamp_start", "doc_id", "entry_no"],
        in_force=RunningAggregate(F.max, "registration", "earlier"),
        last_change=RunningAggregate(F.max, "registration.registration_date", "all"),
    )
    sold_since = coalesce(col("last_change") > col("timestamp_start"), lit(False))
    return timeline.filter(col("registration").isNull()).select(
        *notice_columns,
        *[f"in_force.{name}" for name in [*ADDRESSEE_COLUMNS, "registration_date"]],
        sold_since.alias("sold_since"),
    )


def summarize_by_vehicle_type(documents: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate vehicles, offenders and violations by type, including 'other' and 'unregistered'."""
    plate_stats = (
        explode_entries(documents)
        .groupBy("car_plate")
        .agg(
            count("*").alias("n_entries"),
            count("measured_speed").alias("n_speeds"),
            F.sum("measured_speed").alias("speed_sum"),
        )
    )
    vehicle_class = (
        when(col("registration_date").isNull(), "unregistered")
        .when(col("vehicle_type").isin(VEHICLE_TYPES), col("vehicle_type"))
        .otherwise("other")
    )
    n_violations = coalesce(F.sum("n_entries"), lit(0))
    return (
        registry.join(plate_stats, "car_plate", "full")
        .groupBy(vehicle_class.alias("vehicle_class"))
        .agg(
            count("*").alias("n_vehicles"),
            count("n_entries").alias("n_offenders"),
            n_violations.alias("n_violations"),
            (n_violations / count("*")).alias("violations_per_vehicle"),
            try_divide(F.sum("speed_sum"), F.sum("n_speeds")).alias("avg_speed"),
        )
    )


def _normalize_plate(plate_column: str) -> Column:
    return upper(regexp_replace(plate_column, "[^A-Za-z0-9]", ""))


def unregistered(passages: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return unregistered plates, with the likely registered plate if there is a unique candidate.

    Candidates are matched ignoring case, whitespace and punctuation.
    """
    registered = registrations.select("car_plate").dropna().distinct()
    observed = (
        passages.dropna(subset="car_plate")
        .groupBy("car_plate")
        .agg(
            count_distinct("event_id").alias("n_passages"),
            F.min("passed_at").alias("first_seen"),
            F.max("passed_at").alias("last_seen"),
        )
    )
    unmatched = checkpoint(observed.join(registered, "car_plate", "left_anti"))
    unmatched = unmatched.withColumn("plain", _normalize_plate("car_plate"))
    candidates = (
        registered.groupBy(_normalize_plate("car_plate").alias("plain"))
        .agg(count("*").alias("n_candidates"), F.min("car_plate").alias("candidate"))
        .filter(col("plain") != "")
    )
    return salted_lookup(unmatched, candidates, ["plain"]).select(
        *observed.columns,
        coalesce("n_candidates", lit(0)).alias("n_candidates"),
        when(col("n_candidates") == 1, col("candidate")).alias("likely_plate"),
    )


def _build_shared_owner_edges(registrations: DataFrame) -> DataFrame:
    """Link each owner's plates to their smallest plate. This star graph avoids all-pairs edges."""
    has_owner = (col("owner_name") != "") & (col("owner_addr") != "")
    plate_owners = (
        registrations.filter(has_owner)
        .select("car_plate", *ADDRESSEE_COLUMNS)
        .dropna()
        .distinct()
    )
    multi_plate_owners = (
        plate_owners.groupBy(*ADDRESSEE_COLUMNS)
        .agg(F.min("car_plate").alias("neighbour"), count("*").alias("n_plates"))
        .filter(col("n_plates") > 1)
    )
    edges = salted_lookup(
        plate_owners,
        multi_plate_owners,
        ADDRESSEE_COLUMNS,
        "inner",
        fact_count="n_plates",
    )
    return edges.select(col("car_plate").alias("node"), "neighbour")


def ownership_groups(registrations: DataFrame, documents: DataFrame) -> DataFrame:
    """Group registered plates connected by shared owners, counting violations per plate and group."""
    components = connected_components(_build_shared_owner_edges(registrations))
    violation_counts = documents.groupBy("car_plate").agg(
        F.sum(entry_count()).alias("n_violations")
    )
    plates = checkpoint(
        registrations.select("car_plate")
        .dropna()
        .distinct()
        .join(violation_counts, "car_plate", "left")
        .join(components.withColumnRenamed("node", "car_plate"), "car_plate", "left")
        .select(
            "car_plate",
            coalesce("component", "car_plate").alias("component"),
            coalesce("n_violations", lit(0)).alias("n_violations"),
        )
    )
    group_stats = plates.groupBy("component").agg(
        F.min("car_plate").alias("group_plate"),
        count("*").alias("group_size"),
        F.sum("n_violations").alias("group_violations"),
    )
    return salted_lookup(
        plates, group_stats, ["component"], "inner", fact_count="group_size"
    ).select(
        "car_plate", "group_plate", "group_size", "n_violations", "group_violations"
    )
