"""Jobs that load the vehicle registry and join it to violations."""

from pyspark.sql import DataFrame, SparkSession

from pacegate.functions.parsing import Example
from pacegate.registry import offenders, owners
from pacegate.sources.dataset import Dataset
from pacegate.storage.tables import OutputFolder


def load_vehicle_registry(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load the registration file as a registry with one current owner per plate.

    The latest registration is kept, with ties going to the earlier row. Rows without a plate or a
    valid date are written to ``rejected_registrations``, and insert and update counts are logged.
    """
    return owners.store_registry(
        Dataset(spark, data_dir).registrations, OutputFolder(spark, output)
    )


def merge_registry_update(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert registrations into the registry; only a newer registration replaces an owner.

    Updates are read from the data folder and applied to the registry in ``output``. Every plate
    is returned with its ``merge_action``.
    """
    return owners.update_registry(
        Dataset(spark, data_dir).registrations, OutputFolder(spark, output)
    )


def vehicle_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registration rows that a load would insert, update, ignore or reject.

    Rows are evaluated in file order. An update must be newer than all earlier rows for its plate.
    """
    return owners.build_load_report(Dataset(spark, data_dir).registrations)


def ownership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each plate's ownership history from its registrations.

    Each period runs from one registration to the next. The current period is open-ended.
    """
    return owners.build_ownership_periods(Dataset(spark, data_dir).registrations)


def violations_for_plate(
    spark: SparkSession, data_dir: str, *, plate: Example[str] = "AOA 1"
) -> DataFrame:
    """Fetch a vehicle's full violation history with its current owner."""
    dataset = Dataset(spark, data_dir)
    return offenders.get_plate_history(
        dataset.documents, owners.read_registry(dataset), plate
    )


def violations_with_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each violation with the vehicle's current owner, address and type.

    Violations of unregistered plates are kept, with ``is_registered`` set to false.
    """
    dataset = Dataset(spark, data_dir)
    documents = dataset.documents_with("violation_id", "violation_type")
    return offenders.with_current_owner(documents, owners.read_registry(dataset))


def notices_to_owner_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each violation to the vehicle's owner at the time of the violation.

    ``sold_since`` flags plates that were re-registered afterwards. Violations without a start time
    cannot be matched and are dropped.
    """
    dataset = Dataset(spark, data_dir)
    documents = dataset.documents_with("violation_id", "timestamp_start")
    return offenders.with_owner_at_time(documents, dataset.registrations)


def violations_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vehicle types by violations per registered vehicle.

    Vehicles without violations are included. Unexpected types are grouped as 'other', and
    offenders missing from the registry as 'unregistered'.
    """
    dataset = Dataset(spark, data_dir)
    documents = dataset.documents_with("measured_speed")
    return offenders.summarize_by_vehicle_type(
        documents, owners.read_registry(dataset, ["vehicle_type"])
    )


def unregistered_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observed plates that are missing from the registry and identify likely misreads.

    A plate is a likely misread if exactly one registered plate has the same letters and digits.
    """
    dataset = Dataset(spark, data_dir)
    return offenders.unregistered(dataset.passages, dataset.registrations)


def ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicles by shared owners to detect violations spread across multiple plates.

    Owners, past or present, are identified by name and address, and links are transitive.
    Each group is labeled with its smallest plate.
    """
    dataset = Dataset(spark, data_dir)
    return offenders.ownership_groups(dataset.registrations, dataset.documents_with())
