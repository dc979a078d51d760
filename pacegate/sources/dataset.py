"""Access to the input tables in a dataset folder."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pacegate.records.documents import StoredDocuments
from pacegate.sources import schemas
from pacegate.sources.csv_files import read_csv, read_lines
from pacegate.storage import files
from pacegate.storage.tables import OutputFolder, empty_dataframe, read_parquet


@dataclass(frozen=True)
class Dataset:
    """An input folder that stores each table as a file or folder named ``NAME.parquet``.

    Cameras, registrations and historic violations may be supplied as ``NAME.csv`` instead, and
    camera exports as CSV files in ``camera_files``.
    """

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        """Return whether the dataset contains a file or folder with the given name."""
        return files.exists(self.spark, f"{self.folder}/{name}")

    def _parquet(self, name: str, schema: str) -> DataFrame:
        df = read_parquet(self.spark, schema, f"{self.folder}/{name}.parquet")
        return df.select(*StructType.fromDDL(schema).names)

    def _optional(self, name: str, schema: str) -> DataFrame:
        if self.has(f"{name}.parquet"):
            return self._parquet(name, schema)
        return empty_dataframe(self.spark, schema)

    def _delivery(self, name: str, schema: str, **csv_options: str) -> DataFrame:
        if self.has(f"{name}.csv"):
            return read_csv(
                self.spark, f"{self.folder}/{name}.csv", schema, **csv_options
            )
        return self._parquet(name, schema)

    @property
    def cameras(self) -> DataFrame:
        """Each camera's location, kilometre point and speed limit."""
        return self._delivery("cameras", schemas.CAMERAS_SCHEMA, mode="FAILFAST")

    @property
    def registrations(self) -> DataFrame:
        """Vehicle registrations. A plate gets another row each time the vehicle changes owner.

        Addresses contain line breaks, so the CSV is not splittable. Supply large inputs as a
        folder of files.
        """
        schema = schemas.VEHICLE_REGISTRATIONS_SCHEMA
        return self._delivery("vehicle_registrations", schema, multiLine="true")

    @property
    def historic_violations(self) -> DataFrame:
        """Historic average-speed violations, with all source fields as unparsed strings."""
        return self._delivery("historic_violations", schemas.HISTORIC_VIOLATIONS_SCHEMA)

    @property
    def camera_file_lines(self) -> DataFrame:
        """Raw camera CSV exports, one row per line."""
        if self.has("camera_files"):
            return read_lines(self.spark, f"{self.folder}/camera_files")
        return self._parquet("camera_file_lines", schemas.CAMERA_FILE_LINES_SCHEMA)

    @property
    def passages(self) -> DataFrame:
        """Typed camera readings from all feeds."""
        return self._parquet("passages", schemas.PASSAGES_SCHEMA)

    @property
    def camera_messages(self) -> DataFrame:
        """Archived messages from the camera topics."""
        return self._parquet("camera_messages", schemas.MESSAGES_SCHEMA)

    @property
    def store(self) -> StoredDocuments:
        """The violation store. Raises ``FileNotFoundError`` if it does not exist."""
        if not self.has("violation_docs.parquet"):
            raise FileNotFoundError(f"{self.folder} holds no violation_docs.parquet")
        return StoredDocuments(OutputFolder(self.spark, self.folder))

    @property
    def documents(self) -> DataFrame:
        """All stored documents, each listing the violations for one plate and day."""
        return self.documents_with(*schemas.ENTRY_TYPES)

    def documents_with(self, *fields: str) -> DataFrame:
        """Read documents with entries pruned to ``fields``, by default just enough to count them.

        Without explicit pruning, Spark reads every field of an array element to check whether
        the element is null.
        """
        return self.store.documents(
            schema=schemas.documents_with(*fields or ["violation_type"])
        )

    def documents_of(self, day: date) -> DataFrame:
        """Read one day's documents. If the day has a partition, no other partitions are listed."""
        return self.store.documents([day])

    @property
    def feed_messages(self) -> DataFrame:
        """Archived messages from the violation feed."""
        return self._parquet("feed_messages", schemas.FEED_MESSAGES_SCHEMA)

    @property
    def holidays(self) -> DataFrame:
        """Public holidays."""
        return self._parquet("holidays", schemas.HOLIDAYS_SCHEMA)

    @property
    def weather_readings(self) -> DataFrame:
        """Rainfall at roadside stations."""
        return self._parquet("weather_readings", schemas.WEATHER_READINGS_SCHEMA)

    @property
    def crashes(self) -> DataFrame:
        """Crash reports. Empty if the table does not exist."""
        return self._optional("crashes", schemas.CRASHES_SCHEMA)

    @property
    def road_signs(self) -> DataFrame:
        """Signs and road markings with their effective dates. Empty if the table does not exist."""
        return self._optional("road_signs", schemas.ROAD_SIGNS_SCHEMA)
