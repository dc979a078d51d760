"""The writable violation store: one record per plate and date, partitioned by date."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame

from pacegate.records.documents import (
    StoredDocuments,
    merge_new_violations,
    find_new_violations,
)
from pacegate.records.entries import (
    RECORD_KEY,
    VIOLATION_COLUMNS,
    daily_records,
    explode_entries,
    entry_count,
)
from pacegate.sources.schemas import documents_with
from pacegate.storage.files import make_folder
from pacegate.storage.tables import OutputFolder, cached, eager_shuffle_cleanup

log = logging.getLogger(__name__)

RETENTION_DAYS = 1825


class ViolationStore(StoredDocuments):
    """A violation store in an output folder. Supports only one writer at a time.

    An unpartitioned store, such as a single file, can be read or fully overwritten. Any other
    modification is rejected before data is written.
    """

    def __init__(self, output: OutputFolder) -> None:
        super().__init__(output)
        self.table.recover()

    def violations(self) -> DataFrame:
        """Return the stored violations as flat rows."""
        return explode_entries(self.documents()).select(*VIOLATION_COLUMNS)

    def record_sizes(self, count_column: str) -> DataFrame:
        """Return each record's plate and date, with its violation count in ``count_column``."""
        documents = self.documents(schema=documents_with("violation_type"))
        return documents.select(*RECORD_KEY, entry_count().alias(count_column))

    def start_from(self, documents: DataFrame) -> None:
        """Initialize the store from ``documents``, unless it already exists."""
        if not self.table.exists():
            with eager_shuffle_cleanup(self.spark):
                self.table.create(documents)

    def start_empty(self) -> None:
        """Ensure the store exists, so readers can open it before any violation is written."""
        self.table.require_partitions()
        make_folder(self.spark, self.table.path)

    def replace(self, records: DataFrame) -> None:
        """Overwrite the store with ``records``, which may be derived from the store itself."""
        self.table.replace(records)
        if self.pending.dates():
            self.pending.clear()

    def replace_dates(self, records: DataFrame) -> None:
        """Overwrite the date partitions present in ``records``."""
        self.fold()
        self.table.replace_dates(records)

    def add(self, violations: DataFrame) -> None:
        """Append violations to the pending table without reading or writing any daily record.

        They are visible immediately. Adding an existing violation does not change what readers see.
        """
        self.pending.append(violations)

    def fold(self) -> None:
        """Merge pending violations into their daily records and clear the pending table."""
        if self.pending.dates():
            with eager_shuffle_cleanup(self.spark):
                n_new = self.merge(self.pending_violations())
            self.pending.clear()
            log.info("Folded %d new violations into their records", n_new)

    def merge(self, violations: DataFrame) -> int:
        """Merge distinct violations into their daily records and return the number inserted.

        Only date partitions with new violations are written, so the merge is idempotent and
        safe to retry after a failure.
        """
        self.table.recover()
        with cached(violations.select(*VIOLATION_COLUMNS)) as incoming:
            incoming_counts = self.table.rows_per_date(incoming)
            existing_dates = self.table.stored_among(incoming_counts)
            if not existing_dates:
                if incoming_counts:
                    self.table.replace_dates(daily_records(incoming))
                return sum(incoming_counts.values())
            with cached(
                find_new_violations(incoming, self.table.read(existing_dates))
            ) as new_violations:
                if new_counts := self.table.rows_per_date(new_violations):
                    self.table.revise(
                        merge_new_violations(
                            self.table.read(new_counts), new_violations
                        )
                    )
                return sum(new_counts.values())

    def expire(self, run_date: date, retention_days: int = RETENTION_DAYS) -> int:
        """Delete documents past the retention period and return the number deleted.

        Pending violations are merged first. Apart from that, only expired partitions are read.
        """
        self.table.require_partitions()
        self.fold()
        cutoff_date = run_date - timedelta(days=retention_days)
        expired = self.table.read(
            day for day in self.table.dates() if day <= cutoff_date
        )
        expired_counts = self.table.rows_per_date(expired)
        self.table.clear_dates(expired_counts)
        n_removed = sum(expired_counts.values())
        log.info("Removed %d documents dated %s or earlier", n_removed, cutoff_date)
        return n_removed
