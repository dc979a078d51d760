"""End-to-end jobs that build a queryable violation store from raw inputs."""

import logging
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, xxhash64

from pacegate.ingest.history import import_history
from pacegate.records.entries import AVERAGE, INSTANTANEOUS, type_count
from pacegate.records.store import ViolationStore
from pacegate.registry.owners import store_registry
from pacegate.road.cameras import store_cameras
from pacegate.sources import camera_messages
from pacegate.sources.dataset import Dataset
from pacegate.storage import files
from pacegate.storage.tables import OutputFolder
from pacegate.streaming.job import StreamJob, StreamOptions

log = logging.getLogger(__name__)


def _build_daily_overview(records: DataFrame, registry: DataFrame) -> DataFrame:
    # Each plate has one record per day, so join key skew is bounded by the number of days.
    violation_counts = records.select(
        "car_plate",
        "violation_date",
        type_count(INSTANTANEOUS).alias("n_instantaneous"),
        type_count(AVERAGE).alias("n_average"),
    )
    return (
        violation_counts.join(registry, "car_plate", "left")
        .groupBy("violation_date")
        .agg(
            count("*").alias("n_records"),
            F.sum("n_instantaneous").alias("n_instantaneous"),
            F.sum("n_average").alias("n_average"),
            count_if(col("registration_date").isNull()).alias("n_unregistered"),
        )
    )


def run_enforcement_end_to_end(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Load cameras, registry and history, run detection on camera topics, and summarise each day.

    The history is merged into the store instead of overwriting it, so a restart preserves
    previously detected violations.
    """
    job = StreamJob(spark, data_dir, "detection", **options)
    cameras = store_cameras(job.data.cameras, job.output)
    registry = store_registry(job.data.registrations, job.output)
    store = import_history(job.data.historic_violations, job.output, keep_stored=True)
    job.run_into(store, job.trace_violations(job.camera_feeds(), cameras))
    return _build_daily_overview(store.documents(), registry)


def _compute_fingerprint(df: DataFrame) -> str:
    """Return a content fingerprint that is independent of row order and file layout."""
    n_rows, hash_sum = df.agg(
        count("*"), F.sum(xxhash64("*").cast("decimal(20)"))
    ).first()
    return f"{n_rows}-{int(hash_sum or 0) % 2**64:x}"


def publish_then_detect(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Publish archived passages to the camera topics and store the detected violations.

    Lateness is based on the original send time included in each message, so results do not depend
    on the run date. The log reports how many passages were unsent, early, late or missing a send
    time. Rerunning with the same passages skips publishing and resumes. Different passages get
    separate progress tracking and, unless ``broker`` is set, separate topics.
    """
    passages = Dataset(spark, data_dir).passages
    folder = OutputFolder(spark, options.get("output"))
    job_name = f"published-{_compute_fingerprint(passages)}"
    broker = options.get("broker") or f"{folder.path}/topics/{job_name}"
    job = StreamJob(
        spark, data_dir, job_name, **options | {"output": folder.path, "broker": broker}
    )
    store = ViolationStore(folder)
    store.start_empty()

    marker_path = f"{job.progress}/_PUBLISHED"
    if not files.exists(spark, marker_path):
        job.topics.publish(camera_messages.encode(passages, as_first_sent=True))
        files.create_marker_file(spark, marker_path)
    rejected = folder.save(
        "unsent_passages", camera_messages.get_rejected_passages(passages)
    )
    log.info(
        "%d passages lack a plate, a time or a known feed and were not sent",
        rejected.count(),
    )

    job.run_into(
        store, job.trace_violations(job.camera_feeds(arrival="sent_at"), job.cameras)
    )
    return store.violations()
