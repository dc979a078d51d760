"""Time-interval joins for batch and streaming DataFrames.

A time bucket is added to the join key, so each row is compared only with rows close in time
instead of its key's full history, and a hot key is spread over as many tasks as it has buckets.
The left side is never replicated, which preserves semi, anti and outer join semantics.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    col,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from pacegate.functions.times import to_micros, period_number, add_duration

# Wider buckets replicate fewer right rows; narrower ones compare fewer pairs.
WINDOWS_PER_BUCKET = 4

_ZERO_DURATION = timedelta(0)


@dataclass(frozen=True)
class TimeBounds:
    """How far before and after a left row a match may occur. Both outer bounds are inclusive."""

    before: timedelta = _ZERO_DURATION
    after: timedelta = _ZERO_DURATION
    same_instant: bool = False

    def __post_init__(self) -> None:
        if (
            min(self.before, self.after) < _ZERO_DURATION
            or self.before == self.after == _ZERO_DURATION
        ):
            raise ValueError("A matching window must be longer than zero")

    @property
    def _bucket_length(self) -> timedelta:
        return WINDOWS_PER_BUCKET * max(self.before, self.after)

    def holds(self, left_time: Column, right_time: Column) -> Column:
        """Check whether ``right_time`` is within the bounds around ``left_time``."""
        in_bounds = (right_time >= left_time - lit(self.before)) & (
            right_time <= left_time + lit(self.after)
        )
        return in_bounds if self.same_instant else in_bounds & (right_time != left_time)

    def bucket(self, time_col: Column | str) -> Column:
        """Return the time bucket used in a row's join key."""
        return period_number(time_col, self._bucket_length)

    def bucket_name(self, time_col: str) -> str:
        """Return a column name unique to the time column and bucket length."""
        return f"_bucket_{time_col}_{to_micros(self._bucket_length)}"

    def partner_buckets(self, right_time_col: str) -> Column:
        """Explode a right row into the one or two buckets that may contain matching left rows."""
        earliest = add_duration(right_time_col, -self.after)
        latest = add_duration(right_time_col, self.before)
        return explode(sequence(self.bucket(earliest), self.bucket(latest)))


def with_time_bucket(df: DataFrame, time_col: str, window: timedelta) -> DataFrame:
    """Add a reusable time bucket column so that chained joins shuffle the rows only once."""
    bounds = TimeBounds(after=window)
    return df.withColumn(bounds.bucket_name(time_col), bounds.bucket(time_col))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    left_time_col: str,
    right_time_col: str,
    bounds: TimeBounds,
    how: str = "inner",
) -> DataFrame:
    """Join each left row to the right rows with the same keys and a timestamp within ``bounds``.

    Only the join keys may have the same name on both sides. For watermarked streams, Spark uses
    the bounds to determine how long to retain each side's state.
    """
    bucket_col = bounds.bucket_name(left_time_col)
    added_columns = (
        {} if bucket_col in left.columns else {bucket_col: bounds.bucket(left_time_col)}
    )
    key_aliases = {key: f"_partner_{key}" for key in [*keys, bucket_col]}
    bucketed_right = right.withColumn(
        bucket_col, bounds.partner_buckets(right_time_col)
    )
    conditions = [col(key) == col(right_key) for key, right_key in key_aliases.items()]
    conditions.append(bounds.holds(col(left_time_col), col(right_time_col)))
    joined = left.withColumns(added_columns).join(
        bucketed_right.withColumnsRenamed(key_aliases), conditions, how
    )
    return joined.drop(*added_columns, *key_aliases.values())


def _get_boundary_times(
    right: DataFrame, keys: list[str], time_col: str, bounds: TimeBounds
) -> DataFrame:
    """Reduce the right side to the timestamps needed to check whether a match exists.

    An interval as long as the window cannot lie strictly inside a period of that length, so if
    it contains any match, it contains the first or last timestamp of some period. Streams keep
    all timestamps, because waiting for a period to close would delay results.
    """
    if right.isStreaming:
        return right.select(*keys, col(time_col).alias("_witness"))
    period = period_number(time_col, max(bounds.before, bounds.after))
    boundaries = array_distinct(array(F.min(time_col), F.max(time_col))).alias("ends")
    return (
        right.groupBy(*keys, period)
        .agg(boundaries)
        .select(*keys, explode("ends").alias("_witness"))
    )


def interval_semi_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    time_col: str,
    bounds: TimeBounds,
) -> DataFrame:
    """Return the left rows with a match within ``bounds``, without materialising pairs."""
    boundary_times = _get_boundary_times(right, keys, time_col, bounds)
    return interval_join(
        left, boundary_times, keys, time_col, "_witness", bounds, "left_semi"
    )


def interval_anti_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    time_col: str,
    bounds: TimeBounds,
) -> DataFrame:
    """Return the left rows with no match within ``bounds``.

    A stream emits a row once the watermark guarantees that no match can still arrive.
    """
    boundary_times = _get_boundary_times(right, keys, time_col, bounds)
    if not left.isStreaming:
        return interval_join(
            left, boundary_times, keys, time_col, "_witness", bounds, "left_anti"
        )
    joined = interval_join(
        left, boundary_times, keys, time_col, "_witness", bounds, "left_outer"
    )
    return joined.filter(col("_witness").isNull()).drop("_witness")


def with_next_time(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    time_col: str,
    window: timedelta,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the key's next right timestamp within ``window``, or null if none.

    Both sides are unioned and sorted within each bucket, which avoids materialising pairs.
    """
    bounds = TimeBounds(after=window)
    candidates = right.dropna(subset=keys).select(
        *keys,
        time_col,
        col(time_col).alias("_offer"),
        bounds.partner_buckets(time_col).alias("_bucket"),
    )
    combined = left.withColumn("_bucket", bounds.bucket(time_col)).unionByName(
        candidates, True
    )
    lookahead_window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(desc(time_col), asc_nulls_first("_offer"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        combined.withColumn(output_col, F.min("_offer").over(lookahead_window))
        .filter(col("_offer").isNull())
        .withColumn(
            output_col,
            when(bounds.holds(col(time_col), col(output_col)), col(output_col)),
        )
        .drop("_bucket", "_offer")
    )
