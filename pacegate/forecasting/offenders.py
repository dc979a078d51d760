"""Predict which past offenders will reoffend."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, log1p, when

from pacegate.forecasting.scoring import with_score
from pacegate.records.entries import entry_count
from pacegate.storage.files import checkpoint

HORIZON = timedelta(days=90)
L2_PENALTY = 0.05


def _build_offender_features(documents: DataFrame, cutoff: date) -> DataFrame:
    """Build each plate's pre-cutoff features and a label for reoffending within the horizon."""
    violation_date = col("violation_date")
    n_entries = col("n")
    is_prior = violation_date < cutoff
    return (
        documents.filter(violation_date < cutoff + HORIZON)
        .select("car_plate", violation_date, entry_count().alias("n"))
        .groupBy("car_plate")
        .agg(
            F.sum(when(is_prior, n_entries)).alias("n_prior"),
            count_if(is_prior & (n_entries > 0)).alias("n_records"),
            count_if(
                is_prior & (n_entries > 0) & (violation_date >= cutoff - HORIZON)
            ).alias("n_recent_records"),
            bool_or(~is_prior & (n_entries > 0)).alias("reoffended"),
        )
        .filter(col("n_prior") > 0)
    )


def score_reoffence_risk(documents: DataFrame, cutoff: date) -> DataFrame:
    """Return the reoffence label and predicted probability for each plate with a prior violation.

    The model is trained as of one horizon before the cutoff, so all its labels are already known.
    """
    training_df = checkpoint(_build_offender_features(documents, cutoff - HORIZON))
    features = [log1p(name) for name in ("n_prior", "n_records", "n_recent_records")]
    scored = with_score(
        _build_offender_features(documents, cutoff),
        training_df,
        features,
        "reoffended",
        L2_PENALTY,
    )
    return scored.select("car_plate", "n_prior", "reoffended", "score")
