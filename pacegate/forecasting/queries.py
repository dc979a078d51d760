"""Jobs that predict from a cutoff date onwards and log evaluation metrics against actuals."""

from pyspark.sql import DataFrame, SparkSession

from pacegate.analytics.hotspots import count_by_camera_hour
from pacegate.forecasting import hotspots, offenders, scoring, volumes
from pacegate.functions.parsing import Example, parse_date_parameter
from pacegate.sources.dataset import Dataset


def forecast_daily_violations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: Example[str] = "2024-02-26",
    days: int = 14,
) -> DataFrame:
    """Forecast each camera's daily violations, alongside actuals and a last-week baseline."""
    dataset = Dataset(spark, data_dir)
    period = volumes.ForecastPeriod(parse_date_parameter(cutoff), days)
    forecast = volumes.forecast_daily_by_camera(
        dataset.documents, dataset.cameras, dataset.holidays, period
    )
    return volumes.log_rmse(forecast)


def forecast_hourly_violations(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: Example[str] = "2024-02-26",
    days: int = 14,
) -> DataFrame:
    """Forecast hourly violations for the whole road, for shift planning."""
    dataset = Dataset(spark, data_dir)
    period = volumes.ForecastPeriod(parse_date_parameter(cutoff), days)
    return volumes.log_rmse(
        volumes.forecast_hourly_for_road(dataset.documents, dataset.holidays, period)
    )


def predict_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: Example[str] = "2024-02-26",
    training_weeks: int = hotspots.TRAINING_WEEKS,
) -> DataFrame:
    """Score, one hour ahead, how likely each camera is to become a hotspot.

    The model uses all hours before the cutoff and scores the two weeks after it. Its five
    coefficients are fitted to the labelled hours of the last ``training_weeks``.
    """
    dataset = Dataset(spark, data_dir)
    hourly_counts = count_by_camera_hour(dataset.documents, dataset.cameras)
    scored = hotspots.score_hotspot_hours(
        hourly_counts, dataset.cameras, parse_date_parameter(cutoff), training_weeks
    )
    return scoring.log_auc(scored, "is_hot", "score")


def predict_repeat_offenders(
    spark: SparkSession, data_dir: str, *, cutoff: Example[str] = "2023-12-12"
) -> DataFrame:
    """Score past offenders by how likely they are to reoffend within 90 days.

    Scores use only data from before the cutoff. ``reoffended`` holds the actual outcome.
    """
    documents = Dataset(spark, data_dir).documents_with()
    scored = offenders.score_reoffence_risk(documents, parse_date_parameter(cutoff))
    return scoring.log_auc(scored, "reoffended", "score", "n_prior")
