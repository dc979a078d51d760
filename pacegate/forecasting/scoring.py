"""Logistic regression scoring and ROC AUC evaluation with MLlib."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit

from pacegate.storage.files import checkpoint

log = logging.getLogger(__name__)

MAX_ITERATIONS = 30


def with_score(
    df: DataFrame,
    training_df: DataFrame,
    features: list[Column],
    label_col: str,
    l2_penalty: float,
) -> DataFrame:
    """Add ``score``, the probability of ``label_col`` from an L2-regularized logistic regression.

    If ``training_df`` is empty or contains only one class, every row gets the same score.
    """
    n_rows, n_positive = training_df.agg(count("*"), count_if(label_col)).first()
    if n_positive in (0, n_rows):
        return df.withColumn("score", lit((n_positive + 1) / (n_rows + 2)))
    feature_vector = array_to_vector(
        array(*[feature.cast("double") for feature in features])
    )
    label = col(label_col).cast("double")
    examples = training_df.select(
        feature_vector.alias("features"), label.alias("label")
    )
    model = LogisticRegression(maxIter=MAX_ITERATIONS, regParam=l2_penalty).fit(
        examples
    )
    scored = model.transform(df.withColumn("features", feature_vector))
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias("score")
    )


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float:
    """Compute ROC AUC, the probability that a positive row scores above a negative one."""
    scores_and_labels = df.select(
        col(score_col).cast("double"), col(label_col).cast("double")
    )
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col
    ).evaluate(scores_and_labels)


def log_auc(scored: DataFrame, label_col: str, *score_cols: str) -> DataFrame:
    """Log the ROC AUC of each of ``score_cols`` and return the checkpointed DataFrame."""
    scored = checkpoint(scored)
    for score_col in score_cols:
        log.info(
            "Area under ROC of %s: %.3f",
            score_col,
            area_under_roc(scored, score_col, label_col),
        )
    return scored
