"""Churn scores turned into percentages that can be taken at their word.

A boosted model ranks customers well, but its scores are not shares. How past
scores turned out is known from the backtest: the calibration is the never-falling
function of the score with the least squared error on its earlier folds, and the
latest fold, which took no part in it, shows how far the result can be trusted.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ranking import global_row_number

CHECK_FOLD = 1


def fit_calibration(predictions: DataFrame):
    """Learn from the predictions (fold, churn_probability, is_churned) of all folds
    but the latest; None when there are none.

    Equal scores are counted together first, so only distinct ones are fitted.
    """
    scores = predictions.where(F.col("fold") != CHECK_FOLD).groupBy("churn_probability").agg(
        F.avg("is_churned").alias("share"), F.count(F.lit(1)).cast("double").alias("customers"))
    if scores.isEmpty():
        return None
    return IsotonicRegression(featuresCol="churn_probability", labelCol="share",
                              weightCol="customers", predictionCol="calibrated_probability").fit(scores)


def calibrated(calibration, scored: DataFrame) -> DataFrame:
    """scored with calibrated_probability, null without a calibration."""
    if calibration is None:
        return scored.withColumn("calibrated_probability", F.lit(None).cast("double"))
    return calibration.transform(scored)


def reliability(calibration, predictions: DataFrame, groups: int = 10) -> DataFrame:
    """The latest fold's customers in equal groups by score: what was predicted for
    each group, before and after calibration, and what happened."""
    checked = global_row_number(
        calibrated(calibration, predictions.where(F.col("fold") == CHECK_FOLD)),
        ["churn_probability", "customer_id"], "place")
    group = F.floor((F.col("place") - 1) * groups / F.lit(max(checked.count(), 1))) + 1
    return checked.groupBy(group.cast("int").alias("score_group")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("churn_probability").alias("mean_probability"),
        F.avg("calibrated_probability").alias("mean_calibrated"),
        F.avg("is_churned").alias("churned_share"))
