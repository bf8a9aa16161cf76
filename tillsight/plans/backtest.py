"""The churn model tested as it is used: trained on the past, scored on the
customers of the following period, for several periods in a row."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import DEFAULTS, Thresholds
from tillsight.operators.ranking import materialize
from tillsight.plans import models
from tillsight.plans.churn import dataset_at
from tillsight.plans.screening import Screened

BACKTEST_SCHEMA = ("fold int, train_cutoff timestamp_ntz, test_cutoff timestamp_ntz, "
                   "train_customers long, train_churned long, test_customers long, "
                   "test_churned long, roc_auc double, recall_churned double")
PREDICTIONS_SCHEMA = ("fold int, customer_id long, is_churned int, churn_probability double, "
                      "prediction int")


def _class_sizes(dataset: DataFrame) -> tuple[int, int]:
    """Customers who returned, and who did not."""
    sizes = {r[models.LABEL]: r["count"] for r in dataset.groupBy(models.LABEL).count().collect()}
    return sizes.get(0, 0), sizes.get(1, 0)


def run_backtest(base: Screened, folds: int = 4, cfg: Thresholds = DEFAULTS
                 ) -> tuple[DataFrame, DataFrame]:
    """Size, AUC and recall of each fold, and all folds' predictions by customer.

    Fold 1 is the latest; what one fold is tested on, the fold after it in time was
    trained on. A fold whose training or test customers are all of one class has no
    AUC and no recall, and one whose training customers are has no predictions. The
    folds' models are fitted at the same time.
    """
    lines, period = base.retail_lines(), dt.timedelta(days=cfg.holdout_days)
    spark = lines.sparkSession
    latest = base.latest or dt.datetime(1970, 1, 1)
    cutoffs = [latest - back * period for back in range(1, folds + 2)]
    datasets = [dataset_at(lines, cutoff, cutoff + period) for cutoff in cutoffs]
    sizes = [_class_sizes(d) for d in datasets]

    def scores(i: int) -> DataFrame | None:
        if min(sizes[i + 1]) == 0:
            return None
        model = models.fit_boosted(datasets[i + 1], cfg)
        return materialize(models.test_predictions(models.score_boosted(model, datasets[i])))

    with ThreadPoolExecutor(folds) as pool:
        all_scored = list(pool.map(scores, range(folds)))
    rows, predictions = [], spark.createDataFrame([], PREDICTIONS_SCHEMA)
    for i, scored in enumerate(all_scored):
        (stayed, left), (old_stayed, old_left) = sizes[i], sizes[i + 1]
        auc = recall = None
        if scored is not None:
            predictions = predictions.unionByName(scored.withColumn("fold", F.lit(i + 1)))
            if min(stayed, left) > 0:
                row = models.metrics_row("boosted", scored, old_stayed + old_left).first()
                auc, recall = row["roc_auc"], row["recall_churned"]
        rows.append((i + 1, cutoffs[i + 1], cutoffs[i], old_stayed + old_left, old_left,
                     stayed + left, left, auc, recall))
    return spark.createDataFrame(rows, BACKTEST_SCHEMA), predictions


def churn_backtest(base: Screened, folds: int = 4, cfg: Thresholds = DEFAULTS) -> DataFrame:
    """Size, AUC and recall of each fold."""
    return run_backtest(base, folds, cfg)[0]
