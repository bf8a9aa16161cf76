"""Churn models: a regularised logistic baseline on standardised features and
gradient-boosted trees on raw features, their evaluation on a held-out part,
and scoring of every current customer.

Models are fitted with Spark MLlib on DataFrames; only model parameters and
a handful of summary numbers reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (GBTClassificationModel, GBTClassifier,
                                       LogisticRegression)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import CHURN_FEATURES, DEFAULTS, Thresholds
from tillsight.operators.evaluation import confusion_matrix, roc_auc
from tillsight.operators.ranking import materialize
from tillsight.operators.split import stratified_split
from tillsight.plans.churn import CHURN_CTES_SQL
from tillsight.sources import storage

LABEL = "is_churned"
#: Everybody's churn probability while there is no customer to learn from, as when
#: all sales are younger than the hold-out period.
UNKNOWN = 0.5


def split_dataset(dataset: DataFrame, cfg: Thresholds = DEFAULTS) -> DataFrame:
    """Churn dataset plus split = train/test (exact stratified sizes, seeded)."""
    return materialize(stratified_split(dataset, LABEL, "customer_id",
                                        cfg.test_fraction, cfg.seed))


def split_balance(split: DataFrame) -> DataFrame:
    per = split.groupBy("split").agg(F.count(F.lit(1)).alias("customers"),
                                     F.avg(F.col(LABEL).cast("double")).alias("churn_rate"))
    names = split.sparkSession.createDataFrame([("train", 0), ("test", 1)],
                                               "split string, __o int")
    return (names.join(per, "split", "left")
            .select("split", F.coalesce(F.col("customers"), F.lit(0)).cast("long")
                    .alias("customers"), "churn_rate")
            .orderBy("__o"))


def _assemble(df: DataFrame, cols=CHURN_FEATURES, out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep"
                           ).transform(df)


def _as_double(df: DataFrame) -> DataFrame:
    return df.select("customer_id", *[F.col(c).cast("double").alias(c) for c in CHURN_FEATURES],
                     *[c for c in df.columns if c not in CHURN_FEATURES and c != "customer_id"])


def _with_probability(pred: DataFrame) -> DataFrame:
    return _with_prediction(pred.withColumn("churn_probability", vector_to_array("probability")[1]))


def _with_prediction(scored: DataFrame) -> DataFrame:
    return scored.withColumn(
        "prediction", (F.col("churn_probability") > 0.5).cast("int"))


@dataclass
class Standardizer:
    """Column means and population deviations learned on the training part."""

    means: dict
    scales: dict

    @classmethod
    def fit(cls, df: DataFrame, cols=CHURN_FEATURES) -> "Standardizer":
        row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                     *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]
                     ).first()
        means = {c: row[f"m_{c}"] or 0.0 for c in cols}
        scales = {c: (row[f"s_{c}"] or 0.0) or 1.0 for c in cols}
        return cls(means, scales)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(*[
            ((F.col(c).cast("double") - F.lit(self.means[c])) / F.lit(self.scales[c])).alias(c)
            if c in self.means else F.col(c) for c in df.columns])


def fit_logistic(train: DataFrame, cfg: Thresholds = DEFAULTS):
    """L2 logistic regression with C = 1 on standardised features.

    MLlib minimises mean log loss + regParam/2 ||w||^2; regParam = 1/n makes
    this the C = 1 objective (sum of log loss + ||w||^2 / 2) divided by n.
    Without training rows there is no model.
    """
    if train.isEmpty():
        return None, None
    scaler = Standardizer.fit(train)
    scaled = _assemble(scaler.transform(_as_double(train)))
    n = scaled.count()
    lr = LogisticRegression(featuresCol="features", labelCol=LABEL,
                            regParam=1.0 / max(n, 1), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True,
                            maxIter=cfg.logistic_max_iter)
    model = lr.fit(scaled.withColumn(LABEL, F.col(LABEL).cast("double")))
    return model, scaler


def _unscored(df: DataFrame) -> DataFrame:
    return _with_prediction(df.withColumn("churn_probability", F.lit(UNKNOWN)))


def score_logistic(model, scaler: Standardizer | None, df: DataFrame) -> DataFrame:
    if model is None:
        return _unscored(df)
    scored = model.transform(_assemble(scaler.transform(_as_double(df))))
    return _with_probability(scored)


ROWS_PER_TRAINING_PARTITION = 100_000


def _training_input(df: DataFrame) -> DataFrame:
    """Training rows in partitions sized to the data.

    Each boosting round runs a few Spark jobs over the training rows, so on a
    small table per-task overhead dominates; the partition count grows with
    the row count instead of following the upstream shuffle.
    """
    data = _assemble(_as_double(df)).withColumn(LABEL, F.col(LABEL).cast("double"))
    data = materialize(data)
    n = data.count()
    parts = max(1, -(-n // ROWS_PER_TRAINING_PARTITION))
    return data.repartition(parts, "customer_id")


def fit_boosted(train: DataFrame, cfg: Thresholds = DEFAULTS):
    """Gradient-boosted trees with log loss on raw features; None without training rows."""
    if train.isEmpty():
        return None
    gbt = GBTClassifier(featuresCol="features", labelCol=LABEL, maxIter=cfg.boosted_trees,
                        maxDepth=cfg.boosted_depth, stepSize=cfg.boosted_learning_rate,
                        lossType="logistic", seed=cfg.seed, maxBins=256)
    return gbt.fit(_training_input(train))


def save_boosted(model, path: str) -> None:
    """Keep a fitted model, so that later runs score without fitting."""
    if model is not None:
        model.save(path)


def load_boosted(spark: SparkSession, path: str):
    return GBTClassificationModel.load(path) if storage.exists(spark, path) else None


def score_boosted(model, df: DataFrame) -> DataFrame:
    if model is None:
        return _unscored(df)
    return _with_probability(model.transform(_assemble(_as_double(df))))


def test_predictions(scored: DataFrame) -> DataFrame:
    return scored.select("customer_id", F.col(LABEL).cast("int").alias(LABEL),
                         "churn_probability", F.col("prediction").cast("int"))


def logistic_churn(split: DataFrame, cfg: Thresholds = DEFAULTS) -> DataFrame:
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    model, scaler = fit_logistic(train, cfg)
    return test_predictions(score_logistic(model, scaler, test))


def boosted_churn(split: DataFrame, cfg: Thresholds = DEFAULTS) -> DataFrame:
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    return test_predictions(score_boosted(fit_boosted(train, cfg), test))


def feature_importance(model) -> DataFrame:
    """Seven rows: the model's normalised split importances, largest first."""
    spark = SparkSession.builder.getOrCreate()
    values = model.featureImportances.toArray().tolist() if model else [0.0] * len(CHURN_FEATURES)
    total = sum(values)
    rows = [(f, float(v / total) if total > 0 else 0.0) for f, v in zip(CHURN_FEATURES, values)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.orderBy(F.desc("importance"), "feature")


def metrics_row(name: str, predictions: DataFrame, n_train: int) -> DataFrame:
    """One evaluation row from a model's own test predictions."""
    scored = predictions.select("customer_id", F.col(LABEL).alias("actual"),
                                F.col("prediction").alias("predicted"),
                                F.col("churn_probability").alias("score"))
    cm = confusion_matrix(scored)
    c = cm.agg(*[F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p),
                              F.col("customers"))).alias(f"c{a}{p}")
                 for a in (0, 1) for p in (0, 1)])
    auc = roc_auc(scored)
    tp, fp, fn, tn = F.col("c11"), F.col("c01"), F.col("c10"), F.col("c00")
    n = tp + fp + fn + tn
    prec = F.coalesce(F.try_divide(tp.cast("double"), (tp + fp).cast("double")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(tp.cast("double"), (tp + fn).cast("double")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
    return c.crossJoin(auc.select("roc_auc")).select(
        F.lit(name).alias("model"), F.lit(n_train).cast("long").alias("n_train"),
        n.cast("long").alias("n_test"),
        F.try_divide((tp + fn).cast("double"), n.cast("double")).alias("test_churn_rate"),
        F.try_divide((tp + tn).cast("double"), n.cast("double")).alias("accuracy"),
        prec.alias("precision_churned"), rec.alias("recall_churned"), f1.alias("f1_churned"),
        F.col("roc_auc"))


@dataclass
class Evaluation:
    split: DataFrame
    logistic: DataFrame
    boosted: DataFrame
    boosted_model: object
    metrics: DataFrame


def evaluate_churn_models(dataset: DataFrame, cfg: Thresholds = DEFAULTS) -> Evaluation:
    split = split_dataset(dataset, cfg)
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    n_train = train.count()
    model, scaler = fit_logistic(train, cfg)
    logistic = materialize(test_predictions(score_logistic(model, scaler, test)))
    gbt = fit_boosted(train, cfg)
    boosted = materialize(test_predictions(score_boosted(gbt, test)))
    metrics = metrics_row("logistic", logistic, n_train).unionByName(
        metrics_row("boosted", boosted, n_train))
    return Evaluation(split, logistic, boosted, gbt, metrics)


def score_customers(model, current: DataFrame) -> DataFrame:
    """Churn probability of every current customer."""
    return score_boosted(model, current).select("customer_id", "churn_probability")


# The expected result as SQL (DuckDB dialect) over ``invoice_lines``, used by
# tests: the split sizes follow from the class sizes alone (largest remainder
# of 0.2 x class size, ties to the larger class), whichever members are drawn.

SPLIT_BALANCE_SQL = f"""
WITH {CHURN_CTES_SQL},
sizes AS (SELECT count(*) FILTER (WHERE is_churned = 0) AS c0,
                 count(*) FILTER (WHERE is_churned = 1) AS c1 FROM dataset),
quota AS (SELECT c0, c1, (c0 + c1 + 4) // 5 AS total, c0 // 5 AS f0, c1 // 5 AS f1 FROM sizes),
extra AS (SELECT *, total - f0 - f1 AS left_over,
                 CASE WHEN c0 % 5 > c1 % 5 OR (c0 % 5 = c1 % 5 AND c0 >= c1) THEN 0 ELSE 1 END
                   AS first_class FROM quota),
tests AS (SELECT c0, c1,
                 f0 + CASE WHEN left_over >= 2 OR (left_over = 1 AND first_class = 0) THEN 1 ELSE 0 END
                   AS t0,
                 f1 + CASE WHEN left_over >= 2 OR (left_over = 1 AND first_class = 1) THEN 1 ELSE 0 END
                   AS t1 FROM extra)
SELECT 'train' AS split, c0 + c1 - t0 - t1 AS customers,
       CAST(c1 - t1 AS DOUBLE) / (c0 + c1 - t0 - t1) AS churn_rate FROM tests
UNION ALL
SELECT 'test', t0 + t1, CAST(t1 AS DOUBLE) / (t0 + t1) FROM tests
"""
