"""Churn models on planted-signal data (invented rows generated with a fixed seed)."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillsight.config import CHURN_FEATURES
from tillsight.operators.evaluation import roc_auc
from tillsight.plans import models


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    n = 2000
    recency = rng.integers(0, 700, n)
    frequency = rng.integers(1, 40, n)
    logit = 0.008 * (recency - 300) - 0.12 * (frequency - 15)
    p = 1 / (1 + np.exp(-logit))
    pdf = pd.DataFrame({
        "customer_id": np.arange(n, dtype="int64"),
        "recency": recency.astype("int64"),
        "frequency": frequency.astype("int64"),
        "monetary": rng.normal(1000, 300, n).round(3),
        "tenure_days": rng.integers(0, 800, n).astype("int64"),
        "n_unique_products": rng.integers(1, 200, n).astype("int64"),
        "avg_order_value": rng.normal(100, 20, n),
        "return_rate": rng.uniform(0, 0.2, n),
        "is_churned": (rng.uniform(size=n) < p).astype("int32"),
        "true_p": p,
    })
    df = spark.createDataFrame(pdf)
    return df.withColumn("monetary", F.col("monetary").cast("decimal(38,3)")), pdf


def _auc(scored):
    return roc_auc(scored.select("customer_id", F.col("is_churned").alias("actual"),
                                 F.col("churn_probability").alias("score"))).first().roc_auc


def test_logistic_matches_direct_solve(planted):
    df, pdf = planted
    model, scaler = models.fit_logistic(df)
    x = pdf[list(CHURN_FEATURES)].to_numpy(dtype=float)
    x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    y = pdf["is_churned"].to_numpy(dtype=float)
    xb = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xb.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + np.r_[w[:-1], 0.0]
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + np.diag(np.r_[np.ones(len(w) - 1), 0.0])
        w -= np.linalg.solve(hess, grad)
    got = np.r_[model.coefficients.toArray(), model.intercept]
    assert np.allclose(got, w, atol=1e-4)


def test_boosted_model_finds_the_signal(planted):
    df, pdf = planted
    model = models.fit_boosted(df)
    scored = models.score_boosted(model, df)
    true_auc = _auc(df.withColumn("churn_probability", F.col("true_p")))
    assert _auc(scored) >= true_auc - 0.03
    importance = [r.feature for r in models.feature_importance(model).collect()]
    assert set(importance[:2]) == {"recency", "frequency"}
    probs = [r.churn_probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
