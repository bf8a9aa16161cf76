"""What each customer will probably spend in the coming year.

Customers buy at their own rates and quietly leave after some purchase. The
BG/NBD model (Fader, Hardie and Lee, 2005) describes both with four parameters
for the whole customer base: purchase rates follow a gamma distribution (r,
alpha), chances of leaving after a repeat purchase a beta distribution (a, b).

The likelihood depends on three whole numbers a customer: repeat purchases,
days to the last one, and days observed. Equal ones are counted first. Every
step of the fit is one Spark job in which each task sums the likelihood of its
rows at a few dozen points around the current parameters; the driver gets
those sums only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ranking import materialize, partitions_for

HORIZON_DAYS = 365
STEPS = 100
#: Distance of the points from which slopes and curvatures are taken, in logarithms.
SPACING = 1e-3


class Parameters(NamedTuple):
    r: float
    alpha: float
    a: float
    b: float


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers: Stirling's series
    at x + 8, carried back to x."""
    shifted = x + 8.0
    back = sum(np.log(x + k) for k in range(8))
    inverse = 1 / shifted
    series = inverse / 12 - inverse ** 3 / 360 + inverse ** 5 / 1260 - inverse ** 7 / 1680
    return (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + series - back


def log_likelihood(p: Parameters, x: np.ndarray, t: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Of customers with x repeat purchases, the last t days after the first,
    observed for span days."""
    rate = log_gamma(p.r + x) - log_gamma(np.array(p.r)) + p.r * np.log(p.alpha)
    stays = (log_gamma(p.b + x) - log_gamma(p.a + p.b + x) + log_gamma(np.array(p.a + p.b))
             - log_gamma(np.array(p.b)))
    active = stays - (p.r + x) * np.log(p.alpha + span)
    # Against having left right after the last purchase; that takes a repeat purchase.
    gone = np.where(x > 0, stays + np.log(p.a / (p.b + np.maximum(x, 1) - 1))
                    - (p.r + x) * np.log(p.alpha + t), -np.inf)
    return rate + np.logaddexp(active, gone)


def chance_active(p: Parameters, x: np.ndarray, t: np.ndarray, span: np.ndarray) -> np.ndarray:
    """Chance that a customer still buys."""
    gone = np.log(p.a / (p.b + np.maximum(x, 1) - 1)) + (p.r + x) * np.log(
        (p.alpha + span) / (p.alpha + t))
    return np.where(x > 0, 1 / (1 + np.exp(np.minimum(gone, 700))), 1.0)


def expected_purchases(p: Parameters, x: np.ndarray, t: np.ndarray, span: np.ndarray,
                       days: float) -> np.ndarray:
    """Purchases expected in the days to come.

    The model's formula holds (1 - (1-z)^e F(e)) / e with e = a - 1, where F is a
    hypergeometric function with F(0) = 1. Its series is summed without its
    first term, so that the result stays exact near a = 1.
    """
    z = days / (p.alpha + span + days)
    e, upper, lower = p.a - 1, p.a + p.b - 1 - p.r, p.a + p.b + x - 1
    term = upper / lower * z
    series = term.copy()
    n = 1
    while np.max(np.abs(term) * (1 / (1 - z)), initial=0) > 1e-12 * (1 + np.max(np.abs(series))):
        term = term * (upper + n) / (lower + n) * (e + n) / (n + 1) * z
        series += term
        n += 1
    shrink = np.log1p(-z)
    first = -shrink if abs(e) < 1e-12 else -np.expm1(e * shrink) / e
    return chance_active(p, x, t, span) * lower * (first - np.exp(e * shrink) * series)


def purchase_histories(lines: DataFrame) -> DataFrame:
    """(customer_id, repeat_purchases, last_day, observed_days) of customers with
    a purchase day: a date with a line that is no cancellation."""
    end = F.broadcast(lines.agg(F.to_date(F.max("invoice_ts")).alias("end")))
    days = lines.where(~F.col("is_cancellation")).select(
        "customer_id", F.to_date("invoice_ts").alias("day")).distinct()
    return days.groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).alias("repeat_purchases"), F.min("day").alias("first"),
        F.max("day").alias("last")).crossJoin(end).select(
        "customer_id", "repeat_purchases", F.date_diff("last", "first").cast("long").alias("last_day"),
        F.date_diff("end", "first").cast("long").alias("observed_days"))


def _likelihoods(counted: DataFrame, points: np.ndarray) -> np.ndarray:
    """Log likelihood of all customers at each point, a row of four logarithms."""
    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, t, span, n = (batch[c].to_numpy(float) for c in (
                "repeat_purchases", "last_day", "observed_days", "customers"))
            yield pd.DataFrame({"point": range(len(points)), "total": [
                float(n @ log_likelihood(Parameters(*np.exp(point)), x, t, span)) for point in points]})

    rows = counted.mapInPandas(summed, "point int, total double").groupBy("point").agg(
        F.sum("total").alias("total")).collect()
    return np.array([r.total for r in sorted(rows)])


def fit(histories: DataFrame) -> Parameters | None:
    """The parameters under which the histories are likeliest, by Newton's method
    on their logarithms; None without customers."""
    counted = histories.groupBy("repeat_purchases", "last_day", "observed_days").agg(
        F.count(F.lit(1)).alias("customers"))
    counted = materialize(counted)
    customers = counted.agg(F.sum("customers")).first()[0]
    if not customers:
        return None
    counted = materialize(counted.repartition(partitions_for(counted.count())))
    unit = np.eye(4) * SPACING
    pairs = list(combinations(range(4), 2))
    around = [np.zeros(4), *unit, *-unit, *(i * unit[j] + k * unit[m] for j, m in pairs
                                             for i, k in ((1, 1), (1, -1), (-1, 1), (-1, -1)))]
    at = np.log([1.0, 30.0, 1.0, 3.0])
    for _ in range(STEPS):
        value = _likelihoods(counted, at + np.array(around)) / customers
        slope = (value[1:5] - value[5:9]) / (2 * SPACING)
        curve = np.diag((value[1:5] - 2 * value[0] + value[5:9]) / SPACING ** 2)
        for (j, m), four in zip(pairs, value[9:].reshape(-1, 4)):
            curve[j, m] = curve[m, j] = (four[0] - four[1] - four[2] + four[3]) / (4 * SPACING ** 2)
        # Uphill along every axis of the curvature, also where it bends the wrong way.
        bends, axes = np.linalg.eigh(curve)
        step = axes @ ((axes.T @ slope) / np.maximum(np.abs(bends), 1e-6))
        step *= min(1.0, 2.0 / max(np.abs(step).max(), 1e-300))
        tried = [at + step * 0.5 ** k for k in range(12)]
        reached = _likelihoods(counted, np.array(tried)) / customers
        best = int(np.argmax(reached))
        if reached[best] <= value[0] or np.abs(tried[best] - at).max() < 1e-7:
            break
        at = tried[best]
    return Parameters(*np.exp(at).tolist())


def forecast(histories: DataFrame, fitted: Parameters, days: int = HORIZON_DAYS) -> DataFrame:
    """(customer_id, repeat_purchases, p_active, expected_purchases)."""
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [batch[c].to_numpy(float) for c in ("repeat_purchases", "last_day", "observed_days")]
            yield batch[["customer_id", "repeat_purchases"]].assign(
                p_active=chance_active(fitted, *own),
                expected_purchases=expected_purchases(fitted, *own, days))

    return histories.mapInPandas(scored, "customer_id long, repeat_purchases long, p_active double, "
                                 "expected_purchases double")


def expected_value(forecasts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add what the purchases are worth at the customer's mean so far."""
    return forecasts.join(metrics.select("customer_id", "monetary"), "customer_id").withColumn(
        "expected_value", F.col("expected_purchases") * F.col("monetary").cast("double")
        / (F.col("repeat_purchases") + 1)).drop("monetary")
