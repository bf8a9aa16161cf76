"""Churn labels and point-in-time features.

Features are measured from lines up to a moment (the cutoff for training,
the anchor for scoring today); the hold-out label says whether the customer
had any line after the cutoff. The feature code is written once and used for
both.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import CHURN_FEATURES, DEFAULTS
from tillsight.functions.columns import whole_days
from tillsight.operators.activity import (customer_activity, customer_rollup, invoice_rollup,
                                          product_counts_at, safe_ratio, with_product_counts)
from tillsight.operators.percentiles import describe_columns
from tillsight.operators.ranking import materialize
from tillsight.plans.clv import CLV_CTES_SQL
from tillsight.plans.screening import SCREENING_CTES_SQL, Screened, ts_literal

FEATURE_COLUMNS = ("customer_id",) + CHURN_FEATURES
DATASET_COLUMNS = FEATURE_COLUMNS + ("is_churned",)


def features_from_activity(activity: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The seven features from a customer aggregate measured to as_of."""
    moment = ts_literal(as_of)
    return activity.select(
        "customer_id",
        whole_days("last_ts", moment).alias("recency"),
        F.col("invoices").alias("frequency"),
        F.col("net_spend").alias("monetary"),
        whole_days("first_ts", moment).alias("tenure_days"),
        F.col("n_unique_products").cast("long").alias("n_unique_products"),
        safe_ratio("net_spend", "invoices").alias("avg_order_value"),
        safe_ratio("cancelled_invoices", "invoices", 0.0).alias("return_rate"),
    )


def asof_features(lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Features from lines with invoice_ts <= as_of only.

    The time filter is a literal, so it is pushed towards the scan; nothing
    after as_of can change the result. Two aggregates read the lines, one by
    invoice and one by product, each only the columns it needs.
    """
    before = lines.filter(F.col("invoice_ts") <= ts_literal(as_of))
    return features_from_activity(customer_activity(before, with_products=True), as_of)


def current_features(base: Screened) -> DataFrame:
    """Features over all history, measured to the anchor (screening table
    built with products)."""
    return features_from_activity(base.customers, base.anchor or dt.datetime(1970, 1, 1))


def dataset_at(lines: DataFrame, cutoff: dt.datetime, until: dt.datetime | None = None
               ) -> DataFrame:
    """Features of retail lines to the cutoff and is_churned = 1 when no line
    follows it, or none up to and including ``until``."""
    return _labelled(asof_features(lines, cutoff), lines, cutoff, until)


def datasets_at(lines: DataFrame, cutoffs: list[dt.datetime], period: dt.timedelta) -> list[DataFrame]:
    """``dataset_at`` for several cutoffs, each with the period after it to return in.

    The lines are read for all cutoffs together: they are added up by invoice and
    moment, and by when each customer first bought each product.
    """
    visits = materialize(lines.groupBy("customer_id", "invoice", "invoice_ts").agg(
        F.sum("quantity").alias("quantity"), F.sum("line_total").alias("line_total")))
    products = materialize(product_counts_at(lines, [ts_literal(cutoff) for cutoff in cutoffs]))

    def features(i: int, cutoff: dt.datetime) -> DataFrame:
        before = visits.filter(F.col("invoice_ts") <= ts_literal(cutoff))
        return features_from_activity(with_product_counts(
            customer_rollup(invoice_rollup(before)),
            products.select("customer_id", F.col(f"by_{i}").alias("n_unique_products"))), cutoff)

    return [_labelled(features(i, cutoff), visits, cutoff, cutoff + period)
            for i, cutoff in enumerate(cutoffs)]


def _labelled(features: DataFrame, lines: DataFrame, cutoff: dt.datetime, until: dt.datetime | None
              ) -> DataFrame:
    later = lines.filter(F.col("invoice_ts") > ts_literal(cutoff))
    if until is not None:
        later = later.filter(F.col("invoice_ts") <= ts_literal(until))
    returned = later.select("customer_id").distinct().withColumn("__back", F.lit(True))
    return materialize(
        features.join(returned, "customer_id", "left")
        .withColumn("is_churned", F.when(F.col("__back"), 0).otherwise(1).cast("int"))
        .select(*DATASET_COLUMNS))


def churn_dataset(base: Screened, holdout_days: int = DEFAULTS.holdout_days) -> DataFrame:
    """Features to the cutoff and is_churned = 1 when no retail line follows it."""
    return dataset_at(base.retail_lines(), base.cutoff(holdout_days) or dt.datetime(1970, 1, 1))


def inactivity_labels(base: Screened,
                      inactive_after_days: int = DEFAULTS.inactive_after_days) -> DataFrame:
    anchor = base.anchor or dt.datetime(1970, 1, 1)
    return base.customers.select(
        "customer_id", whole_days("last_ts", ts_literal(anchor)).alias("recency")
    ).withColumn("is_inactive", F.col("recency") > inactive_after_days)


def churn_rate(labels: DataFrame, dataset: DataFrame) -> DataFrame:
    inactive = labels.agg(F.lit("inactive").alias("label"),
                          F.count(F.lit(1)).alias("customers"),
                          F.count_if("is_inactive").alias("churned"))
    holdout = dataset.agg(F.lit("holdout").alias("label"),
                          F.count(F.lit(1)).alias("customers"),
                          F.count_if(F.col("is_churned") == 1).alias("churned"))
    return inactive.unionByName(holdout).select(
        "label", "customers", "churned",
        safe_ratio("churned", "customers").alias("churn_rate"))


def feature_summary(dataset: DataFrame) -> DataFrame:
    cols = list(CHURN_FEATURES) + ["is_churned"]
    res = describe_columns(dataset, cols, ["customer_id"], [0.25, 0.5, 0.75])
    return res.select("column", "count", "mean", "std", "min",
                      F.col("p0").alias("p25"), F.col("p1").alias("p50"),
                      F.col("p2").alias("p75"), "max")


# The expected result as SQL (DuckDB dialect) over ``invoice_lines``, used by tests.

def _features_sql(lines: str, moment: str) -> str:
    return f"""
  SELECT customer_id,
         date_sub('day', max(invoice_ts), {moment}) AS recency,
         count(DISTINCT invoice) AS frequency,
         CAST(sum(line_total) AS DECIMAL(38,3)) AS monetary,
         date_sub('day', min(invoice_ts), {moment}) AS tenure_days,
         count(DISTINCT stock_code) AS n_unique_products,
         CAST(sum(line_total) AS DOUBLE) / count(DISTINCT invoice) AS avg_order_value,
         count(DISTINCT invoice) FILTER (WHERE is_cancellation) / count(DISTINCT invoice) AS return_rate
  FROM {lines} GROUP BY customer_id"""


CHURN_CTES_SQL = f"""
{CLV_CTES_SQL},
cut AS (SELECT max(invoice_ts) - INTERVAL {DEFAULTS.holdout_days} DAY AS cutoff FROM retail_lines),
pre AS (SELECT * FROM retail_lines WHERE invoice_ts <= (SELECT cutoff FROM cut)),
feat AS ({_features_sql("pre", "(SELECT cutoff FROM cut)")}),
dataset AS (
  SELECT feat.*, CAST(CASE WHEN customer_id IN (
           SELECT customer_id FROM retail_lines WHERE invoice_ts > (SELECT cutoff FROM cut))
         THEN 0 ELSE 1 END AS INTEGER) AS is_churned
  FROM feat),
inactive AS (SELECT customer_id, recency, recency > {DEFAULTS.inactive_after_days} AS is_inactive FROM rfm)
"""

BUILD_CHURN_DATASET_SQL = f"WITH {CHURN_CTES_SQL} SELECT * FROM dataset"

INACTIVITY_LABELS_SQL = f"WITH {CHURN_CTES_SQL} SELECT * FROM inactive"

CHURN_RATE_SQL = f"""
WITH {CHURN_CTES_SQL}
SELECT 'inactive' AS label, count(*) AS customers, count(*) FILTER (WHERE is_inactive) AS churned,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_inactive) / count(*) END AS churn_rate
FROM inactive
UNION ALL
SELECT 'holdout', count(*), count(*) FILTER (WHERE is_churned = 1),
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE is_churned = 1) / count(*) END
FROM dataset
"""

ASOF_FEATURES_SQL = f"""
WITH {SCREENING_CTES_SQL},
pre AS (SELECT * FROM retail_lines WHERE invoice_ts <= TIMESTAMP '2022-09-30 00:00:00')
{_features_sql("pre", "TIMESTAMP '2022-09-30 00:00:00'")}
"""

CURRENT_FEATURES_SQL = f"""
WITH {SCREENING_CTES_SQL},
anchor AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS anchor FROM retail_lines)
{_features_sql("retail_lines", "(SELECT anchor FROM anchor)")}
"""

FEATURE_SUMMARY_SQL = f"""
WITH {CHURN_CTES_SQL},
long AS (
  SELECT 1 AS o, 'recency' AS "column", CAST(recency AS DOUBLE) AS v FROM dataset
  UNION ALL SELECT 2, 'frequency', frequency FROM dataset
  UNION ALL SELECT 3, 'monetary', CAST(monetary AS DOUBLE) FROM dataset
  UNION ALL SELECT 4, 'tenure_days', tenure_days FROM dataset
  UNION ALL SELECT 5, 'n_unique_products', n_unique_products FROM dataset
  UNION ALL SELECT 6, 'avg_order_value', avg_order_value FROM dataset
  UNION ALL SELECT 7, 'return_rate', return_rate FROM dataset
  UNION ALL SELECT 8, 'is_churned', is_churned FROM dataset)
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM long GROUP BY "column"
"""
