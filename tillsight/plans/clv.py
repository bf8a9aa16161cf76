"""Customer lifetime value: historical value, active span and a projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import DEFAULTS
from tillsight.functions.columns import whole_days
from tillsight.operators.activity import safe_ratio
from tillsight.operators.percentiles import describe_columns, exact_percentiles
from tillsight.operators.ranking import materialize
from tillsight.plans.rfm import RFM_COLUMNS, RFM_CTES_SQL
from tillsight.plans.screening import Screened

CLV_COLUMNS = RFM_COLUMNS + ("active_span_days", "historical_clv", "has_sufficient_history",
                             "projected_annual_value")


def estimate_clv(rfm: DataFrame, base: Screened,
                 min_history_days: int = DEFAULTS.min_history_days) -> DataFrame:
    """RFM table plus active span (first to last line), historical and
    projected annual value; the projection needs min_history_days of span."""
    spans = base.customers.select(
        "customer_id", whole_days("first_ts", "last_ts").alias("active_span_days"))
    sufficient = F.col("active_span_days") >= min_history_days
    return materialize(
        rfm.join(spans, "customer_id", "left")
        .withColumn("historical_clv", F.col("monetary"))
        .withColumn("has_sufficient_history", sufficient)
        .withColumn("projected_annual_value", F.when(
            sufficient, F.col("historical_clv").cast("double")
            / F.col("active_span_days").cast("double") * 365.0))
        .select(*CLV_COLUMNS))


def clv_coverage(clv: DataFrame) -> DataFrame:
    return clv.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if("has_sufficient_history").alias("sufficient"),
    ).select("customers", "sufficient", safe_ratio("sufficient", "customers").alias("share"))


def clv_distribution(clv: DataFrame) -> DataFrame:
    ps = [0.5, 0.75, 0.9, 0.95, 0.99]
    res = describe_columns(clv, ["historical_clv", "projected_annual_value"],
                           ["customer_id"], ps, label="measure")
    names = ["p50", "p75", "p90", "p95", "p99"]
    return res.select("measure", "count", "mean", "std", "min",
                      *[F.col(f"p{i}").alias(n) for i, n in enumerate(names)], "max")


def approx_clv_percentiles(clv: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Percentiles of historical value within a bounded rank error.

    ``percentile_approx`` keeps a mergeable sketch per task (Greenwald-Khanna),
    so the cost does not grow with the number of customers; the relative rank
    error is 1 / accuracy, well inside one percent. Results are values of the
    data, non-decreasing in p.
    """
    ps = [0.5, 0.75, 0.9, 0.95, 0.99]
    got = clv.agg(F.percentile_approx("historical_clv", ps, accuracy).alias("v"))
    return got.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("v").alias("value")))).select(
        F.col("p").cast("double"), F.col("value").cast("decimal(38,3)"))


def exact_clv_percentiles(clv: DataFrame, ps: list[float]) -> DataFrame:
    return exact_percentiles(clv, "historical_clv", ["customer_id"], ps)


# The expected result as SQL (DuckDB dialect) over ``invoice_lines``, used by tests.

CLV_CTES_SQL = f"""
{RFM_CTES_SQL},
spans AS (SELECT customer_id, date_sub('day', min(invoice_ts), max(invoice_ts)) AS active_span_days
          FROM retail_lines GROUP BY customer_id),
clv AS (
  SELECT r.customer_id, r.recency, r.frequency, r.monetary, r.r_score, r.f_score, r.m_score,
         r.fm_score, r.segment, s.active_span_days, r.monetary AS historical_clv,
         s.active_span_days >= {DEFAULTS.min_history_days} AS has_sufficient_history,
         CASE WHEN s.active_span_days >= {DEFAULTS.min_history_days}
              THEN CAST(r.monetary AS DOUBLE) / s.active_span_days * 365 END AS projected_annual_value
  FROM rfm r JOIN spans s USING (customer_id))
"""

ESTIMATE_CLV_SQL = f"WITH {CLV_CTES_SQL} SELECT * FROM clv"

CLV_COVERAGE_SQL = f"""
WITH {CLV_CTES_SQL}
SELECT count(*) AS customers, count(*) FILTER (WHERE has_sufficient_history) AS sufficient,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE has_sufficient_history) / count(*) END AS share
FROM clv
"""

CLV_DISTRIBUTION_SQL = f"""
WITH {CLV_CTES_SQL},
long AS (SELECT 'historical_clv' AS measure, CAST(historical_clv AS DOUBLE) AS v FROM clv
         UNION ALL SELECT 'projected_annual_value', projected_annual_value FROM clv)
SELECT measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.9) AS p90,
       quantile_cont(v, 0.95) AS p95, quantile_cont(v, 0.99) AS p99, max(v) AS max
FROM long GROUP BY measure
"""

VALUE_TIER_SQL = f"""
WITH {CLV_CTES_SQL},
pos AS (SELECT customer_id, historical_clv,
               row_number() OVER (ORDER BY historical_clv, customer_id) AS r, count(*) OVER () AS n
        FROM clv)
SELECT customer_id, historical_clv,
       ['Low', 'Medium', 'High'][CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ((r - 1) * 3 + n - 2) // (n - 1)) END]
         AS value_tier
FROM pos
"""
