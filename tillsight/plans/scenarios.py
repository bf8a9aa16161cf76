"""Screening and churn labels under several thresholds at once, to choose one's own.

No threshold changes what a customer bought, so the lines are read once: each
customer is reduced to one row, and every scenario is a sum over those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.activity import safe_ratio
from tillsight.operators.ranking import materialize
from tillsight.plans.exploration import repurchase_gap_values
from tillsight.plans.screening import SCREENING_CTES_SQL, customer_flags

WHOLESALE_THRESHOLDS = (500, 1000, 2000)
CHURN_WINDOWS = (60, 90, 120)


def threshold_scenarios(clean: DataFrame, thresholds: tuple[int, ...] = WHOLESALE_THRESHOLDS,
                        windows: tuple[int, ...] = CHURN_WINDOWS) -> DataFrame:
    """One row per wholesale threshold and churn window: retail customers and
    revenue, share of repurchase gaps within the window, and hold-out churn."""
    clean = materialize(clean.select("customer_id", "invoice", "invoice_ts", "quantity",
                                     "line_total", "is_cancellation"))
    customers = materialize(customer_flags(clean).select(
        "customer_id", "first_ts", "last_ts", "invoices", "net_quantity", "net_spend"))
    within = [F.count_if(F.col("gap_days") <= d).alias(f"within_{d}") for d in windows]
    gaps = repurchase_gap_values(clean, customers.where("net_spend < 0").select(
        "customer_id")).groupBy("customer_id").agg(F.count(F.lit(1)).alias("gaps"), *within)

    def retail(df: DataFrame) -> DataFrame:
        return df.withColumn("wholesale_threshold", F.explode(F.array(
            *[F.lit(t).cast("long") for t in thresholds]))).where(
            "net_spend >= 0 and net_quantity <= wholesale_threshold * invoices")

    latest = retail(customers).groupBy("wholesale_threshold").agg(F.max("last_ts").alias("latest"))
    window = F.explode(F.array(*[F.struct(F.lit(d).alias("churn_days"),
                                          F.col(f"within_{d}").alias("within")) for d in windows]))
    each = (retail(customers.join(gaps, "customer_id", "left"))
            .join(F.broadcast(latest), "wholesale_threshold")  # a row per threshold
            .withColumn("window", window).select("*", "window.*")
            .withColumn("cutoff", F.col("latest") - F.make_dt_interval("churn_days")))
    held_out = F.col("first_ts") <= F.col("cutoff")
    sums = each.groupBy("wholesale_threshold", "churn_days").agg(
        F.count(F.lit(1)).alias("retail_customers"), F.sum("net_spend").alias("retail_revenue"),
        F.sum("within").alias("within"), F.sum("gaps").alias("gaps"),
        F.count_if(held_out).alias("holdout_customers"),
        F.count_if(held_out & (F.col("last_ts") <= F.col("cutoff"))).alias("holdout_churned"))
    pairs = clean.sparkSession.createDataFrame(
        [(t, d) for t in thresholds for d in windows], "wholesale_threshold long, churn_days int")
    none = F.lit(0)
    return pairs.join(sums, ["wholesale_threshold", "churn_days"], "left").select(
        "wholesale_threshold", "churn_days",
        F.coalesce("retail_customers", none).alias("retail_customers"),
        F.coalesce("retail_revenue", none).cast("decimal(38,3)").alias("retail_revenue"),
        safe_ratio("within", "gaps").alias("gap_share"),
        F.coalesce("holdout_customers", none).alias("holdout_customers"),
        F.coalesce("holdout_churned", none).alias("holdout_churned"))


# The expected result as SQL (DuckDB dialect) over ``invoice_lines``, used by tests.

THRESHOLD_SCENARIOS_SQL = f"""
WITH {SCREENING_CTES_SQL},
pairs AS (SELECT CAST(t AS BIGINT) AS wholesale_threshold, CAST(d AS INTEGER) AS churn_days
          FROM unnest({list(WHOLESALE_THRESHOLDS)}) a(t), unnest({list(CHURN_WINDOWS)}) b(d)),
kept AS (SELECT p.*, c.* FROM pairs p JOIN customer_flags c
         ON NOT c.is_negative_spend AND c.net_quantity <= p.wholesale_threshold * c.invoices),
ends AS (SELECT wholesale_threshold, churn_days, max(last_ts) - to_days(churn_days) AS cutoff
         FROM kept GROUP BY 1, 2),
invoices AS (SELECT customer_id, invoice, min(invoice_ts) AS bought FROM clean_lines GROUP BY ALL),
gaps AS (SELECT customer_id, date_sub('day', lag(bought) OVER w, bought) AS days FROM invoices
         WINDOW w AS (PARTITION BY customer_id ORDER BY bought, invoice)),
shares AS (SELECT wholesale_threshold, churn_days, avg(CAST(days <= churn_days AS INTEGER)) AS gap_share
           FROM kept JOIN gaps USING (customer_id) WHERE days IS NOT NULL GROUP BY ALL)
SELECT wholesale_threshold, churn_days, count(customer_id) AS retail_customers,
       CAST(coalesce(sum(net_spend), 0) AS DECIMAL(38,3)) AS retail_revenue,
       any_value(gap_share) AS gap_share,
       count(*) FILTER (WHERE first_ts <= cutoff) AS holdout_customers,
       count(*) FILTER (WHERE last_ts <= cutoff) AS holdout_churned
FROM pairs LEFT JOIN kept USING (wholesale_threshold, churn_days)
LEFT JOIN ends USING (wholesale_threshold, churn_days)
LEFT JOIN shares USING (wholesale_threshold, churn_days) GROUP BY ALL
"""
