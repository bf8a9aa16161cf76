"""Analyses behind the chosen constants: days between repeat invoices (the
90-day churn window) and cheap approximate monthly reach.

Consecutive invoices of a customer are paired without a window partitioned
by customer, which would put a customer holding a large share of all
invoices into one task: invoices are numbered by the distributed global rank
on (customer, time, invoice), so a customer's consecutive invoices carry
consecutive numbers, and each invoice is joined to its predecessor by number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import month_end, whole_days
from tillsight.operators.ranking import global_row_number, materialize
from tillsight.plans.screening import SCREENING_CTES_SQL


def repurchase_gap_values(lines: DataFrame, excluded: DataFrame) -> DataFrame:
    """One row per gap: customer_id, invoice (the later one) and gap_days.

    Lines are rolled up by customer and invoice before the excluded customers
    are dropped, so no task gets all lines of a large customer."""
    invoices = materialize(
        lines.groupBy("customer_id", "invoice").agg(F.min("invoice_ts").alias("at"))
        .join(excluded, "customer_id", "left_anti"))
    numbered = global_row_number(invoices, ["customer_id", "at", "invoice"], "__rn")
    previous = numbered.select(F.col("customer_id").alias("__pc"), F.col("at").alias("__pat"),
                               (F.col("__rn") + 1).alias("__rn"))
    return (numbered.join(previous, "__rn")
            .filter(F.col("customer_id") == F.col("__pc"))
            .select("customer_id", "invoice", whole_days("__pat", "at").alias("gap_days")))


def gap_histogram(gaps: DataFrame) -> DataFrame:
    """Gap counts per whole-day value (bounded by the days the data spans)."""
    return gaps.groupBy("gap_days").agg(F.count(F.lit(1)).alias("n"))


def percentiles_from_histogram(hist: DataFrame, value: str, count: str, ps: list[float]
                               ) -> DataFrame:
    """Exact interpolated percentiles from a (value, count) histogram.

    The histogram of an integer day count has at most one row per day of
    the data's span, so its running count is a window over few rows.
    """
    w = Window.orderBy(value)
    cum = hist.select(value, count,
                      F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__hi"))
    cum = cum.withColumn("__lo", F.col("__hi") - F.col(count))
    total = hist.agg(F.sum(count).alias("__m"))
    j = cum.crossJoin(total)
    picks = []
    for i, p in enumerate(ps):
        pos = F.lit(p) * (F.col("__m") - 1)
        for side, fn in (("lo", F.floor), ("hi", F.ceil)):
            k = fn(pos)
            picks.append(F.max(F.when((F.col("__lo") <= k) & (k < F.col("__hi")),
                                      F.col(value))).alias(f"__{side}{i}"))
    agg = j.agg(F.max("__m").alias("__m"), *picks)
    cols = [F.coalesce(F.col("__m"), F.lit(0)).cast("long").alias("count")]
    for i, p in enumerate(ps):
        pos = F.lit(p) * (F.col("__m") - 1)
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"__lo{i}").cast("double"), F.col(f"__hi{i}").cast("double")
        cols.append((lo + (hi - lo) * frac).alias(f"p{i}"))
    return agg.select(*cols)


def repurchase_gaps(lines: DataFrame, excluded: DataFrame) -> DataFrame:
    gaps = materialize(repurchase_gap_values(lines, excluded))
    res = percentiles_from_histogram(gap_histogram(gaps), "gap_days", "n", [0.5, 0.75, 0.9])
    return res.select(F.col("count").alias("gaps"), F.col("p0").alias("p50"),
                      F.col("p1").alias("p75"), F.col("p2").alias("p90"))


def repurchase_gap_histogram(lines: DataFrame, excluded: DataFrame, bin_days: int = 7) -> DataFrame:
    gaps = repurchase_gap_values(lines, excluded)
    per_bin = gaps.groupBy(F.floor(F.col("gap_days") / bin_days).cast("long").alias("bin")).agg(
        F.count(F.lit(1)).alias("gaps"))
    bins = per_bin.agg(F.max("bin").alias("__top")).filter(F.col("__top").isNotNull()).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("__top"))).alias("bin"))
    return (bins.join(per_bin, "bin", "left")
            .select((F.col("bin") * bin_days).cast("long").alias("bin_start"),
                    F.coalesce(F.col("gaps"), F.lit(0)).cast("long").alias("gaps"))
            .orderBy("bin_start"))


def approx_repurchase_gap_percentiles(lines: DataFrame, excluded: DataFrame,
                                      accuracy: int = 10000) -> DataFrame:
    """Gap percentiles from a mergeable quantile sketch (rank error 1/accuracy)."""
    ps = [0.5, 0.75, 0.9]
    gaps = repurchase_gap_values(lines, excluded)
    got = gaps.agg(F.percentile_approx("gap_days", ps, accuracy).alias("v"),
                   F.count(F.lit(1)).alias("gaps"))
    return got.select(F.inline(F.arrays_zip(
        F.array(*[F.lit(p) for p in ps]).alias("p"), F.col("v").alias("value"))), "gaps").select(
        F.col("p").cast("double"), F.col("value").cast("long"), F.col("gaps").cast("long"))


def approx_distinct_customers(lines: DataFrame, log_entries: int = 16) -> DataFrame:
    """Distinct customers per month from theta sketches of 2 ** log_entries hashes.

    A sketch that isn't full holds every hash, so counts below 65,536 are exact;
    above it the standard error is 0.4%."""
    return (lines.groupBy(month_end("invoice_ts").alias("month_end")).agg(
        F.call_function("theta_sketch_estimate", F.call_function(
            "theta_sketch_agg", F.col("customer_id"), F.lit(log_entries)))
        .cast("long").alias("approx_customers")).orderBy("month_end"))


# The expected result as SQL (DuckDB dialect) over ``invoice_lines``, used by tests.

_GAPS_SQL = f"""
{SCREENING_CTES_SQL},
inv AS (SELECT customer_id, invoice, min(invoice_ts) AS first_at FROM retail_lines GROUP BY 1, 2),
seq AS (SELECT customer_id, first_at,
               lag(first_at) OVER (PARTITION BY customer_id ORDER BY first_at, invoice) AS prev
        FROM inv),
gaps AS (SELECT date_sub('day', prev, first_at) AS g FROM seq WHERE prev IS NOT NULL)
"""

REPURCHASE_GAPS_SQL = f"""
WITH {_GAPS_SQL}
SELECT count(*) AS gaps, quantile_cont(g, 0.5) AS p50, quantile_cont(g, 0.75) AS p75,
       quantile_cont(g, 0.9) AS p90
FROM gaps
"""

REPURCHASE_GAP_HISTOGRAM_SQL = f"""
WITH {_GAPS_SQL},
bins AS (SELECT g // 7 AS b, count(*) AS n FROM gaps GROUP BY 1),
allb AS (SELECT range AS b FROM range(0, (SELECT max(b) + 1 FROM bins)))
SELECT CAST(a.b * 7 AS BIGINT) AS bin_start, coalesce(bins.n, 0) AS gaps
FROM allb a LEFT JOIN bins USING (b)
"""
