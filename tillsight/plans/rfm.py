"""Recency, frequency and monetary scoring of retail customers.

Everything starts from the checkpointed per-customer table of screening: a
retail customer's aggregate over its retail lines equals its aggregate over
its clean lines, so RFM needs no second pass over the lines. Quintile scores use exact integer bucket arithmetic on
global ranks; see ``functions.columns.quantile_bucket``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import DEFAULTS, SEGMENT_RULES
from tillsight.functions.columns import (half_even_mean, quantile_bucket, rounded_mean, segment_name,
                                         whole_days)
from tillsight.operators.ranking import global_row_number, materialize, partitions_for
from tillsight.plans.screening import SCREENING_CTES_SQL, Screened, ts_literal


def reference_dates(retail: DataFrame, holdout_days: int = DEFAULTS.holdout_days) -> DataFrame:
    """latest retail line, anchor = latest + 1 day, cutoff = latest - hold-out."""
    return retail.agg(F.max("invoice_ts").alias("latest")).select(
        "latest",
        (F.col("latest") + F.expr("INTERVAL 1 DAY")).alias("anchor"),
        (F.col("latest") - F.make_dt_interval(F.lit(holdout_days))).alias("cutoff"),
    )


def rfm_metrics(base: Screened) -> DataFrame:
    """recency (whole days to the anchor), frequency (invoices), monetary (net spend)."""
    anchor = base.anchor or dt.datetime(1970, 1, 1)
    return base.customers.select(
        "customer_id",
        whole_days("last_ts", ts_literal(anchor)).alias("recency"),
        F.col("invoices").alias("frequency"),
        F.col("net_spend").alias("monetary"),
    )


def with_recency_rank(metrics: DataFrame) -> DataFrame:
    """Add recency_rank = 1 + customers with strictly smaller recency.

    The histogram of recency has one row per distinct whole-day value, so it
    is bounded by the number of days the data spans; its running sum is a
    window over those few rows, joined back (broadcast by adaptive execution).
    """
    hist = metrics.groupBy("recency").agg(F.count(F.lit(1)).alias("__c"))
    before = hist.select("recency", (F.coalesce(F.sum("__c").over(
        Window.orderBy("recency").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)) + 1).alias("recency_rank"))
    return metrics.join(before, "recency")


def recency_score(metrics: DataFrame, n: int) -> DataFrame:
    ranked = with_recency_rank(metrics)
    return ranked.withColumn("r_score", (6 - quantile_bucket("recency_rank", F.lit(n), 5))
                             .cast("int"))


def ordinal_rank(metrics: DataFrame, value: str, name: str, n: int | None = None) -> DataFrame:
    """Global 1..n rank by value, ties broken by customer id."""
    parts = partitions_for(n) if n is not None else None
    return global_row_number(metrics, [value, "customer_id"], name, parts)


def rfm_scores(metrics: DataFrame, n: int, rules=SEGMENT_RULES) -> DataFrame:
    """All score columns, ranks included, and the named segment."""
    scored = recency_score(metrics, n)
    scored = ordinal_rank(scored, "frequency", "f_rank", n)
    scored = ordinal_rank(scored, "monetary", "m_rank", n)
    nn = F.lit(n)
    return (scored
            .withColumn("f_score", quantile_bucket("f_rank", nn, 5))
            .withColumn("m_score", quantile_bucket("m_rank", nn, 5))
            .withColumn("fm_score", F.least(F.lit(5), F.greatest(
                F.lit(1), half_even_mean("f_score", "m_score"))))
            .withColumn("segment", segment_name("r_score", "fm_score", rules)))


RFM_COLUMNS = ("customer_id", "recency", "frequency", "monetary", "r_score", "f_score",
               "m_score", "fm_score", "segment")


def rfm_segmentation(base: Screened, rules=SEGMENT_RULES) -> DataFrame:
    """The customer RFM table, checkpointed for its several consumers."""
    return materialize(rfm_scores(rfm_metrics(base), base.n, rules).select(*RFM_COLUMNS))


def rfm_correlation(metrics: DataFrame) -> DataFrame:
    """Pearson matrix of recency, frequency and monetary, long form.

    Built from co-moments so that a constant column gives null instead of a
    division error; the diagonal is exactly 1 when the variance is positive.
    """
    names = ("recency", "frequency", "monetary")
    x = {c: F.col(c).cast("double") for c in names}
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in names:
        aggs.append(F.var_samp(x[c]).alias(f"var_{c}"))
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            aggs.append(F.covar_samp(x[a], x[b]).alias(f"cov_{a}_{b}"))
    stats = metrics.agg(*aggs)
    entries = []
    for a in names:
        for b in names:
            ok = (F.col("n") >= 2) & (F.col(f"var_{a}") > 0) & (F.col(f"var_{b}") > 0)
            if a == b:
                value = F.lit(1.0)
            else:
                key = f"cov_{a}_{b}" if names.index(a) < names.index(b) else f"cov_{b}_{a}"
                value = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(
                    F.col(key), F.sqrt(F.col(f"var_{a}") * F.col(f"var_{b}")))))
            entries.append(F.struct(F.lit(a).alias("x"), F.lit(b).alias("y"),
                                    F.when(ok, value).cast("double").alias("corr")))
    return stats.select(F.inline(F.array(*entries)))


def segment_distribution(rfm: DataFrame) -> DataFrame:
    return (rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.desc("customers"), "segment"))


def segment_profile(rfm: DataFrame) -> DataFrame:
    return (rfm.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        rounded_mean("recency", 1).alias("avg_recency"),
        rounded_mean("frequency", 1).alias("avg_frequency"),
        rounded_mean("monetary", 1).alias("avg_monetary"),
    ).orderBy(F.desc("customers"), "segment"))


# The expected result as SQL (DuckDB dialect) over ``invoice_lines``, used by tests.

def _bucket_sql(rank: str, k: int) -> str:
    return (f"CASE WHEN n <= 1 THEN 1 ELSE greatest(1, (({rank} - 1) * {k} + n - 2) // (n - 1)) END")


_SEGMENT_CASE_SQL = "CASE " + " ".join(
    f"WHEN r_score = {r} AND fm_score = {fm} THEN '{name.replace(chr(39), chr(39) * 2)}'"
    for (r, fm), name in sorted(SEGMENT_RULES.items())) + " ELSE 'Unclassified' END"

RFM_CTES_SQL = f"""
{SCREENING_CTES_SQL},
anchor AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS anchor FROM retail_lines),
rfm_metrics AS (
  SELECT customer_id, date_sub('day', max(invoice_ts), (SELECT anchor FROM anchor)) AS recency,
         count(DISTINCT invoice) AS frequency, CAST(sum(line_total) AS DECIMAL(38,3)) AS monetary
  FROM retail_lines GROUP BY customer_id),
rfm_ranked AS (
  SELECT *, rank() OVER (ORDER BY recency) AS recency_rank,
         row_number() OVER (ORDER BY frequency, customer_id) AS f_rank,
         row_number() OVER (ORDER BY monetary, customer_id) AS m_rank,
         count(*) OVER () AS n
  FROM rfm_metrics),
rfm_scored AS (
  SELECT *, CAST(6 - {_bucket_sql("recency_rank", 5)} AS INTEGER) AS r_score,
         CAST({_bucket_sql("f_rank", 5)} AS INTEGER) AS f_score,
         CAST({_bucket_sql("m_rank", 5)} AS INTEGER) AS m_score
  FROM rfm_ranked),
rfm_fm AS (
  SELECT *, CAST(least(5, greatest(1, round_even((f_score + m_score) / 2.0, 0))) AS INTEGER) AS fm_score
  FROM rfm_scored),
rfm AS (SELECT *, {_SEGMENT_CASE_SQL} AS segment FROM rfm_fm)
"""

REFERENCE_DATE_SQL = f"""
WITH {SCREENING_CTES_SQL}
SELECT max(invoice_ts) AS latest, max(invoice_ts) + INTERVAL 1 DAY AS anchor,
       max(invoice_ts) - INTERVAL {DEFAULTS.holdout_days} DAY AS cutoff
FROM retail_lines
"""

RFM_METRICS_SQL = f"WITH {RFM_CTES_SQL} SELECT customer_id, recency, frequency, monetary FROM rfm"

RECENCY_SCORE_SQL = f"WITH {RFM_CTES_SQL} SELECT customer_id, recency, r_score FROM rfm"

ORDINAL_RANK_SQL = f"WITH {RFM_CTES_SQL} SELECT customer_id, monetary, m_rank AS monetary_rank FROM rfm"

FREQUENCY_MONETARY_SCORES_SQL = f"""
WITH {RFM_CTES_SQL}
SELECT customer_id, frequency, monetary, f_rank, m_rank, f_score, m_score, fm_score FROM rfm
"""

RFM_SEGMENTATION_SQL = f"""
WITH {RFM_CTES_SQL}
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, fm_score, segment
FROM rfm
"""

RFM_CORRELATION_SQL = f"""
WITH {RFM_CTES_SQL},
pts AS (SELECT CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency,
               CAST(monetary AS DOUBLE) AS monetary FROM rfm),
names(x) AS (VALUES ('recency'), ('frequency'), ('monetary')),
pairs AS (SELECT a.x AS x, b.x AS y FROM names a, names b),
long AS (SELECT p.x, p.y,
                CASE p.x WHEN 'recency' THEN recency WHEN 'frequency' THEN frequency ELSE monetary END AS vx,
                CASE p.y WHEN 'recency' THEN recency WHEN 'frequency' THEN frequency ELSE monetary END AS vy
         FROM pairs p, pts)
SELECT x, y, CASE WHEN count(*) >= 2 AND var_samp(vx) > 0 AND var_samp(vy) > 0
                  THEN CASE WHEN x = y THEN 1.0 ELSE corr(vx, vy) END END AS corr
FROM long GROUP BY x, y
"""

SEGMENT_DISTRIBUTION_SQL = f"""
WITH {RFM_CTES_SQL}
SELECT segment, count(*) AS customers FROM rfm GROUP BY segment
"""

SEGMENT_PROFILE_SQL = f"""
WITH {RFM_CTES_SQL}
SELECT segment, count(*) AS customers,
       CAST(round_even(avg(CAST(recency AS DECIMAL(38,6))), 1) AS DOUBLE) AS avg_recency,
       CAST(round_even(avg(CAST(frequency AS DECIMAL(38,6))), 1) AS DOUBLE) AS avg_frequency,
       CAST(round_even(avg(CAST(monetary AS DECIMAL(38,6))), 1) AS DOUBLE) AS avg_monetary
FROM rfm GROUP BY segment
"""


def customer_ids(base: Screened) -> DataFrame:
    """Sorted ids of the retail customers, for pickers and look-up forms."""
    return base.customers.select("customer_id").orderBy("customer_id")


def segments_as_of(lines: DataFrame, as_of: dt.datetime, rules=SEGMENT_RULES) -> DataFrame:
    """RFM segments computed from lines up to as_of only, with the anchor one
    day after as_of: the segment each customer had at that moment."""
    from tillsight.operators.activity import customer_activity

    before = lines.filter(F.col("invoice_ts") <= ts_literal(as_of))
    customers = materialize(customer_activity(before))
    n = customers.count()
    anchor = as_of + dt.timedelta(days=1)
    metrics = customers.select(
        "customer_id", whole_days("last_ts", ts_literal(anchor)).alias("recency"),
        F.col("invoices").alias("frequency"), F.col("net_spend").alias("monetary"))
    return rfm_scores(metrics, n, rules).select("customer_id", "segment")


def segment_transitions(then: DataFrame, now: DataFrame) -> DataFrame:
    """Customers per (segment then, segment now), for customers in both."""
    return (then.withColumnRenamed("segment", "from_segment")
            .join(now.withColumnRenamed("segment", "to_segment"), "customer_id")
            .groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy("from_segment", "to_segment"))


CUSTOMER_IDS_SQL = f"WITH {RFM_CTES_SQL} SELECT customer_id FROM rfm ORDER BY customer_id"

SEGMENT_TRANSITIONS_SQL = f"""
WITH {RFM_CTES_SQL},
cut AS (SELECT max(invoice_ts) - INTERVAL {DEFAULTS.holdout_days} DAY AS cutoff FROM retail_lines),
pre AS (SELECT * FROM retail_lines WHERE invoice_ts <= (SELECT cutoff FROM cut)),
m0 AS (SELECT customer_id,
              date_sub('day', max(invoice_ts), (SELECT cutoff FROM cut) + INTERVAL 1 DAY) AS recency,
              count(DISTINCT invoice) AS frequency, sum(line_total) AS monetary
       FROM pre GROUP BY customer_id),
r0 AS (SELECT *, rank() OVER (ORDER BY recency) AS recency_rank,
              row_number() OVER (ORDER BY frequency, customer_id) AS f_rank,
              row_number() OVER (ORDER BY monetary, customer_id) AS m_rank,
              count(*) OVER () AS n FROM m0),
s0 AS (SELECT customer_id, CAST(6 - {_bucket_sql("recency_rank", 5)} AS INTEGER) AS r_score,
              CAST({_bucket_sql("f_rank", 5)} AS INTEGER) AS f_score,
              CAST({_bucket_sql("m_rank", 5)} AS INTEGER) AS m_score FROM r0),
f0 AS (SELECT *, CAST(least(5, greatest(1, round_even((f_score + m_score) / 2.0, 0))) AS INTEGER)
                   AS fm_score FROM s0),
then_seg AS (SELECT customer_id, {_SEGMENT_CASE_SQL} AS segment FROM f0)
SELECT t.segment AS from_segment, n.segment AS to_segment, count(*) AS customers
FROM then_seg t JOIN rfm n USING (customer_id)
GROUP BY 1, 2
"""
