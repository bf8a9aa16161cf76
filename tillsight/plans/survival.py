"""How long customers stay away between invoices, with those still away counted.

The gaps between invoices alone leave out every customer who never came back,
and so make silence look shorter than it is. Here each invoice starts a wait
that ends with the next one or is still open today, and the share still away
after each number of days is the Kaplan-Meier estimate over all waits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import whole_days
from tillsight.operators.ranking import materialize
from tillsight.plans.exploration import gap_histogram, repurchase_gap_values
from tillsight.plans.screening import SCREENING_CTES_SQL


def survival_curve(returned: DataFrame, still_open: DataFrame) -> DataFrame:
    """One row for each day from 0 to the longest wait, from counts by day:
    returned (day, returned) and open (day, still_open). The calendar bounds the
    rows, so the windows over all of them stay small."""
    counts = returned.join(still_open, "day", "full_outer")
    days = counts.agg(F.max("day").alias("last")).where("last is not null").select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("last"))).alias("day"))
    daily = days.join(counts, "day", "left").fillna(0, ["returned", "still_open"])
    rest = Window.orderBy(F.desc("day"))
    waits = daily.withColumn("waiting", F.sum(F.col("returned") + F.col("still_open")).over(rest))
    stayed = 1 - F.col("returned") / F.col("waiting")
    return waits.select("day", "waiting", "returned", "still_open",
                        F.product(stayed).over(Window.orderBy("day")).alias("share_away"))


def repurchase_survival(lines: DataFrame, excluded: DataFrame) -> DataFrame:
    """day, waiting, returned, still_open and share_away of retail customers."""
    gaps = materialize(repurchase_gap_values(lines, excluded))
    last = materialize(lines.groupBy("customer_id", "invoice").agg(
        F.min("invoice_ts").alias("at"), F.max("invoice_ts").alias("latest")).groupBy("customer_id").agg(
        F.max("at").alias("at"), F.max("latest").alias("latest")).join(
        excluded, "customer_id", "left_anti"))
    end = last.agg(F.max("latest").alias("end"))
    still_open = last.crossJoin(F.broadcast(end)).groupBy(
        whole_days("at", "end").alias("day")).agg(F.count(F.lit(1)).alias("still_open"))
    return survival_curve(gap_histogram(gaps).select(
        F.col("gap_days").alias("day"), F.col("n").alias("returned")), still_open)


# The expected result as SQL (DuckDB dialect) over ``invoice_lines``, used by tests.

REPURCHASE_SURVIVAL_SQL = f"""
WITH {SCREENING_CTES_SQL},
invoices AS (SELECT customer_id, invoice, min(invoice_ts) AS began FROM retail_lines GROUP BY ALL),
ordered AS (SELECT began, lead(began) OVER (PARTITION BY customer_id ORDER BY began, invoice) AS ended
            FROM invoices),
waits AS (SELECT ended IS NOT NULL AS came_back,
                 date_sub('day', began, coalesce(ended, (SELECT max(invoice_ts) FROM retail_lines))) AS day
          FROM ordered),
days AS (SELECT unnest(range(0, (SELECT max(day) + 1 FROM waits))) AS day),
counted AS (SELECT d.day, (SELECT count(*) FROM waits w WHERE w.day >= d.day) AS waiting,
                   count(w.day) FILTER (WHERE w.came_back) AS returned,
                   count(w.day) FILTER (WHERE NOT w.came_back) AS still_open
            FROM days d LEFT JOIN waits w ON w.day = d.day GROUP BY d.day)
SELECT day, waiting, returned, still_open,
       product(1 - returned / waiting) OVER (ORDER BY day) AS share_away
FROM counted
"""
