"""What bulk buyers spent in the last year and in the year before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.plans.screening import SCREENING_CTES_SQL, ts_literal

YEAR = dt.timedelta(days=365)


def wholesale_accounts(lines: DataFrame, end: dt.datetime | None) -> DataFrame:
    """One row for each customer in lines (wholesale lines): last_ts, invoices,
    revenue, revenue of the 365 days up to end and of the 365 before, and its share
    of all wholesale revenue (null when that is 0). end is the latest of all sales,
    bulk or not, and null only when there are none."""
    end = end or dt.datetime(1970, 1, 1)
    last_year = F.col("invoice_ts") > ts_literal(end - YEAR)
    year_before = ~last_year & (F.col("invoice_ts") > ts_literal(end - 2 * YEAR))
    spent = {"revenue": F.lit(True), "revenue_last_year": last_year, "revenue_year_before": year_before}
    by_invoice = lines.groupBy("customer_id", "invoice").agg(
        F.max("invoice_ts").alias("last_ts"),
        *[F.sum(F.when(when, F.col("line_total")).otherwise(0)).alias(c) for c, when in spent.items()])
    accounts = by_invoice.groupBy("customer_id").agg(
        F.max("last_ts").alias("last_ts"), F.count(F.lit(1)).alias("invoices"),
        *[F.sum(c).cast("decimal(38,3)").alias(c) for c in spent])
    total = lines.agg(F.sum("line_total").cast("double").alias("total"))
    return accounts.crossJoin(F.broadcast(total)).withColumn(
        "revenue_share", F.try_divide(F.col("revenue").cast("double"), F.col("total"))).drop("total")


# The expected result as SQL (DuckDB dialect) over ``invoice_lines``, used by tests.

WHOLESALE_ACCOUNTS_SQL = f"""
WITH {SCREENING_CTES_SQL},
bulk AS (SELECT l.*, (SELECT max(invoice_ts) FROM clean_lines) AS ended
         FROM clean_lines l JOIN customer_flags USING (customer_id) WHERE is_wholesale)
SELECT customer_id, max(invoice_ts) AS last_ts, count(DISTINCT invoice) AS invoices,
       sum(line_total) AS revenue,
       coalesce(sum(line_total) FILTER (WHERE invoice_ts > ended - INTERVAL 365 DAY), 0) AS revenue_last_year,
       coalesce(sum(line_total) FILTER (WHERE invoice_ts > ended - INTERVAL 730 DAY
                                          AND invoice_ts <= ended - INTERVAL 365 DAY), 0) AS revenue_year_before,
       CAST(sum(line_total) AS DOUBLE) / nullif((SELECT sum(line_total) FROM bulk), 0) AS revenue_share
FROM bulk GROUP BY customer_id
"""
