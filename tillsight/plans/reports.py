"""Dashboard reports: monthly revenue, the headline summary record and the
segment-by-month revenue split."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions.columns import month_end
from tillsight.operators.ranking import materialize
from tillsight.plans.rfm import RFM_CTES_SQL
from tillsight.plans.screening import SCREENING_CTES_SQL
from tillsight.sources import storage

SUMMARY_SCHEMA = T.StructType([
    T.StructField("n_customers", T.LongType()),
    T.StructField("n_transactions", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(38, 3)),
    T.StructField("date_range", T.StringType()),
])


def month_grid(months: DataFrame) -> DataFrame:
    """Every calendar month from the first month_end to the last."""
    bounds = months.agg(F.min("month_end").alias("lo"), F.max("month_end").alias("hi"))
    starts = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence(
        F.trunc("lo", "month"), F.trunc("hi", "month"),
        F.expr("INTERVAL 1 MONTH"))).alias("month_start"))
    return starts.select(F.last_day("month_start").alias("month_end"))


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Net revenue per calendar month, empty months between first and last as 0."""
    per_month = lines.groupBy(month_end("invoice_ts").alias("month_end")).agg(
        F.sum("line_total").alias("revenue"))
    return (month_grid(per_month).join(per_month, "month_end", "left")
            .select("month_end", F.coalesce(F.col("revenue"), F.lit(0))
                    .cast("decimal(38,3)").alias("revenue"))
            .orderBy("month_end"))


def dataset_summary(lines: DataFrame) -> DataFrame:
    """customers, invoices (distinct strings), net revenue and the date range."""
    invoices = lines.groupBy("invoice").agg(F.lit(1).alias("one"))
    totals = lines.agg(
        F.count_distinct("customer_id").alias("n_customers"),
        F.sum("line_total").cast("decimal(38,3)").alias("total_revenue"),
        F.min("invoice_ts").alias("lo"), F.max("invoice_ts").alias("hi"))
    n_inv = invoices.agg(F.count(F.lit(1)).alias("n_transactions"))
    return totals.crossJoin(n_inv).select(
        F.col("n_customers").cast("long"),
        F.col("n_transactions").cast("long"),
        F.coalesce(F.col("total_revenue"), F.lit(0).cast("decimal(38,3)"))
        .cast("decimal(38,3)").alias("total_revenue"),
        F.concat_ws(" to ", F.date_format("lo", "yyyy-MM-dd"),
                    F.date_format("hi", "yyyy-MM-dd")).alias("date_range"))


def summary_json_text(summary: DataFrame) -> str:
    """The one-row summary as an indented JSON object (one row reaches the driver).

    total_revenue is written as an exact three-decimal JSON number.
    """
    row = summary.first()
    fields = [
        ("n_customers", str(int(row["n_customers"]))),
        ("n_transactions", str(int(row["n_transactions"]))),
        ("total_revenue", format(row["total_revenue"], "f")),
        ("date_range", json.dumps(row["date_range"], ensure_ascii=False)),
    ]
    body = ",\n".join(f'  "{k}": {v}' for k, v in fields)
    return "{\n" + body + "\n}\n"


def write_summary_json(spark: SparkSession, summary: DataFrame, path: str) -> str:
    """Write the summary record in place of the earlier one at path."""
    return storage.publish_text(spark, path, "summary.json", summary_json_text(summary),
                                replace=True)


def read_summary_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the newest summary record back with its declared types."""
    current = storage.latest_version(spark, path)
    raw = (spark.read.option("multiLine", True)
           .option("prefersDecimal", True)
           .schema("n_customers BIGINT, n_transactions BIGINT, "
                   "total_revenue DECIMAL(38,3), date_range STRING")
           .json(f"{current}/summary.json"))
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in SUMMARY_SCHEMA.fields])


def segment_monthly_revenue(lines: DataFrame, rfm: DataFrame) -> DataFrame:
    """Net revenue per month and current segment, zero-filled over the grid.

    Lines are first reduced to one row per (customer, month) so that the join
    to the customer table moves customer-months, not lines.
    """
    per_cm = lines.groupBy("customer_id", month_end("invoice_ts").alias("month_end")).agg(
        F.sum("line_total").alias("revenue"))
    seg = rfm.select("customer_id", "segment")
    by_seg = (per_cm.join(seg, "customer_id")
              .groupBy("month_end", "segment").agg(F.sum("revenue").alias("revenue")))
    segments = seg.select("segment").distinct()
    grid = month_grid(per_cm).crossJoin(F.broadcast(segments))
    return (grid.join(by_seg, ["month_end", "segment"], "left")
            .select("month_end", "segment", F.coalesce(F.col("revenue"), F.lit(0))
                    .cast("decimal(38,3)").alias("revenue"))
            .orderBy("month_end", "segment"))


def home_countries(counted: DataFrame) -> DataFrame:
    """The country on most lines of each customer, ties going to the first by name.
    counted holds numbers of lines (__lines) by customer_id and country."""
    return counted.groupBy("customer_id", "country").agg(F.sum("__lines").alias("__lines")).groupBy(
        "customer_id").agg(F.min_by("country", F.struct(-F.col("__lines"), "country")).alias("country"))


def country_revenue(lines: DataFrame, excluded: DataFrame) -> DataFrame:
    """Net revenue and active customers per calendar month and customer country.

    Lines are reduced to customer-months per country before the joins.
    """
    spent = lines.groupBy("customer_id", "country", month_end("invoice_ts").alias("month_end")).agg(
        F.count(F.lit(1)).alias("__lines"), F.sum("line_total").alias("revenue")).join(
        excluded, "customer_id", "left_anti")
    months = spent.groupBy("customer_id", "month_end").agg(F.sum("revenue").alias("revenue"))
    return months.join(home_countries(spent), "customer_id").groupBy("month_end", "country").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").cast("decimal(38,3)").alias("revenue"))


def segment_products(lines: DataFrame, rfm: DataFrame, k: int = 10) -> DataFrame:
    """The k products of highest net revenue in each segment, ties in code order.

    Lines are first reduced to customer-products, so that neither a large
    customer nor a popular product puts its lines into one task. A product shows
    the first of its descriptions.
    """
    bought = lines.where(F.col("stock_code").isNotNull()).groupBy("customer_id", "stock_code").agg(
        F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units"),
        F.min("description").alias("description")).join(
        rfm.select("customer_id", "segment"), "customer_id")
    products = materialize(bought.groupBy("segment", "stock_code").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast("decimal(38,3)").alias("revenue"),
        F.min("description").alias("description")))
    best = Window.partitionBy("segment").orderBy(F.desc("revenue"), "stock_code")
    top = products.drop("description").withColumn("position", F.row_number().over(best)).where(
        F.col("position") <= k)
    names = products.groupBy("stock_code").agg(F.min("description").alias("description"))
    return top.join(names, "stock_code").select("segment", "position", "stock_code", "description",
                                                "customers", "units", "revenue")


def cohort_retention(lines: DataFrame, excluded: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers active in each later month.

    Lines are reduced to distinct (customer, month) pairs before the excluded
    customers are dropped, so the joins move customer-months, not lines, and no
    task gets all lines of a large customer. The grid of (cohort, months since) is
    bounded by the number of months squared.
    """
    active = lines.groupBy("customer_id", month_end("invoice_ts").alias("month_end")).agg(
        F.count(F.lit(1)).alias("__lines")).join(excluded, "customer_id", "left_anti")
    first = active.groupBy("customer_id").agg(F.min("month_end").alias("cohort_month"))
    offsets = active.join(first, "customer_id").select(
        "cohort_month", F.months_between("month_end", "cohort_month").cast("int")
        .alias("months_since"))
    counts = offsets.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    last = active.agg(F.max("month_end").alias("__last"))
    grid = sizes.crossJoin(F.broadcast(last)).select(
        "cohort_month", "cohort_customers", F.explode(F.sequence(
            F.lit(0), F.months_between("__last", "cohort_month").cast("int")))
        .alias("months_since"))
    return (grid.join(counts, ["cohort_month", "months_since"], "left")
            .select("cohort_month", "months_since", "cohort_customers",
                    F.coalesce(F.col("active_customers"), F.lit(0)).cast("long")
                    .alias("active_customers"),
                    (F.coalesce(F.col("active_customers"), F.lit(0)).cast("double")
                     / F.col("cohort_customers").cast("double")).alias("retention_rate"))
            .orderBy("cohort_month", "months_since"))


# The expected result as SQL (DuckDB dialect) over ``invoice_lines``, used by tests.

_MONTHS_SQL = """
months AS (
  SELECT last_day(CAST(m AS DATE)) AS month_end
  FROM (SELECT date_trunc('month', min(invoice_ts)) AS lo, date_trunc('month', max(invoice_ts)) AS hi
        FROM retail_lines) b,
       generate_series(b.lo, b.hi, INTERVAL 1 MONTH) AS g(m))
"""

DASHBOARD_ARTIFACTS_SQL = f"""
WITH {SCREENING_CTES_SQL}, {_MONTHS_SQL},
per AS (SELECT last_day(invoice_ts) AS month_end, sum(line_total) AS revenue FROM retail_lines GROUP BY 1)
SELECT m.month_end, CAST(coalesce(p.revenue, 0) AS DECIMAL(38,3)) AS revenue
FROM months m LEFT JOIN per p USING (month_end)
"""

DATASET_SUMMARY_SQL = f"""
WITH {SCREENING_CTES_SQL}
SELECT count(DISTINCT customer_id) AS n_customers, count(DISTINCT invoice) AS n_transactions,
       CAST(coalesce(sum(line_total), 0) AS DECIMAL(38,3)) AS total_revenue,
       strftime(min(invoice_ts), '%Y-%m-%d') || ' to ' || strftime(max(invoice_ts), '%Y-%m-%d') AS date_range
FROM retail_lines
"""

SEGMENT_MONTHLY_REVENUE_SQL = f"""
WITH {RFM_CTES_SQL}, {_MONTHS_SQL},
segs AS (SELECT DISTINCT segment FROM rfm),
per AS (SELECT last_day(l.invoice_ts) AS month_end, r.segment, sum(l.line_total) AS revenue
        FROM retail_lines l JOIN rfm r USING (customer_id) GROUP BY 1, 2)
SELECT m.month_end, s.segment, CAST(coalesce(p.revenue, 0) AS DECIMAL(38,3)) AS revenue
FROM months m CROSS JOIN segs s LEFT JOIN per p ON p.month_end = m.month_end AND p.segment = s.segment
"""

COUNTRY_REVENUE_SQL = f"""
WITH {SCREENING_CTES_SQL},
homes AS (
  SELECT customer_id, country FROM retail_lines GROUP BY customer_id, country
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1)
SELECT last_day(l.invoice_ts) AS month_end, h.country, count(DISTINCT customer_id) AS customers,
       sum(l.line_total) AS revenue
FROM retail_lines l JOIN homes h USING (customer_id) GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = f"""
WITH {SCREENING_CTES_SQL},
act AS (SELECT DISTINCT customer_id, last_day(invoice_ts) AS month_end FROM retail_lines),
firsts AS (SELECT customer_id, min(month_end) AS cohort_month FROM act GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY 1),
last_m AS (SELECT max(month_end) AS m FROM act),
grid AS (SELECT s.cohort_month, s.cohort_customers, CAST(g.k AS INTEGER) AS months_since
         FROM sizes s, last_m,
              range(0, date_diff('month', s.cohort_month, last_m.m) + 1) AS g(k)),
counts AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month_end) AS INTEGER)
                    AS months_since, count(*) AS active_customers
           FROM act a JOIN firsts f USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_month, g.months_since, g.cohort_customers,
       coalesce(c.active_customers, 0) AS active_customers,
       coalesce(c.active_customers, 0) / g.cohort_customers AS retention_rate
FROM grid g LEFT JOIN counts c USING (cohort_month, months_since)
"""

SEGMENT_PRODUCTS_SQL = f"""
WITH {RFM_CTES_SQL},
names AS (SELECT stock_code, min(description) AS description FROM retail_lines GROUP BY 1),
sold AS (SELECT r.segment, l.stock_code, count(DISTINCT customer_id) AS customers,
                CAST(sum(l.quantity) AS BIGINT) AS units, sum(l.line_total) AS revenue
         FROM retail_lines l JOIN rfm r USING (customer_id) WHERE l.stock_code IS NOT NULL GROUP BY 1, 2)
SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY revenue DESC, stock_code) AS INTEGER)
         AS position, stock_code, description, customers, units, revenue
FROM sold JOIN names USING (stock_code) QUALIFY position <= 10
"""
