"""Revenue, customers and invoices by month, country and segment, with every subtotal.

Revenue adds up from cell to cell; customers and invoices do not, as one customer
is active in many months. Each of them is therefore listed once in every cell it
belongs to, and cells are counted after that.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import month_end
from tillsight.operators.ranking import materialize
from tillsight.plans.reports import home_countries
from tillsight.plans.rfm import RFM_CTES_SQL

LEVELS = ("month_end", "country", "segment")


def _with_subtotals(cell: Column) -> Column:
    """A cell and the seven subtotals it is part of; null stands for all."""
    return F.array(*[F.struct(*[F.when(F.lit(kept), cell[level]).alias(level)
                                for level, kept in zip(LEVELS, chosen)])
                     for chosen in product((True, False), repeat=len(LEVELS))])


def distinct_members(sales: DataFrame, member: str, name: str) -> DataFrame:
    """How many different members (customers, invoices) each cell and subtotal has.

    One shuffle by member; a member's cells are bounded by the calendar. Only
    cells, never members, are shuffled for the count.
    """
    cells = sales.groupBy(member).agg(F.collect_set(F.struct(*LEVELS)).alias("cells"))
    every = F.array_distinct(F.flatten(F.transform("cells", _with_subtotals)))
    return cells.select(F.explode(every).alias("cell")).groupBy(
        *[F.col(f"cell.{level}").alias(level) for level in LEVELS]).agg(
        F.count(F.lit(1)).alias(name))


def revenue_with_subtotals(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """One row for each (month_end, country, segment) with lines, and one for each
    subtotal over any of the three, where null means all. Without lines, no rows.

    lines are retail lines; segments holds customer_id and segment. A customer
    counts in its home country (see ``home_countries``) and its present segment.
    """
    sold = lines.groupBy("customer_id", "country", "invoice",
                         month_end("invoice_ts").alias("month_end")).agg(
        F.count(F.lit(1)).alias("__lines"), F.sum("line_total").alias("revenue"))
    sales = materialize(sold.drop("country").join(home_countries(sold), "customer_id").join(
        segments.select("customer_id", "segment"), "customer_id"))
    revenue = sales.groupBy(*LEVELS).agg(F.sum("revenue").alias("revenue")).select(
        F.explode(_with_subtotals(F.struct(*LEVELS))).alias("cell"), "revenue").select(
        "cell.*", "revenue")
    parts = revenue.unionByName(
        distinct_members(sales, "customer_id", "customers"), allowMissingColumns=True).unionByName(
        distinct_members(sales, "invoice", "invoices"), allowMissingColumns=True)
    return parts.groupBy(*LEVELS).agg(
        F.sum("customers").alias("customers"), F.sum("invoices").alias("invoices"),
        F.sum("revenue").cast("decimal(38,3)").alias("revenue"))


# The expected result as SQL (DuckDB dialect) over ``invoice_lines``, used by tests.

REVENUE_WITH_SUBTOTALS_SQL = f"""
WITH {RFM_CTES_SQL},
homes AS (
  SELECT customer_id, country FROM retail_lines GROUP BY customer_id, country
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1),
sales AS (SELECT last_day(l.invoice_ts) AS month_end, h.country, r.segment, customer_id, l.invoice, l.line_total
          FROM retail_lines l JOIN homes h USING (customer_id) JOIN rfm r USING (customer_id))
SELECT month_end, country, segment, count(DISTINCT customer_id) AS customers,
       count(DISTINCT invoice) AS invoices, sum(line_total) AS revenue
FROM sales GROUP BY CUBE (month_end, country, segment)
"""
