"""Customer screening: bulk buyers and negative net spenders are split off.

Screening looks at each customer's whole clean history. Retail lines (the
input to all later analysis) are the lines of customers with neither flag;
wholesale lines are those of bulk buyers, whether or not they also have
negative spend.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import DEFAULTS
from tillsight.operators.activity import customer_activity, safe_ratio
from tillsight.operators.ranking import materialize
from tillsight.plans.cleaning import CLEAN_TRANSACTIONS_SQL, FEE_CODES_SQL, clean_from_groups


def ts_literal(value: dt.datetime):
    """A TIMESTAMP_NTZ literal, so filters on it reach the Parquet scan."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def customer_flags(clean: DataFrame, threshold: int = DEFAULTS.wholesale_units_per_invoice,
                   with_products: bool = False) -> DataFrame:
    """Per clean customer: time span, invoices, cancellations, units, spend,
    optionally distinct products, and both screening flags."""
    return (customer_activity(clean, with_products)
            .withColumn("return_rate", safe_ratio("cancelled_invoices", "invoices", 0.0))
            .withColumn("units_per_invoice", safe_ratio("net_quantity", "invoices"))
            .withColumn("is_wholesale",
                        F.col("net_quantity") > F.lit(threshold) * F.col("invoices"))
            .withColumn("is_negative_spend", F.col("net_spend") < 0))


def return_rate(clean: DataFrame) -> DataFrame:
    return customer_flags(clean).select(
        "customer_id", "invoices", "cancelled_invoices", "return_rate")


def wholesale_flag(clean: DataFrame, threshold: int = DEFAULTS.wholesale_units_per_invoice
                   ) -> DataFrame:
    return customer_flags(clean, threshold).select(
        "customer_id", "net_quantity", "invoices", "units_per_invoice", "is_wholesale")


def negative_spend_flag(clean: DataFrame) -> DataFrame:
    return customer_flags(clean).select(
        "customer_id", "net_spend", "is_negative_spend")


def flag_summary(clean: DataFrame, threshold: int = DEFAULTS.wholesale_units_per_invoice
                 ) -> DataFrame:
    flags = customer_flags(clean, threshold)
    counts = flags.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_wholesale").alias("wholesale"),
        F.count_if("is_negative_spend").alias("negative_spend"),
    )
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("flag"), F.col(name).alias("customers"),
                 safe_ratio(name, "n").alias("share"))
        for name in ("wholesale", "negative_spend")])))


def excluded_customers(clean: DataFrame, threshold: int = DEFAULTS.wholesale_units_per_invoice
                       ) -> DataFrame:
    return (customer_flags(clean, threshold)
            .filter(F.col("is_wholesale") | F.col("is_negative_spend"))
            .select("customer_id", "is_wholesale", "is_negative_spend"))


def retail_transactions(clean: DataFrame, threshold: int = DEFAULTS.wholesale_units_per_invoice
                        ) -> DataFrame:
    """Clean lines of customers with neither flag.

    The excluded set is small relative to the lines; adaptive execution
    broadcasts it when it fits and otherwise runs a sort-merge anti join
    whose skewed partitions (a very large customer) it splits.
    """
    return clean.join(excluded_customers(clean, threshold).select("customer_id"),
                      "customer_id", "left_anti").select(*clean.columns)


def wholesale_transactions(clean: DataFrame,
                           threshold: int = DEFAULTS.wholesale_units_per_invoice) -> DataFrame:
    bulk = (customer_flags(clean, threshold).filter("is_wholesale").select("customer_id"))
    return clean.join(bulk, "customer_id", "left_semi").select(*clean.columns)


def cohort_sizes(clean: DataFrame, threshold: int = DEFAULTS.wholesale_units_per_invoice
                 ) -> DataFrame:
    """Lines and customers in the retail and wholesale outputs.

    Counted from the customer table, not the lines: a customer's lines are
    all in one cohort, so line counts are sums of per-customer line counts.
    """
    per_customer = clean.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
    flags = customer_flags(clean, threshold).select(
        "customer_id", "is_wholesale", "is_negative_spend")
    tagged = per_customer.join(flags, "customer_id")
    retail = ~F.col("is_wholesale") & ~F.col("is_negative_spend")
    sizes = tagged.agg(
        F.coalesce(F.sum(F.when(retail, F.col("lines"))), F.lit(0)).alias("retail_lines"),
        F.count_if(retail).alias("retail_customers"),
        F.coalesce(F.sum(F.when(F.col("is_wholesale"), F.col("lines"))),
                   F.lit(0)).alias("wholesale_lines"),
        F.count_if(F.col("is_wholesale")).alias("wholesale_customers"),
    )
    return sizes.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("cohort"), F.col(f"{c}_lines").cast("long").alias("lines"),
                 F.col(f"{c}_customers").cast("long").alias("customers"))
        for c in ("retail", "wholesale")])))


def basket_size_percentiles(clean: DataFrame,
                            threshold: int = DEFAULTS.wholesale_units_per_invoice) -> DataFrame:
    """Median and 99th percentile of net units per invoice over clean customers."""
    from tillsight.operators.percentiles import exact_percentiles

    values = materialize(customer_flags(clean, threshold).select("customer_id",
                                                                 "units_per_invoice"))
    pct = exact_percentiles(values, "units_per_invoice", ["customer_id"], [0.5, 0.99])
    return pct.select(F.col("count").alias("customers"),
                      F.col("p0").alias("p50"), F.col("p1").alias("p99"))


def exclusion_impact(groups: DataFrame, threshold: int = DEFAULTS.wholesale_units_per_invoice
                     ) -> DataFrame:
    """Wholesale revenue share and how many customers had fee lines, from the
    distinct raw rows (``cleaning.line_groups``)."""
    flags = customer_flags(clean_from_groups(groups), threshold)
    wholesale = flags.agg(
        F.count_if("is_wholesale").alias("wholesale_customers"),
        F.sum(F.when(F.col("is_wholesale"), F.col("net_spend"))).alias("w_spend"),
        F.sum("net_spend").alias("all_spend"),
    )
    # Rows that pass the rules on customer and price; the next rule drops fee lines.
    priced = groups.where(F.col("fails_at") >= 4).select(
        "customer_id", (F.col("fails_at") == 4).alias("fee"))
    per_customer = priced.groupBy("customer_id").agg(
        F.count_if("fee").alias("fee_lines"))
    fees = per_customer.agg(
        F.sum("fee_lines").alias("non_product_lines"),
        F.count_if(F.col("fee_lines") > 0).alias("fee_customers"),
        F.count(F.lit(1)).alias("customers"),
    )
    return wholesale.crossJoin(fees).select(
        F.col("wholesale_customers").cast("long"),
        F.when(F.col("all_spend") != 0,
               F.coalesce(F.col("w_spend"), F.lit(0)).cast("double")
               / F.col("all_spend").cast("double")).alias("wholesale_revenue_share"),
        F.coalesce(F.col("non_product_lines"), F.lit(0)).cast("long").alias("non_product_lines"),
        safe_ratio("fee_customers", "customers").alias("non_product_customer_share"),
    )


#: Most customers that are sent to every task to pick their lines.
MOST_LISTED = 1_000_000


def listed(customers: DataFrame) -> DataFrame:
    """The ids of some customers of a stored table, for every task to have if they are few.

    Spark judges their number by the size of the whole table, and from some size on
    would shuffle all lines to join them."""
    ids = customers.select("customer_id")
    return F.broadcast(ids) if ids.count() <= MOST_LISTED else ids


def is_retail():
    """Neither a bulk buyer nor a negative net spender."""
    return ~F.col("is_wholesale") & ~F.col("is_negative_spend")


@dataclass
class Screened:
    """Clean lines with their checkpointed per-customer screening table.

    ``customers`` are the retail customers' aggregates (first_ts, last_ts,
    invoices, cancelled_invoices, net_quantity, net_spend and optionally
    n_unique_products); ``latest`` is the latest retail line and ``n`` the
    number of retail customers. Only these two scalars reach the driver.
    """

    clean: DataFrame | None
    flags: DataFrame
    latest: dt.datetime | None
    n: int
    retail: DataFrame | None = None

    @property
    def customers(self) -> DataFrame:
        return self.flags.filter(is_retail())

    @property
    def anchor(self) -> dt.datetime | None:
        return None if self.latest is None else self.latest + dt.timedelta(days=1)

    def cutoff(self, holdout_days: int = DEFAULTS.holdout_days) -> dt.datetime | None:
        return None if self.latest is None else self.latest - dt.timedelta(days=holdout_days)

    def retail_lines(self) -> DataFrame:
        if self.retail is not None:
            return self.retail
        excluded = self.flags.filter(~is_retail()).select("customer_id")
        return self.clean.join(excluded, "customer_id", "left_anti").select(*self.clean.columns)


def screen(clean: DataFrame, threshold: int = DEFAULTS.wholesale_units_per_invoice,
           with_products: bool = False, keep_lines: bool = False) -> Screened:
    """Screen once: one pass over the clean lines builds the customer table.

    With keep_lines the clean lines are checkpointed first, so jobs that go
    back to the retail lines (several times) read them instead of running
    the de-duplication shuffle again.
    """
    if keep_lines:
        clean = materialize(clean)
    flags = materialize(customer_flags(clean, threshold, with_products))
    return from_flags(flags, clean=clean)


def from_flags(flags: DataFrame, clean: DataFrame | None = None,
               retail: DataFrame | None = None) -> Screened:
    """Screening state from a stored customer table (and stored lines)."""
    row = flags.filter(is_retail()).agg(F.max("last_ts").alias("latest"),
                                        F.count(F.lit(1)).alias("n")).first()
    return Screened(clean, flags, row["latest"], int(row["n"]), retail)


# The expected result as SQL (DuckDB dialect) over ``invoice_lines``, used by tests.

SCREENING_CTES_SQL = f"""
clean_lines AS ({CLEAN_TRANSACTIONS_SQL}),
customer_flags AS (
  SELECT customer_id, sum(quantity) AS net_quantity, count(DISTINCT invoice) AS invoices,
         count(DISTINCT invoice) FILTER (WHERE is_cancellation) AS cancelled_invoices,
         sum(line_total) AS net_spend, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
         sum(quantity) > {DEFAULTS.wholesale_units_per_invoice} * count(DISTINCT invoice) AS is_wholesale,
         sum(line_total) < 0 AS is_negative_spend
  FROM clean_lines GROUP BY customer_id),
retail_lines AS (
  SELECT l.* FROM clean_lines l WHERE l.customer_id IN (
    SELECT customer_id FROM customer_flags WHERE NOT is_wholesale AND NOT is_negative_spend))
"""

RETURN_RATE_SQL = f"""
WITH {SCREENING_CTES_SQL}
SELECT customer_id, invoices, cancelled_invoices,
       CASE WHEN invoices > 0 THEN cancelled_invoices / invoices ELSE 0 END AS return_rate
FROM customer_flags
"""

WHOLESALE_FLAG_SQL = f"""
WITH {SCREENING_CTES_SQL}
SELECT customer_id, CAST(net_quantity AS BIGINT) AS net_quantity, invoices,
       net_quantity / invoices AS units_per_invoice, is_wholesale
FROM customer_flags
"""

NEGATIVE_SPEND_FLAG_SQL = f"""
WITH {SCREENING_CTES_SQL}
SELECT customer_id, CAST(net_spend AS DECIMAL(38,3)) AS net_spend, is_negative_spend
FROM customer_flags
"""

FLAG_SUMMARY_SQL = f"""
WITH {SCREENING_CTES_SQL}
SELECT 'wholesale' AS flag, count(*) FILTER (WHERE is_wholesale) AS customers,
       count(*) FILTER (WHERE is_wholesale) / count(*) AS share FROM customer_flags
UNION ALL
SELECT 'negative_spend', count(*) FILTER (WHERE is_negative_spend),
       count(*) FILTER (WHERE is_negative_spend) / count(*) FROM customer_flags
"""

EXCLUDED_CUSTOMERS_SQL = f"""
WITH {SCREENING_CTES_SQL}
SELECT customer_id, is_wholesale, is_negative_spend FROM customer_flags
WHERE is_wholesale OR is_negative_spend
"""

RETAIL_TRANSACTIONS_SQL = f"""
WITH {SCREENING_CTES_SQL}
SELECT * FROM retail_lines
"""

WHOLESALE_TRANSACTIONS_SQL = f"""
WITH {SCREENING_CTES_SQL}
SELECT l.* FROM clean_lines l
WHERE l.customer_id IN (SELECT customer_id FROM customer_flags WHERE is_wholesale)
"""

COHORT_SIZES_SQL = f"""
WITH {SCREENING_CTES_SQL}
SELECT 'retail' AS cohort, count(*) AS lines, count(DISTINCT customer_id) AS customers
FROM retail_lines
UNION ALL
SELECT 'wholesale', count(*), count(DISTINCT customer_id) FROM clean_lines
WHERE customer_id IN (SELECT customer_id FROM customer_flags WHERE is_wholesale)
"""

BASKET_SIZE_PERCENTILES_SQL = f"""
WITH {SCREENING_CTES_SQL}
SELECT count(*) AS customers,
       quantile_cont(net_quantity / invoices, 0.5) AS p50,
       quantile_cont(net_quantity / invoices, 0.99) AS p99
FROM customer_flags
"""

EXCLUSION_IMPACT_SQL = f"""
WITH {SCREENING_CTES_SQL},
priced AS (
  SELECT DISTINCT * FROM invoice_lines WHERE customer_id IS NOT NULL AND price > 0),
fees AS (
  SELECT count(*) FILTER (WHERE stock_code IN ({FEE_CODES_SQL}))
           AS non_product_lines,
         count(DISTINCT customer_id) FILTER (WHERE stock_code IN ({FEE_CODES_SQL}))
           AS fee_customers,
         count(DISTINCT customer_id) AS customers
  FROM priced),
w AS (
  SELECT count(*) FILTER (WHERE is_wholesale) AS wholesale_customers,
         sum(net_spend) FILTER (WHERE is_wholesale) AS w_spend, sum(net_spend) AS all_spend
  FROM customer_flags)
SELECT w.wholesale_customers,
       CASE WHEN all_spend <> 0 THEN CAST(coalesce(w_spend, 0) AS DOUBLE) / CAST(all_spend AS DOUBLE) END
         AS wholesale_revenue_share,
       fees.non_product_lines, fees.fee_customers / fees.customers AS non_product_customer_share
FROM w, fees
"""
