"""The shared customer aggregate.

Lines are first rolled up per (customer, invoice), then per customer. The
two-level plan replaces distinct counts of invoices with plain counts (no
Expand), shrinks the data before the customer-level shuffle, and copes with a
customer that holds a large share of all lines: the first level hashes on the
invoice too, and the second level's map-side partial aggregate leaves one row
per customer per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.columns import is_cancellation


def invoice_rollup(lines: DataFrame) -> DataFrame:
    """One row per (customer, invoice): time span, units, spend, cancellation."""
    return (lines.groupBy("customer_id", "invoice").agg(
        F.min("invoice_ts").alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_total").cast("decimal(38,3)").alias("spend"),
    ).withColumn("is_cancellation", is_cancellation("invoice")))


def customer_rollup(invoices: DataFrame) -> DataFrame:
    """One row per customer from the invoice rollup."""
    return invoices.groupBy("customer_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(F.col("is_cancellation")).alias("cancelled_invoices"),
        F.sum("quantity").alias("net_quantity"),
        F.sum("spend").cast("decimal(38,3)").alias("net_spend"),
    )


def product_counts(lines: DataFrame) -> DataFrame:
    """Distinct non-null stock codes per customer (pairs first, then count).

    Most pairs come once, so they are shuffled before they are compared: a task that
    reads many lines would else have to keep nearly a pair for each. Null codes are left
    out of the count, not filtered from the lines: a filter would reach the shuffle that
    cleans the lines, which could then not be shared with the totals by invoice.
    """
    return (lines.select("customer_id", "stock_code").repartition("customer_id", "stock_code").distinct()
            .groupBy("customer_id").agg(F.count("stock_code").alias("n_unique_products")))


def product_counts_at(lines: DataFrame, moments: list[Column]) -> DataFrame:
    """Distinct non-null stock codes per customer up to each moment: by_0, by_1 and so on."""
    firsts = (lines.filter(F.col("stock_code").isNotNull())
              .select("customer_id", "stock_code", "invoice_ts").repartition("customer_id", "stock_code")
              .groupBy("customer_id", "stock_code").agg(F.min("invoice_ts").alias("at")))
    return firsts.groupBy("customer_id").agg(*[
        F.count_if(F.col("at") <= moment).alias(f"by_{i}") for i, moment in enumerate(moments)])


def with_product_counts(customers: DataFrame, counts: DataFrame) -> DataFrame:
    """Add n_unique_products, 0 for customers without any."""
    return (customers.join(counts, "customer_id", "left")
            .withColumn("n_unique_products",
                        F.coalesce(F.col("n_unique_products"), F.lit(0)).cast("long")))


def customer_activity(lines: DataFrame, with_products: bool = False) -> DataFrame:
    """Per customer: first_ts, last_ts, invoices, cancelled_invoices,
    net_quantity, net_spend and optionally n_unique_products."""
    customers = customer_rollup(invoice_rollup(lines))
    if not with_products:
        return customers
    return with_product_counts(customers, product_counts(lines))


def safe_ratio(num: str | Column, den: str | Column, default=None) -> Column:
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    out = F.try_divide(n.cast("double"), d.cast("double"))
    return out if default is None else F.coalesce(out, F.lit(default))
