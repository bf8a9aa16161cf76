"""Customer features as they stood when a question was asked.

Every moment at which something about a customer changes becomes one event:
money spent, invoices and products seen for the first time. Requests are placed
among the events, and running totals up to a request give its features, so
thousands of requests at different moments take one pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import CHURN_FEATURES
from tillsight.functions.columns import is_cancellation, whole_days
from tillsight.operators.activity import safe_ratio
from tillsight.operators.running import FIRST, LAST, SUM, running_totals

MEASURES = {"spend": SUM, "invoices": SUM, "cancelled": SUM, "products": SUM,
            "first_ts": FIRST, "last_ts": LAST}


def _events(lines: DataFrame) -> DataFrame:
    """(customer_id, at, spend, invoices, cancelled, products): what each moment added."""
    def added(df: DataFrame, **columns) -> DataFrame:
        return df.select("customer_id", "at", *[
            columns.get(c, F.lit(0)).cast("decimal(38,3)" if c == "spend" else "long").alias(c)
            for c in ("spend", "invoices", "cancelled", "products")])

    spent = lines.groupBy("customer_id", F.col("invoice_ts").alias("at")).agg(
        F.sum("line_total").alias("total"))
    invoices = lines.groupBy("customer_id", "invoice").agg(F.min("invoice_ts").alias("at"))
    products = lines.where("stock_code is not null").groupBy("customer_id", "stock_code").agg(
        F.min("invoice_ts").alias("at"))
    return added(spent, spend=F.col("total")).unionByName(
        added(invoices, invoices=F.lit(1), cancelled=is_cancellation("invoice").cast("int"))
    ).unionByName(added(products, products=F.lit(1)))


def features_at_request(requests: DataFrame, lines: DataFrame) -> DataFrame:
    """Requests (request_id, asked_at, customer_id) with found and the seven churn
    features of the customer, from retail lines up to asked_at only. Features of
    customers without a line by then are null."""
    asked = requests.where("customer_id is not null").select(
        "customer_id", F.col("asked_at").alias("at")).distinct()
    known = lines.join(asked.select("customer_id").distinct(), "customer_id", "left_semi")
    events = _events(known).withColumn("asked", F.lit(False)).unionByName(
        asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    moments = events.groupBy("customer_id", "at").agg(
        *[F.sum(c).cast("decimal(38,3)" if c == "spend" else "long").alias(c) for c in (
            "spend", "invoices", "cancelled", "products")],
        F.min(F.when(~F.col("asked"), F.col("at"))).alias("first_ts"),
        F.max(F.when(~F.col("asked"), F.col("at"))).alias("last_ts"),
        F.max("asked").alias("asked")).fillna(0, ["invoices", "cancelled", "products"]).withColumn(
        "spend", F.coalesce("spend", F.lit(0).cast("decimal(38,3)")))
    stood = running_totals(moments, "customer_id", "at", MEASURES).where("asked and invoices > 0")
    features = stood.select(
        "customer_id", F.col("at").alias("asked_at"), F.lit(True).alias("found"),
        whole_days("last_ts", "at").alias("recency"), F.col("invoices").alias("frequency"),
        F.col("spend").cast("decimal(38,3)").alias("monetary"),
        whole_days("first_ts", "at").alias("tenure_days"),
        F.col("products").alias("n_unique_products"),
        safe_ratio("spend", "invoices").alias("avg_order_value"),
        safe_ratio("cancelled", "invoices", 0.0).alias("return_rate"))
    return requests.join(features, ["customer_id", "asked_at"], "left").select(
        "request_id", "asked_at", "customer_id", F.coalesce("found", F.lit(False)).alias("found"),
        *CHURN_FEATURES)
