"""An incrementally maintained customer table.

The store keeps the lines applied so far (``line_store``) and a table with one row
per customer (first_ts, last_ts, invoices, cancelled_invoices, net_quantity,
net_spend, n_unique_products), of which each batch writes a new version.

Applying a batch keeps only lines not seen before, works out which invoices and
products are new to the customers in it by looking at those customers' earlier
lines, and adds the increments to the previous version. A batch applied again, or
a batch of lines already seen, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.activity import customer_activity
from tillsight.sources import storage
from tillsight.streaming.line_store import LineStore

CUSTOMER_COLUMNS = ("customer_id", "first_ts", "last_ts", "invoices", "cancelled_invoices",
                    "net_quantity", "net_spend", "n_unique_products")
CUSTOMER_SCHEMA = ("customer_id BIGINT, first_ts TIMESTAMP_NTZ, last_ts TIMESTAMP_NTZ, "
                   "invoices BIGINT, cancelled_invoices BIGINT, net_quantity BIGINT, "
                   "net_spend DECIMAL(38,3), n_unique_products BIGINT")


class CustomerStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.customers_path = f"{self.root}/customers"
        self.store = LineStore(spark, f"{self.root}/lines")

    def customers(self) -> DataFrame:
        current = storage.latest_version(self.spark, self.customers_path)
        if current is None:
            return self.spark.createDataFrame([], CUSTOMER_SCHEMA)
        return self.spark.read.parquet(current)

    def apply(self, lines: DataFrame, label: str | None = None) -> None:
        """Merge a batch of raw lines; a batch with a label is merged only once."""
        label = label or storage.new_version_name()
        if storage.committed_as(self.spark, self.customers_path, label):
            return
        new = self.store.add(lines, label)
        seen = self.store.lines(before=label)
        affected = new.select("customer_id").distinct()
        earlier = seen.join(affected, "customer_id", "left_semi")
        new_invoices = (new.select("customer_id", "invoice", "is_cancellation").distinct()
                        .join(earlier.select("customer_id", "invoice").distinct(),
                              ["customer_id", "invoice"], "left_anti"))
        new_products = (new.filter(F.col("stock_code").isNotNull())
                        .select("customer_id", "stock_code").distinct()
                        .join(earlier.select("customer_id", "stock_code").distinct(),
                              ["customer_id", "stock_code"], "left_anti"))
        delta = (new.groupBy("customer_id").agg(
            F.min("invoice_ts").alias("d_first"), F.max("invoice_ts").alias("d_last"),
            F.sum("quantity").alias("d_qty"), F.sum("line_total").alias("d_spend"))
            .join(new_invoices.groupBy("customer_id").agg(
                F.count(F.lit(1)).alias("d_inv"),
                F.count_if("is_cancellation").alias("d_canc")), "customer_id", "left")
            .join(new_products.groupBy("customer_id").agg(
                F.count(F.lit(1)).alias("d_prod")), "customer_id", "left"))
        merged = self.customers().join(delta, "customer_id", "full_outer")

        def plus(a, b):
            return F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))

        merged = merged.select(
            "customer_id",
            F.least("first_ts", "d_first").alias("first_ts"),
            F.greatest("last_ts", "d_last").alias("last_ts"),
            plus("invoices", "d_inv").cast("long").alias("invoices"),
            plus("cancelled_invoices", "d_canc").cast("long").alias("cancelled_invoices"),
            plus("net_quantity", "d_qty").cast("long").alias("net_quantity"),
            plus("net_spend", "d_spend").cast("decimal(38,3)").alias("net_spend"),
            plus("n_unique_products", "d_prod").cast("long").alias("n_unique_products"),
        )
        storage.publish(merged, self.customers_path, label=label)


def batch_customer_state(clean: DataFrame) -> DataFrame:
    """The same table computed in one pass, for comparison and rebuilds."""
    return customer_activity(clean, with_products=True).select(*CUSTOMER_COLUMNS)
