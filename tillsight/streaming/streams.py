"""Structured Streaming jobs over arriving invoice lines and export files.

Each job reads a file source (a landing folder or file pattern) as a stream, a
bounded number of files at a time, and keeps its progress in a checkpoint folder,
so a stopped job restarts where it left off. Every micro-batch writes under its
own number, and a batch that is replayed finds what it has written, so each line
counts once.

Lines are cleaned by the batch rules. Repeats are found by comparing a batch with
the stored lines (``line_store``), not within a time limit, so lines may arrive in
any order and as late as they like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.columns import month_end
from tillsight.plans.cleaning import CLEAN_TRANSACTIONS_SQL
from tillsight.sources import export_csv, storage
from tillsight.streaming.customer_store import CustomerStore
from tillsight.streaming.line_store import LineStore

#: Most files in one micro-batch, so that a backlog is worked off in steps.
FILES_PER_BATCH = 200
MONTHLY_SCHEMA = "month_end DATE, lines BIGINT, revenue DECIMAL(38,3)"


def read_stream(spark: SparkSession, source: str, schema,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch).parquet(source)


def _label(batch_id: int) -> str:
    return f"v{batch_id:020d}"


def _for_each_batch(source: DataFrame, checkpoint: str, work) -> None:
    """Call work(batch, label) for all input available, then stop."""
    query = source.writeStream.foreachBatch(lambda batch, i: work(batch, _label(i))).option(
        "checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_lines(lines: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Add clean lines to a stored table, each distinct one once; returns the table."""
    store = LineStore(lines.sparkSession, out)
    _for_each_batch(lines, checkpoint, store.add)
    return store.lines()


def monthly_revenue(lines: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Keep a monthly (lines, revenue) table current; returns its newest version.

    Each batch's new lines are summed per month and added to the previous version
    of the table, which has one row per month.
    """
    spark = lines.sparkSession
    store, table = LineStore(spark, f"{root}/lines"), f"{root}/monthly"

    def current() -> DataFrame:
        newest = storage.latest_version(spark, table)
        return spark.read.parquet(newest) if newest else spark.createDataFrame([], MONTHLY_SCHEMA)

    def merge(batch: DataFrame, label: str) -> None:
        delta = store.add(batch, label).groupBy(month_end("invoice_ts").alias("month_end")).agg(
            F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("revenue"))
        if not storage.committed_as(spark, table, label):
            storage.publish(current().unionByName(delta).groupBy("month_end").agg(
                F.sum("lines").alias("lines"),
                F.sum("revenue").cast("decimal(38,3)").alias("revenue")), table, label=label)

    _for_each_batch(lines, checkpoint, merge)
    return current().orderBy("month_end")


def customer_state(lines: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Upsert a per-customer table from the stream; returns its newest version."""
    store = CustomerStore(lines.sparkSession, root)
    _for_each_batch(lines, checkpoint, store.apply)
    return store.customers()


def ingest_exports(export_lines: DataFrame, out: str, checkpoint: str
                   ) -> tuple[DataFrame, DataFrame]:
    """Parse export lines as they arrive; returns typed lines and quarantine.

    A line is known by its file name and number. Copies are dropped within a batch
    and against all stored lines, so a file delivered again later adds nothing.
    """
    spark = export_lines.sparkSession

    def stored(kind: str, columns) -> DataFrame:
        parts = [f"{out}/{v}/{kind}" for v in storage.committed(spark, out)]
        if not parts:
            return spark.createDataFrame([], export_csv.PARSED_SCHEMA).select(*columns)
        return spark.read.schema(export_csv.PARSED_SCHEMA).parquet(*parts).select(*columns)

    def write(batch: DataFrame, label: str) -> None:
        if storage.committed_as(spark, out, label):
            return
        key = ["file_name", "line_no"]
        seen = stored("lines", key).unionByName(stored("quarantine", key))
        parsed = export_csv.parse_export_lines(
            export_csv.distinct_lines(batch).join(seen, key, "left_anti"))
        storage.write_stage(spark, out, {
            "lines": parsed.filter("valid").drop("valid"),
            "quarantine": parsed.filter("not valid").drop("valid"),
        }, version=storage.new_version_name().replace("v", f"{label}-", 1))

    _for_each_batch(export_lines, checkpoint, write)
    return (stored("lines", export_csv.TYPED_COLUMNS),
            stored("quarantine", ("file_name", "line_no", "line")))


# The expected result as SQL (DuckDB dialect) over ``invoice_lines``, used by tests.

CLEAN_MONTHLY_REVENUE_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL})
SELECT last_day(invoice_ts) AS month_end, count(*) AS lines,
       CAST(sum(line_total) AS DECIMAL(38,3)) AS revenue
FROM c GROUP BY 1
"""

CUSTOMER_STATE_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL})
SELECT customer_id, min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
       count(DISTINCT invoice) AS invoices,
       count(DISTINCT invoice) FILTER (WHERE is_cancellation) AS cancelled_invoices,
       CAST(sum(quantity) AS BIGINT) AS net_quantity, CAST(sum(line_total) AS DECIMAL(38,3)) AS net_spend,
       count(DISTINCT stock_code) AS n_unique_products
FROM c GROUP BY customer_id
"""

