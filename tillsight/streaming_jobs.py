"""Runnable streaming and incremental jobs over a folder of input tables.

Each job reads ``invoice_lines`` or ``export_lines`` under the data folder as
a file stream, runs until everything available has been processed, and
returns the resulting table. Progress, state and outputs live under the
session's workspace. A rerun continues there and takes in new files only; if a
file already taken in has changed or gone, the job starts afresh.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import output_path
from tillsight.sources import storage, tables
from tillsight.streaming import streams
from tillsight.streaming.customer_store import CustomerStore


def _job_root(spark: SparkSession, data_dir: str, job: str, table: str) -> str:
    """Where the job left off, or a new folder if its earlier input has changed."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    base = output_path(spark, "streams", f"{job}-{tag}")
    now = storage.file_marks(spark, tables.table_path(data_dir, table))
    runs = storage.list_names(spark, base)
    root = f"{base}/{runs[-1]}" if runs else None
    if root:
        inputs = storage.latest_version(spark, f"{root}/inputs")
        before = json.loads(storage.read_text(spark, f"{inputs}/files.json")) if inputs else {}
        if any(now.get(path) != mark for path, mark in before.items()):
            root = None
    root = root or f"{base}/{storage.new_version_name()}"
    storage.publish_text(spark, f"{root}/inputs", "files.json", json.dumps(now))
    return root


def _source(data_dir: str, name: str) -> str:
    """File pattern of one input table, usable as a streaming file source."""
    return f"{data_dir.rstrip('/')}/{name}.[p]arquet"


def _lines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.read_stream(spark, _source(data_dir, "invoice_lines"),
                               tables.INVOICE_LINE_SCHEMA)


def streaming_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _job_root(spark, data_dir, "line_ingest", "invoice_lines")
    return streams.ingest_lines(_lines_stream(spark, data_dir), f"{root}/clean_lines",
                                f"{root}/checkpoint")


def streaming_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _job_root(spark, data_dir, "monthly_revenue", "invoice_lines")
    return streams.monthly_revenue(_lines_stream(spark, data_dir), f"{root}/store",
                                   f"{root}/checkpoint")


def streaming_customer_state(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _job_root(spark, data_dir, "customer_state", "invoice_lines")
    return streams.customer_state(_lines_stream(spark, data_dir), f"{root}/store",
                                  f"{root}/checkpoint")


def streaming_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _job_root(spark, data_dir, "export_ingest", "export_lines")
    source = streams.read_stream(spark, _source(data_dir, "export_lines"),
                                 tables.EXPORT_LINE_SCHEMA)
    return streams.ingest_exports(source, f"{root}/parsed", f"{root}/checkpoint")[0]


def _batch_label(spark: SparkSession, data_dir: str, root: str) -> str:
    """The label under which these input files are merged: the same after a stop,
    so that a rerun takes up each batch where it was left, and a later one once
    there are new files."""
    files = storage.fingerprint(spark, [tables.table_path(data_dir, "invoice_lines")])
    known = storage.latest_version(spark, f"{root}/labels")
    labels = json.loads(storage.read_text(spark, f"{known}/labels.json")) if known else {}
    if files not in labels:
        labels[files] = storage.new_version_name()
        storage.publish_text(spark, f"{root}/labels", "labels.json", json.dumps(labels))
    return labels[files]


def incremental_customer_refresh(spark: SparkSession, data_dir: str,
                                 split_at: dt.datetime = dt.datetime(2022, 7, 1)) -> DataFrame:
    """Build the customer table from lines before split_at, then merge the rest."""
    root = _job_root(spark, data_dir, "incremental", "invoice_lines")
    store = CustomerStore(spark, f"{root}/store")
    raw = tables.invoice_lines(spark, data_dir)
    moment = F.lit(split_at.isoformat(sep=" ")).cast("timestamp_ntz")
    label = _batch_label(spark, data_dir, root)
    store.apply(raw.filter(F.col("invoice_ts") < moment), f"{label}-1")
    store.apply(raw.filter(F.col("invoice_ts") >= moment), f"{label}-2")
    return store.customers()
