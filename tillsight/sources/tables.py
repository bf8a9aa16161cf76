"""Declared schemas and readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INVOICE_LINE_FIELDS = (
    ("invoice", T.StringType()),
    ("stock_code", T.StringType()),
    ("description", T.StringType()),
    ("quantity", T.LongType()),
    ("invoice_ts", T.TimestampNTZType()),
    ("price", T.DecimalType(12, 3)),
    ("customer_id", T.LongType()),
    ("country", T.StringType()),
)
INVOICE_LINE_COLUMNS = tuple(name for name, _ in INVOICE_LINE_FIELDS)
INVOICE_LINE_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in INVOICE_LINE_FIELDS])

CLEAN_LINE_SCHEMA = T.StructType(list(INVOICE_LINE_SCHEMA.fields) + [
    T.StructField("is_cancellation", T.BooleanType(), True),
    T.StructField("line_total", T.DecimalType(38, 3), True),
])
CLEAN_LINE_COLUMNS = tuple(f.name for f in CLEAN_LINE_SCHEMA.fields)

EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

LOOKUP_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("requested_at", T.TimestampNTZType(), True),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("requested_by", T.StringType(), True),
])

ACTION_RULE_SCHEMA = T.StructType([
    T.StructField("risk_tier", T.StringType(), True),
    T.StructField("value_tier", T.StringType(), True),
    T.StructField("action", T.StringType(), True),
])


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return conform(df, schema) if schema is not None else df


def invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw invoice lines, with the declared types."""
    return read_table(spark, data_dir, "invoice_lines", INVOICE_LINE_SCHEMA)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text lines of the CSV export files."""
    return read_table(spark, data_dir, "export_lines", EXPORT_LINE_SCHEMA)


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests", LOOKUP_REQUEST_SCHEMA)


def action_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "action_rules", ACTION_RULE_SCHEMA)
