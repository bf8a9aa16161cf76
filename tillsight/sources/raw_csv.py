"""Reader for raw invoice-line CSV files as the till system exports them.

The files have a header ``Invoice,StockCode,Description,Quantity,InvoiceDate,
Price,Customer ID,Country``, are Latin-1 encoded, quote fields that hold
commas or quotes and double inner quotes. Customer ids are written as floats
(``13085.0``) and anonymous lines leave the id empty or write ``NA``. Columns
are renamed to this package's snake_case names and typed as the
``invoice_lines`` table; values that do not parse become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.sources.tables import INVOICE_LINE_COLUMNS

# Header names of the raw export, in file order, and the column each becomes.
RAW_HEADER = ("Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
              "Customer ID", "Country")
RENAMES = dict(zip(RAW_HEADER, INVOICE_LINE_COLUMNS))

_TS_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?$"


def _text_schema() -> T.StructType:
    return T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_HEADER])


def _timestamp(c):
    parts = [F.regexp_extract(c, _TS_RE, i) for i in range(1, 7)]
    sec = F.when(parts[5] == "", F.lit(0)).otherwise(parts[5].cast("int"))
    return F.when(c.rlike(_TS_RE), F.try_make_timestamp_ntz(
        *[p.cast("int") for p in parts[:5]], sec))


def read_invoice_csv(spark: SparkSession, path: str, encoding: str = "ISO-8859-1"
                     ) -> DataFrame:
    """Invoice lines from raw CSV files (a file, folder or pattern)."""
    raw = (spark.read.schema(_text_schema())
           .option("header", "true").option("encoding", encoding)
           .option("quote", '"').option("escape", '"').option("multiLine", "true")
           .option("nullValue", "").option("mode", "PERMISSIVE")
           .csv(path))
    customer = F.trim(F.col("Customer ID"))
    return raw.select(
        F.col("Invoice").alias("invoice"),
        F.col("StockCode").alias("stock_code"),
        F.col("Description").alias("description"),
        F.col("Quantity").try_cast("bigint").alias("quantity"),
        _timestamp(F.col("InvoiceDate")).alias("invoice_ts"),
        F.col("Price").try_cast("decimal(12,3)").alias("price"),
        F.when(customer == "NA", F.lit(None)).otherwise(
            customer.try_cast("decimal(20,1)")).cast("bigint").alias("customer_id"),
        F.col("Country").alias("country"),
    )
