"""Parsing of raw CSV export lines into typed invoice lines, with quarantine.

Input rows are (file_name, line_no, line): one text line of an export file.
Line 1 of every file is its header and is skipped. Each other line is split
into fields with a CSV tokenizer written as one regular expression (comma
separator; a double-quoted field may hold commas, with inner quotes
doubled), then validated and typed with built-in expressions, so the whole
parse runs in the JVM, row-parallel, with no Python per row.

A line is valid when it has exactly eight fields that re-join to the exact
line, a non-empty invoice, an integer quantity, a real calendar time written
YYYY-MM-DD HH:MM:SS, an empty or plain decimal price with at most three
fraction digits, and an empty, NA or integer (optionally .0) customer id.
Everything else goes to quarantine, including empty lines and headers
repeated inside a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.sources import storage

EXPORT_HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
N_FIELDS = 8

# One CSV field, preceded by the start of the line or a comma.
_FIELD_RE = r'(?:^|,)("(?:[^"]++|"")*+"|[^,"]*+)'
_QUANTITY_RE = r"^-?[0-9]+$"
_TS_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_PRICE_RE = r"^-?[0-9]+(\.[0-9]{1,3})?$"
_CUSTOMER_RE = r"^[0-9]+(\.0)?$"

TYPED_COLUMNS = ("file_name", "line_no", "invoice", "stock_code", "description", "quantity",
                 "invoice_ts", "price", "customer_id", "country")
TYPED_SCHEMA = ("file_name STRING, line_no BIGINT, invoice STRING, stock_code STRING, "
                "description STRING, quantity BIGINT, invoice_ts TIMESTAMP_NTZ, "
                "price DECIMAL(12,3), customer_id BIGINT, country STRING")

PARSED_SCHEMA = TYPED_SCHEMA + ", line STRING"


def _unquote(raw: Column) -> Column:
    quoted = raw.startswith('"') & raw.endswith('"') & (F.length(raw) >= 2)
    inner = F.substring(raw, 2, F.greatest(F.length(raw) - 2, F.lit(0)))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(raw)


def _blank_to_null(c: Column) -> Column:
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its parsed fields, typed columns and a
    ``valid`` flag."""
    body = lines.filter(F.col("line_no") != 1)
    raw = F.regexp_extract_all(F.col("line"), F.lit(_FIELD_RE), 1)
    tok = body.withColumn("__raw", raw)
    tok = tok.withColumn("__f", F.transform("__raw", _unquote))
    f = [F.try_element_at(F.col("__f"), F.lit(i + 1)) for i in range(N_FIELDS)]
    ts_parts = [F.regexp_extract(f[4], _TS_RE, i).cast("int") for i in range(1, 7)]
    ts_shape = f[4].rlike(_TS_RE)
    ts = F.when(ts_shape & (ts_parts[5] < 60), F.try_make_timestamp_ntz(*ts_parts))
    price_ok = (f[5] == "") | f[5].rlike(_PRICE_RE)
    customer_ok = (f[6] == "") | (f[6] == "NA") | f[6].rlike(_CUSTOMER_RE)
    quantity = F.when(f[3].rlike(_QUANTITY_RE), f[3].try_cast("bigint"))
    price = F.when((f[5] != "") & f[5].rlike(_PRICE_RE), f[5].try_cast("decimal(12,3)"))
    customer = F.when(f[6].rlike(_CUSTOMER_RE),
                      F.regexp_extract(f[6], r"^([0-9]+)", 1).try_cast("bigint"))
    shape_ok = ((F.size("__raw") == N_FIELDS)
                & (F.array_join("__raw", ",") == F.col("line")))
    typed = tok.select(
        "file_name", "line_no", "line",
        F.when(shape_ok, f[0]).alias("invoice"),
        _blank_to_null(f[1]).alias("stock_code"),
        _blank_to_null(f[2]).alias("description"),
        quantity.alias("quantity"),
        ts.alias("invoice_ts"),
        price.alias("price"),
        customer.alias("customer_id"),
        _blank_to_null(f[7]).alias("country"),
        (shape_ok & (f[0] != "") & quantity.isNotNull() & ts.isNotNull() & price_ok
         & (price.isNotNull() | (f[5] == "")) & customer_ok
         & (customer.isNotNull() | (f[6] == "") | (f[6] == "NA"))).alias("__ok"),
    )
    return typed.withColumn("valid", F.coalesce(F.col("__ok"), F.lit(False))).drop("__ok")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): stored copies of a line are identical."""
    return lines.dropDuplicates(["file_name", "line_no"])


def load_export_files(lines: DataFrame) -> DataFrame:
    """Typed invoice lines from the valid export lines; repeated lines of a
    file (a row exported twice) are kept, each under its own line number."""
    return parse_export_lines(distinct_lines(lines)).filter("valid").select(*TYPED_COLUMNS)


def write_export_tables(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the typed lines and the quarantine as two folders of one new version
    of the table at path, from one parse; returns both as read back."""
    spark = lines.sparkSession
    parsed = parse_export_lines(distinct_lines(lines)).withColumn(
        "kind", F.when(F.col("valid"), "lines").otherwise("quarantine")).drop("valid")
    folder = storage.publish(parsed, path, partition_by=("kind",))
    stored = spark.read.schema(parsed.schema).parquet(folder)
    return (stored.filter("kind = 'lines'").select(*TYPED_COLUMNS),
            stored.filter("kind = 'quarantine'").select("file_name", "line_no", "line"))


def export_line_errors(lines: DataFrame) -> DataFrame:
    """Quarantine: every non-header line that fails validation, as stored."""
    return parse_export_lines(distinct_lines(lines)).filter(~F.col("valid")).select(
        "file_name", "line_no", "line")
