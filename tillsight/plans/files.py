"""CSV files of invoice lines: writing with a header and reading back typed.

CSV is written with a header, comma separator and double quotes doubled
inside quoted fields; blanks around values are kept (Spark trims them on
write by default). Null is written as an empty field and the empty string
as "". The reader turns quoted empty fields into a marker that no line holds,
and the marker into the empty string, so both read back as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillsight.sources import storage
from tillsight.sources.tables import CLEAN_LINE_SCHEMA

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "encoding": "UTF-8",
}

#: A file is read by one task, since quoted fields may hold line breaks.
LINES_PER_FILE = 500_000

EMPTY = "\u0001empty\u0001"
READ_OPTIONS = dict(CSV_OPTIONS, emptyValue=EMPTY, multiLine="true", mode="FAILFAST")


def write_lines_csv(lines: DataFrame, path: str) -> str:
    """Write lines as CSV in place of earlier output at path; returns the folder."""
    return storage.publish(lines, path, "csv", replace=True, maxRecordsPerFile=LINES_PER_FILE,
                           **CSV_OPTIONS)


def read_lines_csv(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.schema(CLEAN_LINE_SCHEMA).options(**READ_OPTIONS).csv(folder)
    return lines.withColumns({
        f.name: F.when(F.col(f.name) == EMPTY, "").otherwise(F.col(f.name))
        for f in CLEAN_LINE_SCHEMA.fields if isinstance(f.dataType, StringType)})


def csv_round_trip(retail: DataFrame, path: str) -> DataFrame:
    spark = retail.sparkSession
    return read_lines_csv(spark, write_lines_csv(retail, path))
