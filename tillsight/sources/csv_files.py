"""Raw CSV files of the till system, line by line, with a quarantine.

A CSV reader turns a bad value into null and can't say on which line it stood.
Here files are read as lines of bytes, decoded from their own encoding and
numbered, and then judged and typed by the rules for export lines. Large files
are split among tasks: each line is numbered inside its block, and the lines of
the earlier blocks of its file are added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.operators.ranking import materialize
from tillsight.plans.cleaning import clean_transactions
from tillsight.sources import storage
from tillsight.sources.export_csv import parse_export_lines
from tillsight.sources.tables import INVOICE_LINE_COLUMNS


def numbered_lines(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """(file_name, line_no, line) of every line of the files at path, empty ones
    included. A record never spans lines."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.decode(F.col("value").cast("binary"), encoding).alias("line"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    # One row for each block of a file.
    blocks = materialize(lines.groupBy("file_name", "block").agg(
        F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))).select(
        "file_name", "block", "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    return lines.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("before") + F.col("row") - F.col("first") + 1).alias("line_no"), "line")


def clean_csv_files(spark: SparkSession, path: str, output: str,
                    encoding: str = "ISO-8859-1") -> tuple[DataFrame, DataFrame]:
    """Clean invoice lines of all files together, and the rejected lines with the
    file and line they stood on. Both are stored as new versions below output."""
    parsed = parse_export_lines(numbered_lines(spark, path, encoding)).withColumn(
        "kind", F.when(F.col("valid"), "lines").otherwise("quarantine")).drop("valid")
    judged = spark.read.schema(parsed.schema).parquet(
        storage.publish(parsed, f"{output}/judged", partition_by=("kind",)))
    clean = clean_transactions(judged.where("kind = 'lines'").select(*INVOICE_LINE_COLUMNS))
    stored = spark.read.schema(clean.schema).parquet(storage.publish(clean, f"{output}/clean_lines"))
    return stored, judged.where("kind = 'quarantine'").select("file_name", "line_no", "line")
