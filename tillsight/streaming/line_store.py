"""Clean invoice lines gathered from a stream, each distinct line once.

Every batch adds one part. A line may come again at any later time, however long
after its invoice, so a batch is compared with what is stored rather than with a
bounded memory. Equal lines have equal invoice times, so the parts are split by
invoice month and only the months in the batch are read. Months rather than days
keep a small batch from leaving hundreds of tiny files.

A part counts once its marker is written; a batch that is replayed finds its part
and adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillsight.plans.cleaning import by_time, clean_transactions
from tillsight.sources import storage
from tillsight.sources.tables import CLEAN_LINE_SCHEMA, INVOICE_LINE_COLUMNS

_STORED = StructType([*CLEAN_LINE_SCHEMA.fields]).add("part", StringType()).add(
    "invoice_month", StringType())


class LineStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _read(self, parts: list[str]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], _STORED)
        return self.spark.read.schema(_STORED).option("basePath", self.root).parquet(
            *[f"{self.root}/part={p}" for p in parts])

    def lines(self, before: str | None = None) -> DataFrame:
        """All lines stored, or those of other batches than ``before``."""
        return self._read([p for p in storage.committed(self.spark, self.root)
                           if before is None or not p.startswith(f"{before}-")]).select(
            *CLEAN_LINE_SCHEMA.fieldNames())

    def add(self, raw: DataFrame, label: str) -> DataFrame:
        """Clean a batch of raw lines, store those not seen before and return them."""
        done = storage.committed_as(self.spark, self.root, label)
        if not done:
            done = storage.new_version_name().replace("v", f"{label}-", 1)
            month = F.date_format("invoice_ts", "yyyy-MM")
            # The batch is read twice: for its months, which the calendar bounds, and to store it.
            months = [r[0] for r in raw.select(month).distinct().collect()]
            seen = self._read(storage.committed(self.spark, self.root)).where(
                F.col("invoice_month").isin(months))
            batch = clean_transactions(raw, spread=by_time).withColumn("invoice_month", month)
            same = reduce(lambda a, b: a & b, [
                batch[c].eqNullSafe(seen[c]) for c in ("invoice_month", *INVOICE_LINE_COLUMNS)])
            batch.join(seen, same, "left_anti").write.partitionBy("invoice_month").parquet(
                f"{self.root}/part={done}")
            storage.commit_version(self.spark, self.root, done)
        return self._read([done]).select(*CLEAN_LINE_SCHEMA.fieldNames())
