"""Erasing customers who ask to be forgotten from stored tables.

The shop's revenue records must stay, so lines can be kept without their
customer; tables about customers lose the customers' rows.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.sources import storage


def erase_customers(customers: DataFrame, tables: dict[str, str], keep_rows: tuple[str, ...] = ()) -> DataFrame:
    """Write each stored table anew without the given customers: (table_name,
    rows_before, rows_erased).

    customers holds customer_id; tables maps names to the paths of versioned tables
    (``storage.publish``) with that column. Tables named in keep_rows keep the rows
    and get a null customer_id; the others lose the rows. All other rows stay as
    they are. Unknown customers, null and repeated ids do no harm.

    A table without any of them is left alone, so a job that was stopped can run
    again. Older versions written in this run are removed. Others may still hold the
    customers but belong to earlier runs: a warning names them, for their owner to remove.
    """
    spark = customers.sparkSession
    asked = customers.select(F.col("customer_id").cast("long").alias("customer_id")).where(
        "customer_id IS NOT NULL").distinct().withColumn("_asked", F.lit(True))
    report = []
    for name, path in tables.items():
        stored = spark.read.parquet(storage.latest_version(spark, path))
        marked = stored.join(asked, "customer_id", "left")
        before, erased = marked.agg(F.count(F.lit(1)), F.count("_asked")).first()
        if erased or len(storage.committed(spark, path)) > 1:
            if name in keep_rows:
                left = marked.withColumn("customer_id", F.when(F.col("_asked").isNull(), F.col("customer_id")))
            else:
                left = marked.where("_asked IS NULL")
            storage.publish(left.select(*stored.columns), path, replace=True)
        newest = storage.committed(spark, path)[-1]
        older = [n for n in storage.list_names(spark, path) if n not in (newest, storage.COMMITTED)]
        if older:
            warnings.warn(f"{path} has versions of earlier runs that may hold erased customers: {older}",
                          stacklevel=2)
        report.append((name, before, erased))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long")
