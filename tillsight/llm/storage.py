"""Intermediate tables of the corpus operators, kept on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillsight.session import fresh_name, output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet under the session's workspace and read it back.

    This cuts the lineage: later steps read files that every executor can
    reach, so losing an executor never repeats the work behind them.
    """
    spark = df.sparkSession
    path = output_path(spark, "corpus", fresh_name(name))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
