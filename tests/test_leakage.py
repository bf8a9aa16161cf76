"""Point-in-time features ignore everything after their moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillsight.plans import churn, cleaning, screening
from tillsight.sources import tables

AS_OF = dt.datetime(2022, 9, 30)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_asof_features_ignore_later_lines(spark, sf0001):
    raw = tables.invoice_lines(spark, sf0001)
    retail = screening.retail_transactions(cleaning.clean_transactions(raw))
    later = F.col("invoice_ts") > F.lit("2022-09-30 00:00:00").cast("timestamp_ntz")
    # Later lines are altered (made-up quantities and a new customer) and duplicated.
    edited = (retail.withColumn("quantity", F.when(later, F.col("quantity") * 7)
                                .otherwise(F.col("quantity")))
              .unionByName(retail.filter(later).withColumn("customer_id", F.lit(-1))))
    assert _rows(churn.asof_features(retail, AS_OF)) == _rows(churn.asof_features(edited, AS_OF))


def test_features_do_not_depend_on_partitioning(spark, sf0001):
    raw = tables.invoice_lines(spark, sf0001)
    retail = screening.retail_transactions(cleaning.clean_transactions(raw))
    assert _rows(churn.asof_features(retail, AS_OF)) == _rows(
        churn.asof_features(retail.repartition(5, "invoice"), AS_OF))
