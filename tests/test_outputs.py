"""Written outputs, exact rounding, and plans that spread a large customer."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from tillsight import jobs
from tillsight.functions.columns import rounded_mean
from tillsight.plans import actions, clustering, files
from tillsight.sources import export_csv, storage, tables
from tillsight.sources.tables import CLEAN_LINE_SCHEMA


def test_means_are_rounded_once(spark):
    rows = spark.range(30_000).select(
        F.when(F.col("id") == 0, "0.149").otherwise("0.150").cast("decimal(12,3)").alias("x"))
    assert rows.agg(rounded_mean("x", 1)).first()[0] == 0.1
    for values, places, expected in [((1, 2), 0, 2.0), ((2, 3), 0, 2.0), ((-1, -2), 0, -2.0),
                                     ((Decimal("0.25"),), 1, 0.2), ((None,), 1, None)]:
        df = spark.createDataFrame([(None if v is None else Decimal(v),) for v in values],
                                   "x decimal(12,3)")
        assert df.agg(rounded_mean("x", places)).first()[0] == expected


def test_csv_keeps_empty_strings_and_replaces_earlier_output(spark):
    at = dt.datetime(2022, 5, 1, 9, 30)
    rows = [("1", "", None, 1, at, Decimal("1.000"), 5, "", False, Decimal("1.000")),
            ("2", None, ' "a,b"\nc ', 2, at, Decimal("0.500"), 6, "UK", False, Decimal("1.000"))]
    lines = spark.createDataFrame(rows, CLEAN_LINE_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-") + "/lines"
    for _ in range(2):
        assert sorted(map(tuple, files.csv_round_trip(lines, path).collect())) == rows
    assert len(storage.committed(spark, path)) == 1
    assert len([n for n in storage.list_names(spark, path) if n.startswith("v")]) == 1


def test_export_tables_are_written(spark, sf0001):
    lines = tables.export_lines(spark, sf0001)
    path = tempfile.mkdtemp(prefix="exports-")
    typed, bad = export_csv.write_export_tables(lines, path)
    assert sorted(map(str, typed.collect())) == sorted(
        map(str, export_csv.load_export_files(lines).collect()))
    assert sorted(map(tuple, bad.collect())) == sorted(
        map(tuple, export_csv.export_line_errors(lines).collect()))
    assert {"kind=lines", "kind=quarantine"} <= set(
        storage.list_names(spark, storage.latest_version(spark, path)))


def test_lines_of_a_large_customer_are_spread_before_grouping(spark, sf0001):
    clean, excluded = jobs.lines_and_excluded(spark, sf0001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        grouped = clean.groupBy("customer_id", "invoice").agg(F.min("invoice_ts")).join(
            excluded, "customer_id", "left_anti")
        months = jobs.cohort_retention(spark, sf0001)
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (grouped, months)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert all(re.search(r"hashpartitioning\(customer_id#\w+, \w+#", p) for p in plans)


def test_every_customer_is_in_the_nearest_cluster(spark, sf0001):
    clustered = jobs.cluster_customers(spark, sf0001)
    points = clustering.cluster_features(clustered).join(
        clustered.select("customer_id", "cluster"), "customer_id").toPandas()
    z = points[list(clustering.Z_COLUMNS)].to_numpy()
    means = [z[points.cluster == k].mean(axis=0) for k in range(4)]
    away = [((z - m) ** 2).sum(axis=1) for m in means]
    own = [away[k][i] for i, k in enumerate(points.cluster)]
    assert all(own[i] <= min(a[i] for a in away) + 1e-9 for i in range(len(own)))


def test_lookup_of_known_unknown_null_and_repeated_customers(spark):
    table = spark.createDataFrame(
        [(7, "Champions", Decimal("9.500"), 0.2, "Low", "High", 3, "Keep")],
        "customer_id long, segment string, historical_clv decimal(38,3), churn_probability double, "
        "risk_tier string, value_tier string, recency long, recommended_action string")
    asked = spark.createDataFrame([(1, 7), (2, 8), (3, None), (4, 7)],
                                  "request_id long, customer_id long")
    found = {r.request_id: (r.found, r.segment) for r in actions.customer_lookup(
        asked, table).collect()}
    assert found == {1: (True, "Champions"), 2: (False, None), 3: (False, None), 4: (True, "Champions")}
