"""Reports that compare two states of the business: both tills, two moments, successive periods."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows
from tillsight import jobs
from tillsight.config import DEFAULTS
from tillsight.plans import actions, backtest, churn, cleaning, rfm
from tillsight.sources import export_csv, tables


def test_combined_segments_equal_those_of_one_merged_table(spark, sf001, tmp_path):
    exported = export_csv.load_export_files(tables.export_lines(spark, sf001)).drop(
        "file_name", "line_no")
    merged = tables.invoice_lines(spark, sf001).unionByName(exported)
    pq.write_table(merged.toArrow(), tmp_path / "invoice_lines.parquet")
    for name in ("export_lines", "lookup_requests", "action_rules"):
        os.symlink(f"{sf001}/{name}.parquet", tmp_path / f"{name}.parquet")
    got = jobs.combined_customer_segments(spark, sf001)
    assert_same_rows(got.select(*rfm.RFM_COLUMNS), rfm.RFM_SEGMENTATION_SQL, str(tmp_path))

    _, before = duck_rows(rfm.RFM_SEGMENTATION_SQL, sf001)
    segments = {row[0]: row[-1] for row in before}
    spent = {}
    for r in cleaning.clean_transactions(exported).collect():
        spent[r.customer_id] = spent.get(r.customer_id, 0) + r.line_total
    for r in got.collect():
        assert r.segment_before == segments.get(r.customer_id)
        assert r.export_spend == spent.get(r.customer_id, 0)


def test_action_changes_cover_new_lost_and_null_actions(spark):
    schema = "customer_id long, risk_tier string, value_tier string, recommended_action string"
    before = spark.createDataFrame([(1, "Low", "Low", "a"), (2, "Low", "High", "b"),
                                    (3, "High", "Low", None), (4, "Low", "Low", None)], schema)
    now = spark.createDataFrame([(1, "Low", "Low", "a"), (2, "High", "High", "c"),
                                 (3, "High", "Low", None), (5, "Low", "Low", None)], schema)
    got = {r.customer_id: r for r in actions.action_changes(before, now).collect()}
    assert {k: r.is_changed for k, r in got.items()} == {
        1: False, 2: True, 3: False, 4: True, 5: True}
    assert (got[2].action_before, got[2].recommended_action) == ("b", "c")
    assert got[4].risk_tier is None and got[5].risk_tier_before is None


def test_backtest_periods_follow_each_other(spark, sf001):
    base = jobs.stages_of(spark, sf001).screened(with_lines=True)
    rows = backtest.churn_backtest(base, folds=2, cfg=replace(DEFAULTS, boosted_trees=3)).collect()
    latest, earlier = rows
    assert (latest.train_cutoff, latest.train_customers, latest.train_churned) == (
        earlier.test_cutoff, earlier.test_customers, earlier.test_churned)
    whole = jobs.build_churn_dataset(spark, sf001).agg(
        F.count("*").alias("n"), F.sum("is_churned").alias("churned")).first()
    assert (latest.test_customers, latest.test_churned) == (whole.n, whole.churned)
    assert all(0 <= r.roc_auc <= 1 and 0 <= r.recall_churned <= 1 for r in rows)


def test_features_of_several_cutoffs_equal_those_of_each(spark):
    def day(month, d):
        return dt.datetime(2022, month, d, 12)

    lines = spark.createDataFrame([
        (1, "a", "x", day(1, 5), 2, 4), (1, "a", "y", day(2, 5), 1, 3),  # one invoice, two moments
        (1, "b", "x", day(3, 5), 5, 10), (2, "C1", "x", day(1, 9), -1, -2), (2, "c", None, day(1, 20), 4, 9),
        (3, "d", None, day(1, 2), None, None), (3, "e", "z", day(4, 2), 1, 1), (4, "f", "z", day(4, 3), 1, 1),
    ], "customer_id long, invoice string, stock_code string, invoice_ts timestamp_ntz, quantity long, "
       "line_total long").withColumn("line_total", F.col("line_total").cast("decimal(38,3)"))
    cutoffs, period = [day(3, 1), day(1, 31), day(1, 1)], dt.timedelta(days=30)
    found = [sorted(d.collect()) for d in churn.datasets_at(lines, cutoffs, period)]
    assert found == [sorted(churn.dataset_at(lines, c, c + period).collect()) for c in cutoffs]
    assert [[(r.customer_id, r.n_unique_products, r.is_churned) for r in rows] for rows in found] == [
        [(1, 2, 0), (2, 1, 1), (3, 0, 1)], [(1, 1, 0), (2, 1, 1), (3, 0, 1)], []]
