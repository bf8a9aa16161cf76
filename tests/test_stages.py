"""Stored stage tables equal the statements of their results."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tillsight import jobs
from tillsight.plans import churn, cleaning, clv, rfm, screening
from tillsight.plans.refresh import Refresh


@pytest.mark.parametrize("stage,output,sql", [
    ("clean_and_screen", "retail_lines", screening.RETAIL_TRANSACTIONS_SQL),
    ("clean_and_screen", "wholesale_lines", screening.WHOLESALE_TRANSACTIONS_SQL),
    ("clean_and_screen", "return_rate", screening.RETURN_RATE_SQL),
    ("clean_and_screen", "cleaning_audit", cleaning.CLEANING_AUDIT_SQL),
    ("clean_and_screen", "line_groups", None),
    ("rfm_segmentation", "rfm", rfm.RFM_SEGMENTATION_SQL),
    ("rfm_segmentation", "rfm_correlation", rfm.RFM_CORRELATION_SQL),
    ("estimate_clv", "clv", clv.ESTIMATE_CLV_SQL),
    ("build_churn_dataset", "dataset", churn.BUILD_CHURN_DATASET_SQL),
    ("build_churn_dataset", "feature_summary", churn.FEATURE_SUMMARY_SQL),
])
def test_stage_tables(spark, sf001, stage, output, sql):
    table = jobs.stage_table(spark, sf001, stage, output)
    if sql is None:
        # The stored line groups: one row per distinct raw row, copies summing to all rows.
        from pyspark.sql import functions as F

        total = table.agg(F.sum("copies")).first()[0]
        assert total == jobs.tables.invoice_lines(spark, sf001).count()
        assert table.count() == table.dropDuplicates(
            [c for c in table.columns if c not in ("copies", "fails_at")]).count()
        return
    assert_same_rows(table, sql, sf001)


def test_stages_can_start_from_the_distinct_lines_of_another_run(spark, sf0001, tmp_path):
    """There are no raw lines here to read again."""
    groups = jobs.stage_table(spark, sf0001, "clean_and_screen", "line_groups")
    whole = Refresh(spark, None, None, str(tmp_path / "whole"), groups=groups).ensure("clean_and_screen")
    assert_same_rows(whole.read("clean_and_screen", "retail_lines"), screening.RETAIL_TRANSACTIONS_SQL, sf0001)
    customers = Refresh(spark, None, None, str(tmp_path / "customers"), groups=groups).ensure("screening")
    assert customers.screened().n == whole.screened().n > 0
