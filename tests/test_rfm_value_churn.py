"""RFM, value, churn-feature and report jobs against SQL statements of their expected results."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tillsight import jobs
from tillsight.plans import churn, clv, models, reports, rfm, scenarios

CASES = [
    (jobs.reference_date, rfm.REFERENCE_DATE_SQL),
    (jobs.rfm_metrics, rfm.RFM_METRICS_SQL),
    (jobs.recency_score, rfm.RECENCY_SCORE_SQL),
    (jobs.ordinal_rank, rfm.ORDINAL_RANK_SQL),
    (jobs.frequency_monetary_scores, rfm.FREQUENCY_MONETARY_SCORES_SQL),
    (jobs.rfm_segmentation, rfm.RFM_SEGMENTATION_SQL),
    (jobs.rfm_correlation, rfm.RFM_CORRELATION_SQL),
    (jobs.segment_distribution, rfm.SEGMENT_DISTRIBUTION_SQL),
    (jobs.segment_profile, rfm.SEGMENT_PROFILE_SQL),
    (jobs.customer_ids, rfm.CUSTOMER_IDS_SQL),
    (jobs.segment_transitions, rfm.SEGMENT_TRANSITIONS_SQL),
    (jobs.estimate_clv, clv.ESTIMATE_CLV_SQL),
    (jobs.clv_coverage, clv.CLV_COVERAGE_SQL),
    (jobs.clv_distribution, clv.CLV_DISTRIBUTION_SQL),
    (jobs.value_tier, clv.VALUE_TIER_SQL),
    (jobs.inactivity_labels, churn.INACTIVITY_LABELS_SQL),
    (jobs.build_churn_dataset, churn.BUILD_CHURN_DATASET_SQL),
    (jobs.churn_rate, churn.CHURN_RATE_SQL),
    (jobs.asof_features, churn.ASOF_FEATURES_SQL),
    (jobs.current_features, churn.CURRENT_FEATURES_SQL),
    (jobs.feature_summary, churn.FEATURE_SUMMARY_SQL),
    (jobs.split_balance, models.SPLIT_BALANCE_SQL),
    (jobs.dashboard_artifacts, reports.DASHBOARD_ARTIFACTS_SQL),
    (jobs.dataset_summary, reports.DATASET_SUMMARY_SQL),
    (jobs.summary_json, reports.DATASET_SUMMARY_SQL),
    (jobs.segment_monthly_revenue, reports.SEGMENT_MONTHLY_REVENUE_SQL),
    (jobs.country_revenue, reports.COUNTRY_REVENUE_SQL),
    (jobs.cohort_retention, reports.COHORT_RETENTION_SQL),
    (jobs.segment_products, reports.SEGMENT_PRODUCTS_SQL),
    (jobs.threshold_scenarios, scenarios.THRESHOLD_SCENARIOS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)
