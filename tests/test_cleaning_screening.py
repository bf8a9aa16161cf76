"""Cleaning and screening jobs against SQL statements of their expected results at sf0.01."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from tillsight import jobs
from tillsight.plans import cleaning, screening

CASES = [
    (jobs.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    (jobs.anonymous_share, cleaning.ANONYMOUS_SHARE_SQL),
    (jobs.dedupe_lines, cleaning.DEDUPE_LINES_SQL),
    (jobs.cleaning_audit, cleaning.CLEANING_AUDIT_SQL),
    (jobs.return_rate, screening.RETURN_RATE_SQL),
    (jobs.wholesale_flag, screening.WHOLESALE_FLAG_SQL),
    (jobs.negative_spend_flag, screening.NEGATIVE_SPEND_FLAG_SQL),
    (jobs.flag_summary, screening.FLAG_SUMMARY_SQL),
    (jobs.excluded_customers, screening.EXCLUDED_CUSTOMERS_SQL),
    (jobs.retail_transactions, screening.RETAIL_TRANSACTIONS_SQL),
    (jobs.wholesale_transactions, screening.WHOLESALE_TRANSACTIONS_SQL),
    (jobs.cohort_sizes, screening.COHORT_SIZES_SQL),
    (jobs.basket_size_percentiles, screening.BASKET_SIZE_PERCENTILES_SQL),
    (jobs.exclusion_impact, screening.EXCLUSION_IMPACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)
