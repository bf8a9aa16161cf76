"""Physical-plan checks: work stays in the JVM, cleaning filters reach the
Parquet scan, and only needed columns are read."""

from __future__ import annotations

import pytest

from tillsight import jobs
from tillsight.operators.activity import invoice_rollup, product_counts
from tillsight.plans import cleaning, screening
from tillsight.streaming.line_store import LineStore

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    jobs.clean_transactions, jobs.cleaning_audit, jobs.retail_transactions,
    jobs.rfm_segmentation, jobs.build_churn_dataset, jobs.segment_monthly_revenue,
    jobs.load_export_files, jobs.cohort_retention,
], ids=lambda f: f.__name__)
def test_no_python_in_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_cleaning_filters_are_pushed_to_the_scan(spark, sf001):
    plan = _plan(jobs.clean_transactions(spark, sf001))
    assert "PushedFilters: [IsNotNull(price), IsNotNull(customer_id), GreaterThan(price,0.000)" \
        in plan or ("GreaterThan(price,0.000)" in plan and "IsNotNull(customer_id)" in plan)


def test_anonymous_share_reads_three_columns(spark, sf001):
    plan = _plan(jobs.anonymous_share(spark, sf001))
    assert "ReadSchema: struct<quantity:bigint,price:decimal(12,3),customer_id:bigint>" in plan


@pytest.mark.parametrize("job", [
    jobs.retail_transactions, jobs.wholesale_transactions, jobs.dataset_summary,
    jobs.cohort_retention, jobs.country_revenue, jobs.exclusion_impact,
    jobs.asof_features, jobs.reference_date,
], ids=lambda f: f.__name__)
def test_raw_lines_are_not_read_again(spark, sf001, job):
    """These jobs start from the stored distinct lines."""
    plan = _plan(job(spark, sf001))
    assert "/invoice_lines.parquet" not in plan, plan


def _below_shuffle(df) -> str:
    """The plan under its lowest exchange."""
    return _plan(df).rpartition("Exchange ")[2]


@pytest.mark.parametrize("clean", [cleaning.clean_transactions, cleaning.line_groups],
                         ids=lambda f: f.__name__)
def test_lines_are_shuffled_once_and_compared_after_that(spark, sf001, clean, monkeypatch):
    """A task that reads a large file must not keep its lines to look for repeats."""
    monkeypatch.setattr(cleaning, "LINES_PER_PARTITION", 10_000)
    lines = clean(jobs.tables.invoice_lines(spark, sf001))
    plan = _plan(lines)
    assert plan.count("Exchange hashpartitioning") == 1, plan
    assert "Aggregate" not in _below_shuffle(lines), plan


@pytest.mark.parametrize("rows", [0, 8_000_000, 84_000_000, 500_000_000, 5_000_000_000])
def test_lines_are_shuffled_without_sorting_them_while_tasks_can_hold_them(rows):
    parts = cleaning.line_partitions(rows)
    assert rows / parts <= cleaning.MOST_LINES_PER_PARTITION
    assert parts <= 200 or rows > 600_000_000


def test_invoice_totals_of_clean_lines_need_no_further_shuffle(spark, sf001, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_PARTITION", 10_000)
    plan = _plan(invoice_rollup(jobs.clean_transactions(spark, sf001)))
    assert plan.count("Exchange hashpartitioning") == 1, plan


def test_products_are_shuffled_before_they_are_compared(spark, sf001):
    counts = product_counts(jobs.tables.invoice_lines(spark, sf001))
    assert "Aggregate" not in _below_shuffle(counts), _plan(counts)


def test_customer_totals_and_product_counts_share_one_shuffle_of_the_lines(spark, sf0001):
    flags = screening.customer_flags(jobs.clean_transactions(spark, sf0001), with_products=True)
    flags.collect()
    assert "ReusedExchange" in _plan(flags), _plan(flags)


def test_stored_lines_take_few_files(spark, sf001, tmp_path, monkeypatch):
    """Each task writes the lines of a short time, not a file for every month."""
    monkeypatch.setattr(cleaning, "LINES_PER_PARTITION", 10_000)
    LineStore(spark, str(tmp_path)).add(jobs.tables.invoice_lines(spark, sf001), "v1")
    months = list(tmp_path.glob("part=*/invoice_month=*"))
    tasks = -(-jobs.tables.invoice_lines(spark, sf001).count() // 10_000)
    assert len(list(tmp_path.glob("part=*/*/*.parquet"))) <= len(months) + tasks
