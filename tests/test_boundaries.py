"""A small hand-made table whose answers are known, with one row per edge case.

All rows are made up for the test. Each cleaning rule drops one row; customer
3 buys exactly over the bulk threshold, customer 5 has only a refund, customer
4 buys exactly 1000 units a minute after the cutoff, customer 2 has a line
exactly at the cutoff, customer 6 nets to zero over exactly 30 days.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillsight.functions.columns import half_even_mean, quantile_bucket
from tillsight.plans import churn, cleaning, clv, reports, rfm, screening
from tillsight.sources.tables import INVOICE_LINE_SCHEMA

ROWS = [
    ("1001", "A1", "x", 10, "2011-01-10 10:00:00", "2.500", 1),
    ("1001", "A1", "x", 10, "2011-01-10 10:00:00", "2.500", 1),
    ("1001", "POST", "x", 1, "2011-01-10 10:00:00", "18.000", 1),
    ("C1002", "A1", "x", -2, "2011-03-01 09:00:00", "2.500", 1),
    ("1003", "PADS", "x", 4, "2011-12-09 12:50:00", "0.001", 1),
    ("1004", "B2", "x", 5, "2011-06-01 08:00:00", "4.000", None),
    ("1005", "B2", "x", 3, "2011-06-01 09:00:00", "0.000", 2),
    ("1006", "B2", "x", 3, "2011-09-10 12:50:00", "4.000", 2),
    ("1007", "A1", "x", 1001, "2011-05-05 10:00:00", "1.000", 3),
    ("1008", "A1", "x", 1000, "2011-09-10 12:51:00", "1.000", 4),
    ("C1009", "B2", "x", -1, "2011-02-01 10:00:00", "4.000", 5),
    ("1010", "B2", "x", 2, "2011-08-20 10:00:00", "4.000", 6),
    ("C1011", "B2", "x", -2, "2011-09-19 10:00:00", "4.000", 6),
]


@pytest.fixture(scope="module")
def raw(spark):
    data = [(i, s, d, q, dt.datetime.fromisoformat(t), Decimal(p), c, "UK")
            for i, s, d, q, t, p, c in ROWS]
    return spark.createDataFrame(data, INVOICE_LINE_SCHEMA)


@pytest.fixture(scope="module")
def base(raw):
    return screening.screen(cleaning.clean_transactions(raw), with_products=True)


def test_each_rule_drops_one_row(raw):
    audit = {r.step: (r.rows_removed, r.rows_left)
             for r in cleaning.cleaning_audit(raw).collect()}
    assert audit == {"raw": (0, 13), "missing_customer": (1, 12), "duplicate": (1, 11),
                     "nonpositive_price": (1, 10), "non_product_code": (1, 9)}


def test_screening(base):
    flags = {r.customer_id: (r.is_wholesale, r.is_negative_spend) for r in base.flags.collect()}
    assert flags[3] == (True, False)
    assert flags[4] == (False, False)
    assert flags[5] == (False, True)
    assert base.n == 4
    assert base.latest == dt.datetime(2011, 12, 9, 12, 50)
    assert base.anchor == dt.datetime(2011, 12, 10, 12, 50)
    assert base.cutoff() == dt.datetime(2011, 9, 10, 12, 50)


def test_customer_measures(base):
    table = rfm.rfm_segmentation(base)
    value = {r.customer_id: r for r in clv.estimate_clv(table, base).collect()}
    assert {c: (r.recency, r.frequency, r.monetary) for c, r in value.items()} == {
        1: (1, 3, Decimal("20.004")), 2: (91, 1, Decimal("12.000")),
        4: (90, 1, Decimal("1000.000")), 6: (82, 2, Decimal("0.000"))}
    assert {c: r.active_span_days for c, r in value.items()} == {1: 333, 2: 0, 4: 0, 6: 30}
    assert value[1].projected_annual_value == pytest.approx(20.004 / 333 * 365)
    assert value[2].projected_annual_value is None
    assert value[6].projected_annual_value == 0.0
    labels = {r.customer_id: r.is_inactive for r in churn.inactivity_labels(base).collect()}
    assert labels == {1: False, 2: True, 4: False, 6: False}


def test_holdout_dataset(base):
    ds = {r.customer_id: r for r in churn.churn_dataset(base).collect()}
    assert set(ds) == {1, 2, 6}
    assert {c: (r.recency, r.is_churned) for c, r in ds.items()} == {
        1: (193, 0), 2: (0, 1), 6: (21, 0)}
    assert ds[1].return_rate == pytest.approx(1 / 2)


def test_monthly_revenue_and_summary(base):
    monthly = {r.month_end.month: r.revenue
               for r in reports.monthly_revenue(base.retail_lines()).collect()}
    assert len(monthly) == 12
    assert monthly[1] == Decimal("25.000") and monthly[3] == Decimal("-5.000")
    assert monthly[8] == Decimal("8.000") and monthly[9] == Decimal("1004.000")
    assert monthly[12] == Decimal("0.004")
    assert sum(1 for v in monthly.values() if v == 0) == 7
    s = reports.dataset_summary(base.retail_lines()).first()
    assert (s.n_customers, s.n_transactions, s.total_revenue) == (4, 7, Decimal("1032.004"))
    assert s.date_range == "2011-01-10 to 2011-12-09"


def test_bucket_vectors(spark):
    def buckets(n, k):
        df = spark.range(1, n + 1).select(quantile_bucket("id", F.lit(n), k).alias("b"))
        return [r.b for r in df.orderBy("id").collect()]

    assert buckets(7, 5) == [1, 1, 2, 3, 4, 5, 5]
    assert buckets(4, 3) == [1, 1, 2, 3]
    sizes = {}
    for b in buckets(5780, 3):
        sizes[b] = sizes.get(b, 0) + 1
    assert sizes == {1: 1927, 2: 1926, 3: 1927}
    assert buckets(1, 5) == [1]


def test_fm_score_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 5)], "f int, m int")
    got = [r.s for r in df.select(half_even_mean("f", "m").alias("s")).collect()]
    assert got == [2, 2, 4, 4]
