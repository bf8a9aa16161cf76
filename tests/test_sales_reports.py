"""Subtotals, order values by period, traced cancellations and bulk buyers' accounts."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tillsight import jobs
from tillsight.plans import cancellations, order_values, subtotals, wholesale

LINE = ("invoice string, stock_code string, quantity long, invoice_ts timestamp_ntz, customer_id long, "
        "country string, is_cancellation boolean, line_total decimal(38,3)")


def line(invoice, at, customer=1, code="A", quantity=1, total="1", country="France"):
    return (invoice, code, quantity, at, customer, country, invoice.startswith("C"), Decimal(total))


@pytest.mark.parametrize("job,sql", [
    (jobs.revenue_with_subtotals, subtotals.REVENUE_WITH_SUBTOTALS_SQL),
    (jobs.wholesale_accounts, wholesale.WHOLESALE_ACCOUNTS_SQL)], ids=["subtotals", "wholesale"])
def test_matches_expected_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_subtotals_count_a_customer_once(spark):
    may, june = dt.datetime(2022, 5, 31, 23, 59), dt.datetime(2022, 6, 1)
    lines = spark.createDataFrame([
        line("1", may, total="2"), line("1", june, total="3"),  # one invoice over two months
        line("2", june, customer=2, country="Spain"), line("C3", june, total="-2")], LINE)
    segments = spark.createDataFrame([(1, "Loyal"), (2, "Lost")], "customer_id long, segment string")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in
           subtotals.revenue_with_subtotals(lines, segments).collect()}
    assert got[None, None, None] == (2, 3, Decimal("4.000"))
    assert got[dt.date(2022, 5, 31), None, None] == (1, 1, Decimal("2.000"))
    assert got[dt.date(2022, 6, 30), "France", "Loyal"] == (1, 2, Decimal("1.000"))
    assert got[None, "Spain", None] == (1, 1, Decimal("1.000"))
    assert (dt.date(2022, 5, 31), "Spain", None) not in got
    assert subtotals.revenue_with_subtotals(lines.limit(0), segments).count() == 0


def test_order_values_stay_within_their_bound(spark):
    rng, blocks = random.Random(4), 40
    orders = [(f"{k}", 1 + k % 3 * (1 + k % 2), Decimal(rng.choice([5, rng.randrange(1, 9000)])))
              for k in range(3000)]
    lines = spark.createDataFrame([line(n, dt.datetime(2022, m, 3), total=v) for n, m, v in orders]
                                  + [line("C1", dt.datetime(2022, 9, 1), total="-9")], LINE)
    got = order_values.order_value_percentiles(order_values.monthly_summaries(lines, blocks)).collect()
    months = sorted({m for _, m, _ in orders})
    assert len(got) == 3 * len(months) * (len(months) + 1) // 2
    for row in got:
        values = [v for _, m, v in orders if row.first_month.month <= m <= row.last_month.month]
        below, up_to = sum(v < row.value for v in values), sum(v <= row.value for v in values)
        assert row.orders == len(values) and row.value in values
        off = 2 / blocks * len(values)
        assert below + 1 - off <= row.p * len(values) <= up_to + off
    earlier = order_values.order_value_percentiles(order_values.monthly_summaries(
        lines.where(F.month("invoice_ts") < months[-1]), blocks))
    assert {tuple(r) for r in earlier.collect()} == {
        tuple(r) for r in got if r.last_month.month < months[-1]}


def traced_one_by_one(rows):
    """Every cancelled unit looks for its sale by itself."""
    events = defaultdict(lambda: [None, 0])
    for invoice, code, quantity, at, customer, _, cancelled, _ in rows:
        if code is not None and (quantity < 0 if cancelled else quantity > 0):
            event = events[customer, code, cancelled, invoice]
            event[0] = min(at, event[0] or at)
            event[1] += abs(quantity)
    left = {key: units for key, (_, units) in events.items() if not key[2]}
    found = defaultdict(int)
    for key in sorted((k for k in events if k[2]), key=lambda k: (events[k][0], k[3])):
        for _ in range(events[key][1]):
            open_sales = [k for k in left if k[:2] == key[:2] and left[k] and events[k][0] <= events[key][0]]
            sale = max(open_sales, key=lambda k: (events[k][0], k[3]), default=None)
            if sale:
                left[sale] -= 1
            found[(*key[:2], key[3], sale and sale[3], sale and (events[key][0] - events[sale][0]).days)] += 1
    return sorted(((*k[:4], n, k[4]) for k, n in found.items()), key=str)


def test_cancellations_take_the_latest_units_left(spark):
    rng = random.Random(7)
    rows = [line(rng.choice(["", "C"]) + str(rng.randrange(60)),
                 dt.datetime(2022, 1, 1) + dt.timedelta(hours=12 * rng.randrange(40)),
                 rng.randrange(3), rng.choice(["A", "A", "a", None]), rng.randrange(-6, 9))
            for _ in range(600)]
    got = cancellations.trace_cancellations(spark.createDataFrame(rows, LINE)).collect()
    assert sorted((tuple(r) for r in got), key=str) == traced_one_by_one(rows)
    assert any(r.sale_invoice is None for r in got) and any(r.days for r in got)
    assert cancellations.trace_cancellations(spark.createDataFrame([], LINE)).count() == 0
