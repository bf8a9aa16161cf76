"""Products bought together and personal offers."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tillsight import jobs
from tillsight.operators.pairs import pair_counts
from tillsight.plans import products

SALE = "invoice string, customer_id long, stock_code string, quantity long, is_cancellation boolean"


def sales(spark, baskets):
    """Lines of (invoice, customer, codes), one unit of each code."""
    return spark.createDataFrame([(i, c, code, 1, False) for i, c, codes in baskets for code in codes], SALE)


@pytest.mark.parametrize("job,sql", [
    (jobs.bought_together, products.BOUGHT_TOGETHER_SQL),
    (jobs.personal_offers, products.PERSONAL_OFFERS_SQL)], ids=["together", "offers"])
def test_matches_expected_sql(spark, sf0001, job, sql):
    assert_same_rows(job(spark, sf0001), sql, sf0001)


def test_pairs_of_large_groups_are_counted_once(spark):
    rng = random.Random(8)
    groups = {g: set(rng.sample(range(60), n)) for g, n in enumerate((60, 41, 20, 7, 2, 1))}
    rows = [(g, i) for g, items in groups.items() for i in items] + [(None, 1), (None, 2), (0, None)]
    got = pair_counts(spark.createDataFrame(rows, "g int, i int"), "g", "i", per_slice=7).collect()
    expected = Counter(p for items in groups.values() for p in combinations(sorted(items), 2))
    assert {(r.a, r.b): r.together for r in got} == expected and len(got) == len(expected)


def test_shares_and_lift_by_hand(spark):
    lines = sales(spark, [("1", 1, "AB"), ("2", 1, "AAB"), ("3", 2, "A"), ("4", 2, ["b", "B "]), ("5", 3, "AC")])
    lines = lines.union(spark.createDataFrame(
        [("C6", 1, "A", 1, True), ("C6", 1, "C", 1, True), ("3", 2, "C", 0, False), ("3", 2, None, 1, False)], SALE))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in products.bought_together(lines, 0.4).collect()}
    assert got == {("A", "B"): (2, 0.5, 1.0, 1.25)}  # 2 of 5 baskets are exactly the share asked for
    assert len(products.bought_together(lines, 0.2).collect()) == 3
    assert products.bought_together(lines.limit(0)).count() == 0


def test_offers_by_hand(spark, monkeypatch):
    monkeypatch.setattr(products, "PRODUCTS_PER_BLOCK", 2)
    monkeypatch.setattr(products, "CUSTOMERS_PER_BLOCK", 1)
    lines = sales(spark, [("1", 1, "AB"), ("2", 2, "ABCD"), ("3", 3, "A"), ("4", 4, "Z")])
    got = [tuple(r) for r in products.personal_offers(lines, 2).orderBy("customer_id", "position").collect()]
    third, half = 1 / 3 ** 0.5, 1 / 2 ** 0.5
    expected = [(1, 1, "C", third + half), (1, 2, "D", third + half), (3, 1, "B", 2 / 6 ** 0.5), (3, 2, "C", third)]
    assert [r[:3] for r in got] == [r[:3] for r in expected]  # a customer with all or lonely products has none
    assert [r[3] for r in got] == pytest.approx([r[3] for r in expected])
    assert products.personal_offers(lines.limit(0)).count() == 0


def test_common_pairs_leave_a_task_added_up(spark):
    rows = spark.range(400).selectExpr("id as g", "explode(sequence(0, 9)) as i").withColumn("i", F.col("i").cast("int"))
    counted = pair_counts(rows, "g", "i")
    assert {r.together for r in counted.collect()} == {400} and counted.count() == 45
    many = pair_counts(rows.where("g = 0"), "g", "i", per_slice=3)
    assert sorted((r.a, r.b) for r in many.collect()) == list(combinations(range(10), 2))
