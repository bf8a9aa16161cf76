"""Raw files, look-ups as of a moment, waits between invoices, and forecasts."""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tillsight import jobs
from tillsight.config import CHURN_FEATURES, DEFAULTS
from tillsight.operators.running import LAST, SUM, running_totals
from tillsight.plans import (churn, cleaning, future_value, lookups, models, screening,
                             survival)
from tillsight.plans.refresh import Refresh
from tillsight.session import WORKSPACE_CONF
from tillsight.sources import csv_files, export_csv, tables

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
#: Export lines made up for the test: two good ones (one twice), and bad ones.
LINES = ['5001,85123A,"CAFÉ ""NOIR"", 2£",3,2022-01-02 10:00:00,2.50,17.0,France',
         "5001,85123A,LIGHT,1O,2022-01-02 10:00:00,2.50,17.0,France", "",
         "5002,22423,PLATE,-1,2022-01-03 11:00:00,4,18.0,Österreich",
         "5002,22423,PLATE,-1,2022-01-03 11:00:00,4,18.0,Österreich",
         "5003,22423,PLATE,1,2022-02-30 11:00:00,4,18.0,Spain", "5004,1,X,1,2022-01-03 11:00:00,4,NA,Spain"]


def write(folder, files: dict[str, list[str]]) -> str:
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_bytes("".join(f"{x}\n" for x in [HEADER, *lines]).encode("latin-1"))
    return str(folder)


def test_csv_files_give_clean_lines_and_a_quarantine(spark, tmp_path):
    whole = write(tmp_path / "whole", {"a.csv": LINES})
    cut = write(tmp_path / "cut", {"a.csv": LINES[:4], "b.csv": LINES[4:]})
    clean, bad = csv_files.clean_csv_files(spark, whole, str(tmp_path / "out"))
    rows = sorted(tuple(r) for r in clean.collect())
    assert [(r[0], r[2], r[3], r[6], r[7]) for r in rows] == [
        ("5001", 'CAFÉ "NOIR", 2£', 3, 17, "France"), ("5002", "PLATE", -1, 18, "Österreich")]
    assert [(r.line_no, r.line) for r in bad.orderBy("line_no").collect()] == [
        (3, LINES[1]), (4, ""), (7, LINES[5])]
    assert all(r.file_name.endswith("/a.csv") for r in bad.collect())
    again, _ = csv_files.clean_csv_files(spark, cut, str(tmp_path / "out"))
    assert sorted(tuple(r) for r in again.collect()) == rows


def test_lines_of_a_split_file_keep_their_numbers(spark, tmp_path):
    text = [f"line {k} " + "é" * (k % 50) for k in range(5000)]
    write(tmp_path / "long", {"a.csv": text, "b.csv": text[:7]})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = csv_files.numbered_lines(spark, str(tmp_path / "long"))
        assert lines.rdd.getNumPartitions() > 5
        got = sorted((r.file_name[-5:], r.line_no, r.line) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == [(name, n, line) for name, own in (("a.csv", text), ("b.csv", text[:7]))
                   for n, line in enumerate([HEADER, *own], 1)]


def test_running_totals_cross_partitions(spark):
    rows = [(k % 3 if k % 2 else 7, k // 4, k) for k in range(400)]  # key 7 has half of all
    events = spark.createDataFrame(rows, "key long, at long, n long").withColumn("last", F.col("at"))
    got = running_totals(events, "key", "at", {"n": SUM, "last": LAST}, num_partitions=6)
    expected = sorted((key, at, sum(n for k, a, n in rows if k == key and a <= at), at)
                      for key, at, _ in rows)
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_lookups_equal_features_as_of_each_moment(spark, sf0001):
    lines = jobs.stages_of(spark, sf0001).screened(with_lines=True).retail_lines().cache()
    busiest = [r[0] for r in lines.groupBy("customer_id").count().orderBy(
        F.desc("count"), "customer_id").limit(4).collect()]
    exact = lines.where(F.col("customer_id") == busiest[1]).agg(F.min("invoice_ts")).first()[0]
    moments = [dt.datetime(2021, 3, 1, 12), dt.datetime(2022, 5, 5, 9, 30), exact, dt.datetime(2020, 1, 1)]
    asked = [(10 * i + j, moment, customer) for i, moment in enumerate(moments)
             for j, customer in enumerate([*busiest, None, -1, busiest[0]])]
    requests = spark.createDataFrame(asked, "request_id long, asked_at timestamp_ntz, customer_id long")
    got = {r.request_id: r for r in lookups.features_at_request(requests, lines).collect()}
    assert len(got) == len(asked)
    for i, moment in enumerate(moments):
        known = {r.customer_id: r for r in churn.asof_features(lines, moment).collect()}
        for j, customer in enumerate([*busiest, None, -1, busiest[0]]):
            row, expected = got[10 * i + j], known.get(customer)
            assert row.found == (expected is not None)
            assert [row[c] for c in CHURN_FEATURES] == [
                expected[c] if expected else None for c in CHURN_FEATURES]


def test_survival_curve_of_a_worked_example(spark):
    # Waits of 1, 2, 2 and 4 days that ended, and open ones of 2 and 3 days.
    returned = spark.createDataFrame([(1, 1), (2, 2), (4, 1)], "day long, returned long")
    still_open = spark.createDataFrame([(2, 1), (3, 1)], "day long, still_open long")
    got = [tuple(r) for r in survival.survival_curve(returned, still_open).orderBy("day").collect()]
    assert [r[:4] for r in got] == [(0, 6, 0, 0), (1, 6, 1, 0), (2, 5, 2, 1), (3, 2, 0, 1), (4, 1, 1, 0)]
    assert [r[4] for r in got] == pytest.approx([1, 5 / 6, 0.5, 0.5, 0])


def test_repurchase_survival_matches_sql(spark, sf0001):
    assert_same_rows(jobs.repurchase_survival(spark, sf0001), survival.REPURCHASE_SURVIVAL_SQL, sf0001)


def simulated(n: int, p: future_value.Parameters, rng) -> list[tuple]:
    """Customers whose purchases and dropout follow the model."""
    rows = []
    for customer in range(n):
        rate, leaves = rng.gamma(p.r, 1 / p.alpha), rng.beta(p.a, p.b)
        span, at, x, last = rng.uniform(100, 700), 0.0, 0, 0.0
        while True:
            at += rng.exponential(1 / rate)
            if at > span:
                break
            x, last = x + 1, at
            if rng.random() < leaves:
                break
        rows.append((customer, x, last, span))
    return rows


def test_fit_recovers_the_parameters_of_simulated_customers(spark):
    true = future_value.Parameters(0.8, 40.0, 0.9, 3.0)
    rows = simulated(30_000, true, np.random.default_rng(4))
    histories = spark.createDataFrame(
        rows, "customer_id long, repeat_purchases long, last_day double, observed_days double")
    fitted = future_value.fit(histories)
    assert fitted == pytest.approx(true, rel=0.15)
    x, t, span = (np.array(c, float) for c in list(zip(*rows))[1:])
    best = future_value.log_likelihood(fitted, x, t, span).sum()
    for k in range(4):  # no better point close by
        for factor in (0.97, 1.03):
            near = fitted._replace(**{fitted._fields[k]: fitted[k] * factor})
            assert future_value.log_likelihood(near, x, t, span).sum() < best


def test_expected_purchases_equal_a_simulation():
    rng = np.random.default_rng(8)
    assert future_value.log_gamma(np.array([0.3, 5.0, 80.5])) == pytest.approx(
        [math.lgamma(v) for v in (0.3, 5.0, 80.5)], rel=1e-10)
    for a in (0.6, 1.0, 2.5):
        p = future_value.Parameters(1.2, 30.0, a, 2.0)
        # New customers: nothing bought again yet after no time at all.
        zero = np.zeros(1)
        bought = []
        for _ in range(40_000):
            rate, leaves, at, n = rng.gamma(p.r, 1 / p.alpha), rng.beta(p.a, p.b), 0.0, 0
            while (at := at + rng.exponential(1 / rate)) <= 200:
                n += 1
                if rng.random() < leaves:
                    break
            bought.append(n)
        expected = future_value.expected_purchases(p, zero, zero, zero, 200.0)[0]
        assert expected == pytest.approx(np.mean(bought), rel=0.05)
    recent = future_value.chance_active(p, np.full(3, 4.0), np.array([50.0, 100, 150]), np.full(3, 160.0))
    assert np.all(np.diff(recent) > 0)


def test_expected_value_covers_every_buyer(spark, sf0001):
    got = jobs.expected_customer_value(spark, sf0001).collect()
    assert got and len({r.customer_id for r in got}) == len(got)
    assert all(0 <= r.p_active <= 1 and r.expected_purchases >= 0 for r in got)
    assert all(r.p_active == 1 for r in got if r.repeat_purchases == 0)


FEW_TREES = replace(DEFAULTS, boosted_trees=2)


def test_stored_model_scores_as_the_fitted_one(spark, sf0001, tmp_path):
    dataset = jobs.build_churn_dataset(spark, sf0001)
    model = models.fit_boosted(dataset, FEW_TREES)
    models.save_boosted(model, str(tmp_path / "model"))
    loaded = models.load_boosted(spark, str(tmp_path / "model"))
    features = dataset.drop("is_churned")
    assert sorted(models.score_customers(loaded, features).collect()) == sorted(
        models.score_customers(model, features).collect())


@pytest.mark.parametrize("days", [60, 100])
def test_short_histories_have_defined_scores(spark, sf0001, tmp_path, days):
    raw = tables.invoice_lines(spark, sf0001)
    first = raw.agg(F.min("invoice_ts")).first()[0]
    young = raw.where(F.col("invoice_ts") < F.lit(first + dt.timedelta(days=days)))
    run = Refresh(spark, young, tables.action_rules(spark, sf0001), str(tmp_path), FEW_TREES)
    table = run.run()
    assert table.count() == run.screened().n
    assert table.where("churn_probability is null or recommended_action is null").count() == 0
    if days == 60:  # nobody has a hold-out period yet
        assert {r[0] for r in table.select("churn_probability").distinct().collect()} == {models.UNKNOWN}


@pytest.fixture
def own_workspace(spark, tmp_path):
    """Stage tables of this test only."""
    spark.conf.set(WORKSPACE_CONF, str(tmp_path / "workspace"))
    yield
    spark.conf.unset(WORKSPACE_CONF)


def test_new_sales_are_rescored_without_fitting_again(spark, sf0001, own_workspace, monkeypatch):
    fit = models.fit_boosted
    monkeypatch.setattr(models, "fit_boosted", lambda train, _: fit(train, FEW_TREES))
    first = sorted(tuple(r) for r in jobs.rescore_new_sales(spark, sf0001).collect())
    monkeypatch.setattr(models, "fit_boosted", None)  # a second fit would fail
    again = jobs.rescore_new_sales(spark, sf0001)
    assert sorted(tuple(r) for r in again.collect()) == first
    assert again.columns == ["customer_id", *CHURN_FEATURES, "churn_probability", "probability_before"]

    exported = export_csv.load_export_files(tables.export_lines(spark, sf0001)).drop("file_name", "line_no")
    both = cleaning.clean_transactions(tables.invoice_lines(spark, sf0001).unionByName(exported))
    retail = screening.retail_transactions(both).select("customer_id").distinct()
    touched = cleaning.clean_transactions(exported).join(retail, "customer_id", "left_semi")
    assert {r[0] for r in first} == {r[0] for r in touched.select("customer_id").collect()}
    assert all(0 <= r[8] <= 1 for r in first)
