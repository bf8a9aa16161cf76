"""Churn scores as percentages."""

from __future__ import annotations

import random
import threading
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tillsight.config import DEFAULTS
from tillsight.plans import calibration
from tillsight.plans.refresh import DEPENDS, Refresh
from tillsight.sources import storage, tables

SCHEMA = "fold int, customer_id long, churn_probability double, is_churned int"


def never_falling(pairs):
    """The least-squares fit: means of neighbours are pooled until none falls."""
    blocks = []
    for score in sorted({p for p, _ in pairs}):
        labels = [y for p, y in pairs if p == score]
        blocks.append(([score], labels))
        while len(blocks) > 1 and (sum(blocks[-2][1]) / len(blocks[-2][1])
                                   >= sum(blocks[-1][1]) / len(blocks[-1][1])):
            (a, b), (c, d) = blocks[-2:]
            blocks[-2:] = [(a + c, b + d)]
    return {score: sum(labels) / len(labels) for scores, labels in blocks for score in scores}


def test_calibration_is_the_best_never_falling_fit(spark):
    rng = random.Random(3)
    rows = [(1 + k % 4, k, score := rng.randrange(1, 60) / 60, int(rng.random() < score ** 2))
            for k in range(900)]
    predictions = spark.createDataFrame(rows, SCHEMA)
    fitted = calibration.fit_calibration(predictions)
    expected = never_falling([(p, y) for fold, _, p, y in rows if fold > 1])
    got = calibration.calibrated(fitted, predictions.where("fold > 1")).collect()
    assert all(r.calibrated_probability == pytest.approx(expected[r.churn_probability]) for r in got)
    assert sum(r.calibrated_probability for r in got) == pytest.approx(sum(r.is_churned for r in got))

    table = calibration.reliability(fitted, predictions).orderBy("score_group").collect()
    assert [r.score_group for r in table] == list(range(1, 11))
    assert {r.customers for r in table} == {22, 23}
    assert abs(table[4].mean_calibrated - table[4].churned_share) < 0.25


def test_without_past_scores_there_is_no_percentage(spark):
    latest = spark.createDataFrame([(1, 5, 0.4, 1)], SCHEMA)
    fitted = calibration.fit_calibration(latest)
    assert fitted is None
    assert calibration.calibrated(fitted, latest).first().calibrated_probability is None
    assert calibration.reliability(fitted, latest.limit(0)).count() == 0


def test_every_customer_gets_a_percentage(spark, sf0001, tmp_path):
    run = Refresh(spark, tables.invoice_lines(spark, sf0001), tables.action_rules(spark, sf0001),
                  str(tmp_path), cfg=replace(DEFAULTS, boosted_trees=2)).ensure("calibrated_churn_risk")
    risk = run.read("calibrated_churn_risk", "risk")
    rows = risk.orderBy("churn_probability").collect()
    assert risk.columns == ["customer_id", "churn_probability", "calibrated_probability"]
    assert len(rows) == run.screened().n == len({r.customer_id for r in rows})
    assert all(0 <= a.calibrated_probability <= b.calibrated_probability + 1e-12 <= 1 + 1e-9
               for a, b in zip(rows, rows[1:]))
    tested = run.read("churn_backtest", "folds").where("fold = 1").first().test_customers
    assert run.read("calibrated_churn_risk", "reliability").agg(F.sum("customers")).first()[0] == tested


def test_stages_that_do_not_read_each_other_are_built_at_the_same_time(spark, tmp_path):
    run, meeting = Refresh(spark, None, None, str(tmp_path)), threading.Barrier(2)

    def build(stage):
        if stage in ("churn_model", "churn_backtest"):
            meeting.wait(60)  # fails unless the other comes too
        assert all(run.done(other) for other in DEPENDS[stage] if other != "screening")
        storage.write_stage(spark, run.folder(stage), {})

    for stage in DEPENDS:
        setattr(run, stage, lambda stage=stage: build(stage))
    assert run.ensure("calibrated_churn_risk").done("calibrated_churn_risk")
