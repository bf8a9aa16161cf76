"""Erased customers leave every stored table; all other rows stay."""

from __future__ import annotations

import pytest

from tillsight.plans.erasure import erase_customers
from tillsight.sources import storage

ROWS = [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (3, None)]


def read(spark, path):
    return sorted((tuple(r) for r in spark.read.parquet(storage.latest_version(spark, path)).collect()), key=str)


def test_customers_are_erased_everywhere(spark, tmp_path):
    paths = {name: f"{tmp_path}/{name}" for name in ("lines", "rates", "others")}
    for name, path in paths.items():
        rows = spark.createDataFrame(ROWS if name != "others" else ROWS[2:4], "customer_id long, note string")
        storage.publish(rows.limit(3), path)
        storage.publish(rows, path)  # a newer version; the older one holds the customers too
    asked = spark.createDataFrame([(1,), (1,), (3,), (None,), (99,)], "customer_id long")
    report = {tuple(r) for r in erase_customers(asked, paths, keep_rows=("lines",)).collect()}
    assert report == {("lines", 5, 3), ("rates", 5, 3), ("others", 2, 0)}
    assert read(spark, paths["lines"]) == sorted(
        [(None, "a"), (None, "a"), (2, "b"), (None, "c"), (None, None)], key=str)
    assert read(spark, paths["rates"]) == read(spark, paths["others"]) == sorted([(2, "b"), (None, "c")], key=str)
    for path in paths.values():  # no file of any version holds them
        assert len(storage.committed(spark, path)) == 1
        files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(path)
        assert files.where("customer_id IN (1, 3)").count() == 0
    again = erase_customers(asked, paths, keep_rows=("lines",)).collect()
    assert [r.rows_erased for r in again] == [0, 0, 0]


def test_versions_of_earlier_runs_are_named_not_removed(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/lines"
    storage.publish(spark.createDataFrame(ROWS, "customer_id long, note string"), path)
    monkeypatch.setattr(storage, "_written", {})  # as in a new session
    with pytest.warns(UserWarning, match="earlier runs"):
        erase_customers(spark.createDataFrame([(1,)], "customer_id long"), {"lines": path})
    assert len(storage.committed(spark, path)) == 2 and len(read(spark, path)) == 3
