"""Restart behaviour: resumable refresh stages, exactly-once streams and
idempotent incremental merges."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from tillsight.config import Thresholds
from tillsight import jobs, streaming_jobs
from tillsight.plans import cleaning
from tillsight.plans.refresh import STAGES, Refresh
from tillsight.sources import storage, tables
from tillsight.streaming import streams
from tillsight.streaming.customer_store import CustomerStore, batch_customer_state

FAST = Thresholds(boosted_trees=10, cluster_starts=2)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_resumes_after_a_stop(spark, sf0001):
    raw = tables.invoice_lines(spark, sf0001)
    rules = tables.action_rules(spark, sf0001)
    whole = Refresh(spark, raw, rules, tempfile.mkdtemp(prefix="refresh-a-"), FAST).run()
    stopped = Refresh(spark, raw, rules, tempfile.mkdtemp(prefix="refresh-b-"), FAST)
    for stage in STAGES[:5]:
        getattr(stopped, stage)()
    assert stopped.done("inactivity_labels") and not stopped.done("build_churn_dataset")
    resumed = stopped.run()
    assert all(stopped.done(s) for s in STAGES)
    assert _rows(resumed) == _rows(whole)
    assert storage.exists(spark, stopped.path("dashboard_artifacts", "summary.json"))


def _land(spark, df, folder, name):
    df.write.parquet(f"{folder}/{name}")


def _land_in_stored_order(spark, df, folder, parts=4):
    """Yield after each of several files that hold the rows in the order stored."""
    rows = df.coalesce(1).toArrow()
    size = -(-rows.num_rows // parts)
    for k in range(parts):
        _land(spark, spark.createDataFrame(rows.slice(k * size, size), df.schema), folder, f"part-{k}")
        yield k


def test_late_and_repeated_lines_count_once(spark, sf001):
    """Rows arrive up to 59 days late and copies in later files; each file is one
    batch, with a restart in between."""
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    for _ in _land_in_stored_order(spark, tables.invoice_lines(spark, sf001), landing):
        lines = streams.read_stream(spark, f"{landing}/*", tables.INVOICE_LINE_SCHEMA, 1)
        table = streams.ingest_lines(lines, f"{work}/a", f"{work}/ck-a")
        months = streams.monthly_revenue(lines, f"{work}/b", f"{work}/ck-b")
        customers = streams.customer_state(lines, f"{work}/c", f"{work}/ck-c")
    assert_same_rows(table, cleaning.CLEAN_TRANSACTIONS_SQL, sf001)
    assert_same_rows(months, streams.CLEAN_MONTHLY_REVENUE_SQL, sf001)
    assert_same_rows(customers, streams.CUSTOMER_STATE_SQL, sf001)


def test_changed_input_starts_streams_afresh(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="input-")
    raw = tables.invoice_lines(spark, sf0001)
    small = raw.filter(F.col("customer_id") % 3 == 0)
    for df in (raw, small):
        df.write.mode("overwrite").parquet(f"{folder}/invoice_lines.parquet")
        spark.catalog.clearCache()
        expected = cleaning.clean_transactions(df).count()
        assert streaming_jobs.streaming_line_ingest(spark, folder).count() == expected
        assert streaming_jobs.streaming_line_ingest(spark, folder).count() == expected


def test_changed_threshold_and_half_written_stage_are_built_anew(spark, sf0001):
    raw, rules = tables.invoice_lines(spark, sf0001), tables.action_rules(spark, sf0001)
    run_dir = tempfile.mkdtemp(prefix="refresh-")
    first = Refresh(spark, raw, rules, run_dir, FAST)
    raw.limit(1).write.parquet(f"{first.folder('screening')}/v0-stopped/customer_screening")
    assert not first.done("screening")
    flagged = first.ensure("screening").read("screening", "customer_screening")
    assert flagged.count() == raw.filter("customer_id is not null").join(
        flagged, "customer_id").select("customer_id").distinct().count()
    strict = Refresh(spark, raw, rules, run_dir, Thresholds(wholesale_units_per_invoice=1))
    strict.ensure("screening")
    bulk = [r.read("screening", "customer_screening").filter("is_wholesale").count()
            for r in (first, strict)]
    assert bulk[0] < bulk[1]


def test_clean_and_screen_rewrites_its_outputs(spark, sf0001):
    stages = jobs.stages_of(spark, sf0001)
    jobs.clean_and_screen(spark, sf0001)
    before = stages.path("clean_and_screen", "retail_lines")
    jobs.clean_and_screen(spark, sf0001)
    assert stages.path("clean_and_screen", "retail_lines") != before


def test_incremental_merge_is_idempotent(spark, sf0001):
    raw = tables.invoice_lines(spark, sf0001)
    store = CustomerStore(spark, tempfile.mkdtemp(prefix="store-"))
    cut = F.lit("2022-07-01 00:00:00").cast("timestamp_ntz")
    first, second = raw.filter(F.col("invoice_ts") < cut), raw.filter(F.col("invoice_ts") >= cut)
    store.apply(first)
    store.apply(second)
    once = _rows(store.customers())
    store.apply(second)
    store.apply(first)
    assert _rows(store.customers()) == once
    assert once == _rows(batch_customer_state(cleaning.clean_transactions(raw)))


def test_incremental_merge_survives_a_stop_between_its_writes(spark, sf0001, monkeypatch):
    monkeypatch.setattr(streaming_jobs, "output_path",
                        lambda _, *parts, root=tempfile.mkdtemp(prefix="merge-"): "/".join([root, *parts]))
    publish, calls = storage.publish, []

    def stopped(df, path, **options):
        calls.append(path)
        raise RuntimeError("stopped")

    monkeypatch.setattr(storage, "publish", stopped)  # the lines are stored by then
    with pytest.raises(RuntimeError, match="stopped"):
        streaming_jobs.incremental_customer_refresh(spark, sf0001)
    assert calls and calls[0].endswith("/customers")
    monkeypatch.setattr(storage, "publish", publish)
    expected = _rows(batch_customer_state(cleaning.clean_transactions(tables.invoice_lines(spark, sf0001))))
    for _ in range(2):
        assert _rows(streaming_jobs.incremental_customer_refresh(spark, sf0001)) == expected


def test_export_stream_restart_is_exactly_once(spark, sf0001):
    from tillsight.sources import export_csv

    lines = tables.export_lines(spark, sf0001)
    landing = tempfile.mkdtemp(prefix="exports-")
    work = tempfile.mkdtemp(prefix="export-stream-")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first, rest = files[:1], files[1:]
    # The first file arrives twice at once, and once more in a later batch.
    _land(spark, lines.filter(F.col("file_name").isin(first)), landing, "a")
    _land(spark, lines.filter(F.col("file_name").isin(first)), landing, "a-copy")

    def run():
        src = streams.read_stream(spark, f"{landing}/*", tables.EXPORT_LINE_SCHEMA)
        return streams.ingest_exports(src, f"{work}/parsed", f"{work}/ck")

    run()
    if rest:
        _land(spark, lines.filter(F.col("file_name").isin(rest)), landing, "b")
    _land(spark, lines.filter(F.col("file_name").isin(first)), landing, "a-again")
    got, bad = run()
    assert _rows(bad) == _rows(export_csv.export_line_errors(lines))
    expected = export_csv.load_export_files(lines)
    assert got.count() == expected.count()
    assert _rows(got) == _rows(expected)
