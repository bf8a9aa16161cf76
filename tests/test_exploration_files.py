"""Gap analyses, approximate reports, CSV and export parsing."""

from __future__ import annotations

import csv
import datetime as dt
import re

import duckdb
import pytest

from pyspark.sql import functions as F

from compare import assert_same_rows, duck_rows
from tillsight import jobs
from tillsight.plans import cleaning, exploration, files, screening


@pytest.mark.parametrize("job,sql", [
    (jobs.repurchase_gaps, exploration.REPURCHASE_GAPS_SQL),
    (jobs.repurchase_gap_histogram, exploration.REPURCHASE_GAP_HISTOGRAM_SQL),
], ids=["repurchase_gaps", "repurchase_gap_histogram"])
def test_gaps_match_expected_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_approx_gap_percentiles_rank_error(spark, sf001):
    _, gaps = duck_rows(exploration.REPURCHASE_GAPS_SQL.replace(
        "SELECT count(*) AS gaps, quantile_cont(g, 0.5) AS p50, quantile_cont(g, 0.75) AS p75,\n"
        "       quantile_cont(g, 0.9) AS p90\nFROM gaps", "SELECT g FROM gaps ORDER BY g"), sf001)
    values = [g[0] for g in gaps]
    m = len(values)
    rows = jobs.approx_repurchase_gap_percentiles(spark, sf001).orderBy("p").collect()
    last = None
    for r in rows:
        assert r.gaps == m
        lo = sum(v < r.value for v in values)
        hi = sum(v <= r.value for v in values)
        target = r.p * m
        assert lo - 0.01 * m <= target <= hi + 0.01 * m
        assert last is None or r.value >= last
        last = r.value


def test_approx_distinct_customers_bounds(spark, sf001):
    exact = dict(duck_rows(f"""
        WITH c AS ({cleaning.CLEAN_TRANSACTIONS_SQL})
        SELECT last_day(invoice_ts) AS m, count(DISTINCT customer_id) FROM c GROUP BY 1""",
                           sf001)[1])
    got = {r.month_end: r.approx_customers
           for r in jobs.approx_distinct_customers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        if n < 100:
            assert got[m] == n
        assert abs(got[m] - n) <= 0.02 * n


def test_approx_clv_percentiles_rank_error(spark, sf001):
    values = sorted(r.historical_clv for r in jobs.estimate_clv(spark, sf001).collect())
    n = len(values)
    last = None
    for r in jobs.approx_clv_percentiles(spark, sf001).orderBy("p").collect():
        assert r.value in values
        lo = sum(v < r.value for v in values)
        hi = sum(v <= r.value for v in values)
        assert lo - 0.01 * n <= r.p * n <= hi + 0.01 * n
        assert last is None or r.value >= last
        last = r.value


def test_csv_round_trip_is_lossless(spark, sf001):
    assert_same_rows(jobs.csv_round_trip(spark, sf001), screening.RETAIL_TRANSACTIONS_SQL, sf001)


def test_csv_files_stay_small_enough_for_one_task(spark, sf0001, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "LINES_PER_FILE", 1_000)
    lines = jobs.clean_transactions(spark, sf0001).coalesce(1)
    back = files.csv_round_trip(lines, str(tmp_path / "csv"))
    sizes = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == lines.count() > 1_000 and max(sizes) <= 1_000


def test_clean_and_screen_rerun_replaces_outputs(spark, sf001):
    first = jobs.clean_and_screen(spark, sf001)
    second = jobs.clean_and_screen(spark, sf001)
    assert first.count() == second.count()
    assert_same_rows(second, screening.RETAIL_TRANSACTIONS_SQL, sf001)


def _python_parse(line: str):
    """Brute-force check: Python's csv module plus the validation rules."""
    fields = next(csv.reader([line])) if line else [""]
    if len(fields) != 8 or fields[0] == "" or not re.fullmatch(r"-?\d+", fields[3]):
        return None
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", fields[4]):
        return None
    try:
        ts = dt.datetime.strptime(fields[4], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if fields[5] and not re.fullmatch(r"-?\d+(\.\d{1,3})?", fields[5]):
        return None
    if fields[6] not in ("", "NA") and not re.fullmatch(r"\d+(\.0)?", fields[6]):
        return None
    cust = None if fields[6] in ("", "NA") else int(fields[6].split(".")[0])
    return (fields[0], fields[1] or None, fields[2] or None, int(fields[3]), ts,
            fields[5] or None, cust, fields[7] or None)


def test_export_parsing_matches_python_csv(spark, sf001):
    rows = duckdb.sql(
        f"SELECT file_name, line_no, line FROM '{sf001}/export_lines.parquet'").fetchall()
    valid = {r.file_name + str(r.line_no): r for r in jobs.load_export_files(spark, sf001).collect()}
    errors = {r.file_name + str(r.line_no) for r in jobs.export_line_errors(spark, sf001).collect()}
    for fn, no, line in rows:
        key = fn + str(no)
        if no == 1:
            assert key not in valid and key not in errors
            continue
        expected = _python_parse(line)
        if expected is None:
            assert key in errors and key not in valid, line
        else:
            got = valid[key]
            assert key not in errors
            price = None if got.price is None else got.price.normalize()
            exp_price = None if expected[5] is None else type(got.price)(expected[5]).normalize()
            assert (got.invoice, got.stock_code, got.description, got.quantity, got.invoice_ts,
                    got.customer_id, got.country) == expected[:5] + expected[6:], line
            assert price == exp_price
