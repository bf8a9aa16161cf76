"""Raw CSV export files: Latin-1 text, quoting and float-written customer ids.

The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from tillsight.plans import cleaning
from tillsight.sources.raw_csv import read_invoice_csv

TEXT = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country\n"
    '1001,A1,"MUG, £2 ""SPECIAL""",6,2011-01-10 10:00:00,2.5,13085.0,United Kingdom\n'
    "C1002,A1,MUG,-2,2011-03-01 09:00:00,2.5,13085.0,United Kingdom\n"
    "1003,POST,POSTAGE,1,2011-03-02 09:00:00,18,,France\n"
    "1004,B2, padded ,3,2011-03-02 09:00:00,0.001,NA,France\n"
    "1005,B2,BAD DATE,3,2011-02-30 09:00:00,1,12.0,France\n"
)


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="raw-csv-")
    with open(f"{folder}/export.csv", "wb") as f:
        f.write(text.encode("latin-1"))
    return folder


def test_reads_latin1_quotes_and_float_ids(spark):
    rows = sorted(read_invoice_csv(spark, _write(TEXT)).collect(), key=lambda r: r.invoice)
    assert [r.invoice for r in rows] == ["1001", "1003", "1004", "1005", "C1002"]
    first = rows[0]
    assert first.description == 'MUG, £2 "SPECIAL"'
    assert first.customer_id == 13085 and first.quantity == 6
    assert first.invoice_ts == dt.datetime(2011, 1, 10, 10, 0)
    assert first.price == Decimal("2.500")
    assert rows[1].customer_id is None and rows[2].customer_id is None
    assert rows[2].description == " padded "
    assert rows[2].price == Decimal("0.001")
    assert rows[3].invoice_ts is None


def test_raw_csv_feeds_cleaning(spark):
    clean = cleaning.clean_transactions(read_invoice_csv(spark, _write(TEXT)))
    got = sorted((r.invoice, r.is_cancellation, r.line_total) for r in clean.collect())
    assert got == [("1001", False, Decimal("15.000")), ("1005", False, Decimal("3.000")),
                   ("C1002", True, Decimal("-5.000"))]
