"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.config import NON_PRODUCT_CODES, SEGMENT_RULES, UNCLASSIFIED


def is_cancellation(invoice: str | Column = "invoice") -> Column:
    """True when the invoice number starts with an upper-case C."""
    col = F.col(invoice) if isinstance(invoice, str) else invoice
    return F.coalesce(col.startswith("C"), F.lit(False))


def line_total(quantity: str = "quantity", price: str = "price") -> Column:
    """Signed quantity times unit price, exact to three decimals."""
    return (F.col(quantity).cast("decimal(20,0)") * F.col(price)).cast("decimal(38,3)")


def is_non_product(stock_code: str = "stock_code", codes=NON_PRODUCT_CODES) -> Column:
    """True for fee and adjustment codes; a null code is a product."""
    return F.coalesce(F.col(stock_code).isin(list(codes)), F.lit(False))


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed 24-hour periods from start to end, rounded down."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("DAY", s, e)


def month_end(ts: str | Column = "invoice_ts") -> Column:
    """Calendar month of a timestamp, labelled by its last day."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.last_day(c)


def quantile_bucket(rank: str | Column, n: str | Column, k: int) -> Column:
    """Bucket 1..k of rank r among n rows: max(1, ceil(k(r-1)/(n-1))), 1 when n = 1.

    Integer arithmetic, so it agrees exactly with interpolated equal-count
    quantile edges and right-closed bins.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    m = F.col(n) if isinstance(n, str) else n
    r = r.cast("long")
    m = m.cast("long")
    raw = F.floor(((r - 1) * k + m - 2) / (m - 1)).cast("int")
    return F.when(m <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw))


def half_even_mean(a: str | Column, b: str | Column) -> Column:
    """(a + b) / 2 rounded half to even, as an integer."""
    x = F.col(a) if isinstance(a, str) else a
    y = F.col(b) if isinstance(b, str) else b
    return F.bround((x + y).cast("double") / 2.0, 0).cast("int")


def segment_name(r_score: str = "r_score", fm_score: str = "fm_score",
                 rules: dict | None = None) -> Column:
    """Named segment of an (R, FM) pair, Unclassified when the rules have no cell."""
    rules = SEGMENT_RULES if rules is None else rules
    lookup = F.create_map(*chain.from_iterable(
        (F.lit(r * 10 + fm), F.lit(name)) for (r, fm), name in sorted(rules.items())))
    key = F.col(r_score) * 10 + F.col(fm_score)
    return F.coalesce(F.try_element_at(lookup, key), F.lit(UNCLASSIFIED))


def tier_label(tier: str | Column, labels=("Low", "Medium", "High")) -> Column:
    """Map tier numbers 1..3 to their labels."""
    t = F.col(tier) if isinstance(tier, str) else tier
    expr = F.when(t == 1, F.lit(labels[0]))
    for i, label in enumerate(labels[1:], start=2):
        expr = expr.when(t == i, F.lit(label))
    return expr


def rounded_mean(column: str, places: int) -> Column:
    """Aggregate: the exact mean of a number with up to three decimals, rounded
    once, half to even.

    The sum is a whole number of thousandths, so twice the remainder of its
    division tells exactly on which side of the half the mean lies.
    """
    total = (F.sum(F.col(column).cast("decimal(38,3)")) * 1000).cast("decimal(38,0)")
    unit = F.nullif(F.count(column), F.lit(0)) * F.lit(10 ** (3 - places))
    whole = F.call_function("div", F.abs(total), unit)
    rest = 2 * (F.abs(total) - whole * unit)
    up = (rest > unit) | ((rest == unit) & (whole % 2 == 1))
    return (F.sign(total) * (whole + up.cast("int")) / F.lit(10 ** places)).cast("double")
