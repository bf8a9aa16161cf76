"""Cleaning of raw invoice lines and the audit of what each rule removes.

Rules, in order: drop lines without a customer, keep one copy of rows equal
in all eight columns, drop lines whose price is missing or not positive, drop
fee and adjustment codes. Cancellations stay and net against purchases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import NON_PRODUCT_CODES
from tillsight.functions.columns import is_cancellation, is_non_product, line_total
from tillsight.operators.ranking import partitions_for
from tillsight.sources.tables import INVOICE_LINE_COLUMNS

AUDIT_STEPS = ("raw", "missing_customer", "duplicate", "nonpositive_price", "non_product_code")

#: Lines that a task compares at once to find the repeated ones: as few as this while the
#: table is small, and never more than fit its memory.
LINES_PER_PARTITION = 250_000
MOST_LINES_PER_PARTITION = 3_000_000
#: Up to so many partitions (``spark.shuffle.sort.bypassMergeThreshold``) a shuffle writes
#: rows as they come. For more, each task sorts all lines it reads, and spills them.
UNSORTED_PARTITIONS = 200


def keeps_line(codes=NON_PRODUCT_CODES):
    """Row-level rules of cleaning (everything but the de-duplication).

    Written in forms the Parquet reader accepts as pushed filters: a null
    price fails ``price > 0`` in a filter, and a null stock code is kept.
    """
    return (F.col("customer_id").isNotNull()
            & (F.col("price") > 0)
            & (F.col("stock_code").isNull() | ~F.col("stock_code").isin(list(codes))))


def with_line_measures(lines: DataFrame) -> DataFrame:
    """Add is_cancellation and the signed line total."""
    return lines.select(*INVOICE_LINE_COLUMNS,
                        is_cancellation("invoice").alias("is_cancellation"),
                        line_total().alias("line_total"))


def line_partitions(rows: int) -> int:
    """Partitions in which to look for repeated lines."""
    return max(min(partitions_for(rows, LINES_PER_PARTITION), UNSORTED_PARTITIONS),
               partitions_for(rows, MOST_LINES_PER_PARTITION))


def by_invoice(lines: DataFrame, rows: int) -> DataFrame:
    """Lines with each invoice in one partition, so that equal lines meet there.

    Hardly any line is repeated. Looking for repeats before the shuffle would keep
    nearly all lines of a large file in one task's memory, and spill them. An
    invoice's lines stay neighbours, which compresses well, and totals by invoice
    need no further shuffle.
    """
    return lines.repartition(line_partitions(rows), "invoice")


def by_time(lines: DataFrame, rows: int) -> DataFrame:
    """Like ``by_invoice``, with the lines of a short time in each partition, for
    tables that are stored by month: a task then writes one file or two."""
    return lines.repartitionByRange(partitions_for(rows, LINES_PER_PARTITION), "invoice_ts", "invoice")


def clean_transactions(raw: DataFrame, codes=NON_PRODUCT_CODES, spread=by_invoice) -> DataFrame:
    """Clean lines: one row per distinct surviving raw row, plus measures.

    Row filters commute with de-duplication, so they run first and shrink the
    de-duplication shuffle, for which ``spread`` puts equal lines together.
    """
    kept = raw.select(*INVOICE_LINE_COLUMNS).filter(keeps_line(codes))
    return with_line_measures(spread(kept, raw.count()).dropDuplicates(
        list(INVOICE_LINE_COLUMNS)))


def anonymous_share(raw: DataFrame) -> DataFrame:
    """Lines and signed revenue without a customer, over all raw rows."""
    revenue = F.coalesce(line_total(), F.lit(0).cast("decimal(38,3)"))
    anonymous = F.col("customer_id").isNull()
    totals = raw.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(anonymous).alias("anonymous_lines"),
        F.sum(revenue).cast("decimal(38,3)").alias("total_revenue"),
        F.coalesce(F.sum(F.when(anonymous, revenue)),
                   F.lit(0)).cast("decimal(38,3)").alias("anonymous_revenue"),
    )
    return totals.select(
        "total_lines", "anonymous_lines",
        F.try_divide(F.col("anonymous_lines").cast("double"),
                     F.col("total_lines").cast("double")).alias("anonymous_line_share"),
        "total_revenue", "anonymous_revenue",
        F.when(F.col("total_revenue") != 0,
               F.col("anonymous_revenue").cast("double")
               / F.col("total_revenue").cast("double")).alias("anonymous_revenue_share"),
    )


def dedupe_lines(raw: DataFrame) -> DataFrame:
    """Distinct lines of known customers with the number of copies of each."""
    return (raw.select(*INVOICE_LINE_COLUMNS)
            .filter(F.col("customer_id").isNotNull())
            .groupBy(*INVOICE_LINE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies")))


def line_groups(raw: DataFrame, codes=NON_PRODUCT_CODES) -> DataFrame:
    """Distinct raw rows with their number of copies and the first cleaning
    rule that removes them: 1 missing customer, 3 price, 4 fee code, 5 kept.

    One shuffle, by invoice. Both the clean lines and the audit can be
    read off this table, so a pipeline that needs both shuffles the raw
    lines once.
    """
    return (
        by_invoice(raw.select(*INVOICE_LINE_COLUMNS), raw.count())
        .groupBy(*INVOICE_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("fails_at",
                    F.when(F.col("customer_id").isNull(), 1)
                    .when(~F.coalesce(F.col("price") > 0, F.lit(False)), 3)
                    .when(is_non_product("stock_code", codes), 4)
                    .otherwise(5))
    )


def clean_from_groups(groups: DataFrame) -> DataFrame:
    """Clean lines from ``line_groups``: the distinct rows no rule removes."""
    return with_line_measures(groups.filter(F.col("fails_at") == 5))


def audit_from_groups(groups: DataFrame) -> DataFrame:
    """Rows removed by each rule in order, and rows, customers, invoices left.

    A customer or invoice is still present after step s when one of its
    distinct rows survives past s, i.e. its largest tag exceeds s.
    """
    copies = F.col("copies")
    fails = F.col("fails_at")
    rows = groups.agg(
        F.sum(copies).alias("raw_rows"),
        F.coalesce(F.sum(F.when(fails == 1, copies)), F.lit(0)).alias("r1"),
        F.coalesce(F.sum(F.when(fails > 1, copies - 1)), F.lit(0)).alias("r2"),
        F.count_if(fails == 3).alias("r3"),
        F.count_if(fails == 4).alias("r4"),
    )
    per_customer = (groups.filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.max("fails_at").alias("lvl")))
    per_invoice = groups.groupBy("invoice").agg(F.max("fails_at").alias("lvl"))

    def presence(df: DataFrame, prefix: str) -> DataFrame:
        return df.agg(*[F.count_if(F.col("lvl") > s).alias(f"{prefix}{s}") for s in range(5)])

    # Three one-row aggregates side by side.
    wide = rows.crossJoin(presence(per_customer, "c")).crossJoin(presence(per_invoice, "i"))
    removed = [F.lit(0).cast("long"), F.col("r1"), F.col("r2"), F.col("r3"), F.col("r4")]
    entries = []
    left = F.col("raw_rows")
    for s, name in enumerate(AUDIT_STEPS):
        left = left - removed[s] if s else left
        entries.append(F.struct(
            F.lit(s).alias("step_order"), F.lit(name).alias("step"),
            removed[s].cast("long").alias("rows_removed"), left.cast("long").alias("rows_left"),
            F.col(f"c{s}").cast("long").alias("customers_left"),
            F.col(f"i{s}").cast("long").alias("invoices_left")))
    return wide.select(F.inline(F.array(*entries)))


def cleaning_audit(raw: DataFrame, codes=NON_PRODUCT_CODES) -> DataFrame:
    """Rows removed by each cleaning rule in order, and what is left after each.

    Raw rows are grouped once by all eight columns; all three aggregates
    read the same grouped exchange.
    """
    return audit_from_groups(line_groups(raw, codes))


# The expected results as SQL (DuckDB dialect) over the raw table ``invoice_lines``: an
# independent statement of what the functions above return, used by tests.

FEE_CODES_SQL = ", ".join(f"'{c}'" for c in NON_PRODUCT_CODES)
RAW_COLUMNS_SQL = ", ".join(INVOICE_LINE_COLUMNS)

CLEAN_TRANSACTIONS_SQL = f"""
SELECT {RAW_COLUMNS_SQL},
       coalesce(starts_with(invoice, 'C'), false) AS is_cancellation,
       CAST(CAST(quantity AS DECIMAL(18,0)) * price AS DECIMAL(38,3)) AS line_total
FROM (SELECT DISTINCT {RAW_COLUMNS_SQL} FROM invoice_lines
      WHERE customer_id IS NOT NULL AND price > 0
        AND (stock_code IS NULL OR stock_code NOT IN ({FEE_CODES_SQL})))
"""

ANONYMOUS_SHARE_SQL = """
WITH t AS (
  SELECT count(*) AS total_lines,
         count(*) FILTER (WHERE customer_id IS NULL) AS anonymous_lines,
         CAST(coalesce(sum(CAST(quantity AS DECIMAL(18,0)) * price), 0) AS DECIMAL(38,3)) AS total_revenue,
         CAST(coalesce(sum(CAST(quantity AS DECIMAL(18,0)) * price) FILTER (WHERE customer_id IS NULL), 0)
              AS DECIMAL(38,3)) AS anonymous_revenue
  FROM invoice_lines)
SELECT total_lines, anonymous_lines, anonymous_lines / total_lines AS anonymous_line_share,
       total_revenue, anonymous_revenue,
       CASE WHEN total_revenue <> 0 THEN CAST(anonymous_revenue AS DOUBLE) / CAST(total_revenue AS DOUBLE) END
         AS anonymous_revenue_share
FROM t
"""

DEDUPE_LINES_SQL = f"""
SELECT {RAW_COLUMNS_SQL}, count(*) AS copies
FROM invoice_lines WHERE customer_id IS NOT NULL
GROUP BY {RAW_COLUMNS_SQL}
"""

CLEANING_AUDIT_SQL = f"""
WITH s0 AS (SELECT * FROM invoice_lines),
s1 AS (SELECT * FROM s0 WHERE customer_id IS NOT NULL),
s2 AS (SELECT DISTINCT * FROM s1),
s3 AS (SELECT * FROM s2 WHERE price > 0),
s4 AS (SELECT * FROM s3 WHERE stock_code IS NULL OR stock_code NOT IN ({FEE_CODES_SQL})),
stats AS (
  SELECT 0 AS step_order, 'raw' AS step, count(*) AS rows_left,
         count(DISTINCT customer_id) AS customers_left, count(DISTINCT invoice) AS invoices_left FROM s0
  UNION ALL SELECT 1, 'missing_customer', count(*), count(DISTINCT customer_id), count(DISTINCT invoice) FROM s1
  UNION ALL SELECT 2, 'duplicate', count(*), count(DISTINCT customer_id), count(DISTINCT invoice) FROM s2
  UNION ALL SELECT 3, 'nonpositive_price', count(*), count(DISTINCT customer_id), count(DISTINCT invoice) FROM s3
  UNION ALL SELECT 4, 'non_product_code', count(*), count(DISTINCT customer_id), count(DISTINCT invoice) FROM s4)
SELECT CAST(step_order AS INTEGER) AS step_order, step,
       coalesce(lag(rows_left) OVER (ORDER BY step_order) - rows_left, 0) AS rows_removed,
       rows_left, customers_left, invoices_left
FROM stats
"""
