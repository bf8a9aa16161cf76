"""Products that go together: in one basket, and among one customer's purchases.

Both reports count sales only: lines of retail customers with a product code and
more than no units that are no cancellation. Amounts and repeats don't matter.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.pairs import pair_counts
from tillsight.operators.ranking import global_row_number, materialize
from tillsight.plans.screening import SCREENING_CTES_SQL

MIN_SHARE = 0.001
OFFERS = 5

#: Customers and products are scored in blocks of at most about these sizes.
PRODUCTS_PER_BLOCK = 512
CUSTOMERS_PER_BLOCK = 100_000
PURCHASES_PER_BLOCK = 10_000_000
CUSTOMERS_AT_ONCE = 5_000


def _sales(lines: DataFrame, by: str) -> DataFrame:
    """The product of each sale, with the invoice or customer that bought it."""
    return lines.where(
        F.col("stock_code").isNotNull() & ~F.col("is_cancellation") & (F.col("quantity") > 0)
    ).select(by, "stock_code")


def _numbered(products: DataFrame) -> DataFrame:
    """Products with an integer item that follows the order of their codes."""
    return global_row_number(products, ["stock_code"], "item").withColumn("item", F.col("item").cast("int"))


def bought_together(lines: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Pairs of products that share at least min_share of all baskets (invoices).

    a_to_b is the share of baskets with a that also hold b; a lift above 1 means
    more often together than chance. Only products that reach min_share by
    themselves are paired: at most the mean basket size / min_share of them,
    however many baskets there are.
    """
    sold = materialize(_sales(lines, "invoice").distinct())
    total = sold.select("invoice").distinct().count()
    common = _numbered(sold.groupBy("stock_code").agg(F.count(F.lit(1)).alias("held_by")).where(
        F.col("held_by") / F.lit(total) >= min_share))
    pairs = pair_counts(sold.join(common, "stock_code").select("invoice", "item"), "invoice", "item").where(
        F.col("together") / F.lit(total) >= min_share)
    for side in "ab":
        pairs = pairs.join(common.select(
            F.col("item").alias(side), F.col("stock_code").alias(f"stock_code_{side}"),
            F.col("held_by").alias(f"with_{side}")), side)
    together = F.col("together")
    return pairs.select(
        "stock_code_a", "stock_code_b", together.alias("baskets"),
        (together / F.col("with_a")).alias("a_to_b"), (together / F.col("with_b")).alias("b_to_a"),
        (together.cast("double") * total / (F.col("with_a").cast("double") * F.col("with_b"))).alias("lift"))


def _best_offers(k: int):
    """Scores of a block of customers for a block of products; the k best of each customer."""

    def best(bought: pd.DataFrame, likeness: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"customer_id": [], "item": [], "score": []})]
        likeness = likeness.sort_values("offered")
        offered = likeness["offered"].to_numpy()
        last = max((x.max() for column in (bought["items"], likeness["known"]) for x in column), default=0)
        of_item = np.zeros(1 + last)
        for start in range(0, len(bought) if len(offered) else 0, CUSTOMERS_AT_ONCE):
            some = bought.iloc[start:start + CUSTOMERS_AT_ONCE]
            sizes = some["items"].map(len).to_numpy()
            item, begins = np.concatenate(some["items"].to_list()), np.cumsum(sizes) - sizes
            scores = np.empty((len(some), len(offered)))
            for column, (known, weight) in enumerate(zip(likeness["known"], likeness["likeness"])):
                of_item[known] = weight
                scores[:, column] = np.add.reduceat(of_item[item], begins)
                of_item[known] = 0
            place = np.minimum(np.searchsorted(offered, item), len(offered) - 1)
            owned = offered[place] == item
            scores[np.repeat(np.arange(len(some)), sizes)[owned], place[owned]] = 0
            order = np.argsort(-scores, axis=1, kind="stable")[:, :k]  # ties stay in code order
            top = np.take_along_axis(scores, order, 1)
            r, c = np.nonzero(top > 0)
            found.append(pd.DataFrame({"customer_id": some["customer_id"].to_numpy()[r],
                                       "item": offered[order[r, c]], "score": top[r, c]}))
        return pd.concat(found[1:] or found)

    return best


def personal_offers(lines: DataFrame, k: int = OFFERS) -> DataFrame:
    """The k products each customer never bought that are most like what it bought.

    Two products are alike by the cosine of their buyers: customers who bought both /
    root of (buyers of one x buyers of the other). A product's score is its summed
    likeness to all that the customer bought. Customers without a product above 0
    have no row.

    Blocks of customers meet blocks of products, each pair of blocks in one task,
    so no task sees all customers or the likeness of all products. A customer's
    purchases travel as one list of numbers, and so does a product's likeness.
    """
    sales = _sales(lines, "customer_id")
    codes = _numbered(sales.select("stock_code").distinct())
    listed = materialize(sales.join(codes, "stock_code").select("customer_id", "item").distinct().groupBy(
        "customer_id").agg(F.collect_list("item").alias("items")))
    bought = listed.select("customer_id", F.explode("items").alias("item"))
    buyers = materialize(bought.groupBy("item").agg(F.count(F.lit(1)).alias("buyers")))
    purchases, customers, last = listed.agg(
        F.sum(F.size("items")), F.count(F.lit(1)), F.max(F.array_max("items"))).first()
    groups = 1 + max((purchases or 0) // PURCHASES_PER_BLOCK, customers // CUSTOMERS_PER_BLOCK)
    blocks = 1 + (last or 0) // PRODUCTS_PER_BLOCK

    pairs = pair_counts(bought, "customer_id", "item")
    for side in "ab":
        pairs = pairs.join(buyers.select(F.col("item").alias(side), F.col("buyers").alias(f"of_{side}")), side)
    likeness = pairs.withColumn(
        "likeness", F.col("together") / F.sqrt(F.col("of_a").cast("double") * F.col("of_b"))).select(
        "likeness", F.inline(F.array(F.struct(F.col("a").alias("known"), F.col("b").alias("offered")),
                                     F.struct(F.col("b").alias("known"), F.col("a").alias("offered"))))).groupBy(
        "offered").agg(F.collect_list(F.struct("known", "likeness")).alias("alike")).select(
        "offered", F.col("alike.known").alias("known"), F.col("alike.likeness").alias("likeness"))
    customer_blocks = listed.select(
        "*", F.pmod(F.xxhash64("customer_id"), F.lit(groups)).cast("int").alias("customers"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("products")).groupBy("customers", "products")
    product_blocks = likeness.select(
        "*", F.floor(F.col("offered") / PRODUCTS_PER_BLOCK).cast("int").alias("products"),
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("customers")).groupBy("customers", "products")
    scored = customer_blocks.cogroup(product_blocks).applyInPandas(
        _best_offers(k), "customer_id long, item int, score double")
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "item")
    return scored.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).join(
        codes, "item").select("customer_id", "position", "stock_code", "score")


# Expected results as SQL (DuckDB dialect) over ``invoice_lines``, used by tests.

BOUGHT_TOGETHER_SQL = f"""
WITH {SCREENING_CTES_SQL},
sold AS (SELECT DISTINCT invoice, stock_code FROM retail_lines
         WHERE stock_code IS NOT NULL AND NOT is_cancellation AND quantity > 0),
total AS (SELECT count(DISTINCT invoice) AS n FROM sold),
held AS (SELECT stock_code, count(*) AS n FROM sold GROUP BY stock_code),
pairs AS (SELECT a.stock_code AS a, b.stock_code AS b, count(*) AS n
          FROM sold a JOIN sold b ON a.invoice = b.invoice AND a.stock_code < b.stock_code GROUP BY ALL)
SELECT a AS stock_code_a, b AS stock_code_b, pairs.n AS baskets, pairs.n / x.n AS a_to_b,
       pairs.n / y.n AS b_to_a, pairs.n * total.n / (x.n * y.n) AS lift
FROM pairs JOIN held x ON a = x.stock_code JOIN held y ON b = y.stock_code CROSS JOIN total
WHERE pairs.n / total.n >= {MIN_SHARE}
"""

PERSONAL_OFFERS_SQL = f"""
WITH {SCREENING_CTES_SQL},
sold AS (SELECT DISTINCT customer_id, stock_code FROM retail_lines
         WHERE stock_code IS NOT NULL AND NOT is_cancellation AND quantity > 0),
held AS (SELECT stock_code, count(*) AS n FROM sold GROUP BY stock_code),
likeness AS (SELECT a.stock_code AS a, b.stock_code AS b, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS w
             FROM sold a JOIN sold b ON a.customer_id = b.customer_id AND a.stock_code <> b.stock_code
             JOIN held x ON a.stock_code = x.stock_code JOIN held y ON b.stock_code = y.stock_code
             GROUP BY ALL),
scores AS (SELECT customer_id, b AS stock_code, sum(w) AS score
           FROM sold JOIN likeness ON stock_code = a GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                                        ORDER BY round(score, 10) DESC, stock_code) AS position
           FROM scores ANTI JOIN sold USING (customer_id, stock_code))
SELECT customer_id, CAST(position AS INT) AS position, stock_code, score
FROM ranked WHERE position <= {OFFERS}
"""
