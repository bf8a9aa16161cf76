"""Risk and value tiers, the recommended action and the risk-by-value reports.

Tiers are relative thirds: the position of a customer by value (ties broken
by customer id) is cut into three buckets of sizes that differ by at most
one. Actions come from a nine-row rule table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.config import TIER_LABELS
from tillsight.functions.columns import quantile_bucket, rounded_mean, tier_label
from tillsight.operators.ranking import global_row_number, partitions_for

ACTION_COLUMNS = ("churn_probability", "risk_tier", "value_tier", "recommended_action")


def tier(df: DataFrame, value: str, name: str, n: int) -> DataFrame:
    """Add ``name`` = Low/Medium/High third of value, ties by customer id."""
    numbered = global_row_number(df, [value, "customer_id"], "__pos", partitions_for(n))
    return numbered.withColumn(
        name, tier_label(quantile_bucket("__pos", F.lit(n), 3), TIER_LABELS)).drop("__pos")


def attach_tiers(customers: DataFrame, n: int, risk: str = "churn_probability",
                 value: str = "historical_clv") -> DataFrame:
    return tier(tier(customers, risk, "risk_tier", n), value, "value_tier", n)


def attach_action(tiered: DataFrame, rules: DataFrame) -> DataFrame:
    """Look up the action for each (risk_tier, value_tier).

    The rule table has one row per tier pair (nine rows), so broadcasting it
    is safe whatever the number of customers.
    """
    lookup = rules.select("risk_tier", "value_tier",
                          F.col("action").alias("recommended_action")).dropDuplicates(
        ["risk_tier", "value_tier"])
    return tiered.join(F.broadcast(lookup), ["risk_tier", "value_tier"], "left")


def tier_grid(spark) -> DataFrame:
    """The nine (risk_tier, value_tier) cells."""
    return spark.createDataFrame(
        [(r, v) for r in TIER_LABELS for v in TIER_LABELS], "risk_tier string, value_tier string")


def _cells(tiered: DataFrame) -> DataFrame:
    return tiered.groupBy("risk_tier", "value_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        rounded_mean("historical_clv", 0).alias("avg_clv"))


def _grid_order(df: DataFrame) -> DataFrame:
    order = {label: i for i, label in enumerate(TIER_LABELS)}
    rank = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    return df.orderBy(rank[F.col("risk_tier")], rank[F.col("value_tier")])


def risk_value_counts(tiered: DataFrame) -> DataFrame:
    cells = _cells(tiered)
    grid = tier_grid(tiered.sparkSession)
    return _grid_order(grid.join(cells, ["risk_tier", "value_tier"], "left").select(
        "risk_tier", "value_tier",
        F.coalesce(F.col("customers"), F.lit(0)).cast("long").alias("customers")))


def risk_value_avg_clv(tiered: DataFrame) -> DataFrame:
    cells = _cells(tiered)
    grid = tier_grid(tiered.sparkSession)
    return _grid_order(grid.join(cells, ["risk_tier", "value_tier"], "left").select(
        "risk_tier", "value_tier", "avg_clv"))


def risk_value_labels(tiered: DataFrame) -> DataFrame:
    """'<n> customers (avg CLV £<x>)' with x a whole number followed by .0."""
    cells = _cells(tiered)
    grid = tier_grid(tiered.sparkSession)
    joined = grid.join(cells, ["risk_tier", "value_tier"], "left")
    n = F.coalesce(F.col("customers"), F.lit(0)).cast("long")
    x = F.when(F.col("avg_clv").isNull(), F.lit("nan")).otherwise(
        F.concat(F.col("avg_clv").cast("decimal(38,0)").cast("string"), F.lit(".0")))
    return _grid_order(joined.select(
        "risk_tier", "value_tier",
        F.concat(n.cast("string"), F.lit(" customers (avg CLV £"), x, F.lit(")"))
        .alias("label")))


def action_summary(tiered_with_action: DataFrame) -> DataFrame:
    cells = tiered_with_action.groupBy("risk_tier", "value_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        rounded_mean("historical_clv", 0).alias("avg_clv"),
        F.min("recommended_action").alias("recommended_action"))
    return _grid_order(cells)


def action_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Tiers and action of every customer in either action table, side by side."""
    old = before.select("customer_id", F.col("risk_tier").alias("risk_tier_before"),
                        F.col("value_tier").alias("value_tier_before"),
                        F.col("recommended_action").alias("action_before"),
                        F.lit(True).alias("__before"))
    new = now.select("customer_id", "risk_tier", "value_tier", "recommended_action",
                     F.lit(True).alias("__now"))
    changed = (F.col("__before").isNull() | F.col("__now").isNull()
               | ~F.col("action_before").eqNullSafe(F.col("recommended_action")))
    return old.join(new, "customer_id", "full").withColumn("is_changed", changed).drop(
        "__before", "__now")


def customer_preview(table: DataFrame, rows: int = 10) -> DataFrame:
    """The rows of the smallest customer ids: a top-k report."""
    return (table.select("customer_id", "segment", "historical_clv", "churn_probability",
                         "risk_tier", "value_tier", "recommended_action")
            .orderBy("customer_id").limit(rows))


def customer_lookup(requests: DataFrame, table: DataFrame) -> DataFrame:
    """One row per request; the customer's row when it is in the table.

    Requests repeat customers and many ask for the same large customer, so
    the join is request -> customer (many to one) and its skewed partitions
    are split by adaptive execution; the customer table is broadcast when
    small.
    """
    answers = table.select("customer_id", "segment", "historical_clv", "churn_probability",
                           "risk_tier", "value_tier", "recency", "recommended_action"
                           ).withColumn("found", F.lit(True))
    return requests.select("request_id", "customer_id").join(
        answers, "customer_id", "left").select(
        "request_id", "customer_id", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
        "segment", "historical_clv", "churn_probability", "risk_tier", "value_tier",
        "recency", "recommended_action")
