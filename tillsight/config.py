"""Business rules and default thresholds of the customer analytics chain.

Every job takes these as parameters; the defaults below are the values the
analysis was designed around.
"""

from __future__ import annotations

from dataclasses import dataclass

# Stock codes that are postage, fees, discounts or manual adjustments rather
# than products. Matching is exact and case-sensitive.
NON_PRODUCT_CODES = (
    "POST", "DOT", "M", "C2", "D", "ADJUST", "ADJUST2",
    "BANK CHARGES", "CRUK", "TEST001", "TEST002",
)

# Named RFM segment for each (recency score, combined frequency-monetary score).
SEGMENT_RULES = {
    (5, 1): "Promising", (5, 2): "Potential Loyalist", (5, 3): "Loyal Customers",
    (5, 4): "Champions", (5, 5): "Champions",
    (4, 1): "New Customers", (4, 2): "Potential Loyalist", (4, 3): "Loyal Customers",
    (4, 4): "Loyal Customers", (4, 5): "Champions",
    (3, 1): "About To Sleep", (3, 2): "Need Attention", (3, 3): "Loyal Customers",
    (3, 4): "Loyal Customers", (3, 5): "Loyal Customers",
    (2, 1): "Hibernating", (2, 2): "Hibernating", (2, 3): "At Risk",
    (2, 4): "At Risk", (2, 5): "Can't Lose Them",
    (1, 1): "Lost", (1, 2): "Hibernating", (1, 3): "At Risk",
    (1, 4): "At Risk", (1, 5): "Can't Lose Them",
}
UNCLASSIFIED = "Unclassified"

# The seven churn-model features, in model order.
CHURN_FEATURES = (
    "recency", "frequency", "monetary", "tenure_days",
    "n_unique_products", "avg_order_value", "return_rate",
)

# Tier labels for relative thirds, lowest first.
TIER_LABELS = ("Low", "Medium", "High")


@dataclass(frozen=True)
class Thresholds:
    """Screening, labelling and modelling defaults."""

    wholesale_units_per_invoice: int = 1000
    inactive_after_days: int = 90
    holdout_days: int = 90
    min_history_days: int = 30
    n_clusters: int = 4
    cluster_starts: int = 10
    seed: int = 42
    test_fraction: float = 0.2
    boosted_trees: int = 200
    boosted_depth: int = 4
    boosted_learning_rate: float = 0.05
    logistic_max_iter: int = 1000


DEFAULTS = Thresholds()
