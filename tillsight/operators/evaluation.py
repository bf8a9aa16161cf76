"""Metrics of a binary churn score: confusion counts, per-class report and the
exact area under the ROC curve. All take any DataFrame with a 0/1 label, a
0/1 prediction and a score, so they serve every model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.ranking import global_row_number


def confusion_matrix(scored: DataFrame, actual: str = "actual",
                     predicted: str = "predicted") -> DataFrame:
    """Four rows (actual, predicted) in {0,1}^2 with customer counts, zeros kept."""
    counts = scored.agg(*[
        F.count_if((F.col(actual) == a) & (F.col(predicted) == p)).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(a).cast("int").alias("actual"), F.lit(p).cast("int").alias("predicted"),
                 F.col(f"c{a}{p}").cast("long").alias("customers"))
        for a in (0, 1) for p in (0, 1)])))


def _div0(num, den):
    """num / den, 0 when den is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(scored: DataFrame, actual: str = "actual",
                          predicted: str = "predicted",
                          names=("Not Churned", "Churned")) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and
    weighted averages; an empty denominator gives 0."""
    c = scored.agg(*[
        F.count_if((F.col(actual) == a) & (F.col(predicted) == p)).alias(f"c{a}{p}")
        for a in (0, 1) for p in (0, 1)])
    cols = {}
    for lab in (0, 1):
        other = 1 - lab
        tp = F.col(f"c{lab}{lab}")
        pred = tp + F.col(f"c{other}{lab}")
        act = tp + F.col(f"c{lab}{other}")
        prec = _div0(tp, pred)
        rec = _div0(tp, act)
        cols[lab] = (prec, rec, _div0(2 * prec * rec, prec + rec), act)
    n = F.col("c00") + F.col("c01") + F.col("c10") + F.col("c11")
    acc = _div0(F.col("c00") + F.col("c11"), n)
    rows = []
    for lab in (0, 1):
        p, r, f, s = cols[lab]
        rows.append(F.struct(F.lit(names[lab]).alias("class"), p.alias("precision"),
                             r.alias("recall"), f.alias("f1"), s.cast("long").alias("support")))
    rows.append(F.struct(F.lit("accuracy").alias("class"), F.lit(None).cast("double")
                         .alias("precision"), F.lit(None).cast("double").alias("recall"),
                         acc.alias("f1"), n.cast("long").alias("support")))
    rows.append(F.struct(F.lit("macro avg").alias("class"),
                         *[((cols[0][i] + cols[1][i]) / 2).alias(k)
                           for i, k in enumerate(("precision", "recall", "f1"))],
                         n.cast("long").alias("support")))
    s0, s1 = cols[0][3].cast("double"), cols[1][3].cast("double")
    rows.append(F.struct(F.lit("weighted avg").alias("class"),
                         *[_div0(cols[0][i] * s0 + cols[1][i] * s1, n).alias(k)
                           for i, k in enumerate(("precision", "recall", "f1"))],
                         n.cast("long").alias("support")))
    return c.select(F.inline(F.array(*rows)))


def roc_auc(scored: DataFrame, actual: str = "actual", score: str = "score",
            key: str = "customer_id") -> DataFrame:
    """Exact ROC AUC (Mann-Whitney, tied scores count one half).

    Rows are numbered by the distributed global rank on (score, key); a tied
    score group gets the mid-rank of its first and last row numbers; AUC =
    (sum of positive mid-ranks - P(P+1)/2) / (P N). Null when a class is empty.
    """
    numbered = global_row_number(scored.select(key, actual, score), [score, key], "__rn")
    groups = numbered.groupBy(score).agg(
        ((F.min("__rn") + F.max("__rn")).cast("double") / 2.0).alias("__mid"),
        F.count_if(F.col(actual) == 1).alias("__pos"),
        F.count_if(F.col(actual) == 0).alias("__neg"))
    tot = groups.agg(F.sum(F.col("__pos") * F.col("__mid")).alias("__rsum"),
                     F.sum("__pos").alias("positives"), F.sum("__neg").alias("negatives"))
    pos = F.col("positives").cast("double")
    neg = F.col("negatives").cast("double")
    return tot.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"),
        F.when((pos > 0) & (neg > 0),
               (F.col("__rsum") - pos * (pos + 1) / 2.0) / (pos * neg)).alias("roc_auc"))
