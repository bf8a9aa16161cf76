"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``invoice_lines``, ``export_lines``, ``lookup_requests``,
``action_rules`` as Parquet) and returns the job's result as a DataFrame.

Jobs that produce files write them under the session's workspace folder
(see ``tillsight.session``).
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.plans import actions, churn, cleaning, clv, models, reports, rfm, screening
from tillsight.session import output_path
from tillsight.sources import tables


# ---------------------------------------------------------------- inputs

def stages_of(spark: SparkSession, data_dir: str):
    """The stored pipeline stages for the tables in data_dir.

    Stage tables live in a run folder named after a fingerprint of the input
    files, so jobs on the same inputs share them and changed inputs start a
    new run.
    """
    from tillsight.plans.refresh import Refresh
    from tillsight.sources import storage

    inputs = [tables.table_path(data_dir, "invoice_lines"),
              tables.table_path(data_dir, "action_rules")]
    run_dir = output_path(spark, "refresh", storage.fingerprint(spark, inputs))
    return Refresh(spark, tables.invoice_lines(spark, data_dir),
                   tables.action_rules(spark, data_dir), run_dir)


def stage_table(spark: SparkSession, data_dir: str, stage: str, output: str) -> DataFrame:
    """One stored table of a pipeline stage, building the stage if needed."""
    return stages_of(spark, data_dir).ensure(stage).read(stage, output)


def clean_lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(tables.invoice_lines(spark, data_dir))


def retail_lines_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail lines as stored, so that a job may read them several times."""
    return stage_table(spark, data_dir, "clean_and_screen", "retail_lines")


def lines_and_excluded(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean lines and the customers that retail reports leave out, for jobs that
    shrink the lines before they drop those customers. The lines are read off the
    stored distinct rows, which all jobs on the same input share."""
    clean = cleaning.clean_from_groups(stage_table(spark, data_dir, "clean_and_screen", "line_groups"))
    return clean, screening.listed(stage_table(
        spark, data_dir, "screening", "customer_screening").where(~screening.is_retail()))


def retail_base_of(spark: SparkSession, data_dir: str, with_products: bool = False,
                   keep_lines: bool = False):
    return screening.screen(clean_lines_of(spark, data_dir), with_products=with_products,
                            keep_lines=keep_lines)


# ---------------------------------------------------------------- cleaning

def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lines_of(spark, data_dir)


def anonymous_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.anonymous_share(tables.invoice_lines(spark, data_dir))


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_lines(tables.invoice_lines(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(tables.invoice_lines(spark, data_dir))


# ---------------------------------------------------------------- screening

def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.return_rate(clean_lines_of(spark, data_dir))


def wholesale_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.wholesale_flag(clean_lines_of(spark, data_dir))


def negative_spend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.negative_spend_flag(clean_lines_of(spark, data_dir))


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.flag_summary(clean_lines_of(spark, data_dir))


def excluded_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.excluded_customers(clean_lines_of(spark, data_dir))


def retail_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_table(spark, data_dir, "clean_and_screen", "retail_lines")


def wholesale_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_table(spark, data_dir, "clean_and_screen", "wholesale_lines")


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.cohort_sizes(clean_lines_of(spark, data_dir))


def basket_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.basket_size_percentiles(clean_lines_of(spark, data_dir))


def exclusion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return screening.exclusion_impact(stage_table(spark, data_dir, "clean_and_screen", "line_groups"))


# ---------------------------------------------------------------- RFM

def reference_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.reference_dates(retail_lines_of(spark, data_dir))


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_metrics(retail_base_of(spark, data_dir))


def recency_score(spark: SparkSession, data_dir: str) -> DataFrame:
    base = retail_base_of(spark, data_dir)
    return rfm.recency_score(rfm.rfm_metrics(base), base.n).select(
        "customer_id", "recency", "r_score")


def ordinal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = rfm.rfm_metrics(retail_base_of(spark, data_dir))
    return rfm.ordinal_rank(metrics.select("customer_id", "monetary"), "monetary",
                            "monetary_rank")


def frequency_monetary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    base = retail_base_of(spark, data_dir)
    return rfm.rfm_scores(rfm.rfm_metrics(base), base.n).select(
        "customer_id", "frequency", "monetary", "f_rank", "m_rank", "f_score", "m_score",
        "fm_score")


def rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored RFM customer table (with its correlation matrix and segment
    distribution written beside it)."""
    return stage_table(spark, data_dir, "rfm_segmentation", "rfm")


def rfm_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_correlation(rfm.rfm_metrics(retail_base_of(spark, data_dir)))


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_distribution(rfm_segmentation(spark, data_dir))


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_profile(rfm_segmentation(spark, data_dir))


# ---------------------------------------------------------------- reports

def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dataset_summary(retail_transactions(spark, data_dir))


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_monthly_revenue(
        stage_table(spark, data_dir, "clean_and_screen", "retail_lines"),
        rfm_segmentation(spark, data_dir))


def dashboard_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue CSV and summary JSON, stored; returns monthly revenue."""
    stages = stages_of(spark, data_dir).ensure("dashboard_artifacts")
    return spark.read.schema("month_end DATE, revenue DECIMAL(38,3)").option(
        "header", "true").csv(stages.path("dashboard_artifacts", "monthly_revenue"))


def summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    path = output_path(spark, "dashboard", "summary")
    reports.write_summary_json(spark, reports.dataset_summary(retail_transactions(spark, data_dir)),
                               path)
    return reports.read_summary_json(spark, path)


# ---------------------------------------------------------------- value

def estimate_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored customer value table (coverage and distribution beside it)."""
    return stage_table(spark, data_dir, "estimate_clv", "clv")


def clv_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_coverage(estimate_clv(spark, data_dir))


def clv_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.clv_distribution(estimate_clv(spark, data_dir))


def approx_clv_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return clv.approx_clv_percentiles(estimate_clv(spark, data_dir))


# ---------------------------------------------------------------- churn

def inactivity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored inactivity labels (population summary beside them)."""
    return stage_table(spark, data_dir, "inactivity_labels", "labels")


def build_churn_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored churn training set (feature summary and class balance beside it)."""
    return stage_table(spark, data_dir, "build_churn_dataset", "dataset")


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    # Both stages together, so that the raw lines are cleaned once for the two.
    stages = stages_of(spark, data_dir).ensure("inactivity_labels", "build_churn_dataset")
    return churn.churn_rate(stages.read("inactivity_labels", "labels"),
                            stages.read("build_churn_dataset", "dataset"))


def asof_features(spark: SparkSession, data_dir: str,
                  as_of: dt.datetime = dt.datetime(2022, 9, 30)) -> DataFrame:
    return churn.asof_features(retail_lines_of(spark, data_dir), as_of)


def current_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.current_features(retail_base_of(spark, data_dir, with_products=True))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn.feature_summary(build_churn_dataset(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.split_dataset(build_churn_dataset(spark, data_dir)).select(
        "customer_id", "is_churned", "split")


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.split_balance(models.split_dataset(build_churn_dataset(spark, data_dir)))


def logistic_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-part predictions of the logistic baseline of the evaluation stage."""
    return stage_table(spark, data_dir, "evaluate_churn_models", "logistic_predictions")


def boosted_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-part predictions of the boosted trees of the evaluation stage."""
    return stage_table(spark, data_dir, "evaluate_churn_models", "boosted_predictions")


def evaluate_churn_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored test metrics of both models (split balance, confusion matrices
    and boosted-tree importances beside them)."""
    return stage_table(spark, data_dir, "evaluate_churn_models", "metrics")


def churn_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, AUC and recall of the churn model in four successive periods, as stored."""
    return stage_table(spark, data_dir, "churn_backtest", "folds")


def calibrated_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each retail customer's churn risk as a percentage learned from how past scores
    turned out (the reliability table of the latest period beside it)."""
    return stage_table(spark, data_dir, "calibrated_churn_risk", "risk")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importances of the boosted model fitted in the evaluation stage."""
    return stage_table(spark, data_dir, "evaluate_churn_models", "feature_importance").orderBy(
        F.desc("importance"), "feature")


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current churn probability of every retail customer, as scored by the
    action-table stage (boosted model refitted on the whole churn dataset)."""
    return build_action_table(spark, data_dir).select("customer_id", "churn_probability")


# ---------------------------------------------------------------- action table

def build_action_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored final customer table (risk by value counts beside it)."""
    return stage_table(spark, data_dir, "build_action_table", "action_table")


def action_changes(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """How each customer's tiers and action moved in the last days: the action
    table of today against one built only from the lines known back then. Both
    start from the same stored distinct rows."""
    from tillsight.plans.refresh import Refresh

    now = stages_of(spark, data_dir).ensure("build_action_table")
    moment = (now.screened().latest or dt.datetime(1970, 1, 1)) - dt.timedelta(days=days)
    known = F.col("invoice_ts") <= screening.ts_literal(moment)
    then = Refresh(spark, now.raw.where(known), now.rules,
                   f"{now.run_dir}/until-{moment:%Y%m%d-%H%M%S-%f}",
                   groups=now.read("clean_and_screen", "line_groups").where(known))
    before, after = (run.ensure("build_action_table").read("build_action_table", "action_table")
                     for run in (then, now))
    return actions.action_changes(before, after)


def customer_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return actions.customer_preview(build_action_table(spark, data_dir))


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return actions.customer_lookup(tables.lookup_requests(spark, data_dir),
                                   build_action_table(spark, data_dir))


def value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    value = estimate_clv(spark, data_dir).select("customer_id", "historical_clv")
    return actions.tier(value, "historical_clv", "value_tier", value.count())


# ---------------------------------------------------------------- files

def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import files

    return files.csv_round_trip(retail_lines_of(spark, data_dir),
                                output_path(spark, "csv", "retail_lines"))


def clean_and_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retail lines, with wholesale lines, return rates, the screening table and
    the cleaning audit written beside them; every call writes all of them anew."""
    return stages_of(spark, data_dir).rebuild("clean_and_screen").read(
        "clean_and_screen", "retail_lines")


# ---------------------------------------------------------------- exploration

def repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import exploration

    return exploration.repurchase_gaps(*lines_and_excluded(spark, data_dir))


def repurchase_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import exploration

    return exploration.repurchase_gap_histogram(*lines_and_excluded(spark, data_dir))


def approx_repurchase_gap_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import exploration

    return exploration.approx_repurchase_gap_percentiles(*lines_and_excluded(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import exploration

    return exploration.approx_distinct_customers(clean_lines_of(spark, data_dir))


# ---------------------------------------------------------------- exports

def load_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed lines of the export files, written as a table beside the quarantine
    of malformed lines."""
    from tillsight.sources import export_csv

    return export_csv.write_export_tables(tables.export_lines(spark, data_dir),
                                          output_path(spark, "exports"))[0]


def export_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.sources import export_csv

    return export_csv.export_line_errors(tables.export_lines(spark, data_dir))


# ---------------------------------------------------------------- clusters

def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import clustering

    return clustering.cluster_features(rfm.rfm_metrics(retail_base_of(spark, data_dir)))


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored clustered customer table (profile and crosstab beside it)."""
    return stage_table(spark, data_dir, "cluster_customers", "clusters")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import clustering

    return clustering.cluster_profile(cluster_customers(spark, data_dir))


def cluster_segment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import clustering

    return clustering.cluster_segment_crosstab(cluster_customers(spark, data_dir))


def choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import clustering

    return clustering.choose_k(rfm.rfm_metrics(retail_base_of(spark, data_dir)))


def compare_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import clustering

    return clustering.compare_cluster_counts(rfm.rfm_metrics(retail_base_of(spark, data_dir)))


# ---------------------------------------------------------------- whole chain

def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every stage from raw lines to the action table, resuming after a stop."""
    return stages_of(spark, data_dir).run()


# ---------------------------------------------------------------- segment reports

def customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.customer_ids(retail_base_of(spark, data_dir))


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment at the churn cutoff against the segment now, per customer pair count."""
    base = stages_of(spark, data_dir).screened(with_lines=True)
    cutoff = base.cutoff() or dt.datetime(1970, 1, 1)
    then = rfm.segments_as_of(base.retail_lines(), cutoff)
    return rfm.segment_transitions(then, rfm_segmentation(spark, data_dir))


def segment_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_products(clean_lines_of(spark, data_dir),
                                    rfm_segmentation(spark, data_dir))


def combined_lines(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The valid export lines, and the clean lines of both tills together, as stored."""
    from tillsight.sources import export_csv, storage

    exported = export_csv.write_export_tables(
        tables.export_lines(spark, data_dir), output_path(spark, "exports"))[0].drop(
        "file_name", "line_no")
    lines = cleaning.clean_transactions(
        tables.invoice_lines(spark, data_dir).unionByName(exported))
    return exported, spark.read.schema(lines.schema).parquet(
        storage.publish(lines, output_path(spark, "combined", "clean_lines")))


def combined_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of the customers of both tills, from invoice lines and valid export
    lines taken together, with what they spent in the exports and the segment that
    the invoice lines alone give. Writes the typed and quarantined export lines,
    the combined clean lines and the customer table."""
    from tillsight.sources import storage

    exported, clean = combined_lines(spark, data_dir)
    spent = cleaning.clean_transactions(exported).groupBy("customer_id").agg(
        F.sum("line_total").alias("export_spend"))
    before = rfm_segmentation(spark, data_dir).select(
        "customer_id", F.col("segment").alias("segment_before"))
    customers = (rfm.rfm_segmentation(screening.screen(clean))
                 .join(spent, "customer_id", "left").join(before, "customer_id", "left")
                 .withColumn("export_spend", F.coalesce("export_spend", F.lit(0))
                             .cast("decimal(38,3)"))
                 .select(*rfm.RFM_COLUMNS, "export_spend", "segment_before"))
    return spark.read.schema(customers.schema).parquet(
        storage.publish(customers, output_path(spark, "combined", "customers")))


def threshold_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    from tillsight.plans import scenarios

    return scenarios.threshold_scenarios(clean_lines_of(spark, data_dir))


def country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.country_revenue(*lines_and_excluded(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_retention(*lines_and_excluded(spark, data_dir))


def rescore_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn risk of the customers that new export lines touch, by the stored model,
    with their features now and the risk before those sales. The model is fitted
    on invoice lines alone, in the first run only."""
    exported, clean = combined_lines(spark, data_dir)
    touched = cleaning.clean_transactions(exported).select("customer_id").distinct()
    stages = stages_of(spark, data_dir)
    model = stages.stored_model()
    now = churn.current_features(screening.screen(clean, with_products=True)).join(
        touched, "customer_id", "left_semi")
    before = churn.current_features(stages.screened()).join(touched, "customer_id", "left_semi")
    return now.join(models.score_customers(model, now), "customer_id").join(
        models.score_customers(model, before).withColumnRenamed(
            "churn_probability", "probability_before"), "customer_id", "left")


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers still away after each number of days since an invoice."""
    from tillsight.plans import survival

    return survival.repurchase_survival(*lines_and_excluded(spark, data_dir))


def expected_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each retail customer will probably spend in the coming year. Writes the
    fitted parameters."""
    from tillsight.plans import future_value
    from tillsight.sources import storage

    base = stages_of(spark, data_dir).screened(with_lines=True)
    histories = future_value.purchase_histories(base.retail_lines())
    fitted = future_value.fit(histories)
    if fitted is None:
        fitted = future_value.Parameters(1.0, 1.0, 1.0, 1.0)  # nobody to forecast for
    storage.publish_text(spark, output_path(spark, "future_value"), "parameters.json",
                         json.dumps(fitted._asdict()))
    return future_value.expected_value(future_value.forecast(histories, fitted), rfm.rfm_metrics(base))


def revenue_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, customers and invoices by month, country and segment, with subtotals."""
    from tillsight.plans import subtotals

    return subtotals.revenue_with_subtotals(
        stage_table(spark, data_dir, "clean_and_screen", "retail_lines"),
        rfm_segmentation(spark, data_dir))


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical order values of every run of months, from the stored monthly summaries."""
    from tillsight.plans import order_values

    return order_values.order_value_percentiles(
        stage_table(spark, data_dir, "order_values", "summaries"))


def trace_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales that cancelled units came from, and how many days before."""
    from tillsight.plans import cancellations

    return cancellations.trace_cancellations(clean_lines_of(spark, data_dir))


def wholesale_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bulk buyer's spending in the last year against the year before."""
    from tillsight.plans import wholesale

    stages = stages_of(spark, data_dir).ensure("clean_and_screen")
    end = stages.read("screening", "customer_screening").agg(F.max("last_ts")).first()[0]
    return wholesale.wholesale_accounts(stages.read("clean_and_screen", "wholesale_lines"), end)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share baskets, with how much more often than chance."""
    from tillsight.plans import products

    return products.bought_together(stage_table(spark, data_dir, "clean_and_screen", "retail_lines"))


def personal_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for every retail customer that it never bought but probably wants."""
    from tillsight.plans import products

    return products.personal_offers(stage_table(spark, data_dir, "clean_and_screen", "retail_lines"))
