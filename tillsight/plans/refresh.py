"""The whole chain, from raw invoice lines to the action table and the
dashboard files, as resumable stages.

Each stage writes its outputs before the stages that read them start:
clean_and_screen, screening, rfm_segmentation, cluster_customers, inactivity_labels,
build_churn_dataset, evaluate_churn_models, churn_model, estimate_clv, build_action_table,
dashboard_artifacts, order_values. A stage counts as done once its marker is written, after all
its outputs (see ``storage``), so after a stop a rerun skips the stages already
done and resumes with the first missing one. Stages live in a run folder for the
inputs and, below it, in one for the thresholds, rule tables and plan version, so
a changed setting never meets tables built with the old one. Any job that needs a
stage's table (``ensure``) builds only that stage and the stages it reads. Two stages,
churn_backtest and calibrated_churn_risk, fit a model for each of several periods and
are built only when a job asks for them.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.config import (CHURN_FEATURES, DEFAULTS, NON_PRODUCT_CODES, SEGMENT_RULES,
                              TIER_LABELS, Thresholds)
from tillsight.plans import (actions, backtest, calibration, churn, cleaning, clustering, clv,
                             models, order_values, reports, rfm, screening)
from tillsight.plans.files import CSV_OPTIONS
from tillsight.sources import storage

#: Raise this when a plan changes what it computes, so that stored stages are built anew.
PLAN_VERSION = 3

STAGES = ("clean_and_screen", "screening", "rfm_segmentation", "cluster_customers", "inactivity_labels",
          "build_churn_dataset", "evaluate_churn_models", "churn_model", "estimate_clv",
          "build_action_table", "dashboard_artifacts", "order_values")

# The stages whose outputs each stage reads.
DEPENDS = {
    "screening": (),
    "clean_and_screen": (),  # stores the screening stage too, unless that is done
    "rfm_segmentation": ("screening",),
    "cluster_customers": ("rfm_segmentation",),
    "inactivity_labels": ("screening",),
    "build_churn_dataset": ("clean_and_screen",),
    "evaluate_churn_models": ("build_churn_dataset",),
    "churn_model": ("build_churn_dataset",),
    "estimate_clv": ("screening", "rfm_segmentation"),
    "build_action_table": ("screening", "estimate_clv", "churn_model"),
    "dashboard_artifacts": ("clean_and_screen",),
    "order_values": ("clean_and_screen",),
    "churn_backtest": ("clean_and_screen",),
    "calibrated_churn_risk": ("screening", "churn_model", "churn_backtest"),
}


class Refresh:
    def __init__(self, spark: SparkSession, raw: DataFrame, rules: DataFrame, run_dir: str,
                 cfg: Thresholds = DEFAULTS, groups: DataFrame | None = None):
        """groups: the distinct rows of raw (``cleaning.line_groups``), if another run
        has stored them; the raw lines are then not read again."""
        self.spark = spark
        self.raw = raw
        self.groups = groups
        self.rules = rules
        self.run_dir = "/".join([run_dir.rstrip("/"), storage.fingerprint(
            spark, [], PLAN_VERSION, cfg, NON_PRODUCT_CODES, SEGMENT_RULES, CHURN_FEATURES,
            TIER_LABELS)])
        self.cfg = cfg

    def folder(self, stage: str) -> str:
        return f"{self.run_dir}/{stage}"

    def path(self, stage: str, output: str) -> str:
        """Where an output of a finished stage lies."""
        return f"{storage.latest_version(self.spark, self.folder(stage))}/{output}"

    def read(self, stage: str, output: str) -> DataFrame:
        return self.spark.read.parquet(self.path(stage, output))

    def done(self, stage: str) -> bool:
        return storage.latest_version(self.spark, self.folder(stage)) is not None

    def screened(self, with_lines: bool = False) -> screening.Screened:
        """Screening state read back from the stored stages; with_lines also
        builds (or reuses) the retail lines."""
        self.ensure("clean_and_screen" if with_lines else "screening")
        return self._screened(with_lines)

    def _screened(self, with_lines: bool = False) -> screening.Screened:
        retail = self.read("clean_and_screen", "retail_lines") if with_lines else None
        return screening.from_flags(self.read("screening", "customer_screening"), retail=retail)

    # ------------------------------------------------------------ stages

    def screening(self) -> None:
        """The customer table, straight from the raw lines: reports on customers
        never store a line."""
        self._store_screening(cleaning.clean_transactions(self.raw) if self.groups is None
                              else cleaning.clean_from_groups(self.groups))

    def _store_screening(self, clean: DataFrame) -> None:
        storage.write_stage(self.spark, self.folder("screening"), {
            "customer_screening": screening.customer_flags(
                clean, self.cfg.wholesale_units_per_invoice, with_products=True)})

    def clean_and_screen(self) -> None:
        """Retail and wholesale lines, return rates and the cleaning audit, all
        read off one stored table of distinct raw rows (``cleaning.line_groups``).
        So is the customer table of the screening stage, if it isn't stored yet."""
        version = storage.new_version_name()
        groups = self.groups
        if groups is None:
            groups_path = f"{self.folder('clean_and_screen')}/{version}/line_groups"
            cleaning.line_groups(self.raw).write.parquet(groups_path)
            groups = self.spark.read.parquet(groups_path)
        clean = cleaning.clean_from_groups(groups)
        if not self.done("screening"):
            self._store_screening(clean)
        flags = self.read("screening", "customer_screening")
        excluded = screening.listed(flags.filter(~screening.is_retail()))
        bulk = screening.listed(flags.filter("is_wholesale"))
        storage.write_stage(self.spark, self.folder("clean_and_screen"), {
            "retail_lines": clean.join(excluded, "customer_id", "left_anti")
            .select(*clean.columns),
            "wholesale_lines": clean.join(bulk, "customer_id", "left_semi")
            .select(*clean.columns),
            "return_rate": flags.select("customer_id", "invoices", "cancelled_invoices",
                                        "return_rate"),
            "cleaning_audit": cleaning.audit_from_groups(groups),
        }, version=version)

    def rfm_segmentation(self) -> None:
        base = self._screened()
        table = rfm.rfm_segmentation(base)
        storage.write_stage(self.spark, self.folder("rfm_segmentation"), {
            "rfm": table,
            "rfm_correlation": rfm.rfm_correlation(table),
            "segment_distribution": rfm.segment_distribution(table),
        })

    def cluster_customers(self) -> None:
        clustered = clustering.cluster_customers(
            self.read("rfm_segmentation", "rfm"), self.cfg.n_clusters, self.cfg.cluster_starts,
            self.cfg.seed)
        storage.write_stage(self.spark, self.folder("cluster_customers"), {
            "clusters": clustered,
            "cluster_profile": clustering.cluster_profile(clustered),
            "cluster_segment_crosstab": clustering.cluster_segment_crosstab(clustered),
        })

    def inactivity_labels(self) -> None:
        labels = churn.inactivity_labels(self._screened(), self.cfg.inactive_after_days)
        summary = labels.agg(F.count(F.lit(1)).alias("customers"),
                             F.count_if("is_inactive").alias("inactive")).withColumn(
            "inactive_rate", F.try_divide(F.col("inactive").cast("double"),
                                          F.col("customers").cast("double")))
        storage.write_stage(self.spark, self.folder("inactivity_labels"),
                            {"labels": labels, "summary": summary})

    def build_churn_dataset(self) -> None:
        dataset = churn.churn_dataset(self._screened(with_lines=True), self.cfg.holdout_days)
        balance = dataset.groupBy("is_churned").agg(F.count(F.lit(1)).alias("customers"))
        storage.write_stage(self.spark, self.folder("build_churn_dataset"), {
            "dataset": dataset,
            "feature_summary": churn.feature_summary(dataset),
            "class_balance": balance,
        })

    def evaluate_churn_models(self) -> None:
        ev = models.evaluate_churn_models(self.read("build_churn_dataset", "dataset"), self.cfg)
        from tillsight.operators.evaluation import confusion_matrix

        def cm(preds: DataFrame, name: str) -> DataFrame:
            return confusion_matrix(preds.select(F.col("is_churned").alias("actual"),
                                                 F.col("prediction").alias("predicted"))
                                    ).withColumn("model", F.lit(name))

        storage.write_stage(self.spark, self.folder("evaluate_churn_models"), {
            "metrics": ev.metrics,
            "logistic_predictions": ev.logistic,
            "boosted_predictions": ev.boosted,
            "split_balance": models.split_balance(ev.split),
            "confusion_matrix": cm(ev.logistic, "logistic").unionByName(
                cm(ev.boosted, "boosted")),
            "feature_importance": models.feature_importance(ev.boosted_model),
        })

    def churn_model(self) -> None:
        """The boosted model fitted on the whole churn dataset, kept for later runs."""
        version = storage.new_version_name()
        models.save_boosted(models.fit_boosted(self.read("build_churn_dataset", "dataset"), self.cfg),
                            f"{self.folder('churn_model')}/{version}/model")
        storage.write_stage(self.spark, self.folder("churn_model"), {}, version=version)

    def stored_model(self):
        """The kept churn model, fitted now if no run has done so."""
        return models.load_boosted(self.spark, self.ensure("churn_model").path("churn_model", "model"))

    def estimate_clv(self) -> None:
        value = clv.estimate_clv(self.read("rfm_segmentation", "rfm"), self._screened(),
                                 self.cfg.min_history_days)
        storage.write_stage(self.spark, self.folder("estimate_clv"), {
            "clv": value,
            "clv_coverage": clv.clv_coverage(value),
            "clv_distribution": clv.clv_distribution(value),
        })

    def build_action_table(self) -> None:
        base = self._screened()
        value = self.read("estimate_clv", "clv")
        scores = models.score_customers(self.stored_model(), churn.current_features(base))
        tiered = actions.attach_tiers(value.join(scores, "customer_id", "left"), base.n)
        table = actions.attach_action(tiered, self.rules).select(*clv.CLV_COLUMNS,
                                                                 *actions.ACTION_COLUMNS)
        table = table.persist()
        storage.write_stage(self.spark, self.folder("build_action_table"), {
            "action_table": table,
            "risk_value_counts": actions.risk_value_counts(table),
        })
        table.unpersist()

    def dashboard_artifacts(self) -> None:
        """Monthly revenue as a CSV file with a header and the summary JSON."""
        retail = self.read("clean_and_screen", "retail_lines")
        storage.write_stage(
            self.spark, self.folder("dashboard_artifacts"), {},
            texts={"summary.json": reports.summary_json_text(reports.dataset_summary(retail))},
            csv={"monthly_revenue": reports.monthly_revenue(retail).coalesce(1)},
            csv_options=CSV_OPTIONS)

    def order_values(self) -> None:
        """One summary of order values a month, which answers for any run of months."""
        storage.write_stage(self.spark, self.folder("order_values"), {
            "summaries": order_values.monthly_summaries(self.read("clean_and_screen", "retail_lines"))})

    def churn_backtest(self) -> None:
        folds, predictions = backtest.run_backtest(self._screened(with_lines=True), cfg=self.cfg)
        storage.write_stage(self.spark, self.folder("churn_backtest"),
                            {"folds": folds, "predictions": predictions})

    def calibrated_churn_risk(self) -> None:
        """Today's churn scores as percentages, and how such percentages held up."""
        predictions = self.read("churn_backtest", "predictions")
        fitted = calibration.fit_calibration(predictions)
        scores = models.score_customers(self.stored_model(), churn.current_features(self._screened()))
        storage.write_stage(self.spark, self.folder("calibrated_churn_risk"), {
            "risk": calibration.calibrated(fitted, scores),
            "reliability": calibration.reliability(fitted, predictions),
        })

    # ------------------------------------------------------------ driver

    def ensure(self, *stages: str) -> "Refresh":
        """Build stages, and the stages they read, unless already stored.

        Stages that don't read each other are built at the same time: fitting a
        model is a long row of short jobs, which leave most of a cluster idle.
        """
        missing: list[str] = []

        def add(stage: str) -> None:
            for dep in DEPENDS[stage]:
                add(dep)
            if stage not in missing and not self.done(stage):
                missing.append(stage)

        for stage in stages:
            add(stage)
        if len(missing) == 1:
            getattr(self, missing[0])()
        elif missing:
            # First the lines, since the customer table of the screening stage is stored with them.
            missing.sort(key=lambda stage: stage != "clean_and_screen")
            started: dict[str, Future] = {}
            with ThreadPoolExecutor(len(missing)) as pool:
                for stage in missing:
                    reads = ("clean_and_screen",) if stage == "screening" else DEPENDS[stage]
                    started[stage] = pool.submit(
                        self._build_after, [started[s] for s in reads if s in started], stage)
            for build in started.values():
                build.result()
        return self

    def _build_after(self, others: list[Future], stage: str) -> None:
        for other in others:
            other.result()
        if not self.done(stage):
            getattr(self, stage)()

    def rebuild(self, stage: str) -> "Refresh":
        """Build a stage and the stages it reads anew, in place of stored ones."""
        for dep in DEPENDS[stage]:
            self.rebuild(dep)
        getattr(self, stage)()
        return self

    def run(self) -> DataFrame:
        self.ensure(*STAGES)
        return self.read("build_action_table", "action_table")
