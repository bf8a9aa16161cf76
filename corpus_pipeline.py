"""Raw documents to training tokens, in stages that each store their result.

``run`` applies the stages to the ``documents`` table of a folder. Every stage
takes what the one before kept; all but the last return the table's own columns.
Documents without an id stay until the end: no stage can name them to drop them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import bpe, decontamination, language, near_duplicates, secret_scan
from tillsight.llm.jobs import TOKENIZER
from tillsight.llm.storage import stored


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """Documents whose id is not among the dropped ones. These are stored first,
    so that Spark knows how few they are and needn't shuffle the texts."""
    return docs.join(stored(dropped.select("doc_id").distinct(), name), "doc_id",
                     "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that can be told."""
    profiles = language.learn(docs)
    weighed = language.weigh_texts(docs.select("doc_id", "text", "lang", "source"), profiles)
    judged = language.identify(weighed, list(profiles), declared="lang", host="source")
    return _without(docs, judged.where("not kept"), "language-rejected")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, and one row of each id."""
    groups = stored(near_duplicates.near_duplicates(docs), "near-duplicates")
    repeated = stored(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"),
                      "repeated-ids")
    first = _without(docs, groups.where("not kept"), "near-copies")
    return first.join(repeated, "doc_id", "left_anti").unionByName(
        first.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no item of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, decontamination.leaks(docs, benchmark), "leaks")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets inside the texts."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, with a digest of the text they decode to."""
    return bpe.encode_and_decode(docs, bpe.load(TOKENIZER)).withColumns({
        "n_tokens": (F.octet_length("tokens") / 4).cast("long"),
        "decoded_sha256": F.sha2(F.encode("decoded", "UTF-8"), 256)}).drop("decoded")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
