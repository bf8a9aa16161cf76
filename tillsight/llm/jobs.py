"""The corpus operators applied to the tables of a data folder.

Each job takes a SparkSession and the folder that holds ``documents`` and its
companion tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import (bpe, decontamination, language_model, near_duplicates, packing,
                           quality_model, quality_rules, secret_scan)

TOKENIZER = "word_bpe_49k.json"
#: Byte pieces with their ranks, and the token that ends a document.
PACKED_RANKS, PACKED_END = "byte_bpe_50k.tiktoken", 0


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one kept."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    they decode to, so that two corpora can be compared without their tokens."""
    definition = bpe.load(TOKENIZER)
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, definition).select(
        "doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and where they stand."""
    found = secret_scan.scan(table(spark, data_dir, "documents").select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", *(_count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(F.encode(_listed(known), "UTF-8"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"), _count("novel").alias("n_novel"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, failed rules and verdict of the quality rules for every document."""
    judged = quality_rules.judge(table(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"),
        F.array_join("failed", ",").alias("failed_rules"))


#: One document in this many is held out from learning, by the checksum of its id.
HOLD_OUT = 5


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned quality of every document, with the held-out part marked."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLD_OUT == 0
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    labels = table(spark, data_dir, "labels").where(~held_out)
    model = quality_model.fit(docs, labels, "quality")
    return quality_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the best match's place."""
    return decontamination.leaks(table(spark, data_dir, "documents"),
                                 table(spark, data_dir, "benchmark"))


def document_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a word model of the whole corpus predicts each document."""
    return language_model.fluency(table(spark, data_dir, "documents").select("doc_id", "text"))


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every tokenised document with its place in a training
    sequence, and a checksum in place of the tokens."""
    docs = table(spark, data_dir, "documents")
    return packing.pack(docs, bpe.load(PACKED_RANKS), PACKED_END).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
