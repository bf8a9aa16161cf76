"""Fluency of documents under a word model learned from the corpus itself.

The model is a stupid-backoff bigram model. A word scores the share it has
among the words that follow its predecessor; if they never met, its share of
all words times ``BACKOFF``; if it is new as well, as if it occurred ``BACKOFF``
times. The logarithms are summed for each document. A document's own words
are left out of the counts it is judged by, or every text would find its own
phrases well known and random letters would seem fluent.

1. Documents are dealt into slices of about ``SLICE_BYTES`` of text. The words
   and word pairs (*grams*) of a slice are hashed to 64 bits and counted.
2. The counts go to a table partitioned by hash range, which adds up the
   slices' counts of each gram and answers every slice with the totals of
   its grams, in the order they came.
3. Each slice joins the totals with its texts' exploded grams, takes off what
   each text adds itself, and sums the logarithms.

A gram that a slice repeats moves once, so hot words cost one entry a slice.
Slices and hash ranges are alike in size whatever the corpus, and one task
holds one of them at most.

Defined results: a text without words (null, empty) has no score; all words of
a corpus of one text are new; rows with equal or null ids are scored one by one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm import words

BACKOFF = 0.4
SLICE_BYTES = 6 << 20
#: Text whose grams one hash range counts.
RANGE_BYTES = 12 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: The gram that counts all words.
_ALL = np.zeros(1, np.uint64)


class Grams(NamedTuple):
    """Distinct grams of some texts in order of their hash, and where each word
    and each pair of neighbours inside a text finds its own."""

    distinct: np.ndarray
    counts: np.ndarray
    word: np.ndarray
    pair: np.ndarray
    text: np.ndarray
    inside: np.ndarray


def grams(texts: pa.Array) -> Grams:
    table = words.word_table(texts)
    own = words.word_hashes(table)
    text = np.repeat(np.arange(len(texts)), np.diff(table.offsets))
    inside = text[1:] == text[:-1]
    pairs = words.mixed(own[:-1] * _STEP + own[1:])[inside]
    distinct, place, counts = np.unique(np.concatenate([_ALL, own, pairs]), return_inverse=True,
                                        return_counts=True)
    counts[0] = len(own)
    return Grams(distinct, counts, place[1:1 + len(own)], place[1 + len(own):], text, inside)


def pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes as their distances, first bytes first: the high bytes are
    nearly all zero, which the shuffle's compression makes small."""
    steps = np.diff(hashes, prepend=np.uint64(0)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: pa.Buffer) -> np.ndarray:
    steps = np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def _range_starts(ranges: int) -> np.ndarray:
    return np.array([(k << 64) // ranges for k in range(ranges)], np.uint64)


def _count_slice(ranges: int):
    """The grams and counts of one slice, a row for each hash range."""
    def run(group: pa.Table) -> pa.Table:
        found = grams(group["text"].combine_chunks())
        cuts = np.append(np.searchsorted(found.distinct, _range_starts(ranges)), len(found.distinct))
        kept = np.flatnonzero(np.diff(cuts))
        return pa.table({
            "slice": pa.repeat(group["slice"][0], len(kept)), "range": pa.array(kept, pa.int64()),
            "grams": pa.array([pack(found.distinct[cuts[k]:cuts[k + 1]]) for k in kept], pa.binary()),
            "counts": pa.array([found.counts[cuts[k]:cuts[k + 1]].astype("<i4").tobytes() for k in kept],
                               pa.binary())})

    return run


def _add_up(group: pa.Table) -> pa.Table:
    """Answer each slice with its grams' counts over all slices."""
    _, same = np.unique(np.concatenate([unpack(x.as_buffer()) for x in group["grams"]]),
                        return_inverse=True)
    counts = np.concatenate([np.frombuffer(x.as_buffer(), "<i4") for x in group["counts"]])
    totals = np.bincount(same, counts).astype("<i8")[same]
    ends = np.cumsum([len(x.as_buffer()) // 8 for x in group["grams"]])
    return pa.table({"slice": group["slice"], "range": group["range"], "totals": pa.array(
        [part.tobytes() for part in np.split(totals, ends[:-1])], pa.binary())})


def _score_slice(texts: pa.Table, answers: pa.Table) -> pa.Table:
    found = grams(texts["text"].combine_chunks())
    total = np.concatenate([np.frombuffer(x.as_buffer(), "<i8")
                            for x in answers.sort_by("range")["totals"]])

    def elsewhere(gram: np.ndarray, text: np.ndarray) -> np.ndarray:
        """How often each gram occurs outside its own text."""
        _, same, own = np.unique(text * len(total) + gram, return_inverse=True, return_counts=True)
        return total[gram] - own[same]

    n = len(texts)
    size = np.bincount(found.text, minlength=n)
    word = elsewhere(found.word, found.text)
    others = np.maximum(total[0] - size, 1)[found.text]
    scores = np.log(BACKOFF * np.maximum(word, BACKOFF) / others)
    pair = elsewhere(found.pair, found.text[1:][found.inside])
    met = pair > 0
    after, before = (np.flatnonzero(found.inside) + k for k in (1, 0))
    scores[after[met]] = np.log(pair[met] / word[before[met]])
    sums = np.bincount(found.text, scores, n)
    return pa.table({"doc_id": texts["doc_id"], "n_words": pa.array(size.astype(np.int64)),
                     "log_score": pa.array(sums, mask=size == 0),
                     "n_met": pa.array(np.bincount(found.text[after[met]], minlength=n).astype(np.int64))})


def fluency(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, n_words, log_score, n_met, mean_log_score) of every document. n_met
    counts the words that follow their predecessor elsewhere too."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    slices, ranges = 1 + size // SLICE_BYTES, 1 + size // RANGE_BYTES
    dealt = docs.select("doc_id", F.lower(text).alias("text")).withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "text"), F.lit(slices)))
    counted = dealt.groupBy("slice").applyInArrow(
        _count_slice(ranges), "slice long, range long, grams binary, counts binary")
    totals = counted.groupBy("range").applyInArrow(_add_up, "slice long, range long, totals binary")
    scored = dealt.groupBy("slice").cogroup(totals.groupBy("slice")).applyInArrow(
        _score_slice, T.StructType([docs.schema["doc_id"], T.StructField("n_words", T.LongType()),
                                    T.StructField("log_score", T.DoubleType()),
                                    T.StructField("n_met", T.LongType())]))
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
