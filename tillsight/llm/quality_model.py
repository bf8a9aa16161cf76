"""Learned document quality: votes of the nearest labelled documents.

1. A text becomes a bag of *word shapes* ("Aa", "a,", "A!!", "|"), pairs of
   neighbouring shapes, repeats of the word before, and the words themselves.
   Shapes describe how a text is written, in any language; words tell what it
   is made of.
2. The bags of a bounded sample of labelled documents give the terms' inverse
   document frequencies and, by singular value decomposition, a latent space.
3. Every document is projected into that space and compared with all labelled
   vectors, block by block, by exact cosine products. The nearest ones vote
   for their label, weighted by similarity.

Only the labelled vectors travel to the tasks: ``SAMPLE`` rows of ``DIMENSIONS``
numbers at most, whatever the size of the corpus.

Defined results: an empty or null text has no shape and gets the share of good
labels; so does every text if no label is given. Rows with a null label or a
null text teach nothing. Other columns, null ids and repeated rows pass through;
a column named like the score is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm import words

#: Most labelled documents the model is fitted on.
SAMPLE = 2500
#: Hashed terms that describe shapes, the last of them repeats, and words.
SHAPES, WORDS = 1024, 4096
TERMS = SHAPES + WORDS
DIMENSIONS = 24
NEIGHBOURS = 25
#: Documents compared with the labelled vectors at once.
BLOCK = 2048


class Model(NamedTuple):
    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


class Bags(NamedTuple):
    """Occurrences of terms: text i holds term[k] count[k] times where text[k] = i."""

    texts: int
    text: np.ndarray
    term: np.ndarray
    count: np.ndarray


def _shapes(distinct: pa.Array) -> np.ndarray:
    """A hash of each distinct word's shape: runs of capitals, small letters
    and digits become one sign each, other characters stay."""
    for pattern, sign in ((r"[\p{Ll}\p{Lt}\p{Lm}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}+", "A"),
                          (r"\p{N}+", "0")):
        distinct = pc.replace_substring_regex(distinct, pattern, sign)
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)


def _plain(distinct: pa.Array) -> np.ndarray:
    """A hash of each distinct word in lower case, without signs around it."""
    bare = pc.replace_substring_regex(pc.utf8_lower(distinct), r"[^\p{L}\p{M}\p{N}]+", "")
    return pd.util.hash_array(bare.to_numpy(zero_copy_only=False), categorize=False)


def bags(texts: pa.Array) -> Bags:
    table = words.word_table(texts)
    n = len(table.offsets) - 1
    if len(table.codes) == 0:
        return Bags(n, *np.zeros((3, 0), np.int64))
    shape = _shapes(table.distinct)[table.codes]
    plain = _plain(table.distinct) % np.uint64(WORDS) + np.uint64(SHAPES)
    doc = np.repeat(np.arange(n), np.diff(table.offsets))
    inside = doc[1:] == doc[:-1]
    pair = words.mixed(shape[1:] * np.uint64(31) + shape[:-1])[inside]
    again = (table.codes[1:] == table.codes[:-1])[inside]
    terms = [shape % np.uint64(SHAPES - 1), pair % np.uint64(SHAPES - 1),
             np.full(int(again.sum()), SHAPES - 1, np.uint64), plain[table.codes]]
    of = [doc, doc[1:][inside], doc[1:][inside][again], doc]
    cells, count = np.unique(np.concatenate(of) * TERMS + np.concatenate(terms).astype(np.int64),
                             return_counts=True)
    return Bags(n, cells // TERMS, cells % TERMS, count)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _weights(found: Bags, idf: np.ndarray) -> np.ndarray:
    """Weight of each occurrence. Shapes and words each make up half of a text."""
    kind = 2 * found.text + (found.term >= SHAPES)
    share = found.count / np.bincount(kind, found.count)[kind]
    weight = np.sqrt(share) * idf[found.term]
    return weight / np.sqrt(np.bincount(kind, weight ** 2))[kind]


def _project(found: Bags, idf: np.ndarray, axes: np.ndarray) -> np.ndarray:
    weight = _weights(found, idf)
    return _unit(np.stack([np.bincount(found.text, weight * axis[found.term], found.texts)
                           for axis in axes.T], axis=1))


def fit(docs: DataFrame, labels: DataFrame, label: str, text: str = "text",
        sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` of the labelled documents, chosen by a hash of
    doc_id. Only their ids meet the documents, so no text is shuffled."""
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("double").alias("_label")).orderBy(
        F.xxhash64("doc_id"), "doc_id", "_label").limit(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, text):
                found = bags(part.column(text))
                cuts = np.searchsorted(found.text, np.arange(found.texts + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("_label"), *(pa.array(
                        [values[a:b].astype("<i4").tobytes() for a, b in zip(cuts, cuts[1:])],
                        pa.binary()) for values in (found.term, found.count))],
                    ["label", "terms", "counts"])

    rows = docs.where(F.col(text).isNotNull()).select("doc_id", text).join(
        F.broadcast(chosen), "doc_id").select("_label", text).mapInArrow(
        count, "label double, terms binary, counts binary").toPandas()
    if rows.empty:
        return Model(np.zeros(TERMS), np.zeros((TERMS, 1)), np.zeros((0, 1)), np.zeros(0), 0.5)
    rows = rows.sort_values(["label", "terms", "counts"])  # the same model in every run
    term, times = (np.frombuffer(b"".join(rows[c]), "<i4") for c in ("terms", "counts"))
    found = Bags(len(rows), np.repeat(np.arange(len(rows)), rows["terms"].str.len() // 4), term, times)
    idf = np.log((1 + len(rows)) / (1 + np.bincount(term, minlength=TERMS))) + 1
    matrix = np.zeros((len(rows), TERMS))
    matrix[found.text, term] = _weights(found, idf)
    # The decomposition by way of the smaller matrix of products between documents.
    values, vectors = np.linalg.eigh(matrix @ matrix.T)
    top = np.flatnonzero(values > 1e-9)[-DIMENSIONS:]
    axes = matrix.T @ (vectors[:, top] / np.sqrt(values[top]))
    labels_of = rows["label"].to_numpy(float)
    return Model(idf, axes, _project(found, idf, axes), labels_of, float(labels_of.mean()))


def _votes(found: Bags, model: Model) -> np.ndarray:
    scores = np.full(found.texts, model.prior)
    known = np.unique(found.text)
    nearest = min(NEIGHBOURS, len(model.labels))
    if nearest == 0 or len(known) == 0:
        return scores
    vectors = _project(found, model.idf, model.axes)
    for at in range(0, len(known), BLOCK):
        rows = known[at:at + BLOCK]
        similar = vectors[rows] @ model.vectors.T
        top = np.argpartition(-similar, nearest - 1, axis=1)[:, :nearest]
        weight = np.maximum(np.take_along_axis(similar, top, axis=1), 1e-6) ** 8
        scores[rows] = (weight * model.labels[top]).sum(axis=1) / weight.sum(axis=1)
    return np.clip(scores, 0, 1)


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """Add the share of similar labelled documents that are good, in place of
    the text."""
    kept = [f for f in docs.schema.fields if f.name not in (text, name)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, text):
                scores = _votes(bags(part.column(text)), model)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), pa.array(scores, pa.float64())],
                    [*(f.name for f in kept), name])

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField(name, T.DoubleType())]))
