"""Hard negatives: for an anchor and each text like it, the best-scoring unlike ones.

Vectors are rounded to whole numbers, so every score is exact and no order
depends on how sums are taken. An anchor's *positives* are the rows of its own
label that score highest. A positive opens a window of scores, from its own
down to a share of it; the first rows of other labels inside the window are the
negatives to train against. Nearer ones would often be unlabelled positives,
farther ones are too easy.

1. Vectors are packed into blocks. Each block of anchors meets each block of
   rows in a matrix product, in two passes: the first finds the positives, the
   second the negatives in their windows. A task keeps only the rows that can
   still be among the first of a window.
2. What is left is sorted by anchor, falling score and id within partitions. An
   iterator reads the pairs in that order, opens a window at each positive and
   gives out negatives as they pass, so no anchor's pairs are ever collected.

Anchors times rows is the work that an exact answer takes; blocks are read from
stored tables, and nothing of that size is shuffled.

Defined results: rows without an id, label or vector, and rows with a missing
or endless component, take no part, nor do vectors longer than 2^25 after
scaling, whose scores can't be told exactly. Of rows that share an id the least
by label and vector counts. Shorter vectors are filled up with zeros. Equal
scores are ordered by id. Columns other than the named ones are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.storage import stored

#: Vectors in a block.
BLOCK = 2048
SCALE = 256
POSITIVES = NEGATIVES = 5
#: A window reaches down to this share of its positive's score, in percent.
LEAST_PERCENT = 80

_LONGEST = 2.0 ** 25
_BLOCKS = "ids array<long>, labels array<long>, anchors array<boolean>, vectors binary"


def _blocks(rows: DataFrame, scale: int, size: int = BLOCK) -> DataFrame:
    """Rows of (id, label, anchor, vector), packed by the block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                found = [np.floor(scale * np.asarray(v, float)) for v in part["vector"].to_pylist()]
                fits = np.array([np.linalg.norm(v) < _LONGEST for v in found])
                whole = np.zeros((int(fits.sum()), max(map(len, found))), "<i4")
                for row, k in enumerate(np.flatnonzero(fits)):
                    whole[row, :len(found[k])] = found[k]
                kept = part.filter(pa.array(fits))
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([kept[c].to_pylist()], t) for c, t in (
                        ("id", pa.list_(pa.int64())), ("label", pa.list_(pa.int64())),
                        ("anchor", pa.list_(pa.bool_())))), pa.array([whole.tobytes()], pa.binary())],
                    ["ids", "labels", "anchors", "vectors"])

    return rows.mapInArrow(run, _BLOCKS)


def _matrix(packed: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(packed, "<i4").reshape(rows, -1).astype(float)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products; the shorter vectors count as filled up with zeros."""
    width = min(left.shape[1], right.shape[1])
    return (left[:, :width] @ right[:, :width].T).astype(np.int64)


def _first(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the first ``count`` allowed scores of each row, the
    highest first and columns in order among equal ones."""
    columns = scores.shape[1]
    # Scores stay below 2^50 and a block has fewer than 2^12 columns.
    keys = np.where(allowed, scores * columns + np.arange(columns - 1, -1, -1), np.iinfo(np.int64).min)
    if count < columns:
        top = np.argpartition(keys, columns - count, axis=1)[:, columns - count:]
    else:
        top = np.broadcast_to(np.arange(columns), scores.shape)
    row, place = np.nonzero(np.take_along_axis(allowed, top, axis=1))
    return row, top[row, place]


class _Kept:
    """Pairs of one anchor block that can still be among the first of a window."""

    def __init__(self, count: int):
        self.count, self.pairs, self.settled = count, np.zeros((4, 0), np.int64), 0

    def add(self, window: np.ndarray, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        self.pairs = np.concatenate([self.pairs, np.stack([window, anchor, score, ids])], axis=1)
        if self.pairs.shape[1] > 2 * self.settled + 100_000:
            self.settle()

    def settle(self) -> np.ndarray:
        window, anchor, score, ids = self.pairs
        self.pairs = self.pairs[:, np.lexsort((ids, -score, anchor, window))]
        start = np.flatnonzero(np.any(np.diff(self.pairs[:2], axis=1, prepend=-1), axis=0))
        place = np.arange(self.pairs.shape[1]) - np.repeat(
            start, np.diff(start, append=self.pairs.shape[1]))
        self.pairs = self.pairs[:, place < self.count]
        self.settled = self.pairs.shape[1]
        return self.pairs


def _meet(anchors: DataFrame, rows: DataFrame, count: int, least_percent: int | None) -> DataFrame:
    """(anchor, score, id): without ``least_percent`` the first rows of each
    anchor's own label, else the first of other labels in each window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, kept, ids = None, None, None

        def told() -> pa.RecordBatch:
            _, anchor, score, other = kept.settle()
            found = np.unique(np.stack([ids[anchor], score, other]), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["anchor", "score", "id"])

        for batch in batches:
            for pair in batch.to_pylist():
                if pair["block"] != block:
                    if kept is not None:
                        yield told()
                    block, kept, ids = pair["block"], _Kept(count), np.array(pair["anchor_ids"])
                    labels = np.array(pair["anchor_labels"])[:, None]
                    left = _matrix(pair["anchor_vectors"], len(ids))
                    # An anchor with fewer positives has windows that nothing fits.
                    tops = np.array(pair["tops"], np.int64).reshape(len(ids), -1)
                others = np.array(pair["ids"])
                if not len(others):
                    continue
                scores = _products(left, _matrix(pair["vectors"], len(others)))
                alike = labels == np.array(pair["labels"])
                if least_percent is None:
                    allowed = [alike & (ids[:, None] != others)]
                else:
                    allowed = [~alike & (scores <= top) & (100 * scores >= least_percent * top)
                               for top in tops.T[:, :, None]]
                for window, fit in enumerate(allowed):
                    if fit.any():
                        row, column = _first(scores, fit, count)
                        kept.add(np.full(len(row), window), row, scores[row, column], others[column])
        if kept is not None:
            yield told()

    pairs = anchors.hint("shuffle_replicate_nl").crossJoin(rows.drop("anchors"))
    return pairs.mapInArrow(run, "anchor long, score long, id long")


def _anchor_blocks(blocks: DataFrame, positives: DataFrame | None, count: int) -> DataFrame:
    """The anchors among the rows, packed anew with their positives' scores."""
    def taken(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                chosen = np.flatnonzero(block["anchors"])
                vectors = np.frombuffer(block["vectors"], "<i4").reshape(len(block["ids"]), -1) if len(
                    chosen) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block["ids"][k] for k in chosen], pa.int64()),
                     pa.array([block["labels"][k] for k in chosen], pa.int64()),
                     pa.array([vectors[k].tobytes() for k in chosen], pa.binary())],
                    ["id", "label", "vector"])

    rows = blocks.mapInArrow(taken, "id long, label long, vector binary")
    found = blocks.agg(F.sum(F.size(F.filter("anchors", lambda x: x)))).first()[0] or 0
    if positives is None:
        rows = rows.withColumn("tops", F.array().cast("array<long>"))
    else:
        rows = rows.join(positives.groupBy(F.col("anchor").alias("id")).agg(
            F.collect_list("score").alias("tops")), "id")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK).to_pydict()
                width = max(map(len, part["vector"]))
                # No score lies between the ends of a window that ends at 1 and begins at -1.
                tops = [[*own, *[-1] * (count - len(own))] for own in part["tops"]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["id"]]), pa.array([part["label"]]),
                     pa.array([b"".join(v.ljust(width, b"\0") for v in part["vector"])], pa.binary()),
                     pa.array([sum(tops, [])], pa.list_(pa.int64()))],
                    ["anchor_ids", "anchor_labels", "anchor_vectors", "tops"])

    return stored(rows.repartition(1 + found // BLOCK, "id").mapInArrow(packed, "anchor_ids array<long>, anchor_labels array<long>, "
                                  "anchor_vectors binary, tops array<long>").withColumn(
        "block", F.monotonically_increasing_id()), "anchor-blocks")


def _windows(count: int, least_percent: int):
    """Read pairs in order of anchor and falling score, positives first among
    equal scores; give out the first negatives in each positive's window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, opened = None, []
        for batch in batches:
            found = []
            for own, score, unlike, other in zip(*(batch.column(c).to_pylist() for c in (
                    "anchor", "score", "unlike", "id"))):
                if own != anchor:
                    anchor, opened = own, []
                if not unlike:
                    opened.append([other, score, 0])
                    continue
                # Windows close in the order they opened: their scores fall.
                opened = [w for w in opened if w[2] < count and 100 * score >= least_percent * w[1]]
                for window in opened:
                    window[2] += 1
                    found.append((anchor, window[0], window[2], other, window[1], score))
            columns = list(zip(*found)) or [()] * 6
            kinds = [pa.int32() if k == 2 else pa.int64() for k in range(6)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns, kinds)], [
                "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])

    return run


def mine(rows: DataFrame, anchors: Column, ids: str = "id", label: str = "label",
         vector: str = "vector", scale: int = SCALE, positives: int = POSITIVES,
         negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)
    for the rows that ``anchors`` holds for. Ids and labels are whole numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(ids).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(ids).cast("long").alias("id"), F.struct(
            F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"),
            F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("row"))
    blocks = stored(_blocks(usable.groupBy("id").agg(F.min("row").alias("row")).select(
        "id", "row.label", "row.anchor", "row.vector"), scale), "vector-blocks")

    alike = _meet(_anchor_blocks(blocks, None, positives), blocks, positives, None)
    nearest = stored(first_of_each(alike, positives), "positives")
    unlike = _meet(_anchor_blocks(blocks, nearest, positives), blocks, negatives, least_percent)
    pairs = nearest.withColumn("unlike", F.lit(False)).unionByName(unlike.withColumn("unlike", F.lit(True)))
    ordered = pairs.repartition("anchor").sortWithinPartitions(
        "anchor", F.desc("score"), "unlike", "id")
    return ordered.mapInArrow(_windows(negatives, least_percent), (
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
        "negative_score long"))


def first_of_each(pairs: DataFrame, count: int) -> DataFrame:
    """The first ``count`` pairs of each anchor, by falling score and id."""
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    return pairs.withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= count).drop("place")
