"""Packing of tokenised documents into training sequences with little padding.

1. Every document is encoded and closed by an end token. Runs of ``LENGTH``
   tokens are cut off its front; each is a sequence of its own. What remains
   is one piece shorter than that.
2. The remaining pieces are dealt at random into groups of about ``GROUP``.
   Each group is packed by first-fit decreasing: the longest piece goes first,
   into the first sequence with room for it. A tournament tree over the room
   left in the sequences finds that one in a few steps.
3. A group's emptiest sequence is cut into lengths that are powers of two,
   which need no padding; all others are padded to ``LENGTH``.

Groups are independent and alike in size, so the work spreads over any number
of tasks, and one task holds one group at most.

Defined results: a null or empty text is its end token alone; null ids and
repeated rows are packed like any others; columns other than the id are left
out, whatever their names.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm import words
from tillsight.llm.storage import stored

LENGTH = 1024
#: Pieces packed together. Larger groups leave less room unused.
GROUP = 8192
#: Text encoded at once.
TEXT_BYTES = 2 << 20

#: How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"


@lru_cache(maxsize=1)
def _encoding(ranks: str):
    import tiktoken

    pieces = dict(line.split() for line in ranks.splitlines())
    return tiktoken.Encoding(
        "byte-level", pat_str=SPLIT, special_tokens={SPECIAL: len(pieces)},
        mergeable_ranks={base64.b64decode(piece): int(rank) for piece, rank in pieces.items()})


def pieces(docs: DataFrame, ranks: str, end: int, text: str = "text",
           length: int = LENGTH) -> DataFrame:
    """(doc_id, start, length, doc_tokens, tokens) of every document, cut after
    each ``length`` tokens. Tokens are packed as little-endian unsigned 32-bit
    integers; ``ranks`` is the text of a file of byte pieces and their ranks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            for part in words.slices(batch, text, TEXT_BYTES):
                ids = [np.array([*encoding.encode(t or "", allowed_special="all"), end], "<u4")
                       for t in part.column(text).to_pylist()]
                cuts = [(row, at) for row, own in enumerate(ids)
                        for at in range(0, len(own), length)]
                rows, starts = (pa.array(x, pa.int64()) for x in zip(*cuts))
                tokens = [ids[row][at:at + length] for row, at in cuts]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(rows), starts,
                    pa.array(map(len, tokens), pa.int64()),
                    pa.array((len(ids[row]) for row, _ in cuts), pa.int64()),
                    pa.array((t.tobytes() for t in tokens), pa.binary())],
                    ["doc_id", "start", "length", "doc_tokens", "tokens"])

    return docs.select("doc_id", text).mapInArrow(run, T.StructType([
        docs.schema["doc_id"], T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("tokens", T.BinaryType())]))


def first_fit(lengths: list[int], room: int) -> list[int]:
    """The sequence each piece goes to, when taken in the given order: the
    first one with enough room left."""
    leaves = 1 << (2 * sum(lengths) // room + 1).bit_length()
    # Each node holds the most room left below it; node n has the children 2n and 2n + 1.
    most = [room] * (2 * leaves)
    chosen = []
    for length in lengths:
        node = 1
        while node < leaves:
            node *= 2
            if most[node] < length:
                node += 1
        chosen.append(node - leaves)
        most[node] -= length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
    return chosen


def powers_of_two(length: int) -> list[int]:
    """The powers of two that add up to a length, largest first."""
    return [1 << bit for bit in reversed(range(length.bit_length())) if length >> bit & 1]


def place(lengths: np.ndarray, room: int = LENGTH) -> np.ndarray:
    """Rows of (piece, skipped, length, sequence, part, offset): where each piece
    of a group goes. Only the emptiest sequence is cut into parts, and with it
    the pieces that lie across a cut."""
    order = np.argsort(-lengths, kind="stable")
    rows, filled = [], Counter()
    for piece, sequence in zip(order.tolist(), first_fit(lengths[order].tolist(), room)):
        rows.append((piece, 0, int(lengths[piece]), sequence, 0, filled[sequence]))
        filled[sequence] += rows[-1][2]
    last = min(filled, key=lambda s: (filled[s], s))
    bounds = [0, *accumulate(powers_of_two(filled[last]))]
    cut = [(piece, max(a - at, 0), min(at + length, b) - max(at, a), last, part, max(at, a) - a)
           for piece, _, length, sequence, _, at in rows if sequence == last
           for part, (a, b) in enumerate(zip(bounds, bounds[1:])) if at < b and a < at + length]
    return np.array([row for row in rows if row[3] != last] + cut)


def pack(docs: DataFrame, ranks: str, end: int, text: str = "text", length: int = LENGTH,
         group: int = GROUP) -> DataFrame:
    """(doc_id, start, length, doc_tokens, tokens, sequence_id, offset) of every
    piece: where it lies in its document, and where in which sequence."""
    # Stored, so that a repeated task finds the pieces under the same numbers.
    cut = stored(pieces(docs, ranks, end, text, length).withColumn(
        "piece", F.monotonically_increasing_id()), "token-pieces")
    rest = cut.where(F.col("length") < length)
    groups = 1 + rest.count() // group
    columns = ["doc_id", "start", "length", "doc_tokens", "tokens"]

    def packed(part: pa.Table) -> pa.Table:
        piece, skipped, size, sequence, cut_no, offset = place(part["length"].to_numpy(), length).T
        rows = part.take(pa.array(piece))
        tokens = [t[4 * a:4 * (a + n)] for t, a, n in zip(rows["tokens"].to_pylist(), skipped, size)]
        # A sequence is named by the first of its pieces, and its parts count from there.
        first = np.full(sequence.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(first, sequence, rows["piece"].to_numpy())
        return pa.table([rows["doc_id"], pa.array(rows["start"].to_numpy() + skipped), pa.array(size),
                         rows["doc_tokens"], pa.array(tokens, pa.binary()),
                         pa.array(first[sequence] * 16 + cut_no), pa.array(offset)],
                        [*columns, "sequence_id", "offset"])

    schema = T.StructType([*(cut.schema[c] for c in columns), T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    mixed = rest.withColumn("group", F.pmod(F.xxhash64("piece"), F.lit(groups)))
    whole = cut.where(F.col("length") == length).select(
        *columns, (F.col("piece") * 16).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return whole.unionByName(mixed.groupBy("group").applyInArrow(packed, schema))
