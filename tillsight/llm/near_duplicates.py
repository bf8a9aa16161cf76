"""Near-duplicate documents by MinHash.

Documents are compared as sets of five-word shingles (ASCII letters in lower
case). Two documents are linked when their sets' Jaccard similarity is at
least ``SIMILARITY``; linked documents form components.

1. Each document gets the minima of ``BANDS * ROWS`` universal hash functions
   over its shingles. Documents with equal sets are one *class* from here on,
   so thousands of exact copies cost as much as one document.
2. The minima are cut into bands. Classes that agree in a whole band share a
   bucket. Two sets with similarity 0.75 share none of the buckets once in
   50,000 pairs.
3. Inside a bucket every class is compared with the bucket's smallest id
   first, never with all others. Linked classes are merged into components.
4. Only buckets that still hold several components are looked at again, for
   links the first comparison could not see. Their classes are compared in
   blocks of ``BLOCK`` inside tasks, pairs of one component left out, and only
   links come back as rows.
5. A comparison first verifies signatures: the sizes of both sets, and one bit
   of each minimum, which agree in 7 of 8 places at similarity 0.75. Only pairs
   that pass are confirmed on the full sets. Pairs of sets of up to ``SMALL``
   shingles are confirmed at once, as that costs no more than the bits.

Defined results: a text without words (null, empty) has no shingles and is
linked with nothing; a text of fewer than five words is one shingle; rows
that share a doc_id count as one document in the components; rows with a null
doc_id are left out, as nothing could refer to them; an empty table gives an
empty result; other columns of the input play no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm import words
from tillsight.llm.components import connected_components
from tillsight.llm.storage import stored

SIMILARITY = 0.75
BANDS = 40
ROWS = 5
#: Most differing bits among the minima's: 5.3 standard deviations above the
#: expected number at the similarity asked for. One link in 900,000 has more.
MOST_BITS = BANDS * ROWS * 0.125 + 5.3 * (BANDS * ROWS * 0.125 * 0.875) ** 0.5

#: Most shingles of sets that are compared without a look at their bits.
SMALL = 32

#: Most classes of one bucket that a task compares with as many others.
BLOCK = 2000

_SEEDS = np.random.default_rng(20231).integers(0, 1 << 32, (2, BANDS * ROWS), dtype=np.uint32)
_FACTORS, _SHIFTS = _SEEDS[0] | np.uint32(1), _SEEDS[1]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash function over a set."""
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    for part in range(0, len(folded), 512):
        values = _FACTORS[:, None] * folded[None, part:part + 512] + _SHIFTS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of minima."""
    rows = least.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(ROWS):
        key = words.mixed(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def sketch(least: np.ndarray) -> list[int]:
    """One bit of every minimum, packed into four integers.

    The lowest bit of a minimum only tells whether its shingle is odd, the same
    for all functions. Mixed with the function's number, each gives its own bit.
    """
    bits = np.zeros(256, np.uint8)
    own = np.arange(len(least), dtype=np.uint64) << np.uint64(32)
    bits[:len(least)] = words.mixed(own | least) & np.uint64(1)
    return np.packbits(bits).view(np.int64).tolist()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    for batch in batches:
        for part in words.slices(batch):
            yield part.column("doc_id"), list(words.shingle_sets(
                words.word_table(part.column("text"), fold_ascii_case=True)))


def _signatures(batches):
    for ids, sets in _sets(batches):
        least = [minima(s) for s in sets]
        yield pa.RecordBatch.from_arrays([
            ids,
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
            pa.array([band_keys(m) if len(s) else None for s, m in zip(sets, least)],
                     pa.list_(pa.int64())),
            pa.array([sketch(m) for m in least], pa.list_(pa.int64())),
        ], ["doc_id", "n_shingles", "set_id", "bands", "sketch"])


def _full_sets(batches):
    for ids, sets in _sets(batches):
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])


def _linked(batches):
    for batch in batches:
        keep = pa.array(map(_linked_sets, batch.column(2).to_pylist(),
                            batch.column(3).to_pylist()), pa.bool_())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])


def _linked_sets(x: bytes, y: bytes) -> bool:
    x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    common = len(np.intersect1d(x, y, assume_unique=True))
    return common >= SIMILARITY * (len(x) + len(y) - common)


def _links_in_block(group: pa.Table) -> pa.Table:
    """Links between classes of different components in two blocks of a bucket."""
    numbers = {c: group.column(c).to_numpy() for c in ("node", "component", "own", "low", "high")}
    node, component, own = numbers["node"], numbers["component"], numbers["own"]
    low, high, band = numbers["low"][0], numbers["high"][0], group.column("band")[0].as_py()
    signature = group.column("signature").combine_chunks()
    size = signature.field("n_shingles").to_numpy()
    bits = np.stack(signature.field("sketch").to_numpy(zero_copy_only=False)).view(np.uint64)
    bands = np.stack(group.column("bands").to_numpy())
    sets = group.column("shingles")
    left, right, found = np.flatnonzero(own == low), np.flatnonzero(own == high), []
    for i in left:
        j = right[(component[right] != component[i]) & ((low != high) | (node[right] > node[i]))]
        j = j[np.minimum(size[i], size[j]) >= SIMILARITY * np.maximum(size[i], size[j])]
        j = j[(np.maximum(size[i], size[j]) <= SMALL)
              | (np.bitwise_count(bits[j] ^ bits[i]).sum(axis=1) <= MOST_BITS)]
        # Classes that share several buckets are compared in the first of them.
        j = j[bands[j, (bands[j] == bands[i]).argmax(axis=1)] == band]
        found += [(node[i], node[k]) for k in j if _linked_sets(sets[i].as_py(), sets[k].as_py())]
    return pa.table({"a": pa.array([int(min(x)) for x in found], pa.int64()),
                     "b": pa.array([int(max(x)) for x in found], pa.int64())})


def _alike(x: str, y: str) -> Column:
    """Whether two signatures (structs of size and sketch) allow a link."""
    size_x, size_y = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    apart = sum((F.bit_count(F.col(f"{x}.sketch")[i].bitwiseXOR(F.col(f"{y}.sketch")[i]))
                 for i in range(4)), F.lit(0))
    return (F.least(size_x, size_y) >= SIMILARITY * F.greatest(size_x, size_y)) & (
        (F.greatest(size_x, size_y) <= SMALL) | (apart <= MOST_BITS))


def links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("shingles_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("shingles_b"))
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", "shingles_a", "shingles_b").mapInArrow(_linked, "a long, b long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the smallest
    doc_id that links lead to, its own included) and kept (whether the
    document is that smallest one)."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        F.col("doc_id").isNotNull())
    signed = stored(texts.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_id binary, bands array<long>, "
        "sketch array<long>"),
        "minhash-signatures")
    classes = stored(signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("node")), "minhash-classes")

    banded = (signed.withColumnRenamed("doc_id", "node").join(classes, ["node", "set_id"])
              .select("node", F.explode("bands").alias("band")).repartition("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")
                                        ).where("first < last")
    members = stored(banded.join(shared.select("band", "first"), "band").distinct(),
                     "minhash-buckets")

    signatures = stored(signed.select(
        F.col("doc_id").alias("node"), "set_id", F.struct("n_shingles", "sketch").alias("signature"),
        "bands").join(classes, ["node", "set_id"]).drop("set_id").join(
        members.select("node").distinct(), "node"), "minhash-sketches")
    starred = members.where("node > first").select(
        F.col("first").alias("a"), F.col("node").alias("b")).distinct().join(
        signatures.select(F.col("node").alias("a"), F.col("signature").alias("of_a")), "a").join(
        signatures.select(F.col("node").alias("b"), F.col("signature").alias("of_b")), "b").where(
        _alike("of_a", "of_b")).select("a", "b")
    sets = stored(texts.join(signatures.select(F.col("node").alias("doc_id")), "doc_id",
                             "left_semi").mapInArrow(_full_sets, "node long, shingles binary"),
                  "minhash-sets")
    found = stored(links(starred, sets), "minhash-links")
    grouped = connected_components(found)

    placed = members.where("node != first").join(grouped, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("component"))
    uneven = placed.groupBy("band").agg(
        F.count("*").alias("classes"), F.min("component").alias("least"),
        F.max("component").alias("most")).where("least < most").select(
        "band", F.ceil(F.col("classes") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    compared = placed.join(uneven, "band").select("*", own.alias("own"), other.alias("other")).select(
        "band", "node", "component", "own", F.least("own", "other").alias("low"),
        F.greatest("own", "other").alias("high")).join(signatures, "node").join(sets, "node")
    more = stored(compared.groupBy("band", "low", "high").applyInArrow(
        _links_in_block, "a long, b long").distinct(), "minhash-links")
    if not more.isEmpty():
        grouped = connected_components(found.unionByName(more))

    named = classes.join(grouped, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "set_id").join(
        named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))
