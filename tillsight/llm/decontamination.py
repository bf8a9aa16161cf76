"""Benchmark items inside documents, found with built-in functions only.

A benchmark item leaks when a document holds a window of as many words as the
item that is at least ``SIMILARITY`` similar to it. Similarity is that of the
five-word shingles, each weighted by how often it occurs (sum of the smaller
weights over sum of the larger ones); letters count in lower case.

1. Windows are cut where they can match at all: at each shingle that some item
   of the window's size also has. The best window of an item always begins at
   such a shingle, for one that doesn't can be moved to the right without loss.
2. Each window and each item gets a 64-bit SimHash of its weighted shingles.
3. The 64 bits are cut into ``BLOCKS`` blocks. Fingerprints that differ in at
   most ``RADIUS`` bits differ in at most one bit of some block, so each item is
   entered under every block value within one bit, and a window is looked up
   once for each block. No pair within the radius is missed.
4. Pairs within the radius are confirmed by their exact similarity.

The shingles of the benchmark are broadcast in parts of ``PART_ROWS`` rows; a
larger benchmark means more passes over the documents, not a larger broadcast.

Defined results: a text or item of fewer than five words is one shingle; null
and empty ones have none and never match; an item that occurs in a document
several times gives one row, for its best and then its first window; copies of
an item each give rows; documents and items with a null id are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.storage import stored

SIMILARITY = 0.75
SHINGLE_WORDS = 5
#: Two texts at the similarity differ in 11 of 64 bits on average, with a
#: standard deviation of 3.
RADIUS = 19
#: Widths of the blocks: with ten of them, 19 differing bits leave one block
#: with a single one.
BLOCKS = (7, 7, 7, 7, 6, 6, 6, 6, 6, 6)
#: Most shingles of the benchmark in one broadcast, about 300 MB.
PART_ROWS = 5_000_000

#: Four counters of 16 bits in one long, for every fourth of the 64 bits.
_LANES = 0x0001000100010001
_LANE_BITS = 16


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order."""
    words = F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")

    def runs(w: Column) -> Column:
        every = F.transform(w, lambda x, i: F.xxhash64(
            x, *[F.get(w, i + k) for k in range(1, SHINGLE_WORDS)]))
        return F.slice(every, F.lit(1), F.greatest(F.lit(1), F.size(w) - (SHINGLE_WORDS - 1)))

    # The one-element array makes the words a variable: naming them inside the
    # lambda would split the text again for every word.
    return F.transform(F.array(words), runs)[0]


def _fingerprint(shingles: Column) -> Column:
    """SimHash: each bit is the majority of that bit over all shingles."""
    none = F.struct(*[F.lit(0).cast("long").alias(f"c{k}") for k in range(_LANE_BITS)])
    parts = F.aggregate(shingles, none, lambda sums, h: F.struct(*[
        (sums[f"c{k}"] + F.shiftrightunsigned(h, k).bitwiseAND(F.lit(_LANES))).alias(f"c{k}")
        for k in range(_LANE_BITS)]))

    def bits(counts: Column) -> Column:
        half = F.size(shingles) / 2
        return reduce(Column.bitwiseOR, [
            F.when(F.shiftrightunsigned(counts[f"c{b % _LANE_BITS}"], b - b % _LANE_BITS)
                   .bitwiseAND(F.lit(0xFFFF)) > half, F.lit(_signed(1 << b))).otherwise(
                F.lit(0).cast("long")) for b in range(64)])

    return F.transform(F.array(parts), bits)[0]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _block_values(fingerprint: Column) -> list[Column]:
    """Each block's value with the block's number above it."""
    values, at = [], 0
    for number, width in enumerate(BLOCKS):
        values.append(F.shiftrightunsigned(fingerprint, at).bitwiseAND(
            F.lit((1 << width) - 1)).bitwiseOR(F.lit(number << 8)).cast("int"))
        at += width
    return values


def _near_values(fingerprint: Column) -> Column:
    """All block values that differ from the fingerprint's in one bit at most."""
    return F.array(*[v.bitwiseXOR(F.lit(flip)) for v, width in zip(
        _block_values(fingerprint), BLOCKS) for flip in (0, *(1 << b for b in range(width)))])


def _times(shingles: Column, one: Column) -> Column:
    return F.size(F.filter(shingles, lambda x: x == one))


def _similarity(a: Column, b: Column) -> Column:
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, h: total + F.least(
        _times(a, h), _times(b, h)))
    return common / (F.size(a) + F.size(b) - common)


def _items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(F.col("item_id"), _shingles(F.col("text")).alias("item")).where(
        "item_id is not null and size(item) > 0").withColumns({
            "length": F.size("item"), "mark": _fingerprint(F.col("item"))})


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and item in it: doc_id, item_id, similarity,
    and first_shingle, the number of words before the window."""
    items = stored(_items(benchmark), "benchmark-items")
    known = stored(items.select(F.explode("item").alias("shingle"), "length").distinct(),
                   "benchmark-shingles")
    parts = max(1, -(-known.count() // PART_ROWS))
    texts = docs.where("doc_id is not null").select(
        "doc_id", _shingles(F.col("text")).alias("shingles"))
    placed = texts.select("doc_id", "shingles", F.posexplode("shingles").alias("at", "shingle"))
    found = []
    for part in range(parts):
        own = known.where(F.pmod(F.xxhash64("shingle"), F.lit(parts)) == part)
        found.append(placed.join(F.broadcast(own), "shingle").select(
            "doc_id", "at", "length", F.slice("shingles", F.col("at") + 1, F.col("length")
                                              ).alias("window")))
    windows = stored(reduce(DataFrame.unionByName, found), "benchmark-windows")

    marked = windows.withColumn("window_mark", _fingerprint(F.col("window")))
    lookups = marked.withColumn("value", F.explode(F.array(*_block_values(F.col("window_mark")))))
    entries = items.withColumn("value", F.explode(_near_values(F.col("mark"))))
    close = lookups.join(entries, ["length", "value"]).where(
        F.bit_count(F.col("mark").bitwiseXOR(F.col("window_mark"))) <= RADIUS)
    confirmed = close.select("doc_id", "item_id", "at", "window", "item").withColumn(
        "similarity", _similarity(F.col("window"), F.col("item"))).where(
        F.col("similarity") >= SIMILARITY)
    return confirmed.groupBy("doc_id", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("at")).alias("back"))).alias("best")).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_shingle"))
