"""Words and word shingles of text columns, on Arrow batches inside tasks.

A word is a run of characters other than the six ASCII white-space
characters. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Text handled at once inside a task; one longer text is handled alone.
SLICE_BYTES = 8 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)


class WordTable(NamedTuple):
    """The words of several texts: text i has codes[offsets[i]:offsets[i + 1]],
    which index the distinct words."""

    offsets: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def slices(batch: pa.RecordBatch, column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes."""
    if batch.num_rows == 0:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(size.astype(np.int64)) // most
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(int(start), int(end - start))


def word_table(texts: pa.Array, fold_ascii_case: bool = False) -> WordTable:
    texts = pc.fill_null(texts, "")
    if fold_ascii_case:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    full = pc.greater(pc.binary_length(words), 0)
    kept_before = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    encoded = words.filter(full).dictionary_encode()
    return WordTable(kept_before[np.concatenate([[0], ends])].astype(np.int64),
                     encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary)


def word_hashes(table: WordTable) -> np.ndarray:
    """A 64-bit hash of each word occurrence."""
    if len(table.distinct) == 0:
        return np.zeros(0, np.uint64)
    own = pd.util.hash_array(table.distinct.to_numpy(zero_copy_only=False), categorize=False)
    return own[table.codes]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(table: WordTable, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A shorter text is one shingle; a text without words has none.
    """
    hashes = word_hashes(table)
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        runs = runs * _STEP + hashes[k:k + len(runs)]
    runs = mixed(runs)
    for start, end in zip(table.offsets[:-1], table.offsets[1:]):
        if end - start >= size:
            yield np.unique(runs[start:end - size + 1])
        elif end > start:
            whole = np.array([end - start], np.uint64)
            for h in hashes[start:end]:
                whole = whole * _STEP + h
            yield mixed(whole)
        else:
            yield hashes[:0]
