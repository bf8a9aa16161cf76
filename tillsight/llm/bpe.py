"""Byte-pair encoding of whole texts, and decoding.

Most words of a corpus occur many times, so texts are split at white space
into a table of distinct words, each distinct word is encoded once, and the
ids are joined back by the words' positions. This gives the ids of the whole
text for tokenizers that drop white space before they encode, as those with a
word-end suffix do: no piece of theirs reaches across white space. Decoding
looks every id up in the table of ids and pieces.

The word table covers a slice of texts inside a task; slices are cut by size,
so memory stays the same for any number of texts, and nothing is shuffled.

Defined results: a null or empty text has no tokens and decodes to an empty
text; other columns, null ids and repeated rows pass through unchanged, except
that a column named like a result is replaced.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillsight.llm import words

WORDS_AT_ONCE = 2_000
#: Text encoded at once; more saves repeated words and takes more memory.
TEXT_BYTES = 4 << 20

Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def load(file_name: str, folder: str | None = None) -> str:
    """A tokenizer's definition as text, to hand to ``encode`` and ``decode``.

    Reading it here, once, means that executors need no copy of the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name),
              encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    """The tokenizer, built once in a process for encoding, decoding and later tasks."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ids_of_words(tokenizer, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all distinct words in a row, and how many each word has."""
    ids, lengths = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)]
    for at in range(0, len(distinct), WORDS_AT_ONCE):
        encoded = [e.ids for e in tokenizer.encode_batch_fast(
            distinct.slice(at, WORDS_AT_ONCE).to_pylist(), add_special_tokens=False)]
        lengths.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        ids.append(np.fromiter((i for word in encoded for i in word), "<u4",
                               int(lengths[-1].sum())))
    return np.concatenate(ids), np.concatenate(lengths)


def _encode_texts(tokenizer, texts: pa.Array) -> list[bytes]:
    table = words.word_table(texts)
    ids, length = _ids_of_words(tokenizer, table.distinct)
    first = np.cumsum(length) - length
    each = length[table.codes]
    ends = np.concatenate([[0], np.cumsum(each)])
    where = np.repeat(first[table.codes] - ends[:-1], each) + np.arange(ends[-1])
    packed = ids[where].tobytes()
    bounds = 4 * ends[table.offsets]
    return [packed[a:b] for a, b in zip(bounds[:-1], bounds[1:])]


def _without(fields: Iterable[T.StructField], *names: str) -> list[T.StructField]:
    return [f for f in fields if f.name not in names]


def _encoding(definition: str, kept: list[str], text: str, tokens: str) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        pa.set_memory_pool(pa.system_memory_pool())  # gives freed memory back at once
        tokenizer = _tokenizer(definition)
        for batch in batches:
            for part in words.slices(batch, text, TEXT_BYTES):
                packed = pa.array(_encode_texts(tokenizer, part.column(text)), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in kept), packed], [*kept, tokens])

    return run


def encode(docs: DataFrame, definition: str, text: str = "text",
           tokens: str = "tokens") -> DataFrame:
    """Add the text's token ids, packed as little-endian unsigned 32-bit
    integers, in place of the text column."""
    kept = _without(docs.schema.fields, text, tokens)
    return docs.mapInArrow(_encoding(definition, [f.name for f in kept], text, tokens),
                           T.StructType([*kept, T.StructField(tokens, T.BinaryType())]))


def _pieces(tokenizer) -> pa.Array:
    """The piece of every id; ids without one have an empty piece."""
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    pieces = [""] * (1 + max(vocabulary.values()))
    for piece, i in vocabulary.items():
        pieces[i] = piece
    return pa.array(pieces)


def _decoding(definition: str, kept: list[str], tokens: str, text: str) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(_tokenizer(definition))
        for batch in batches:
            for part in words.slices(batch, tokens, TEXT_BYTES):
                packed = pc.fill_null(part.column(tokens), b"")
                ids = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
                ends = np.cumsum(pc.binary_length(packed).to_numpy(zero_copy_only=False)) // 4
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]), pa.int32()), pieces.take(pa.array(ids)))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in kept), pc.binary_join(lists, " ")],
                    [*kept, text])

    return run


def decode(docs: DataFrame, definition: str, tokens: str = "tokens",
           text: str = "decoded") -> DataFrame:
    """Add the decoded text: the pieces of the ids with a blank between them,
    as the tokenizer's own decoding gives them when it names no decoder."""
    kept = _without(docs.schema.fields, text)
    return docs.mapInArrow(_decoding(definition, [f.name for f in kept], tokens, text),
                           T.StructType([*kept, T.StructField(text, T.StringType())]))


def encode_and_decode(docs: DataFrame, definition: str, text: str = "text",
                      tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """``decode(encode(docs))`` in one Python process a task instead of two."""
    others = _without(docs.schema.fields, text, tokens, decoded)
    kept = [f.name for f in others]
    encoding = _encoding(definition, kept, text, tokens)
    decoding = _decoding(definition, [*kept, tokens], tokens, decoded)
    return docs.mapInArrow(lambda batches: decoding(encoding(batches)), T.StructType(
        [*others, T.StructField(tokens, T.BinaryType()), T.StructField(decoded, T.StringType())]))
