"""Secrets in texts: known patterns, and strings that nothing around explains.

Three patterns are always reported: assigned credentials, cloud access keys
and long hexadecimal strings. Other long strings are candidates when a
sensitive word stands shortly before them, or when only signs and digits part
them from such a string, as in a list of keys. A candidate is reported when it is
novel: its compressed size, measured as what it adds to its surroundings under
a zstandard dictionary of identifiers, stays close to its length. Random keys
can't be compressed; names and words made of known parts can. The body of a
private key block is reported as a whole if any part of it is novel.

Every span carries its novelty, in added bytes per byte. Positions are code
points, the end exclusive; the spans of one kind never overlap.

Defined results: a null or empty text has no spans; other columns, null ids
and repeated rows pass through unchanged, a column named ``secrets`` excepted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tillsight.llm import words

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "novel")

ASSIGNED = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")

SENSITIVE = re.compile(
    r"(?ai)auth|bearer|cookie|credential|key|passphrase|passwd|password|private|pwd|secret"
    r"|session|signature|token")
#: The body of a private key in text form, up to the next line of dashes.
PRIVATE_KEY = re.compile(r"PRIVATE KEY(?: BLOCK)?-----((?:[^-]|-(?!----))+)-----END")
#: What may part the strings of one list.
BETWEEN = re.compile(r"[\W\d_]*")
#: Characters before a candidate in which a sensitive word makes it one.
CONTEXT_CHARS = 40
#: Characters on either side that count as surroundings.
AROUND_CHARS = 256
#: Added bytes per byte from which a candidate is novel. Random base64 text
#: adds 0.75 or more, words of known parts about half.
NOVEL = 0.7

#: Identifiers and words that commonly surround or make up harmless strings.
IDENTIFIERS = (
    "abstract account address application argument array attribute author boolean buffer button "
    "callback category channel character class client collection column command comment company "
    "component config configuration connection const constructor container content context "
    "controller counter country created_at currency customer database default definition "
    "description directory document element encoding endpoint entity environment error event "
    "exception export extends factory field filename function generator getElementById handler "
    "header height https:// identifier image implements import index initialize instance integer "
    "interface iterator language length library listener location manager message method module "
    "namespace network number object operation option order package parameter parent password "
    "pattern payload permission position prefix private process product property protected "
    "protocol provider public query reference registry request resource response result return "
    "schema secret_key self.service session settings signature source static status string struct "
    "subscription system table template test thread timestamp token transaction undefined update "
    "updated_at user_id username utils validate value variable version window www. .com .html "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ")

SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("novelty", T.DoubleType())]))


def compressor(identifiers: str):
    import zstandard

    known = zstandard.ZstdCompressionDict(identifiers.encode(),
                                          dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=known)


def novelty(text: str, start: int, end: int, zstd) -> float:
    """Compressed bytes the span adds to its surroundings, per byte."""
    around = (text[max(0, start - AROUND_CHARS):start] + "\n" + text[end:end + AROUND_CHARS]
              ).encode("utf-8", "replace")
    own = text[start:end].encode("utf-8", "replace")
    return (len(zstd.compress(around + own)) - len(zstd.compress(around))) / len(own)


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without the white space at its ends."""
    body = text[start:end]
    return end - len(body.lstrip()), start + len(body.rstrip())


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, overlapping ones made one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start < joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def spans(text: str, zstd) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, novelty) of every secret, by start and kind."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]
    measured = [(*span, novelty(text, *span[1:], zstd)) for span in found]
    blocks = [_trimmed(text, *m.span(1)) for m in PRIVATE_KEY.finditer(text)]
    blocks = [(a, b, novelty(text, a, b, zstd)) for a, b in blocks if any(
        novelty(text, *m.span(), zstd) >= NOVEL for m in CANDIDATE.finditer(text, a, b))]
    measured += [("novel", *block) for block in blocks]
    taken, at = _joined([*(span[1:] for span in found), *(block[:2] for block in blocks)]), 0
    listed = None  # the end of the last string in a sensitive context
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if not (SENSITIVE.search(text, max(0, start - CONTEXT_CHARS), start)
                or listed is not None and start - listed <= CONTEXT_CHARS
                and BETWEEN.fullmatch(text, listed, start)):
            continue
        listed = end
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            new = novelty(text, start, end, zstd)
            if new >= NOVEL:
                measured.append(("novel", start, end, new))
    return sorted(measured, key=lambda s: (s[1], KINDS.index(s[0])))


def _run(docs: DataFrame, schema: T.StructType, text: str, identifiers: str, change) -> DataFrame:
    """Hand each slice of rows and the spans of its texts to ``change``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd = compressor(identifiers)
        for batch in batches:
            for part in words.slices(batch, text):
                texts = part.column(text).to_pylist()
                yield change(part, texts, [spans(t or "", zstd) for t in texts])

    return docs.mapInArrow(run, schema)


def scan(docs: DataFrame, identifiers: str = IDENTIFIERS, text: str = "text") -> DataFrame:
    """Add ``secrets``, the spans found in each text, in place of the text."""
    kept = [f for f in docs.schema.fields if f.name not in (text, "secrets")]
    names = [f.name for f in SPANS.elementType.fields]
    kind = pa.list_(pa.struct(list(zip(names, (pa.string(), pa.int64(), pa.int64(), pa.float64())))))

    def listed(part: pa.RecordBatch, _, found) -> pa.RecordBatch:
        secrets = pa.array([[dict(zip(names, s)) for s in of_text] for of_text in found], kind)
        return pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), secrets],
                                          [*(f.name for f in kept), "secrets"])

    return _run(docs, T.StructType([*kept, T.StructField("secrets", SPANS)]), text, identifiers,
                listed)


def redacted(text: str, found: list[tuple[str, int, int, float]], mask: str) -> str:
    """The text with every span, or run of overlapping spans, masked."""
    parts, at = [], 0
    for _, start, end, _ in found:
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(docs: DataFrame, identifiers: str = IDENTIFIERS, text: str = "text",
           mask: str = "[secret]") -> DataFrame:
    """Documents with the secrets in their texts masked; all else stays."""
    def masked(part: pa.RecordBatch, texts, found) -> pa.RecordBatch:
        clean = pa.array([redacted(t, f, mask) if f else t for t, f in zip(texts, found)],
                         pa.string())
        return pa.RecordBatch.from_arrays(
            [clean if name == text else column
             for name, column in zip(part.schema.names, part.columns)], part.schema.names)

    return _run(docs, docs.schema, text, identifiers, masked)
