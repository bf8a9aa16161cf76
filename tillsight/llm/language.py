"""Language of documents, from several kinds of evidence weighed by Bayes' rule.

* **Text**: letter trigrams of the words, against a profile of each language
  learned from a bounded sample of documents that declare it.
* **Declaration**: the language the markup or the feed names, right most times.
* **Address**: the language code in the address, such as ``/fr/``, or else the
  country suffix of its host, such as ``.fr``; right often.
* **Host**: languages found so far on the same host. Hosts with few documents
  lean on their domain, domains on the whole corpus.

A missing kind of evidence says nothing. Text is read once; the host counts are
a grouped aggregation of each document's best guess without its host, so a host
with a third of all documents is one small sum per task.

Text in no learned language is told by one more profile, ``OTHER``: trigrams that
the learned languages hardly use are likelier there.

Defined results: a text without letters has no language and is rejected, as is
one in another language and one whose best language stays under
``LEAST_CONFIDENCE``; languages declared by fewer than ``LEAST_SAMPLE`` documents
get no profile unless that leaves none, and so count as another language;
ties go to the first language by name; null ids and repeated rows pass through;
columns named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm import words
from tillsight.llm.storage import stored

#: Most documents a language's profile is learned from, and the fewest.
SAMPLE = 300
LEAST_SAMPLE = 5
#: Stands for every language without a profile, and for text in none.
OTHER = "other"
#: What a trigram unknown to all profiles counts for in another language, as a share.
FLATTENED = 1e-5
#: Hashed letter trigrams in a profile.
TRIGRAMS = 1 << 16
#: Neighbouring trigrams repeat each other's evidence, so each counts in part.
TEXT_WEIGHT = 0.25
DECLARED_RIGHT = 0.9
ADDRESS_RIGHT = 0.8
#: Documents a level of the host hierarchy needs to outweigh the level above.
SMOOTHING = 20.0
LEAST_CONFIDENCE = 0.5


#: Languages that the country suffixes of hosts speak for.
SUFFIXES = {"ar": "es", "at": "de", "au": "en", "br": "pt", "cl": "es", "cn": "zh", "co": "es",
            "cz": "cs", "de": "de", "dk": "da", "es": "es", "fi": "fi", "fr": "fr", "gr": "el",
            "hu": "hu", "ie": "en", "it": "it", "jp": "ja", "kr": "ko", "mx": "es", "nl": "nl",
            "no": "no", "nz": "en", "pl": "pl", "pt": "pt", "ro": "ro", "ru": "ru", "se": "sv",
            "tr": "tr", "ua": "uk", "uk": "en", "us": "en"}


def markup_language(html: Column) -> Column:
    """The language that a page's markup declares, without its region."""
    return F.lower(F.nullif(F.regexp_extract(
        html, r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1), F.lit("")))


def address_language(url: Column) -> Column:
    """The language a page's address speaks for."""
    host = r"(?i)^[a-z]+://[^/?#]*"
    named = F.lower(F.regexp_extract(url, host + r"/([a-z]{2})(?:[-_/?#]|$)", 1))
    suffix = F.lower(F.regexp_extract(url, host + r"\.([a-z]{2})(?::\d+)?(?:[/?#]|$)", 1))
    known = F.create_map(*[F.lit(x) for pair in SUFFIXES.items() for x in pair])
    return F.coalesce(F.nullif(named, F.lit("")), F.try_element_at(known, suffix))


def _trigrams(distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams of UTF-8 bytes of all words, and where each word's begin."""
    lower = pc.utf8_lower(pc.replace_substring_regex(distinct, r"[^\p{L}\p{M}]+", ""))
    size = pc.binary_length(lower).to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.frombuffer(("  " + "  ".join(lower.to_pylist()) + "  ").encode(), np.uint8)
    text = text.astype(np.uint32)
    codes = (text[:-2] * 65599 + text[1:-1] * 263 + text[2:]) * np.uint32(2654435761) >> 16
    return codes, np.cumsum(size + 2) - size - 2


def _has_letters(distinct: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(distinct, r"\p{L}").to_numpy(zero_copy_only=False)


def _count(group: pa.Table) -> pa.Table:
    """Trigram counts of one language's sample."""
    counts = np.zeros(TRIGRAMS, np.float64)
    for batch in group.to_batches():
        for part in words.slices(batch):
            table = words.word_table(part.column("text"))
            if len(table.codes):
                codes, starts = _trigrams(table.distinct)
                weight = np.bincount(table.codes, minlength=len(table.distinct))
                each = np.diff(np.append(starts, len(codes)))
                counts += np.bincount(codes, np.repeat(weight, each), minlength=TRIGRAMS)
    return pa.table({"language": group.column("language")[:1], "documents": [group.num_rows],
                     "counts": pa.array([counts.tobytes()], pa.binary())})


def learn(docs: DataFrame, declared: str = "lang", text: str = "text") -> dict[str, np.ndarray]:
    """Log probabilities of the trigrams in each declared language, and in ``OTHER``."""
    known = docs.where(F.col(declared).isNotNull() & F.col(text).isNotNull()).select(
        F.lower(declared).alias("language"), F.col(text).alias("text"))
    sizes = stored(known.groupBy("language").agg(F.count("*").alias("documents")), "language-sizes")
    # A text is chosen by its own hash, at a rate that gives each language a full sample.
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    rows = known.join(sizes, "language").where(
        place * F.col("documents") < SAMPLE * (1 << 30)).select("language", "text").withColumn(
        "mark", F.xxhash64("text")).dropDuplicates(["language", "mark"]).groupBy(
        "language").applyInArrow(_count, "language string, documents long, counts binary").collect()
    enough = [r for r in rows if r.documents >= LEAST_SAMPLE] or rows
    profiles, pooled = {}, np.zeros(TRIGRAMS)
    for r in sorted(enough, key=lambda r: r.language):
        counts = np.frombuffer(r.counts, np.float64)
        pooled += counts / max(counts.sum(), 1)
        counts = counts + 0.05
        profiles[r.language] = np.log(counts / counts.sum())
    if profiles:
        # Any other language: common trigrams are less common there, unknown ones less rare.
        flat = np.sqrt(pooled / len(profiles) + FLATTENED)
        profiles[OTHER] = np.log(flat / flat.sum())
    return profiles


def weigh_texts(docs: DataFrame, profiles: dict[str, np.ndarray],
                text: str = "text") -> DataFrame:
    """Add ``evidence``, the log likelihood of the text in each language, in
    place of the text; null if it has no letters or no language has a profile."""
    docs = docs.drop("evidence")
    if not profiles:
        return docs.drop(text).withColumn("evidence", F.lit(None).cast("array<double>"))
    kept = [f for f in docs.schema.fields if f.name != text]
    table_of = np.stack(list(profiles.values()), axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, text):
                table = words.word_table(part.column(text))
                n = part.num_rows
                evidence, letters = np.zeros((n, table_of.shape[1])), np.zeros(n, bool)
                if len(table.codes):
                    codes, starts = _trigrams(table.distinct)
                    of_word = np.add.reduceat(table_of[codes], starts, axis=0)
                    lettered = _has_letters(table.distinct)
                    of_word[~lettered] = 0
                    doc = np.repeat(np.arange(n), np.diff(table.offsets))
                    for k in range(table_of.shape[1]):
                        evidence[:, k] = np.bincount(doc, of_word[table.codes, k], minlength=n)
                    letters = np.bincount(doc, lettered[table.codes], minlength=n) > 0
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept),
                     pa.array([list(e) if has else None for e, has in zip(evidence, letters)],
                              pa.list_(pa.float64()))],
                    [*(f.name for f in kept), "evidence"])

    return docs.mapInArrow(run, T.StructType(
        [*kept, T.StructField("evidence", T.ArrayType(T.DoubleType()))]))


def _named(column: Column, languages: list[str], right: float) -> list[Column]:
    """Log likelihood of a named language for each true one. A name without a
    profile speaks for another language."""
    wrong = float(np.log((1 - right) / max(len(languages) - 1, 1)))
    named = F.when(F.lower(column).isin(*languages), F.lower(column)).otherwise(OTHER)
    return [F.when(column.isNull(), 0.0).when(named == x, float(np.log(right))).otherwise(wrong)
            for x in languages]


def _best(scores: Column, languages: list[str]) -> Column:
    names = F.array(*map(F.lit, languages))
    return F.when(scores.isNotNull(), F.element_at(
        names, F.array_position(scores, F.array_max(scores)).cast("int")))


def _host_priors(guesses: DataFrame, languages: list[str]) -> DataFrame:
    """(host, prior): log share of each language on each host, smoothed by the
    host's domain and that by the whole corpus."""
    counts = [F.count_if(F.col("guess") == x).alias(f"n{i}") for i, x in enumerate(languages)]
    hosts = stored(guesses.where("host is not null and guess is not null").groupBy(
        "host").agg(*counts), "language-hosts")
    levels = hosts.withColumn("domain", F.substring_index("host", ".", -2))
    sums = [F.sum(f"n{i}").alias(f"d{i}") for i in range(len(languages))]
    domains = levels.groupBy("domain").agg(*sums)
    total = hosts.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0)).alias("n") for i in
                        range(len(languages))]).first()
    overall = [(n + 1) / (sum(total) + len(languages)) for n in total]

    def smoothed(kind: str, above: list) -> list[Column]:
        whole = sum((F.col(f"{kind}{i}") for i in range(len(languages))), F.lit(0.0))
        return [(F.col(f"{kind}{i}") + SMOOTHING * p) / (whole + SMOOTHING)
                for i, p in enumerate(above)]

    of_domain = [p.alias(f"p{i}") for i, p in enumerate(smoothed("d", overall))]
    return levels.join(domains.select("domain", *of_domain), "domain").select("host", F.array(
        *[F.ln(p) for p in smoothed("n", [F.col(f"p{i}") for i in range(len(languages))])]
    ).alias("prior"))


def identify(weighed: DataFrame, languages: list[str], declared: str = "lang",
             address: str | None = None, host: str | None = None) -> DataFrame:
    """Add language, confidence and kept to documents with text evidence, whose
    values stand for ``languages`` in turn. The other arguments name columns."""
    weighed = weighed.drop("language", "confidence", "kept")
    if not languages:
        return weighed.drop("evidence").withColumns({
            "language": F.lit(None).cast("string"), "confidence": F.lit(0.0), "kept": F.lit(False)})
    nothing = F.lit(None).cast("string")
    # Two letters in an address may be anything; they count only as a learned language.
    led_to = F.when(F.lower(address).isin(*languages), F.col(address)) if address else nothing
    said = _named(F.col(declared), languages, DECLARED_RIGHT)
    led = _named(led_to, languages, ADDRESS_RIGHT)
    scored = stored(weighed.withColumns({
        "_scores": F.when(F.col("evidence").isNotNull(), F.array(
            *[F.col("evidence")[i] * TEXT_WEIGHT + a + b for i, (a, b) in enumerate(zip(said, led))])),
        "_host": F.lower(F.col(host)) if host else nothing,
    }), "language-evidence")
    priors = stored(_host_priors(scored.select(F.col("_host").alias("host"), _best(
        F.col("_scores"), languages).alias("guess")), languages), "language-priors")
    joined = scored.join(priors.withColumnRenamed("host", "_host"), "_host", "left").withColumn(
        "_scores", F.when(F.col("prior").isNull(), F.col("_scores")).otherwise(
            F.zip_with("_scores", "prior", lambda a, b: a + b)))
    top = F.array_max("_scores")
    share = F.aggregate(F.transform("_scores", lambda x: F.exp(x - top)), F.lit(0.0),
                        lambda a, x: a + x)
    return joined.withColumns({
        "language": _best(F.col("_scores"), languages),
        "confidence": F.when(F.col("_scores").isNull(), 0.0).otherwise(1 / share),
    }).withColumn("kept", (F.col("confidence") >= LEAST_CONFIDENCE) & (
        F.coalesce("language", F.lit(OTHER)) != OTHER)).select(
        *[c for c in weighed.columns if c != "evidence"], "language", "confidence", "kept")
