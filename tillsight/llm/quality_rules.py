"""Rule-based quality of documents, as one projection of built-in functions.

``RULES`` is a table of measures and the range each must stay in. It is
compiled into column expressions, so a change of rules is a change of data.

A word is a run of characters other than the six ASCII white-space characters;
a line has words if it holds any. A null text is an empty one.

The stop words are those of languages in Latin script. A text with more letters
of other scripts has no stop word share, and the rule on it does not apply.

Defined results: a text without words fails the length rule and has zero
ratios; other columns, null ids and repeated rows pass through unchanged, except
that columns named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]+"

#: Frequent function words of English, German, French and Spanish, then of
#: Portuguese, Italian, Dutch, Danish, Norwegian, Swedish, Finnish, Estonian,
#: Polish, Czech, Slovak, Croatian, Slovene, Hungarian, Romanian, Turkish,
#: Albanian, Lithuanian, Latvian, Catalan, Indonesian, Vietnamese and Swahili.
STOP_WORDS = (
    "a", "and", "be", "by", "for", "from", "in", "is", "it", "of", "on", "that", "the", "this",
    "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht",
    "sich", "und", "von", "zu",
    "au", "aux", "ce", "dans", "de", "du", "elle", "en", "est", "et", "la", "le", "les", "ne",
    "par", "pas", "pour", "que", "qui", "un", "une",
    "al", "como", "con", "del", "el", "las", "los", "más", "no", "para", "por", "se", "su", "una",
    "y",
    "ao", "com", "da", "do", "dos", "em", "mais", "na", "não", "o", "os", "um", "uma", "che",
    "della", "di", "gli", "i", "il", "non", "per", "sono", "aan", "dat", "een", "het", "met",
    "niet", "op", "te", "van", "voor", "zijn", "af", "at", "er", "det", "til", "som", "på", "og",
    "ikke", "att", "är", "och", "för", "inte", "ei", "että", "hän", "ja", "joka", "mutta", "oli",
    "ovat", "ning", "oma", "see", "jest", "nie", "się", "w", "z", "że", "že", "je", "v", "sa", "u",
    "ki", "az", "egy", "és", "hogy", "nem", "cu", "din", "în", "și", "şi", "care", "pe", "bir",
    "bu", "ve", "için", "ile", "dhe", "në", "të", "për", "ir", "kad", "yra", "ar", "kas", "amb",
    "els", "dan", "yang", "untuk", "dengan", "ini", "của", "và", "là", "có", "một", "không", "ya",
    "wa", "kwa", "ni")

#: (measure, least, most): a document is kept if every measure is in its range.
RULES = (
    ("n_words", 50, None),
    ("repeated_word_share", None, 0.5),
    ("mean_word_chars", 2, 20),
    ("symbols_per_word", None, 0.2),
    ("capital_share", None, 0.4),
    ("stop_word_share", 0.01, None),
    ("repeated_line_share", None, 0.5),
)


#: Columns that ``judge`` adds.
RESULTS = ("n_words", "n_repeat_words", "n_stop_words", "n_lines", "n_dup_lines", "word_chars",
           "n_symbols", "n_capitals", "repeated_word_share", "mean_word_chars", "symbols_per_word",
           "capital_share", "stop_word_share", "repeated_line_share", "failed", "kept")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate value once for each row and use it inside body, where naming
    the column again would evaluate it for every array element."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found more than once.

    Windows are sorted as one long each: a hash above, the position below.
    Neighbours with equal hashes are compared word by word.
    """
    count = F.size(words)

    def covered(bits: Column) -> Column:
        low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - F.lit(1)
        keys = F.slice(F.transform(words, lambda w, i: F.call_function("shiftleft", F.xxhash64(
            w, F.get(words, i + 1), F.get(words, i + 2)), bits).bitwiseOR(i.cast("long"))),
            F.lit(1), count - 2)

        def window(key: Column) -> Column:
            return F.slice(words, key.bitwiseAND(low).cast("int") + 1, F.lit(3))

        def same(a: Column, b: Column) -> Column:
            return F.coalesce((a.bitwiseXOR(b) <= low) & (a.bitwiseXOR(b) >= 0)
                              & (window(a) == window(b)), F.lit(False))

        def places(ordered: Column) -> Column:
            return F.filter(ordered, lambda k, i: same(k, F.get(ordered, i + 1))
                            | same(k, F.get(ordered, i - 1)))

        starts = F.sort_array(F.transform(_let(F.sort_array(keys), places),
                                          lambda k: k.bitwiseAND(low)))
        empty = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))
        return F.aggregate(starts, empty, lambda a, p: F.struct(
            (a["total"] + p + 3 - F.greatest(p, a["end"])).alias("total"),
            (p + 3).alias("end")), lambda a: a["total"])

    bits = F.ceil(F.log2(count + F.lit(1))).cast("int")
    return F.when(count < 4, F.lit(0).cast("long")).otherwise(_let(bits, covered))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _without(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, ""))


def _in_latin_script(text: Column) -> Column:
    """Whether no more letters are of other scripts than of the Latin one."""
    latin = F.length(text) - _without(text, r"\p{IsLatin}+")
    return latin >= F.length(text) - _without(text, r"[\p{L}&&[^\p{IsLatin}]]+")


def measures(text: Column) -> Column:
    """All counts of a text as one struct."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    of_words = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        _repeated_words(w).alias("n_repeat_words"),
        F.size(F.filter(w, lambda x: x.isin(*STOP_WORDS))).cast("long").alias("n_stop_words")))
    of_lines = _let(_lines(text), lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return F.struct(
        of_words.alias("words"), of_lines.alias("lines"),
        _without(text, SPACE).cast("long").alias("word_chars"),
        (F.length(text) - _without(text, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.length(text) - _without(text, r"\p{Lu}+")).cast("long").alias("n_capitals"),
        _in_latin_script(text).alias("latin"))


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def judge(docs: DataFrame, text: str = "text", rules=RULES) -> DataFrame:
    """Add the counts, the measures the rules name, ``failed`` (the measures
    out of range) and ``kept`` in place of the text."""
    counted = docs.drop(*RESULTS).withColumn("_m", measures(F.col(text))).drop(text).select(
        "*", "_m.words.*", "_m.lines.*", "_m.word_chars", "_m.n_symbols", "_m.n_capitals",
        F.col("_m.latin").alias("_latin")).drop("_m")
    shares = counted.withColumns({
        "repeated_word_share": _share("n_repeat_words", "n_words"),
        "mean_word_chars": _share("word_chars", "n_words"),
        "symbols_per_word": _share("n_symbols", "n_words"),
        "capital_share": _share("n_capitals", "word_chars"),
        "stop_word_share": F.when(F.col("_latin"), _share("n_stop_words", "n_words")),
        "repeated_line_share": _share("n_dup_lines", "n_lines"),
    }).drop("_latin")
    broken = [F.when((F.col(name) < least if least is not None else F.lit(False))
                     | (F.col(name) > most if most is not None else F.lit(False)), F.lit(name))
              for name, least, most in rules]
    return shares.withColumn("failed", F.array_compact(F.array(*broken))).withColumn(
        "kept", F.size("failed") == 0)
