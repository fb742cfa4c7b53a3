"""Quality rules: keep documents whose text is distributed like the language it claims.

Every document gets two histograms: its characters by class, and its common words of the
declared language against all its other words. The references are the same histograms
pooled over all documents of a language that pass the base rules. A document is rejected if
the Jensen-Shannon distance (base 2, 0 to 1) of either histogram to its reference is above
a bound. Short texts have noisy histograms, so each bound is a constant plus a term that
shrinks with the square root of the number of words, as the noise does.

Base rules: fewer than 50 words, or over half of the words inside repeated 3-word windows.

A null text counts as empty and fails. A document whose language is null or has no list of
common words is judged by the base rules alone. Repeated rows are judged one by one.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import map_batches, staged, utf8

#: Frequent function words of each supported language.
COMMON_WORDS = {
    "en": "the of and to in a is that for it as was with be by on not he this are or from at an",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como",
    "fr": "de la le et les des en un du une que est pour qui dans par plus au sur ne se pas",
}
MIN_WORDS = 50
#: Constant and noise term of the bounds. Fitted on labelled documents so that clean ones stay.
CHAR_BOUND, WORD_BOUND = (0.09, 1.6), (0.055, 2.6)
SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\v\f\r"

FEATURES = ("doc_id long, lang string, n_words long, word_chars long, n_symbols long, "
            "n_dup_lines long, n_repeat_words long, n_chars long, "
            "char_counts array<double>, word_counts array<double>")


def _byte_classes() -> np.ndarray:
    """A 256 x 7 table that sorts bytes into lower-case, upper-case, digit, white space,
    sentence punctuation, other ASCII, and characters beyond ASCII (by their first byte)."""
    classes = np.full(256, 5)
    classes[ord("a"):ord("z") + 1] = 0
    classes[ord("A"):ord("Z") + 1] = 1
    classes[ord("0"):ord("9") + 1] = 2
    classes[list(SPACE)] = 3
    classes[list(b".,;:'\"?!()-")] = 4
    classes[0xC0:] = 6
    table = np.eye(7)[classes]
    table[0x80:0xC0] = 0
    return table


BYTE_CLASSES = _byte_classes()
#: Deletes ASCII punctuation around words and lower-cases A-Z before words are looked up.
WORD_TABLE = bytes(32 if chr(b) in ".,;:'\"?!()[]{}*#$%&|<>" else b + 32 if 65 <= b <= 90 else b
                   for b in range(256))


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a 3-word window that occurs more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered = end = 0
    for start, window in enumerate(windows):
        if counts[window] > 1:
            covered += start + 3 - max(start, end)
            end = start + 3
    return covered


def duplicate_lines(text: bytes) -> int:
    """How many lines that hold a word equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    return len(lines) - len(set(lines))


def _features(rows: dict[str, list]) -> dict[str, list]:
    common = {lang: words.encode().split() for lang, words in COMMON_WORDS.items()}
    out: dict[str, list] = {name.split()[0]: [] for name in FEATURES.split(", ")}
    for doc_id, lang, text in zip(rows["doc_id"], rows["lang"], rows["bytes"]):
        histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        classes = histogram @ BYTE_CLASSES
        words = text.split()
        counts: list[float] = []
        if lang in common and len(words) >= MIN_WORDS:
            seen = Counter(plain := text.translate(WORD_TABLE).split())
            counts = [float(seen[word]) for word in common[lang]]
            counts.append(len(plain) - sum(counts))
        n_chars = int(histogram.sum() - histogram[0x80:0xC0].sum())
        for name, value in zip(out, (
                doc_id, lang, len(words), n_chars - int(histogram[list(SPACE)].sum()),
                int(histogram[list(SYMBOLS)].sum()), duplicate_lines(text),
                repeated_words(words), n_chars, classes.tolist(), counts)):
            out[name].append(value)
    return out


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(counts, lambda x: x / F.greatest(total, F.lit(1.0)))


def js_distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms given as arrays of counts."""
    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(_shares(counts), _shares(reference), lambda p, q: part(p, q) + part(q, p))
    divergence = F.aggregate(terms, F.lit(0.0), lambda a, x: a + x) / 2
    return F.when(reference.isNotNull(), F.sqrt(F.greatest(divergence, F.lit(0.0))))


def language_references(features: DataFrame) -> DataFrame:
    """Pooled histograms per supported language: at most one row for each of them."""
    langs = features.filter(F.col("lang").isin(*COMMON_WORDS) & ~F.col("base_failed"))
    width = max(len(words.split()) for words in COMMON_WORDS.values()) + 1
    pooled = langs.groupBy("lang").agg(
        F.array(*[F.sum(F.get("char_counts", F.lit(i))) for i in range(7)]).alias("ref_chars"),
        F.array(*[F.sum(F.get("word_counts", F.lit(i))) for i in range(width)]).alias("ref_words"))
    return pooled.withColumn("ref_words", F.filter("ref_words", lambda x: x.isNotNull()))


def _bound(terms: tuple[float, float]) -> Column:
    constant, noise = terms
    return constant + noise / F.sqrt(F.greatest("n_words", F.lit(1)))


def quality_rules(docs: DataFrame, char_bound: tuple[float, float] = CHAR_BOUND,
                  word_bound: tuple[float, float] = WORD_BOUND) -> DataFrame:
    """One row per document: its counts, both distances, ``base_failed`` and ``kept``.

    ``docs`` has doc_id, text and lang; other columns are ignored. A distance is null where the
    language has no reference or the text is empty, that of words also below ``MIN_WORDS``.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"),
                       utf8().alias("bytes"))
    features = map_batches(rows, _features, FEATURES).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    features = staged(features, "quality-features")
    judged = features.join(F.broadcast(language_references(features)), "lang", "left")
    judged = judged.withColumns({
        "char_distance": F.when(F.col("n_chars") > 0,
                                js_distance(F.col("char_counts"), F.col("ref_chars"))),
        "word_distance": F.when(F.col("n_words") >= MIN_WORDS,
                                js_distance(F.col("word_counts"), F.col("ref_words"))),
    })
    far = (F.coalesce(F.col("char_distance") > _bound(char_bound), F.lit(False))
           | F.coalesce(F.col("word_distance") > _bound(word_bound), F.lit(False)))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~far).alias("kept"),
        "char_distance", "word_distance")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality verdict on every document."""
    return quality_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))
