"""Groups spelling variants of the words of a corpus, by way of a reduced alphabet.

Two words are near if one inserted, deleted or replaced letter makes them equal. To find them,
every letter is hashed to one of a few symbols. Near words then have reduced words that are equal
or near, and with few symbols all reduced words near to a given one can be listed. The lists are
joined with the reduced vocabulary, and what meets is compared letter by letter. The number of
symbols grows slowly with the vocabulary, so a reduced word stands for few words at any size.

Reduced words are compared by a polynomial hash. It follows from the hashes of a word's beginnings
in constant time for every edit, so a very long word costs as many numbers as it has edits.

A word's form is its most frequent near word, if that is at least twice as frequent; forms lead
on to the word's root. Null and empty texts have no words, an empty table has no result, and
repeated rows count each time. A missing doc_id counts as an empty one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import staged, utf8

#: Latin letters as UTF-8, after A-Z were lower-cased: a-z and U+00C0 to U+00FF.
LETTERS = re.compile(rb"(?:[a-z]+|\xc3[\x80-\xbf])+")
MIN_LETTERS = 5
MIN_COUNT = 3
#: One in so many spellings of a document loses a letter, as a typist would lose it.
SLIP = 97
#: Words that a task counts before it passes the counts on.
TASK_WORDS = 500_000
#: Edits that a task lists at a time, 8 bytes each.
TASK_EDITS = 2_000_000
#: Longer words are looked up again for the comparison instead of standing beside every edit.
SHORT = 64

BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))


def letters(word: bytes) -> int:
    return len(word) - word.count(b"\xc3")


def slipped(word: bytes, crc: int) -> bytes:
    """``word`` without one letter, which ``crc`` picks."""
    text = word.decode()
    at = crc % len(text)
    return (text[:at] + text[at + 1:]).encode()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def passed_on() -> pa.RecordBatch:
        found = [(w, n) for w, n in counts.items() if letters(w) >= MIN_LETTERS]
        counts.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in found], pa.binary()).cast(pa.string()),
             pa.array([n for _, n in found], pa.int64())], ["word", "n"])

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for key, text in zip(*(c.to_pylist() for c in batch.columns)):
            start = zlib.crc32(f"{'' if key is None else key}:".encode())
            for word, n in Counter(LETTERS.findall(text.lower())).items():
                crc = zlib.crc32(word, start)
                counts[word if crc % SLIP else slipped(word, crc)] += n
            if len(counts) > TASK_WORDS:
                yield passed_on()
    yield passed_on()


def vocabulary(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for every word of ``docs`` (doc_id, text) with enough letters and occurrences."""
    rows = docs.select(F.col("doc_id").cast("long"), utf8().alias("bytes"))
    return (rows.mapInArrow(_count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def symbols_for(words: int) -> int:
    """How many symbols reduce the letters of a vocabulary of ``words`` words."""
    return max(3, int(np.ceil(words ** 0.125)))


def reduced(word: np.ndarray, symbols: int) -> np.ndarray:
    """The symbols (from 1) of rows of code points."""
    return (word.astype(np.uint64) * BASE >> np.uint64(40)) % np.uint64(symbols) + np.uint64(1)


def edits(rows: np.ndarray, symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every row of symbols, and the hashes of everything within one edit of it."""
    n, length = rows.shape
    powers = np.full(length + 1, BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    before = np.zeros((n, length + 1), np.uint64)  # hashes of the beginnings
    np.cumsum(rows * powers[:length], axis=1, out=before[:, 1:])
    whole = before[:, -1:]
    found = [whole, before[:, :-1] + (whole - before[:, 1:]) * UNBASE]
    for symbol in np.arange(1, symbols + 1, dtype=np.uint64):
        found.append(whole + (symbol - rows) * powers[:length])
        found.append(before + symbol * powers + (whole - before) * BASE)
    return whole[:, 0], np.concatenate(found, axis=1)


def _reduce(symbols: int, neighbours: bool):
    """(key, id, word, n): the reduced word's hash, or one row for every hash within one edit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            for size in np.unique(sizes):
                same = np.flatnonzero(sizes == size)
                step = max(1, TASK_EDITS // int((2 * symbols + 1) * (size + 1)))
                for some in (same[i:i + step] for i in range(0, len(same), step)):
                    points = np.frombuffer("".join(words[i] for i in some).encode("utf-32-le"), np.uint32)
                    own, near = edits(reduced(points.reshape(len(some), size), symbols), symbols)
                    if neighbours:
                        near.sort(axis=1)
                        new = np.ones(near.shape, bool)
                        new[:, 1:] = near[:, 1:] != near[:, :-1]
                        own, some = near[new], np.repeat(some, new.sum(axis=1))
                    rows = batch.take(pa.array(some))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own.view(np.int64)), rows["id"], rows["short"], rows["n"]],
                        ["key", "id", "word", "n"])
    return run


def near_words(words: DataFrame, symbols: int | None = None) -> DataFrame:
    """(word, near, near_n) for all pairs of ``words`` (word, n) that differ by one letter, in
    both directions. Every word stands in one row."""
    symbols = symbols or symbols_for(words.count())
    rows = words.withColumns({
        "id": F.xxhash64("word"),
        "short": F.when(F.char_length("word") <= SHORT, F.col("word"))})
    schema = "key long, id long, word string, n long"
    # Long words are not repeated for every edit: a batch carries them once, as a hash.
    around = rows.mapInArrow(_reduce(symbols, True), schema).drop("n")
    own = rows.mapInArrow(_reduce(symbols, False), schema).select(
        "key", F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    one_letter = F.levenshtein("word", "near", 1) == 1
    met = around.join(own.hint("shuffle_hash"), "key").filter(
        (F.col("id") != F.col("near_id")) & F.coalesce(one_letter, F.lit(True)))
    met = staged(met.drop("key"), "near-words")
    short = met.filter("word is not null and near is not null").select("word", "near", "near_n")
    long = words.filter(F.char_length("word") >= SHORT).select(F.xxhash64("word").alias("id"), "word")
    others = (met.filter("word is null or near is null").select("id", "near_id", "near_n")
              .join(long, "id").join(long.toDF("near_id", "near"), "near_id")
              .filter(one_letter).select("word", "near", "near_n"))
    return short.unionByName(others)


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following forms ends. Every round doubles
    the way that a row has gone."""
    way = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        on = way.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = staged(way.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            "roots")
        way = further.drop("moved")
        if further.filter("moved").isEmpty():
            return way


def spelling_variants(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the vocabulary."""
    words = staged(vocabulary(docs, min_count), "vocabulary")
    best = (near_words(words).groupBy("word")
            .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")))
    best = best.select("word", "n_near", F.col("best.near").alias("form"),
                       (-F.col("best.col1")).alias("form_n"))
    clear = F.col("form_n") >= 2 * F.col("n")
    found = staged(words.join(best, "word", "left").select(
        "word", F.when(clear, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(clear, F.col("form_n")).alias("form_n")), "forms")
    ends = roots(found.filter("form is not null"))
    return found.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words of all documents with their frequent spelling and the root it leads to."""
    return spelling_variants(spark.read.parquet(f"{sf_dir}/documents.parquet"))
