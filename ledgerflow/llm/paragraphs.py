"""Repeated paragraphs and passages across documents, by MinHash banding and winnowing.

A paragraph is a line. In a text with blank lines, lines of fewer than ``MIN_WORDS`` words that
follow each other are wrapped text and count as one paragraph. The MinHash signature of a paragraph
of ``MIN_WORDS`` words or more, over five-word shingles, is cut into ten bands of three hashes: two
paragraphs of Jaccard similarity 0.8 share a band with probability 0.9992. Those that share one are
compared by exact Jaccard similarity of their shingles, and links of 0.8 and more are joined to
components. In each group the first paragraph (smallest doc_id, then furthest up) stays and the
others are removed.

Shorter paragraphs are grouped if they are equal. They are listed but stay: a heading or list item
that many documents use is no copied text. They go only as part of a longer passage that repeats.

What stays is searched for passages that repeat inside otherwise different text. Of every 13
runs of 12 words that follow each other, the one with the smallest hash is an anchor, so a passage
has the same anchors whatever surrounds it, and one of 24 words or more has at least one. The first
place of an anchor stays, the others are removed, and neighbouring anchors are joined to one span.
A span within one short paragraph stays too.
Anchors run across line breaks, so wrapping does not hide a passage.

Equal paragraphs are one node from the start, so a passage that very many documents share is
compared once. Paragraphs that share a band are linked by a spanning forest, which keeps every
connection without listing every pair; groups that several bands have in common are verified
once. A large group is dealt into blocks, and each task verifies two of them against each other,
so every pair still meets and no task holds more than two blocks.

Words are compared in lower case (A-Z), and white space does not count. A null text has no
paragraphs. Rows that repeat a doc_id count as one document with several texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import components, map_batches, staged, utf8

MIN_WORDS, SHINGLE_WORDS, SIMILARITY = 25, 5, 0.8
BANDS, BAND_HASHES = 10, 3
#: Between two lines with words.
BLANK_LINE = re.compile(rb"\n[ \t\r\f\v]*\n\s*\S")
#: Words of an anchor, and how many runs of words that follow each other share one at least.
ANCHOR_WORDS, ANCHOR_WINDOW = 12, 13
#: Different paragraphs of a group in one block, about.
BLOCK = 5_000
#: Odd multipliers and offsets of the hash functions behind the signature.
MULTIPLY, ADD = np.random.default_rng(20).integers(
    1, 1 << 63, (2, BANDS * BAND_HASHES), dtype=np.uint64) | np.uint64(1)


def shingles(words: list[bytes]) -> set[bytes]:
    return {b" ".join(words[i:i + SHINGLE_WORDS])
            for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}


def bands(grams: set[bytes]) -> list[int]:
    """One hash for each band of the MinHash signature."""
    from xxhash import xxh3_64_intdigest

    hashes = np.array([xxh3_64_intdigest(g) for g in grams], np.uint64)
    mixed = hashes[:, None] * MULTIPLY + ADD
    least = (mixed ^ (mixed >> np.uint64(31))).min(axis=0).reshape(BANDS, BAND_HASHES)
    return [xxh3_64_intdigest(band.tobytes(), i) - (1 << 63) for i, band in enumerate(least)]


def split_paragraphs(text: bytes) -> Iterator[tuple[int, int, list[bytes]]]:
    """(number of its first line, number of its first word, words) of every paragraph."""
    wrapped = BLANK_LINE.search(text.lstrip()) is not None
    at, start, short, open_ = 0, 0, True, []
    for number, line in enumerate(text.lower().split(b"\n")):
        words = line.split()
        joins = wrapped and short and 0 < len(words) < MIN_WORDS
        if open_ and not joins:
            yield at, start, open_
            start, open_ = start + len(open_), []
        at, short = at if open_ else number, len(words) < MIN_WORDS
        open_ = open_ + words
    if open_:
        yield at, start, open_


def anchors(words: list[bytes]) -> list[tuple[int, int, int]]:
    """(hash, first word, end) of the anchors, in order. Runs of equal anchors, as in text that
    repeats a few words, are one."""
    from xxhash import xxh3_64_intdigest

    runs = len(words) - ANCHOR_WORDS + 1
    if runs < 1:
        return []
    hashes = np.array([xxh3_64_intdigest(word) for word in words], np.uint64)
    mixed = np.zeros(runs, np.uint64)
    for i in range(ANCHOR_WORDS):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MULTIPLY[0] + hashes[i:i + runs]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * MULTIPLY[1]
    windows = np.lib.stride_tricks.sliding_window_view(mixed, min(ANCHOR_WINDOW, runs))
    chosen = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    values = mixed[chosen]
    new = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    last = np.append(new[1:], len(chosen)) - 1
    return list(zip(values[new].view(np.int64).tolist(), chosen[new].tolist(),
                    (chosen[last] + ANCHOR_WORDS).tolist()))


def _node(words: list[bytes]) -> int:
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(b" ".join(words)) - (1 << 63)


FOUND = ("doc_id long, start int, paragraph int, end int, node long, text_hash long, "
         "bands array<long>, anchors array<struct<hash: long, start: int, end: int>>")


def _found(rows: dict[str, list]) -> dict[str, list]:
    out: dict[str, list] = {k: [] for k in ("doc_id", "start", "paragraph", "end", "node",
                                            "text_hash", "bands", "anchors")}
    for doc_id, text in zip(rows["doc_id"], rows["bytes"]):
        parts = list(split_paragraphs(text))
        everything = [word for _, _, words in parts for word in words]
        text_hash, left = _node(everything), anchors(everything)[::-1]
        for number, start, words in parts:
            end, own = start + len(words), []
            while left and left[-1][1] < end:
                own.append(dict(zip(("hash", "start", "end"), left.pop())))
            for name, value in zip(out, (
                    doc_id, start, number, end, _node(words), text_hash,
                    bands(shingles(words)) if len(words) >= MIN_WORDS else None, own)):
                out[name].append(value)
    return out


def _words(rows: dict[str, list]) -> dict[str, list]:
    found = [(doc_id, start, _node(words), b" ".join(words))
             for doc_id, text in zip(rows["doc_id"], rows["bytes"])
             for _, start, words in split_paragraphs(text) if len(words) >= MIN_WORDS]
    return dict(zip(("doc_id", "start", "node", "words"), map(list, zip(*found)))) if found else {
        "doc_id": [], "start": [], "node": [], "words": []}


def forest(texts: list[bytes], similarity: float = SIMILARITY) -> list[tuple[int, int]]:
    """Links that connect exactly those texts that pairs of enough similarity connect. A text,
    once reached, is not compared again."""
    grams = [shingles(text.split()) for text in texts]
    links, left = [], list(range(len(texts)))
    while left:
        reached = [left.pop(0)]
        while reached and left:
            at, rest = reached.pop(), []
            for other in left:
                shared = len(grams[at] & grams[other])
                if shared >= similarity * (len(grams[at]) + len(grams[other]) - shared):
                    links.append((at, other))
                    reached.append(other)
                else:
                    rest.append(other)
            left = rest
    return links


def _verify(table: pa.Table) -> pa.Table:
    table = table.sort_by("node")
    nodes = table["node"].to_pylist()
    links = forest(table["words"].to_pylist())
    return pa.table([pa.array([nodes[i] for i, _ in links], pa.int64()),
                     pa.array([nodes[j] for _, j in links], pa.int64())], ["a", "b"])


def band_groups(banded: DataFrame) -> DataFrame:
    """(node, group, size) for every node (node, bands) that shares a band with others. Bands with
    the same nodes are one group, told by their size, smallest node and combined hash."""
    band = Window.partitionBy("band")
    return (banded.select("node", F.explode("bands").alias("band"))
            .select("node", F.count("*").over(band).alias("size"), F.struct(
                F.count("*").over(band), F.min("node").over(band),
                F.bit_xor(F.xxhash64("node")).over(band)).alias("group"))
            .filter("size > 1").repartition("node").distinct())


def in_cells(members: DataFrame, block: int) -> DataFrame:
    """Members of groups (node, group, size), once for each ``cell``: a pair of their group's
    blocks, the member's own and another one. A group of one block has one cell."""
    blocks = F.ceil(F.col("size") / block)
    own, other = F.pmod(F.xxhash64("node"), blocks), F.col("other")
    return (members.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .filter((own != other) | (blocks == 1))
            .withColumn("cell", F.xxhash64("group", F.least(own, other), F.greatest(own, other)))
            .drop("group", "size", "other"))


def _similar(rows: DataFrame, distinct: DataFrame) -> DataFrame:
    """(a, b): links between different paragraphs that are near copies."""
    groups = staged(band_groups(distinct.filter("bands is not null")), "paragraph-bands")
    wanted = distinct.join(groups, "node", "left_semi").select("node", "first")
    texts = (map_batches(rows, _words, "doc_id long, start int, node long, words binary")
             .join(wanted, "node")
             .filter(F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
                     & (F.col("start") == F.col("first.start")))
             .groupBy("node").agg(F.any_value("words").alias("words")))
    members = in_cells(groups.join(texts, "node"), BLOCK)
    return members.groupBy("cell").applyInArrow(_verify, "a long, b long")


def _passages(found: DataFrame, removed: DataFrame) -> DataFrame:
    """Spans that repeat in the paragraphs that stay."""
    every = (found.select("doc_id", "text_hash", "paragraph", F.col("start").alias("from"),
                          F.col("end").alias("to"), F.inline("anchors"))
             .withColumn("lone", (F.col("to") - F.col("from") < MIN_WORDS) & (F.col("end") <= F.col("to")))
             .drop("to"))
    often = every.groupBy("hash").agg(F.count("*").alias("copies")).filter("copies > 1")
    repeated = every.join(often.select("hash"), "hash")
    gone = removed.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("of"),
                          F.col("start").alias("at")).distinct()
    left = staged(repeated.join(gone, F.col("doc_id").eqNullSafe(F.col("id"))
                                & (F.col("text_hash") == F.col("of"))
                                & (F.col("from") == F.col("at")), "left_anti"), "anchors")
    place = F.struct("doc_id", "start", "paragraph")
    firsts = (left.groupBy("hash").agg(F.min(place).alias("kept"), F.count("*").alias("copies"))
              .filter("copies > 1").drop("copies"))
    text = Window.partitionBy("doc_id", "text_hash").orderBy("start", "hash")
    apart = (F.col("start") > F.lag("end").over(text) + 1) | (
        F.col("removed") != F.lag("removed").over(text))
    return (left.join(firsts, "hash").withColumn("removed", ~place.eqNullSafe(F.col("kept")))
            .withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("span", F.sum("apart").over(text))
            .groupBy("doc_id", "text_hash", "span", "removed")
            .agg(F.min(F.struct("start", "paragraph", "kept")).alias("head"),
                 F.max("end").alias("end"), F.every("lone").alias("lone"),
                 F.min("kept.doc_id").eqNullSafe(F.max("kept.doc_id")).alias("one_source"))
            .select("doc_id", "head.paragraph", "head.start", "end", "head.kept", (
                F.col("removed") & (~F.col("lone") | F.col("one_source") & (
                    F.col("end") - F.col("head.start") >= MIN_WORDS))).alias("removed")))


def duplicate_paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, first_doc_id, first_paragraph, removed, start, end, whole) for every
    paragraph that has a near duplicate and, where ``whole`` is false, for every passage that
    repeats elsewhere, in ``docs`` (doc_id, text).

    Paragraphs are numbered by their first line, from 0; a passage has the number of the paragraph
    in which it begins. It covers the words ``start`` to ``end`` (exclusive) of the text, from 0.
    """
    rows = docs.select(F.col("doc_id").cast("long"), utf8().alias("bytes"))
    found = staged(map_batches(rows, _found, FOUND), "paragraphs")
    place = F.struct("doc_id", "start", "paragraph")
    distinct = staged(found.groupBy("node").agg(
        F.min(place).alias("first"), F.count("*").alias("copies"),
        F.any_value("bands").alias("bands")), "distinct-paragraphs")
    linked = components(_similar(rows, distinct))
    clusters = (distinct.drop("bands").join(linked, "node", "left")
                .filter("copies > 1 or component is not null")
                .withColumn("component", F.coalesce("component", "node")))
    firsts = clusters.groupBy("component").agg(F.min("first").alias("kept"))
    kept = clusters.select("node", "component").join(firsts, "component").select("node", "kept")
    whole = staged(found.drop("bands", "anchors").join(kept, "node").withColumn(
        "removed", ~place.eqNullSafe(F.col("kept")) & (F.col("end") - F.col("start") >= MIN_WORDS)),
        "repeated-paragraphs")
    columns = ["doc_id", "paragraph", F.col("kept.doc_id").alias("first_doc_id"),
               F.col("kept.paragraph").alias("first_paragraph"), "removed", "start", "end"]
    return whole.select(*columns, F.lit(True).alias("whole")).unionByName(
        _passages(found, whole.filter("removed")).select(*columns, F.lit(False).alias("whole")))


def document_paragraph_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Paragraphs and passages that repeat, nearly or exactly, across all documents."""
    return duplicate_paragraphs(spark.read.parquet(f"{sf_dir}/documents.parquet"))
