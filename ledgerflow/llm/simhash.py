"""SimHash near-duplicates, found through deletion-variant signatures.

A document's fingerprint has 64 bits; each is the majority of that bit among the hashes of its
word shingles. Documents whose fingerprints differ in at most three bits are linked. Cut into
two segments, such a pair has one segment that differs in at most one bit. So each segment is
indexed 32 times, each time with another bit blanked; a linked pair agrees in at least one of
these variants. Fingerprints meet by equal variant and are then compared in full.

Equal fingerprints are one node from the start. Those that share a variant are linked by a
spanning forest, which keeps every connection without listing every pair.

A text without words (null or empty) has fingerprint zero and is linked like any other. A text
with fewer words than a shingle is one shingle. Rows that repeat a doc_id are linked by text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import components, map_batches, staged, utf8

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Variants that one task compares at a time, about 24 bytes each.
TASK_VARIANTS = 1_000_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's 64-bit SimHash as a signed number; A-Z count as lower case."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    hashes = np.array([xxh64_intdigest(joined[a:b], 42)
                       for a, b in zip(starts.tolist(), ends[last:].tolist())], np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fp) for every row of ``docs`` (doc_id, text)."""
    rows = docs.select(F.col("doc_id").cast("long"), utf8().alias("bytes"))
    return map_batches(rows, lambda r: {
        "doc_id": r["doc_id"], "fp": [fingerprint(t, shingle_words) for t in r["bytes"]]},
        "doc_id long, fp long")


def forest(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect exactly those fingerprints that pairs within ``max_bits`` connect.
    A fingerprint, once reached, is not compared again, so a group of near copies costs
    little more than one comparison for each."""
    links, left = [], np.arange(len(fps))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(fps[left] ^ fps[at]) <= max_bits
            links += [(at, other) for other in left[near]]
            reached.extend(left[near])
            left = left[~near]
    return links


def _link_variants(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches]
        if not parts:
            return
        variant, fps, docs = map(np.concatenate, zip(*parts))
        order = np.argsort(variant, kind="stable")
        variant, fps, docs = variant[order], fps[order], docs[order]
        starts = np.flatnonzero(np.r_[True, variant[1:] != variant[:-1]])
        sizes = np.diff(np.r_[starts, len(variant)])
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(fps[pairs] ^ fps[pairs + 1]) <= max_bits]
        a, b = [docs[pairs]], [docs[pairs + 1]]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            if links := forest(fps[start:start + size], max_bits):
                one, other = np.array(links).T + start
                a.append(docs[one])
                b.append(docs[other])
        edges = np.unique(np.stack([np.concatenate(a), np.concatenate(b)]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(edges[0]), pa.array(edges[1])], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fp, component_id) for every document; component_id is the smallest doc_id that
    links of at most ``max_bits`` (up to 3) differing bits reach, the document's own included."""
    if max_bits > 3:
        raise ValueError("two segments find fingerprints that differ in at most three bits")
    rows = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = staged(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fps")
    variants = []
    for segment in (0, 1):
        half = F.shiftrightunsigned("fp", 32 * segment).bitwiseAND(0xFFFFFFFF)
        variants += [half.bitwiseAND(0xFFFFFFFF ^ (1 << bit)) + ((32 * segment + bit) << 32)
                     for bit in range(32)]
    tasks = max(1, round(distinct.count() * len(variants) / TASK_VARIANTS))
    edges = (distinct.filter("first is not null")
             .select(F.explode(F.array(*variants)).alias("variant"), "fp", "first")
             .repartition(tasks, "variant").mapInArrow(_link_variants(max_bits), "a long, b long"))
    linked = components(edges)
    of_fp = (distinct.join(linked, distinct["first"] == linked["node"], "left")
             .select("fp", F.coalesce("component", "first").alias("component_id")))
    return rows.join(of_fp, "fp").select("doc_id", "fp", "component_id")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        "component_id")
