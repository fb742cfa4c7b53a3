"""Aligns the tokens of two tokenizers over the same text, and counts which ids go together.

Both tokenizers tell where a token stands in the text. Where all characters are single bytes, these
spans are taken as they are. Elsewhere one tokenizer counts characters and the other bytes, and
tokens that hold only part of a character have no span of their own; there the ends follow from the
bytes that tokens decode to.

No token of either kind reaches over a single space or line break between two words. So texts are
cut there, each distinct piece is aligned once, and a document's result is put together from its
pieces.

Two ids are linked where their tokens overlap. How many documents hold a linked pair is counted over
the whole corpus. Pairs in very many documents are few, whatever the corpus; they are broadcast, and
only the others are shuffled, so no pair gathers a large share of all rows in one task.

Texts that are null or empty, or that a tokenizer does not give back byte for byte, have no tokens.
Rows that repeat a doc_id, or have none, are documents like any other.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from hashlib import sha256
from itertools import accumulate, repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import map_batches, staged, utf8

CUTS = re.compile(r"(?<=\S)(?=[ \n]\S)")
CACHED_PIECES = 500_000
UNKNOWN = ()
#: Pairs that are broadcast at most, about 40 bytes each.
FREQUENT_PAIRS = 400_000


def byte_ends(ends: list[int], tokens: list[bytes], whole: bytes) -> list[int]:
    """Where every token ends, in bytes. ``ends`` are the places that its tokenizer tells; they hold
    unless characters of several bytes are about, which tokens may share."""
    if whole.isascii():
        return ends
    return list(accumulate(map(len, tokens)))


def align(a: list[int], a_ends: list[int], b: list[int], b_ends: list[int]) -> tuple[list[str], list[int]]:
    """The smallest groups of tokens that end together, as text, and the overlapping pairs of ids,
    each as one number: the first id times 2**32 plus the second."""
    groups, pairs = [], []
    b_tokens = zip(b, b_ends)
    b_id, b_end = next(b_tokens)
    a_text, b_text = "", str(b_id)
    for a_id, a_end in zip(a, a_ends):
        a_text = f"{a_text},{a_id}" if a_text else str(a_id)
        high = a_id << 32
        pairs.append(high + b_id)
        while b_end < a_end:
            b_id, b_end = next(b_tokens)
            b_text = f"{b_text},{b_id}"
            pairs.append(high + b_id)
        if a_end == b_end:
            groups.append(f"{a_text}|{b_text}")
            b_id, b_end = next(b_tokens, (0, 0))
            a_text, b_text = "", str(b_id)
    return groups, pairs


def pieces_of(text: str) -> list[str]:
    """The pieces of a text before which a space was put. A piece's own leading space is left out
    where a word follows it."""
    words = text.replace("\n", " \n").split(" ")
    others = len("".join(text.split())) + text.count(" ") + text.count("\n") < len(text)
    if not others and "" not in words and "\n" not in words:
        return words  # nothing but single spaces and line breaks between words
    return [p[1:] if p[0] == " " and p[1:2].strip() else p for p in CUTS.split(" " + text)]


class Aligner(dict):
    """Pieces of text (see ``pieces_of``) with what their alignment adds to a document: (tokens of
    the one kind, of the other, groups, groups as text, pairs of ids as bytes), or None if the piece
    does not survive a tokenizer."""

    def __init__(self, byte_json: str, piece_model: bytes):
        import sentencepiece
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_str(byte_json)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        # The byte-level vocabulary writes printable bytes as themselves, others from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = [x for x in range(256) if x not in plain]
        byte_of = {chr(x): x for x in plain} | {chr(256 + k): x for k, x in enumerate(other)}
        self.a_bytes = {i: bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()
                        for token, i in self.a.get_vocab().items()}
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(self.b.get_piece_size()) for piece in [self.b.id_to_piece(i)]]

    def learn(self, pieces: list[str]) -> dict[str, tuple | None]:
        """Aligns pieces that are not known. They are kept while there is room; what comes first is
        mostly what comes often."""
        texts = [p if p[0] in " \n" else " " + p for p in pieces]
        ones = self.a.encode_batch(texts, add_special_tokens=False)
        # The second tokenizer puts a space before every text. It replaces the piece's own, or
        # stands alone before a line break and is dropped.
        others = self.b.encode([t.removeprefix(" ") for t in texts], return_type="proto", num_threads=1)
        found = {}
        for piece, text, one, other in zip(pieces, texts, ones, others):
            whole, spaced = text.encode(), text[0] == " "
            a, tokens = one.ids, other.pieces if spaced else other.pieces[1:]
            b = [t.id for t in tokens]
            a_bytes, b_bytes = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
            if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
                found[piece] = None
                continue
            groups, pairs = align(a, byte_ends([end for _, end in one.offsets], a_bytes, whole),
                                  b, byte_ends([t.end + spaced for t in tokens], b_bytes, whole))
            found[piece] = len(a), len(b), len(groups), ";".join(groups), array("q", pairs).tobytes()
        if len(self) < CACHED_PIECES:
            self.update(found)
        return found

    def document(self, text: str) -> tuple[int, int, int, str, list[int], list[int]]:
        """(n_a, n_b, n_groups, groups_sha256, distinct linked pairs, times each is linked)."""
        pieces = pieces_of(text) if text else []
        found = list(map(self.get, pieces, repeat(UNKNOWN)))
        if UNKNOWN in found:
            new = self.learn(list({p for p, known in zip(pieces, found) if known is UNKNOWN}))
            found = [new[p] if known is UNKNOWN else known for p, known in zip(pieces, found)]
        if not found or None in found:
            return 0, 0, 0, "", [], []
        n_a, n_b, n_groups, groups, pairs = zip(*found)
        pair, times = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True)
        return (sum(n_a), sum(n_b), sum(n_groups), sha256(";".join(groups).encode()).hexdigest(),
                pair.tolist(), times.tolist())


@lru_cache(1)
def shared_aligner(byte_json: str, piece_model: bytes) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(byte_json, piece_model)


def aligned(docs: DataFrame, byte_json: str | None = None, piece_model: str | None = None) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, groups_sha256, pair, times) for every row of ``docs`` (doc_id,
    text); pair and times are arrays. The arguments are a byte-level vocabulary of ``tokenizers`` and a
    sentencepiece model, by default byte_bpe_50k.json and piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names; only Spark's driver reads them."""
    def content(path: str | None, name: str) -> bytes:
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            return file.read()

    files = content(byte_json, "byte_bpe_50k.json").decode(), content(piece_model, "piece_bpe_32k.model")
    names = ("n_a", "n_b", "n_groups", "groups_sha256", "pair", "times")

    def run(rows: dict[str, list]) -> dict[str, list]:
        aligner = shared_aligner(*files)
        found = [aligner.document(text.decode(errors="replace")) for text in rows["bytes"]]
        return {"doc_id": rows["doc_id"]} | {
            name: [f[k] for f in found] for k, name in enumerate(names)}

    rows = docs.select(F.col("doc_id").cast("long"), utf8().alias("bytes"))
    return map_batches(rows, run, "doc_id long, n_a long, n_b long, n_groups long, "
                                  "groups_sha256 string, pair array<long>, times array<int>")


def pair_counts(links: DataFrame) -> DataFrame:
    """(pair, n, best): in how many documents a pair is linked, and whether no other pair of its
    first id is linked in more. ``links`` has a row for every document and pair."""
    counts = staged(links.groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    # One row for every id of the first vocabulary.
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), F.shiftright("pair", 32) == F.col("a")).select(
        "pair", "n", (F.col("n") == F.col("most")).alias("best"))


def token_alignment(docs: DataFrame) -> DataFrame:
    """Per document: its tokens, groups and links, how many links are the most usual for their
    first id (``n_best``), and the sum of the corpus-wide counts of its links (``count_sum``)."""
    rows = staged(aligned(docs).withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("row", F.inline(F.arrays_zip("pair", "times")))
    counts = staged(pair_counts(links), "counted-pairs")
    # Pairs that hold more than their share of all links: at most FREQUENT_PAIRS, by division.
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = F.col("n") > total / FREQUENT_PAIRS
    met = links.join(F.broadcast(counts.filter(frequent)), "pair", "left")
    rare = (links.join(F.broadcast(counts.filter(frequent).select("pair")), "pair", "left_anti")
            .join(counts.filter(~frequent), "pair"))
    sums = [df.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
                                  F.sum(F.col("times") * F.col("n")).alias("count_sum"))
            for df in (met.filter("n is not null"), rare)]
    sums = sums[0].unionByName(sums[1]).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    n_links = F.aggregate("times", F.lit(0).cast("long"), lambda x, y: x + y)
    return rows.withColumn("n_links", n_links).drop("pair", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")), "groups_sha256")


def document_token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of all documents under two vocabularies, aligned."""
    return token_alignment(spark.read.parquet(f"{sf_dir}/documents.parquet"))
