"""Best-fit packing of tokenized documents into training sequences of fixed length.

Documents become token ids followed by a separator. Those longer than a sequence are cut into
full pieces, of which the first may be shorter. Pieces are then packed best-fit decreasing:
longest first, each into the open sequence with the least room that still holds it. A segment
tree over the possible amounts of room finds that sequence in logarithmic time.

Pieces are packed in groups of bounded size, chosen by hash, so packing runs in parallel; each
group leaves a few sequences partly empty. A null text counts as empty and becomes a lone
separator. Rows that repeat a doc_id, or have none, are packed like any other. A special token
written out in a text becomes that token's id, as its tokenizer has it.
"""

from __future__ import annotations

import base64
import os
from array import array

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import map_batches, staged, utf8

SEQUENCE = 2048
#: How the vocabulary's texts are split before byte pairs are merged.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: The vocabulary's only special token. Its id follows those of the byte pairs.
SPECIAL = "<|endoftext|>"
CACHED_WORDS = 300_000
GROUP_PIECES = 100_000


class _Unsplittable(Exception):
    """A run of white space reaches over the place where the text was split."""


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) of words that follow a single space."""

    def __init__(self, ranks: bytes):
        import tiktoken

        super().__init__()
        pairs = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=pairs,
                                          special_tokens={SPECIAL: len(pairs)})

    def ids(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Unsplittable
        ids = self.ids(" " + word)
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text. No token reaches over a single space between words, so
        words are encoded one by one, and frequent ones only once."""
        if SPECIAL in text:
            return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()
        first, *words = text.split(" ")
        try:
            if first[-1:].isspace():
                raise _Unsplittable
            return self.ids(first) + b"".join(map(self.__getitem__, words))
        except _Unsplittable:
            return self.ids(text)


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; all but the first are full."""
    first = (length - 1) % most + 1
    return [(0, first)] + [(start, most) for start in range(first, length, most)]


def token_pieces(docs: DataFrame, ranks_path: str | None = None, sequence: int = SEQUENCE,
                 separator: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids) for every document; ids as little-endian unsigned
    32-bit numbers. ``ranks_path`` is a file of byte-pair ranks, by default byte_bpe_50k.tiktoken
    in the folder that TOKENIZER_DIR names; only Spark's driver reads it."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    end = array("I", [separator]).tobytes()
    encoders: list[WordIds] = []

    def run(rows: dict[str, list]) -> dict[str, list]:
        if not encoders:
            encoders.append(WordIds(ranks))
        out: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids")}
        for doc_id, text in zip(rows["doc_id"], rows["bytes"]):
            ids = encoders[0].encode(text.decode(errors="replace")) + end
            for piece, (start, length) in enumerate(cut(len(ids) // 4, sequence)):
                for name, value in zip(out, (doc_id, piece, start, length,
                                             ids[4 * start:4 * (start + length)])):
                    out[name].append(value)
        return out

    rows = docs.select(F.col("doc_id").cast("long"), utf8().alias("bytes"))
    return map_batches(rows, run, "doc_id long, piece int, start long, length long, ids binary")


class Room:
    """Open sequences by the room they have left, with a segment tree over the amounts."""

    def __init__(self, capacity: int):
        self.base = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.base)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self.base + room
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """(room, sequence) of the tightest open sequence that holds ``need``, now closed."""
        node = self.base + need
        if not self.count[node]:
            while node & 1 or not self.count[node + 1]:  # up, until more room lies to the right
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.base:
                node = 2 * node + (not self.count[2 * node])
        room = node - self.base
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence and the offset there of every length, by best fit in decreasing order."""
    room, sequences = Room(capacity), 0
    where, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = room.take(lengths[i])
        if found is None:
            found = capacity, sequences
            sequences += 1
        left, where[i] = found
        offsets[i] = capacity - left
        if left > lengths[i]:
            room.put(left - lengths[i], where[i])
    return where, offsets


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """``pieces`` with sequence_id and offset. It has doc_id, piece and length (1 to
    ``capacity``); further columns are kept. Sequences are gapless from offset 0."""
    columns = pieces.schema
    pieces = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    # Pieces without a doc_id are spread by row.
    key = F.xxhash64("doc_id", "piece", F.when(F.col("doc_id").isNull(), F.col("_row")))
    grouped = pieces.withColumn("_group", F.pmod(key, F.lit(groups))).drop("_row")

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        where, offsets = best_fit(table["length"].to_pylist(), capacity)
        first = table["_group"][0].as_py() << 32
        return (table.drop_columns(["_group"])
                .append_column("sequence_id", pa.array([first + w for w in where], pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64())))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    return grouped.groupBy("_group").applyInArrow(pack, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where every piece of every document goes, with a checksum of its token ids."""
    pieces = token_pieces(docs)
    return pack_best_fit(pieces.select("doc_id", "piece", "start", "length",
                                       F.crc32("ids").alias("ids_crc32")))


def document_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
