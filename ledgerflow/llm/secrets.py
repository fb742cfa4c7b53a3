"""Secret scan: keyword prefilter, anchored expressions near hits, checksum validation.

An Aho-Corasick automaton runs once over each text and finds every keyword that a secret can
start with. Only there an anchored regular expression is tried. Tokens whose format carries a
checksum are reported only if it is right. Long hexadecimal runs have no keyword of their own;
for them the automaton reads the text with every character replaced by its class, and the
keyword is sixteen hexadecimal characters in a row.

Texts are scanned as UTF-8 bytes (all patterns are ASCII, so matches are the same), and spans
are reported in code points, end exclusive. A null text counts as empty and has no spans.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import map_batches, utf8

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "checksum_token")
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checksum_token": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
PATTERNS = {
    "assign": re.compile(rb"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                         rb"([A-Z0-9+/_.=-]+)", re.IGNORECASE),
    "access": re.compile(rb"AKIA[A-Z0-9]+"),
    "hex": re.compile(rb"[0-9a-f]+"),
    "checksum_token": re.compile(rb"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})"
                                 rb"(?![A-Za-z0-9])"),
}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
HEX_RUN = 16
#: Replaces hexadecimal characters by "h" and all others by "-".
HEX_CLASS = bytes(104 if b in b"0123456789abcdef" else 45 for b in range(256))


def checksum_holds(body: bytes, check: bytes) -> bool:
    """Whether the last six characters of a token are the CRC-32 of its body in base 62."""
    value = 0
    for char in check.decode():
        value = value * 62 + BASE62.index(char)
    return value == zlib.crc32(body)


ACCEPTED = {
    "assign": lambda m: len(m[1]) >= 12,
    "access": lambda m: len(m[0]) >= 18,
    "hex": lambda m: len(m[0]) >= HEX_RUN,
    "checksum_token": lambda m: checksum_holds(m[1], m[2]),
}


@lru_cache(maxsize=1)
def _automata():
    import ahocorasick

    words, runs = ahocorasick.Automaton(), ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for keyword in keywords:
            words.add_word(keyword, (kind, len(keyword)))
    runs.add_word("h" * HEX_RUN, ("hex", HEX_RUN))
    words.make_automaton()
    runs.make_automaton()
    return words, runs


def find_secrets(text: bytes) -> list[tuple[int, int, str]]:
    """(start, end, kind) in bytes, by start and then kind; no overlaps within a kind.

    A match that fails its check still uses up its characters, as in a left-to-right search.
    """
    words, runs = _automata()
    starts: dict[str, list[int]] = {kind: [] for kind in KINDS}
    for automaton, view in ((words, text.lower()), (runs, text.translate(HEX_CLASS))):
        for end, (kind, length) in automaton.iter(view.decode("latin-1")):
            starts[kind].append(end - length + 1)
    found = []
    for kind, at in starts.items():
        free = 0
        for start in sorted(at):
            if start >= free and (match := PATTERNS[kind].match(text, start)):
                free = match.end()
                if ACCEPTED[kind](match):
                    found.append((start, free, kind))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def _in_code_points(text: bytes, spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    if not spans or text.isascii():
        return spans
    raw = np.frombuffer(text, np.uint8)
    before = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
    return [(int(before[a]), int(before[b]), kind) for a, b, kind in spans]


def _scan(rows: dict[str, list]) -> dict[str, list]:
    found = [_in_code_points(text, find_secrets(text)) for text in rows["bytes"]]
    return {"doc_id": rows["doc_id"],
            "found": [[{"start": a, "end": b, "kind": kind} for a, b, kind in spans]
                      for spans in found]}


def scan_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, found): every secret in the whole text, as an array of start, end and kind.

    One row per row of ``docs`` (doc_id, text), repeated rows included.
    """
    rows = docs.select(F.col("doc_id").cast("long"), utf8().alias("bytes"))
    return map_batches(rows, _scan,
                       "doc_id long, found array<struct<start: long, end: long, kind: string>>")


#: Holds the text's bytes beside the other columns of a table.
RAW = "_text_bytes"


def _redact(rows: dict[str, list]) -> dict[str, list]:
    out = []
    for text in rows[RAW]:
        parts, at = [], 0
        for start, end, _ in find_secrets(text) if text else ():
            if end > at:
                parts += [text[at:start], b"" if start < at else b"[SECRET]"]
                at = end
        out.append(None if text is None else (b"".join(parts) + text[at:]).decode(errors="replace"))
    return {**{k: v for k, v in rows.items() if k != RAW}, "text": out}


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret replaced by ``[SECRET]``; other columns stay as they are,
    except that ``n_chars``, where present, is the new text's length. Null texts stay null."""
    fields = [f for f in docs.schema if f.name != "text"]
    rows = docs.select(*[F.col(f"`{f.name}`") for f in fields],
                       F.col("text").cast("binary").alias(RAW))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields]
                       + ["text string"])
    clean = map_batches(rows, _redact, schema).select(*[f"`{c}`" for c in docs.columns])
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast("long"))
    return clean


def _digest(rows: dict[str, list]) -> dict[str, list]:
    out: dict[str, list] = {k: [] for k in ("doc_id", "n_assign", "n_access", "n_hex",
                                            "base_sha256", "spans")}
    for doc_id, spans in zip(rows["doc_id"], rows["found"]):
        listed = [(s["kind"], f"{s['kind']}:{s['start']}:{s['end']}") for s in spans]
        base = [text for kind, text in listed if kind in KINDS[:3]]
        kinds = [kind for kind, _ in listed]
        for name, value in zip(out, (
                doc_id, kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
                hashlib.sha256(",".join(base).encode()).hexdigest(),
                ",".join(text for _, text in listed))):
            out[name].append(value)
    return out


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets found in every document: counts by kind, all spans, and a digest of the spans."""
    found = scan_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return map_batches(found, _digest, "doc_id long, n_assign long, n_access long, n_hex long, "
                                       "base_sha256 string, spans string")
