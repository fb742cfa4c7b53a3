"""License scan: winnowed template fingerprints pick candidates, banded alignment confirms.

Templates are whole license texts and the short statements and notices by which texts declare a
license. They are cut into overlapping runs of three words. Of every few neighbouring runs the one
with the smallest hash is kept (winnowing), and an inverted index maps it to its templates and
places. Each text's own runs are looked up there. Hits suggest where a section of a template would
start; the words around are then aligned with the section inside a narrow band, so inserted, missing
or changed words cost only themselves. Sections that follow each other make up a match, and a template
is reported if enough of all its words match. Where matches overlap, the one with most words stays.

The numbers in a statement or notice must all be there: version 2 is no version 3.

A null text counts as empty and has no license. Repeated rows are scanned one by one.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect
from collections import defaultdict
from functools import lru_cache
from importlib import resources
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import map_batches, utf8

RUN, BAND = 3, 8
MIN_COVERAGE = 0.8
#: Words in a section of a long template, and how many of them must match.
SECTION, MIN_SECTION = 50, 0.5
#: Neighbouring runs of which one is indexed, and hits that a section needs: short and long templates.
WINDOWS, MIN_HITS = (3, 8), (1, 2)
#: Words that may stand between two sections of a match, besides those of missing sections.
GAP = 100

#: Short statements and notices by which texts declare a license.
TEMPLATES = {
    "Apache-2.0 statement": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may
        not use this file except in compliance with the License. You may obtain a copy of the
        License at http://www.apache.org/licenses/LICENSE-2.0""",
    "MIT statement": "Released under the MIT License",
    "MIT permission": """Permission is hereby granted, free of charge, to any person obtaining a copy
        of this software and associated documentation files (the "Software"), to deal in the
        Software without restriction""",
    "BSD conditions": """Redistribution and use in source and binary forms, with or without
        modification, are permitted provided that the following conditions are met""",
    "GPL-2.0 statement": "licensed under the GNU General Public License, version 2",
    "GPL-3.0 statement": "licensed under the GNU General Public License, version 3",
    "GPL notice": """This program is free software: you can redistribute it and/or modify it under
        the terms of the GNU General Public License as published by the Free Software
        Foundation""",
    "MPL-2.0 notice": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0""",
    "CC-BY-4.0 statement": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0 statement": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0 statement": "Licensed under CC BY-SA 4.0",
    "All rights reserved": "All rights reserved",
}
#: Lower-cases A-Z and turns all other ASCII characters but digits into spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
              for b in range(256))
WORD = re.compile(rb"[^ ]+")


class Index(NamedTuple):
    words: dict[str, list[bytes]]  # by template
    sections: dict[str, list[int]]  # where they start, and the template's end
    places: dict[tuple, list[tuple[str, int, int]]]  # (template, section, place in it) by run


def license_texts() -> dict[str, str]:
    """The whole license texts that come with the library, and the short statements."""
    folder = resources.files("ledgerflow.llm") / "license_texts"
    texts = {file.name.removesuffix(".txt"): file.read_text("utf-8")
             for file in sorted(folder.iterdir(), key=lambda f: f.name) if file.name.endswith(".txt")}
    return texts | TEMPLATES


def winnow(runs: list[tuple], window: int) -> set[int]:
    """Places of the runs with the smallest hash among each ``window`` neighbours."""
    hashes = [zlib.crc32(b" ".join(run)) for run in runs]
    return {min(range(i, min(i + window, len(runs))), key=lambda j: (hashes[j], -j))
            for i in range(max(1, len(runs) - window + 1))}


@lru_cache(maxsize=1)
def template_index(templates: tuple[tuple[str, str], ...]) -> Index:
    index = Index({}, {}, defaultdict(list))
    for name, text in templates:
        words = index.words[name] = text.encode().translate(PLAIN).split()
        starts = list(range(0, max(1, len(words) - SECTION // 2), SECTION))
        index.sections[name] = [*starts, len(words)]
        for number, (start, end) in enumerate(pairwise(index.sections[name])):
            runs = list(zip(*(words[start + i:end] for i in range(RUN))))
            for place in winnow(runs, WINDOWS[len(starts) > 1]) if runs else ():
                index.places[runs[place]].append((name, number, place))
    return index


def align(template: list[bytes], words: list[bytes], start: int, after: int = 0, band: int = BAND):
    """(matched, first, last): most template words found in order in ``words``, when the template
    starts near ``start``, not before ``after``, and drifts by at most ``band`` words; of equal ones
    the shortest, then the first."""
    none = (0, 0, 1)  # matched, minus the span's length, minus the first matched word
    above = [none] * (2 * band + 2)
    for i, word in enumerate(template):
        row = [none] * (2 * band + 2)
        for j in range(2 * band + 1):
            at = start + i + j - band
            best = max(above[j + 1], row[j - 1] if j else none)
            if after <= at < len(words) and words[at] == word:
                matched, _, first = above[j]
                first = -first if matched else at
                best = max(best, (matched + 1, first - at, -first))
            row[j] = best
        above = row
    matched, span, first = max(above)
    return matched, -first, -first - span


def matched_sections(words: list[bytes], index: Index) -> dict[str, list[tuple[int, int, int, int]]]:
    """(first word, last word, section, matched words) of the sections in a text, by template."""
    starts = defaultdict(list)
    for i, run in enumerate(zip(words, words[1:], words[2:])):
        if run in index.places:
            for name, section, place in index.places[run]:
                starts[name, section].append(i - place)
    found = defaultdict(list)
    for (name, section), guesses in starts.items():
        begin, end = index.sections[name][section:section + 2]
        template, is_long = index.words[name][begin:end], len(index.sections[name]) > 2
        need = (MIN_SECTION if is_long else MIN_COVERAGE) * len(template)
        free = 0
        guesses.sort()
        for i, start in enumerate(guesses):
            near = i + MIN_HITS[is_long] - 1
            if start < free - BAND or near >= len(guesses) or guesses[near] > start + BAND:
                continue  # inside the match before, or a chance hit
            matched, first, last = align(template, words, start, free)
            if matched >= need:
                found[name].append((first, last, section, matched))
                free = last + 1
    return found


def chain(found: list[tuple[int, int, int, int]], starts: list[int]) -> list[tuple[int, int, int]]:
    """(first word, last word, matched words) of the best match that ends with each section found."""
    best, near = [], []
    for first, last, section, matched in sorted(found):
        near = [c for c in near if first <= c[1] + starts[-1] + GAP]
        before = [(total, begin) for begin, end, number, total in near
                  if number < section and end < first + BAND
                  and first <= end + starts[section] - starts[number + 1] + GAP]
        total, begin = max(before, default=(0, first))
        near.append((begin, last, section, total + matched))
        best.append((begin, last, total + matched))
    return best


def find_licenses(text: bytes, index: Index, min_coverage: float = MIN_COVERAGE) -> list[dict]:
    """Templates found in a text: name, share of matched words, and span in code points."""
    plain = text.translate(PLAIN)
    words = plain.split()
    matches = []
    for name, sections in matched_sections(words, index).items():
        template = index.words[name]
        numbers = [w for w in template if w.isdigit()] if name in TEMPLATES else []
        for first, last, matched in chain(sections, index.sections[name]):
            there = [w for w in words[first:last + 1] if w.isdigit()] if numbers else []
            if matched >= min_coverage * len(template) and numbers == there:
                matches.append((-matched, -matched / len(template), name, first, last))
    kept: list[tuple] = []  # in order of their places, none overlapping another
    for _, coverage, name, first, last in sorted(matches):
        at = bisect(kept, (first,))
        if (at == 0 or kept[at - 1][1] < first) and (at == len(kept) or last < kept[at][0]):
            kept.insert(at, (first, last, name, -coverage))
    spans = [m.span() for m in WORD.finditer(plain)] if kept else []
    place = (lambda at: at) if text.isascii() else (
        lambda at: len(text[:at].decode(errors="replace")))
    return [{"license": name, "coverage": coverage, "start": place(spans[first][0]),
             "end": place(spans[last][1])}
            for first, last, name, coverage in kept]


def scan_licenses(docs: DataFrame, min_coverage: float = MIN_COVERAGE,
                  templates: dict[str, str] | None = None) -> DataFrame:
    """(doc_id, licenses) for every row of ``docs`` (doc_id, text). ``templates`` are texts by name,
    by default those of ``license_texts``."""
    known = tuple((license_texts() if templates is None else templates).items())
    rows = docs.select(F.col("doc_id").cast("long"), utf8().alias("bytes"))
    return map_batches(rows, lambda r: {
        "doc_id": r["doc_id"],
        "licenses": [find_licenses(t, template_index(known), min_coverage) for t in r["bytes"]]},
        "doc_id long, licenses array<struct<license: string, coverage: double, start: long, "
        "end: long>>")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses and license statements in every document."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
