"""License detection with ordered signature rules.

A rule is a pattern over the lower-cased words of a text, with a keyword that must occur
before the pattern is tried, a label and a priority.  The rules are made from a table of
license families: each family's names, versions and spellings of a version.  Where
detections overlap, one that lies within a detection of a stronger or longer rule is dropped, so
"apache license version 2.0" gives ``apache-2.0`` and not a second, vaguer finding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import make_importable
from .corpus import read_table

#: Plain phrases that always count, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Family: keyword that all names contain, names, versions.
FAMILIES = {
    "gpl": ("gpl", ["gpl", "gnu gpl"], ["1.0", "2.0", "3.0"]),
    "gpl ": ("general", ["gnu general public licen[cs]e", "general public licen[cs]e"], ["1.0", "2.0", "3.0"]),
    "lgpl": ("lesser", ["gnu lesser general public licen[cs]e", "lesser general public licen[cs]e", "gnu lesser gpl", "lesser gpl"], ["2.0", "2.1", "3.0"]),
    "lgpl ": ("lgpl", ["lgpl", "gnu lgpl"], ["2.0", "2.1", "3.0"]),
    "agpl": ("affero", ["gnu affero general public licen[cs]e", "affero general public licen[cs]e", "gnu affero gpl", "affero gpl"], ["1.0", "3.0"]),
    "agpl ": ("agpl", ["agpl", "gnu agpl"], ["1.0", "3.0"]),
    "gfdl": ("documentation", ["gnu free documentation licen[cs]e", "free documentation licen[cs]e"], ["1.1", "1.2", "1.3"]),
    "apache": ("apache", ["apache licen[cs]e", "apache software licen[cs]e", "apache"], ["1.0", "1.1", "2.0"]),
    "mpl": ("mozilla", ["mozilla public licen[cs]e"], ["1.0", "1.1", "2.0"]),
    "mpl ": ("mpl", ["mpl"], ["1.0", "1.1", "2.0"]),
    "epl": ("eclipse", ["eclipse public licen[cs]e"], ["1.0", "2.0"]),
    "epl ": ("epl", ["epl"], ["1.0", "2.0"]),
    "cddl": ("distribution", ["common development and distribution licen[cs]e"], ["1.0", "1.1"]),
    "cddl ": ("cddl", ["cddl"], ["1.0", "1.1"]),
    "eupl": ("european", ["european union public licen[cs]e"], ["1.0", "1.1", "1.2"]),
    "eupl ": ("eupl", ["eupl"], ["1.0", "1.1", "1.2"]),
    "artistic": ("artistic", ["artistic licen[cs]e"], ["1.0", "2.0"]),
    "osl": ("open", ["open software licen[cs]e"], ["1.0", "2.0", "2.1", "3.0"]),
    "osl ": ("osl", ["osl"], ["1.0", "2.0", "2.1", "3.0"]),
    "ofl": ("font", ["sil open font licen[cs]e", "open font licen[cs]e"], ["1.0", "1.1"]),
    "ofl ": ("ofl", ["ofl"], ["1.0", "1.1"]),
    "bsl": ("boost", ["boost software licen[cs]e"], ["1.0"]),
    "bsl ": ("bsl", ["bsl"], ["1.0"]),
    "zpl": ("zope", ["zope public licen[cs]e"], ["1.1", "2.0", "2.1"]),
    "python": ("python", ["python software foundation licen[cs]e"], ["2.0"]),
    "python ": ("psf", ["psf licen[cs]e"], ["2.0"]),
    "odbl": ("database", ["open database licen[cs]e"], ["1.0"]),
    "ms-pl": ("microsoft", ["microsoft public licen[cs]e"], []),
    "isc": ("isc", ["isc licen[cs]e", "license identifier isc"], []),
    "zlib": ("zlib", ["zlib licen[cs]e", "zlib libpng licen[cs]e", "license identifier zlib"], []),
    "wtfpl": ("wtfpl", ["wtfpl"], ["2.0"]),
    "unlicense": ("unlicense", ["the unlicense"], []),
    "bsd-2-clause": ("bsd", ["bsd 2 clause", "2 clause bsd", "simplified bsd licen[cs]e", "freebsd licen[cs]e"], []),
    "bsd-3-clause": ("bsd", ["bsd 3 clause", "3 clause bsd", "new bsd licen[cs]e", "modified bsd licen[cs]e"], []),
    "bsd-4-clause": ("bsd", ["bsd 4 clause", "4 clause bsd", "original bsd licen[cs]e"], []),
    "bsd": ("bsd", ["bsd licen[cs]e"], []),
    "mit": ("mit", ["mit licen[cs]e", "license identifier mit"], []),
    "mit ": ("expat", ["expat licen[cs]e"], []),
    "cc0": ("cc0", ["cc0", "cc0 universal"], ["1.0"]),
    "public-domain": ("domain", ["dedicated to the public domain", "released into the public domain"], []),
    "all-rights-reserved": ("reserved", ["all rights reserved"], []),
}
#: Short names that mean other things as well and count only with a version.
ONLY_WITH_VERSION = {"apache", "epl", "cddl", "eupl", "osl", "ofl", "bsl"}
#: Creative Commons clauses, in words and in short; they come with versions and ports.
CLAUSES = {
    "cc-by": ("attribution", "by"),
    "cc-by-sa": ("attribution share ?alike", "by sa"),
    "cc-by-nc": ("attribution non ?commercial", "by nc"),
    "cc-by-nd": ("attribution no ?derivatives", "by nd"),
    "cc-by-nc-sa": ("attribution non ?commercial share ?alike", "by nc sa"),
    "cc-by-nc-nd": ("attribution non ?commercial no ?derivatives", "by nc nd"),
}
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
#: Telling sentences of license texts: keyword, pattern, label.
GRANTS = [
    ("hereby", "permission is hereby granted free of charge to any person obtaining a copy", "mit"),
    ("redistributions", "redistributions of source code must retain the above copyright notice", "bsd"),
    ("endorse", "neither the name of .{1,80}? may be used to endorse or promote products", "bsd-3-clause"),
    ("fee", "permission to use copy modify and or distribute this software for any purpose with or without fee", "isc"),
    ("redistribute", "you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e", "gpl"),
    ("unencumbered", "this is free and unencumbered software released into the public domain", "unlicense"),
    ("altered", "altered source versions must be plainly marked as such", "zlib"),
]


@dataclass(frozen=True)
class Rule:
    priority: int
    keyword: bytes
    pattern: re.Pattern[bytes]
    label: str
    weight: float


@cache
def rules() -> tuple[Rule, ...]:
    """All rules, strongest first: telling sentences, named versions, bare names."""
    made: list[tuple[int, str, str, str, float]] = [(0, k, p, label, 0.95) for k, p, label in GRANTS]
    for name, (keyword, names, versions) in FAMILIES.items():
        label = name.strip()
        for spelled in names:
            # A version may follow a short name without a gap, as in "gplv3".
            gap = " ?" if spelled.endswith("pl") else " "
            for version in versions:
                major, minor = version.split(".")
                numbers = f"{major} {minor}" + (f"|{major}" if minor == "0" else "")
                made.append((1, keyword, f"{spelled}{gap}(?:version |v )?(?:{numbers}|v{major}(?: {minor})?)", f"{label}-{version}", 0.9))
            if spelled not in ONLY_WITH_VERSION:
                made.append((2, keyword, spelled, label, 0.7))
    for label, (words, short) in CLAUSES.items():
        for keyword, spelled in (("commons", f"creative commons {words}"), ("cc", f"cc {short}")):
            for version in CC_VERSIONS:
                made.append((1, keyword, f"{spelled} (?:licen[cs]e )?(?:version )?{version.replace('.', ' ')}", f"{label}-{version}", 0.9))
            made.append((2, keyword, spelled, label, 0.7))
    return tuple(Rule(p, k.encode(), re.compile(rf"(?<= ){x}(?= )".encode()), label, w) for p, k, x, label, w in sorted(made, key=lambda m: m[0]))


#: Every byte that is no ASCII letter or digit and no part of another character is a gap.
GAPS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))
#: No rule matches a text without one of these.
HINTS = tuple(sorted({r.keyword for r in rules()}))
BASE = tuple((re.compile(rf"(?<= ){phrase}(?= )".encode()), label) for phrase, label in PHRASES.items())


def scan(text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score`` of one text."""
    words = (text or "").encode("utf-8", "replace").lower().translate(GAPS).split()
    joined = b" " + b" ".join(words) + b" "
    present = {k for k in HINTS if k in joined}
    if not present and b"license" not in joined:
        return len(words), 0, None, None, "", "", 0.0
    base = [(m.start(), m.end(), label) for pattern, label in BASE for m in pattern.finditer(joined)]
    found = [(r.priority, m.start() - m.end(), m.start(), m.end(), r) for r in rules() if r.keyword in present for m in r.pattern.finditer(joined)]
    kept: list[tuple[int, int, str, float]] = []
    for _, _, start, end, rule in sorted(found, key=lambda f: f[:3]):
        if not any(a <= start and end <= b for a, b, *_ in kept):
            kept.append((start, end, rule.label, rule.weight))
    starts = [joined.count(b" ", 0, f(b[0] for b in base)) - 1 for f in (min, max)] if base else [None, None]
    own = {label for *_, label in base}
    doubt = 1.0
    for weight in {label: w for *_, label, w in kept}.values():
        doubt *= 1 - weight
    score = max(1 - doubt, 0.7 if own else 0.0)
    return len(words), len(base), *starts, ",".join(sorted(own)), ",".join(sorted(own | {k[2] for k in kept})), score


COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def licenses(text: Column) -> Column:
    """Struct of what :func:`scan` finds in a text; null counts as an empty text."""

    @F.pandas_udf(SCHEMA)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([scan(t) for t in batch], columns=COLUMNS)
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    return scanned(text)


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """License findings of every document: word positions of plain phrases, all labels, a score.

    ``first_word`` and ``last_word`` are the smallest and largest start of a plain phrase,
    in words from 0, or null without one.  Labels are distinct, sorted and comma-joined.
    """
    make_importable(spark)
    return read_table(spark, root, "documents").select("doc_id", licenses(F.col("text")).alias("f")).select("doc_id", "f.*")
