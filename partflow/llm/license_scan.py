"""Finding license notices in texts by patience alignment.

Words that are unique in both the notice and a stretch of text anchor the
alignment.  The longest increasing run of anchors is kept, and the gaps between
anchors are aligned in the same way, so reworded or interrupted notices still
reach a high coverage while loose words that merely occur in both do not count.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from importlib import resources
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.llm.texts import map_batches, read_table, texts_of

#: Short notices by which texts name their license, with SPDX-style names.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction",
}
#: Words before the name of a license; the text may hold more words in between.
_LEADS = ("licensed under", "this work is licensed under", "under terms", "spdx license identifier")
_CHOICES = ("or", "and")
#: Names of licenses with their usual versions; "" stands for a license named without its version.
_NAMES = {
    "MIT": (["mit", "mit license", "expat license"], [""]),
    "ISC": (["isc license", "isc"], [""]),
    "Unlicense": (["unlicense"], [""]),
    "BSD": (["bsd license", "bsd"], [""]),
    "BSD-2-Clause": (["bsd 2 clause", "2 clause bsd", "simplified bsd", "bsd 2 clause license", "2 clause bsd license"], [""]),
    "BSD-3-Clause": (["bsd 3 clause", "3 clause bsd", "new bsd", "bsd 3 clause license", "3 clause bsd license"], [""]),
    "Apache": (["apache", "apache license"], ["", "1.0", "1.1", "2.0"]),
    "GPL": (["general public license", "gpl"], ["", "1.0", "2.0", "3.0"]),
    "LGPL": (["lesser general public license", "library general public license", "lgpl"], ["", "2.0", "2.1", "3.0"]),
    "AGPL": (["affero general public license", "agpl"], ["", "1.0", "3.0"]),
    "GFDL": (["free documentation license", "gfdl"], ["", "1.1", "1.2", "1.3"]),
    "MPL": (["mozilla public license", "mpl"], ["", "1.0", "1.1", "2.0"]),
    "EPL": (["eclipse public license", "epl"], ["", "1.0", "2.0"]),
    "CC0": (["cc0", "creative commons zero"], ["", "1.0"]),
    **{
        f"CC-{short.upper().replace(' ', '-')}": ([f"cc {short}", f"creative commons {long}"], ["", "1.0", "2.0", "2.5", "3.0", "4.0"])
        for short, long in {
            "by": "attribution", "by sa": "attribution sharealike", "by nd": "attribution noderivatives",
            "by nc": "attribution noncommercial", "by nc sa": "attribution noncommercial sharealike",
            "by nc nd": "attribution noncommercial noderivatives",
        }.items()
    },
}
#: The notice that the GNU licenses ask for at the top of source files.
_GNU_HEADER = "under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License"
_AGPL_OPENING = (
    "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007. The GNU Affero General Public License is a free, copyleft "
    "license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case "
    "of network server software."
)
_WORD = re.compile(r"[^\W\d_]+|\d+(?:\.\d+)*")
#: Words that mean the same in a notice.
_SAME = dict.fromkeys(
    "released distributed published available provided licenced offered shared redistributed".split(), "licensed"
) | {"licence": "license", "gplv": "gpl", "lgplv": "lgpl", "agplv": "agpl", "mplv": "mpl", "noderivs": "noderivatives"}
#: Words that tell licenses apart, besides numbers, by what they say.
_TELLING = {
    "lesser": "lesser", "lgpl": "lesser", "library": "library", "affero": "affero", "agpl": "affero", "documentation": "documentation",
    "general": "general", "nc": "nc", "noncommercial": "nc", "commercial": "nc", "nd": "nd", "noderivatives": "nd",
    "derivatives": "nd", "sa": "sa", "sharealike": "sa", "alike": "sa", "apache": "apache", "mozilla": "mozilla", "eclipse": "eclipse",
    "mit": "mit", "bsd": "bsd", "isc": "isc",
}
#: Longer templates are whole license texts; the words that tell them apart stand in the title.
_NOTICE_WORDS, _TITLE_WORDS = 45, 8


def license_templates() -> dict[str, list[str]]:
    """The texts by which each license is known: short notices in their usual wordings, and whole license texts."""
    found = defaultdict(list)
    for name, text in NOTICES.items():
        found[name.removesuffix("-text")].append(text)
    for name, (forms, versions) in _NAMES.items():
        for lead, form, version in product(_LEADS + _CHOICES, forms, versions):
            # "Version 2.0" may stand before or after the word license
            wordings = {f"{form} {version}", f"{form.removesuffix(' license')} {version} license"} if version else {form}
            found[f"{name}-{version}" if version else name] += [
                f"{lead} {wording}" for wording in sorted(wordings)
                # a second license of the same text, as in "MIT or Apache 2.0"; a bare name would be too vague here
                if lead not in _CHOICES or version or "license" in wording
            ]
    for name, title, versions in (
        ("GPL", "General Public License", "123"), ("LGPL", "Lesser General Public License", ("2.1", "3")),
        ("LGPL", "Library General Public License", "2"), ("AGPL", "Affero General Public License", "3"),
    ):
        for version in versions:
            found[f"{name}-{version if '.' in version else version + '.0'}"].append(_GNU_HEADER.format(title, version))
    found["AGPL-3.0"].append(_AGPL_OPENING)
    for file in resources.files("partflow.llm").joinpath("license_texts").iterdir():
        found[file.name.removesuffix(".txt")].append(file.read_text(encoding="utf-8"))
    return dict(found)


def plain(word: str) -> str:
    """A word as it is compared: lower case, one word for several of the same meaning, versions without a final ``.0``."""
    word = word.lower()
    return _SAME.get(word, word) if word[0].isalpha() else word.removesuffix(".0")


def telling(words: list[str]) -> set[str]:
    """What the words say about which license is meant: its version and the parts of its name."""
    return {_TELLING.get(word, word) for word in words if word in _TELLING or word[0].isdigit()}


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matched positions (in the text, in the template) by patience alignment, in order."""
    matched: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        # equal words at either end belong together
        while a < b and c < d and text[a] == template[c]:
            matched.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matched.append((b, d))
        in_text, in_template = Counter(text[a:b]), Counter(template[c:d])
        place = {word: i for i, word in enumerate(text[a:b], a) if in_text[word] == 1}
        anchors = [(place[word], j) for j, word in enumerate(template[c:d], c) if in_template[word] == 1 and word in place]
        if not anchors:
            continue
        run = increasing(anchors)
        matched += run
        edges = [(a - 1, c - 1), *run, (b, d)]
        gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:], strict=False) if i + 1 < k and j + 1 < m]
    return sorted(matched)


def increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, given by ascending second value, whose first values ascend."""
    tails: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for i, (value, _) in enumerate(pairs):
        at = bisect_left(tails, value)
        before[i] = last[at - 1] if at else -1
        tails[at:at + 1], last[at:at + 1] = [value], [i]
    run, i = [], last[-1] if last else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


class Scanner:
    """Looks for several notices in one text."""

    def __init__(self, notices: Mapping[str, str | list[str]], min_coverage: float):
        texts = [(name, text) for name, given in notices.items() for text in ([given] if isinstance(given, str) else given)]
        split = {(name, tuple(map(plain, _WORD.findall(text)))) for name, text in texts}
        self.templates = [(name, list(words)) for name, words in sorted(split)]
        self.min_coverage = min_coverage
        self.known = {word: i for i, word in enumerate(sorted({w for _, t in self.templates for w in t}))}
        self.need = np.array([int(np.ceil(min_coverage * len(words))) for _, words in self.templates])
        self.counts = np.array(
            [np.bincount([self.known[w] for w in words], minlength=len(self.known)) for _, words in self.templates], np.int32
        )
        short = np.array([len(words) <= _NOTICE_WORDS for _, words in self.templates])
        self.long = np.flatnonzero(~short)
        self.short = np.flatnonzero(short)
        # short notices use few of all known words
        self.columns = np.flatnonzero(self.counts[self.short].any(0))
        self.short_counts = self.counts[np.ix_(self.short, self.columns)].astype(np.float32)

    def possible(self, numbers: np.ndarray) -> list[int]:
        """The templates of which a text with these known words has enough, wherever they stand."""
        there = np.bincount(numbers, minlength=len(self.known))
        short = self.short[self.short_counts @ (there[self.columns] > 0).astype(np.float32) >= self.need[self.short]]
        long = [k for k in self.long if len(numbers) >= self.need[k] and np.minimum(there, self.counts[k]).sum() >= self.need[k]]
        return [*short.tolist(), *long]

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(name, coverage, start, end)`` of each notice, in characters, by place; the one with most words where several overlap.

        A stretch of text is aligned only if it has enough of the notice's words to
        reach the coverage; all such stretches are.  The words that tell licenses apart
        must be the same in both.
        """
        spans = [m.span() for m in _WORD.finditer(text)]
        words = [plain(text[a:b]) for a, b in spans]
        numbers = np.fromiter((self.known.get(w, -1) for w in words), np.int64, len(words))
        hits = np.flatnonzero(numbers >= 0)
        found = []
        for k in self.possible(numbers[hits]):
            name, template = self.templates[k]
            own = hits[self.counts[k][numbers[hits]] > 0]
            need, width = int(self.need[k]), len(template) + max(6, len(template) // 2)
            if len(own) < need:
                continue
            # starts from which enough words follow within the width of a notice
            starts = own[: len(own) - need + 1][own[need - 1 :] - own[: len(own) - need + 1] < width]
            after = -1
            for start in starts.tolist():
                if start < after:
                    continue
                pairs = align(words[start : start + width], template)
                if len(pairs) >= need and pairs[0][0]:
                    # the notice begins later, so its end may lie outside
                    start += pairs[0][0]
                    pairs = align(words[start : start + width], template)
                if len(pairs) < need or not self.same_license(words[start : start + width], template, pairs):
                    # whole license texts are long enough to be met again from a later start
                    after = start + max(1, len(template) // 16)
                    continue
                after = start + pairs[-1][0] + 1
                found.append((len(pairs), len(pairs) / len(template), name, spans[start + pairs[0][0]][0], spans[after - 1][1]))
        kept: list[tuple[str, float, int, int]] = []
        for _, coverage, name, start, end in sorted(found, key=lambda f: (-f[0], -f[1], f[2], f[3])):
            if all(end <= s or start >= e for _, _, s, e in kept):
                kept.append((name, coverage, start, end))
        return sorted(kept, key=lambda f: f[2])

    def same_license(self, words: list[str], template: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether the aligned stretch names the license of the template, and not a similar one."""
        stretch = words[pairs[0][0] : pairs[-1][0] + 1]
        if len(template) <= _NOTICE_WORDS:
            return telling(stretch) == telling(template)
        title = [i for i, j in pairs if j < _TITLE_WORDS]
        # the third clause of the BSD license is all that tells it from the one with two
        return bool(title) and telling(words[title[0] : title[-1] + 1]) == telling(template[:_TITLE_WORDS]) and (
            ("endorse" in stretch) == ("endorse" in template)
        )


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str | list[str]],
    min_coverage: float = 0.85,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, licenses array<struct<license, coverage, start, end>>`` of every document.

    ``coverage`` is the share of a notice's words that the alignment matched, ``start`` and
    ``end`` are character positions.  Whole texts are scanned.  Null and empty texts, and
    texts without a notice, get an empty array; other input columns are ignored.
    """
    found = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices, min_coverage)
        for batch in batches:
            rows = [
                [dict(zip(("license", "coverage", "start", "end"), f, strict=True)) for f in scanner.find(text)]
                for text in texts_of(batch.column(1))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(found))], ["doc_id", "licenses"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, licenses array<struct<license:string,coverage:double,start:int,end:int>>"
    return map_batches(docs.select(id_col, text_col), run, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the license notices found in it and the best covered one."""
    best = F.array_max(F.transform("licenses", lambda x: F.struct(x["coverage"], x["license"])))
    return scan_licenses(read_table(spark, tables_dir, "documents"), license_templates()).select(
        "doc_id", best["license"].alias("license"), best["coverage"].alias("coverage"), "licenses"
    )
