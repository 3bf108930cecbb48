"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find e-mail and IP addresses, card and phone numbers.  A later
mention often lacks what the pattern needs, such as a phone number's country code.  A
skip-chain conditional random field therefore joins the mentions of a text, its tokens
with digits or an ``@``: neighbours, and distant mentions that end in the same digits or
have the same name.  Loopy belief propagation then gives repeated mentions one label.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.llm.texts import map_batches, read_table, texts_of

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
#: Hashed token shapes for which label counts are kept.
SHAPES = 4096
#: Last digits or letters by which mentions are linked; links by fewer are weaker, as those repeat by chance.
KEY = 7
#: Least probability that a mention's shape leaves to each kind.
DOUBT = 0.01

_LOCAL = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(_LOCAL + r"++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_RUN = re.compile(f"(?<!{_LOCAL})" + _EMAIL.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_TOKEN_END = re.compile(r"\s|$")
_NUMBER = re.compile(r"[(+]*[0-9][0-9().+/-]*[,;:!?]*")
_LUHN = [[int(d) for d in "0123456789"], [int(d) for d in "0246813579"]]


def passes_luhn(digits: str) -> bool:
    return sum(_LUHN[i % 2][int(d)] for i, d in enumerate(reversed(digits))) % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches that don't overlap. Each run of local-part characters is tried once, so long runs stay cheap."""
    at = 0
    while found := (at and _EMAIL.match(text, at)) or _EMAIL_RUN.search(text, at):
        yield found.span()
        at = found.end()


def find_patterns(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by kind, then place; matches that fail a kind's check are dropped."""
    spans = [("email", *span) for span in find_emails(text)] if "@" in text else []
    if not re.search("[0-9]", text):
        return spans
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            spans.append(("phone", *m.span()))
    return spans


@dataclass
class Mentions:
    """What may be personal data in a text: pattern matches, and other tokens with a digit or an ``@``."""

    spans: list[tuple[int, int]]
    labels: np.ndarray  # of pattern matches, else 0
    shapes: np.ndarray
    near: np.ndarray  # pairs of neighbours
    alike: np.ndarray  # pairs with the same key, the pattern match first if there is one
    strength: np.ndarray  # of the pairs in alike, up to 1


def _key(text: str) -> str:
    """What a mention shares with others of the same thing: last digits of a number, or the name before an ``@``."""
    if _NUMBER.match(text) and not re.search(r"[^\W\d]", text):
        return _NOT_DIGIT.sub("", text)[-KEY:]
    return re.sub(r"\W", "", text.lower().partition("@")[0])


def mentions_of(text: str, found: list[tuple[str, int, int]]) -> Mentions:
    known: list[tuple[int, int, int]] = []
    for kind, start, end in sorted(found, key=lambda span: span[1:]):
        if not known or start >= known[-1][1]:
            known.append((start, end, LABELS.index(kind)))
    units, at, place, number_end = [], 0, 0, None
    while mark := _MARK.search(text, at):
        start = mark.start()
        while start > at and not text[start - 1].isspace():
            start -= 1
        at = _TOKEN_END.search(text, mark.end()).start()
        while place < len(known) and known[place][1] <= start:
            place += 1
        if place < len(known) and known[place][0] < at:
            at, number_end = max(at, known[place][1]), None  # the match stands for its tokens
            continue
        digits = _NUMBER.fullmatch(text, start, at)
        if digits and start - 1 == number_end:
            units[-1] = (units[-1][0], at, 0)  # a number written with spaces
        else:
            units.append((start, at, 0))
        number_end = at if digits and text[at - 1] not in ".,;:!?" else None
    units = sorted(units + known)
    labels = np.array([label for *_, label in units], np.int64)
    shapes, alike, last = [], [], {}
    keys = [_key(text[start:end]) for start, end, _ in units]
    # an IP address is always found whole
    first = {key: i for i, key in reversed([*enumerate(keys)]) if labels[i] and KINDS[labels[i] - 1] != "ip"}
    for i, ((start, end, _), key) in enumerate(zip(units, keys, strict=True)):
        shape = re.sub(r"[^\W\d]+", "a", re.sub(r"[0-9]+", lambda m: f"<{min(len(m[0]), 20)}>", text[start:end].lower()))
        shapes.append(zlib.crc32(shape.encode("utf-8", "replace")) % SHAPES)
        other = first.get(key, last.get(key, i))
        if key and other != i:
            alike.append((other, i))
        last[key] = i
    near = [(i, i + 1) for i in range(len(units) - 1) if units[i + 1][0] - units[i][1] == 1]
    pairs = [np.array(p, np.int64).reshape(-1, 2) for p in (near, alike)]
    strength = np.array([min(1.0, len(keys[i]) / KEY) for _, i in alike])
    return Mentions([unit[:2] for unit in units], labels, np.array(shapes, np.int64), *pairs, strength)


@dataclass
class Field:
    """Potentials of the random field: of each shape and label, and for equal labels of neighbours and of like mentions."""

    shape: np.ndarray
    near: float
    alike: float

    def potentials(self, mentions: Mentions) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Those of each mention and label, the linked pairs, and how much more likely each pair is with equal labels."""
        unary = np.exp(self.shape[mentions.shapes])
        known = mentions.labels > 0
        unary[known] = np.eye(len(LABELS))[mentions.labels[known]]
        weight = np.concatenate([np.full(len(mentions.near), self.near), self.alike * mentions.strength])
        return unary, np.concatenate([mentions.near, mentions.alike]), np.exp(weight)

    def marginals(self, mentions: Mentions, steps: int = 50) -> np.ndarray:
        """Label probabilities of each mention by loopy belief propagation; pattern matches keep their label."""
        unary, edges, equal = self.potentials(mentions)
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        gain = np.concatenate([equal, equal])[:, None] - 1
        opposite = np.roll(np.arange(len(source)), len(edges))
        messages = np.full((len(source), len(LABELS)), 1 / len(LABELS))
        belief = unary / unary.sum(1, keepdims=True)
        for _ in range(steps if len(source) else 0):
            sent = belief[source] / messages[opposite]
            sent /= sent.sum(1, keepdims=True)
            new = 1 + gain * sent
            new = 0.5 * messages + 0.5 * new / new.sum(1, keepdims=True)
            moved, messages = np.abs(new - messages).max(), new
            total = np.zeros_like(unary)
            np.add.at(total, target, np.log(messages))
            belief = unary * np.exp(total - total.max(1, keepdims=True))
            belief /= belief.sum(1, keepdims=True)
            if moved < 1e-6:
                break
        return belief


def fit_field(docs: DataFrame, text_col: str = "text") -> Field:
    """Potentials from label counts over all texts, with the pattern matches as labels.

    Shapes are fitted by their label frequencies; mentions that a link could explain are left
    out, as their label is not known.  The strength of links comes from repeated pattern
    matches: the later one is hidden, with its shape, and the link alone has to give its label
    as often as it is right.  Neighbours are fitted by how often they agree.  The driver gets one
    row for each shape and label at most.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes, pairs = np.zeros((SHAPES, len(LABELS)), np.int64), np.zeros(4, np.int64)
        for batch in batches:
            for text in texts_of(batch.column(0)):
                if _MARK.search(text):
                    m = mentions_of(text, find_patterns(text))
                    a, b = m.labels[m.alike].T
                    hidden = np.zeros(len(m.spans), bool)
                    hidden[m.alike[(a > 0) & (b == 0), 1]] = True
                    np.add.at(shapes, (m.shapes[~hidden], m.labels[~hidden]), 1)
                    both = (a > 0) & (b > 0)
                    c, d = m.labels[m.near].T
                    agree = (c == d) & (c > 0)
                    pairs += agree.sum(), ((c > 0) | (d > 0)).sum() - agree.sum(), (both & (a == b)).sum(), (both & (a != b)).sum()
        counts = np.concatenate([shapes.ravel(), pairs])
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["place", "n"])

    counts = np.zeros(SHAPES * len(LABELS) + 4)
    for place, n in map_batches(docs.select(text_col), count, "place bigint, n bigint").groupBy("place").agg(F.sum("n")).collect():
        counts[place] = n
    shapes, (near, not_near, alike, not_alike) = counts[:-4].reshape(SHAPES, -1), counts[-4:]
    # a shape that was never seen is most likely none of the kinds
    shapes = shapes + np.eye(len(LABELS))[0]
    shapes = np.maximum(shapes / shapes.sum(1, keepdims=True), DOUBT)
    odds = (alike + 1) / (not_alike + 0.05)
    return Field(np.log(shapes), float(np.clip(np.log((near + 1) / (not_near + 1)), 0, 5)), float(np.log(odds / DOUBT)))


def _shared_part(text: str, start: int, end: int, model: str) -> int:
    """Where the digits that a number shares with the end of the ``model`` begin."""
    digits, at = _NOT_DIGIT.sub("", model), end
    for place in range(end - 1, start - 1, -1):
        if text[place].isdigit():
            if not digits or text[place] != digits[-1]:
                break
            digits, at = digits[:-1], place
    return at - (at > start and text[at - 1] in "(+")


def find_personal_data(text: str, field: Field, min_probability: float = 0.9) -> list[tuple[str, int, int, bool]]:
    """``(kind, start, end, by_pattern)`` by kind, then place."""
    if not _MARK.search(text):
        return []
    found = find_patterns(text)
    spans = [(*span, True) for span in found]
    if found:  # without a match, nothing in the text tells what else may be personal
        mentions = mentions_of(text, found)
        belief = field.marginals(mentions)
        model = {b: a for a, b in mentions.alike.tolist() if mentions.labels[a]}
        for i in np.flatnonzero((mentions.labels == 0) & (belief[:, 1:].max(1) >= min_probability)).tolist():
            start, end = mentions.spans[i]
            token = text[start:end]
            start += len(token) - len(token.lstrip(".,;:!?\"'<>[]{}"))
            end -= len(token) - len(token.rstrip(".,;:!?\"'<>[]{}"))
            if i in model and _NUMBER.match(text, start, end):
                start = _shared_part(text, start, end, text[slice(*mentions.spans[model[i]])])
            if start < end:
                spans.append((KINDS[int(belief[i, 1:].argmax())], start, end, False))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans array<struct<kind, start, end, by_pattern>>`` of every whole text.

    Places count characters, the end is exclusive.  A null or empty text has no spans;
    other input columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("kind", "start", "end", "by_pattern")
        for batch in batches:
            rows = [
                [dict(zip(names, s, strict=True)) for s in find_personal_data(text, shared.value)]
                for text in texts_of(batch.column(1))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["doc_id", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>>"
    return map_batches(docs.select(id_col, text_col), run, schema)


def mask(text: str | None, field: Field) -> str | None:
    """The text with each span replaced by its kind, such as ``<email>``; overlapping spans become one."""
    if not text:
        return text
    out, at = [], 0
    for kind, start, end, _ in sorted(find_personal_data(text, field), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += text[at:start], f"<{kind}>"
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with personal data masked in the text; null texts stay null."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_field(docs, text_col))
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            masked = pa.array([mask(text, shared.value) for text in batch.column(at).to_pylist()], pa.string())
            yield batch.set_column(at, text_col, masked)

    return map_batches(docs, run, docs.schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    by_pattern = F.filter("spans", lambda s: s["by_pattern"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data(docs, fit_field(docs)).select(
        "doc_id", *map(count, KINDS), F.sha2(joined(by_pattern), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
