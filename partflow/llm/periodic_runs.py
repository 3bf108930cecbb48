"""Periodic runs in texts, found by online square detection over dyadic blocks.

The words of a text are appended one after another.  Whenever a block of 1, 2, 4, ...
words that starts at a multiple of its length is complete, a catcher is set up for it.
It compares the words appended from then on with its block: when the last words are the
same as the block, the distance between the two is the period of a possible square.
Squares of one period that follow each other without a gap merge into a run.

A catcher of ``size`` words watches the distances from ``2 * size - 1`` to ``4 * size - 2``
and then retires.  The first half of a square with such a period always holds a whole block
of that size, so none is missed, and each appended word meets two catchers of each size.
Catchers of one size do not depend on each other, so they advance together, as rows of one
array; a text of n words takes on the order of n log n steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from partflow.llm.near_duplicates import mix
from partflow.llm.texts import map_batches

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _caught(windows: np.ndarray, size: int, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and distances at which ``blocks`` consecutive blocks of ``size`` words come again.

    ``windows[i]`` stands for the ``size`` words from position i on.  Of several
    consecutive starts only the first is returned.
    """
    heads = windows[::size]
    padded = np.append(windows, np.zeros(5 * size, np.uint64))
    watched = np.lib.stride_tricks.as_strided(
        padded[2 * size - 1 :], (len(heads), 2 * size), (size * padded.itemsize, padded.itemsize), writeable=False
    )
    again, length = watched == heads[:, None], 1
    while length < blocks and len(again):
        step = min(length, blocks - length)
        again = again[step:] & again[:-step]
        length += step
    first = again.copy()
    first[1:] &= ~again[:-1]
    block, distance = np.nonzero(first)
    order = np.argsort(distance, kind="stable")
    return block[order] * size, distance[order] + 2 * size - 1


def _same_until(words: np.ndarray, start: int, period: int) -> int:
    """The first position from ``start`` on whose word is not repeated ``period`` words later."""
    step = 64
    while True:
        later = words[start + period : start + period + step]
        differ = np.flatnonzero(words[start : start + len(later)] != later)
        if len(differ):
            return start + int(differ[0])
        start += len(later)
        if len(later) < step:
            return start
        step *= 2


def find_runs(words: np.ndarray, longest: int, periods: int, least: int) -> np.ndarray:
    """``start, length, period`` of the runs in ``words`` (whole numbers that stand for words), by start and period.

    A run is a stretch with smallest period q and at least ``max(least, periods * q)`` words
    that cannot be extended; no run is longer than ``longest``.
    """
    size, windows = 1, mix(words.astype(np.uint64) + _FACTOR)
    found: dict[tuple[int, int], int] = {}
    while periods * (2 * size - 1) <= longest and len(windows):
        distances = np.arange(2 * size - 1, 4 * size - 1)
        repeated = np.maximum(least, periods * distances) - distances
        blocks = int(((repeated - size + 1) // size).min())
        blocks = max(1, blocks)
        starts, distances = _caught(windows, size, blocks)
        if found and len(starts):
            # what lies in a run of a shorter period is a multiple of that period
            known = sorted((start, end) for (start, end), period in found.items() if period <= blocks * size)
            if known:
                begins, ends = np.array(known).T
                ends = np.append(-1, np.maximum.accumulate(ends))
                new = ends[np.searchsorted(begins, starts, "right")] < starts + blocks * size + distances
                starts, distances = starts[new], distances[new]
        for start, period in zip(starts.tolist(), distances.tolist(), strict=True):
            before = max(0, start - size)
            differ = np.flatnonzero(words[before:start] != words[before + period : start + period])
            end = _same_until(words, start + blocks * size, period) + period
            start = before + int(differ[-1]) + 1 if len(differ) else before
            if end - start >= max(least, periods * period):
                found.setdefault((start, end), period)
        windows = mix(windows[:-size] * _FACTOR + windows[size:])
        size *= 2
    rows = sorted((start, period, end - start) for (start, end), period in found.items())
    return np.array(rows, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, without those that a run repeats after its first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def _runs_of_texts(periods: int, least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # bytes.split() parts words at the ASCII blanks only
            texts = [(text or b"").split() for text in batch.column(1).cast(pa.binary()).to_pylist()]
            numbers: dict[bytes | int, int] = {}
            fresh, ids = count(), []
            for place, words in enumerate(texts):
                ids += map(numbers.setdefault, words, fresh)
                ids.append(numbers.setdefault(place, next(fresh)))  # a word of its own ends each text
            lengths = np.array([len(words) for words in texts])
            begins = np.append(0, np.cumsum(lengths + 1))
            runs = find_runs(np.array(ids, np.int64), int(lengths.max(initial=0)), periods, least)
            owner = np.searchsorted(begins, runs[:, 0], "right") - 1
            runs[:, 0] -= begins[owner]
            of_text: list[list[tuple[int, int, int]]] = [[] for _ in texts]
            for place, run in zip(owner.tolist(), runs.tolist(), strict=True):
                of_text[place].append(tuple(run))
            kept = [_collapse(words, own) for words, own in zip(texts, of_text, strict=True)]
            names = ("start", "length", "period")
            listed = [[dict(zip(names, run, strict=True)) for run in own] for own in of_text]
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in names]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths), pa.array(listed, kind), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "collapsed"],
            )

    return find


def periodic_runs(
    docs: DataFrame, periods: int = 3, least: int = 24, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs``.

    Words are separated by ASCII blanks and compared exactly.  ``runs`` lists all stretches
    of at least ``least`` words that repeat their smallest period ``periods`` times or more
    (two at least) and that no neighbouring word extends, by start and period; ``start``
    counts words from 0.  ``collapsed`` is the text with one period of each run, its words
    joined by single spaces.

    Null, empty and blank texts have no words and no runs.  Repeated rows are answered
    one by one, other columns are ignored, and an empty table gives an empty result.
    """
    if periods < 2:
        raise ValueError("a run repeats its period at least twice")
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        docs.select(id_col, text_col),
        _runs_of_texts(periods, least),
        f"doc_id {kind}, n_words bigint, runs {RUNS}, collapsed string",
    )
