"""Boosted regression trees, grown from histograms that Spark sums.

Training rows are binned once and kept in blocks.  A block stores only the cells outside their
column's most frequent bin, so missing values cost neither memory nor time: once by column, to follow
splits, and once by row, to count the rows of chosen nodes only.  For each level of a tree, every task
counts its blocks' rows and sums their targets by node, column and bin.  The number of these sums depends
on the columns and nodes, not on the rows, and the best splits follow from them.

A pass over the blocks has as many tasks as their cells are worth, at most one for each core, so
neither the start of tasks nor the exchange of sums grows with the rows.

Row sums are kept exact: targets are rounded to a fixed binary fraction, so trees do not
depend on the order in which sums arrive.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterable, Iterator
from copy import copy
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows whose values decide where columns are cut into bins.
SAMPLE = 10_000
BLOCK_ROWS = 60_000
#: Cells of a block, stored or not, at most.
BLOCK_CELLS = 24_000_000
#: Stored cells for which another task in each pass is worth its start.
TASK_CELLS = 2_000_000
#: Rows that are counted at a time, so that their cells stay in the processor's cache.
COUNTED = 2_000
#: Sums that travel together.
PIECE = 250_000
#: Trees that are applied anew in each pass before the blocks are stored with their margins.
RECENT = 5
FRACTION = 2.0**28
#: Sums that are added up without a shuffle, as this takes less time than another stage.
DIRECT = 6_000_000


@dataclass
class Tree:
    """Nodes by number.  A leaf leads to itself."""

    column: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)
    children: list[tuple[int, int]] = field(default_factory=list)
    value: list[float] = field(default_factory=list)
    rows: list[float] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)
    depth: int = 0

    def add(self, rows: float, value: float) -> int:
        node = len(self.column)
        for values, new in ((self.column, -1), (self.cut, 0), (self.children, (node, node)), (self.value, value), (self.rows, rows), (self.gain, 0.0)):
            values.append(new)
        return node


@dataclass
class Block:
    number: int
    kept: bytes  # the other columns, as an Arrow stream
    labels: np.ndarray
    trains: np.ndarray
    starts: np.ndarray  # where each column's cells begin
    rows: np.ndarray
    bins: np.ndarray
    row_starts: np.ndarray  # where each row's codes begin
    codes: np.ndarray  # the same cells by row, as column * bins + bin
    margins: np.ndarray  # after the last round, and after earlier ones that are to be remembered
    part: int = 0  # the partition in which the block was packed

    def column(self, i: int, usual: int) -> np.ndarray:
        out = np.full(len(self.labels), usual, np.uint8)
        cells = slice(self.starts[i], self.starts[i + 1])
        out[self.rows[cells]] = self.bins[cells]
        return out


def cuts_of(values: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most - 1`` thresholds for bins of similar size; a frequent value fills one bin, not several."""
    found, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    if len(found) > most:
        # bins get equal shares of what is left after each frequent value took its own
        share = np.minimum(counts, counts.sum() / most)
        place = np.minimum((np.cumsum(share) - share / 2) / share.sum() * most, most - 1).astype(int)
        last = np.flatnonzero(np.diff(place))
    else:
        last = np.arange(len(found) - 1)
    with np.errstate(invalid="ignore"):
        middle = found[last] + (found[last + 1] - found[last]) / 2
    return np.where(np.isfinite(middle), middle, found[last])


def _matrix(cells) -> np.ndarray:
    return cells.flatten().to_numpy(zero_copy_only=False).reshape(len(cells), -1)


def _width(cuts: list[np.ndarray]) -> int:
    """Bins of the column that has most."""
    return max(len(c) for c in cuts) + 1


def _blocks(cuts: list[np.ndarray], usual: np.ndarray, start: float):
    """Packs Arrow batches of ``_label, _trains, _features`` and other columns into blocks."""
    most = max(1, min(BLOCK_ROWS, BLOCK_CELLS // len(cuts)))
    offsets = np.arange(len(cuts), dtype=np.min_scalar_type(len(cuts) * _width(cuts))) * _width(cuts)

    def packed(batches: list[pa.RecordBatch], bins: list[np.ndarray], number: int) -> pa.RecordBatch:
        table, cells = pa.Table.from_batches(batches), np.concatenate(bins, axis=1)
        stored = cells != usual[:, None]
        columns, rows = np.nonzero(stored)
        by_row = np.ascontiguousarray(stored.T)
        kept = pa.BufferOutputStream()
        rest = table.drop_columns(["_label", "_trains"])
        with pa.ipc.new_stream(kept, rest.schema) as stream:
            stream.write_table(rest)
        block = Block(
            number, kept.getvalue().to_pybytes(), table["_label"].to_numpy().astype(np.float32), table["_trains"].to_numpy().astype(bool),
            np.searchsorted(columns, np.arange(len(cuts) + 1)), rows.astype(np.uint16), cells[stored],
            np.concatenate([[0], np.cumsum(by_row.sum(1))]), (cells.T + offsets)[by_row], np.full((1, table.num_rows), start))
        return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block)], pa.binary())], ["block"])

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, bins, rows, number = [], [], 0, 0
        for whole in batches:
            for at in range(0, whole.num_rows, most):
                batch = whole.slice(at, most)
                if waiting and rows + batch.num_rows > most:
                    yield packed(waiting, bins, number)
                    waiting, bins, rows, number = [], [], 0, number + 1
                values = np.ascontiguousarray(_matrix(batch["_features"]).T)
                bins.append(np.stack([np.searchsorted(c, v).astype(np.uint8) for c, v in zip(cuts, values, strict=True)]))
                waiting.append(batch.drop_columns(["_features"]))
                rows += batch.num_rows
        if rows:
            yield packed(waiting, bins, number)

    return pack


def leaves(block: Block, trees: list[Tree], usual: np.ndarray) -> list[np.ndarray]:
    """The node of each tree in which each row ends."""
    size = len(block.labels)
    used = sorted({c for tree in trees for c in tree.column} - {-1})
    table = np.concatenate([block.column(i, usual[i]) for i in used]) if used else None
    place, each, ends = {c: i * size for i, c in enumerate(used)}, np.arange(size), []
    for tree in trees:
        node = np.zeros(size, np.intp)
        offset, cut = np.array([place.get(c, 0) for c in tree.column]), np.array(tree.cut)
        children = np.array(tree.children).ravel()
        for _ in range(tree.depth):
            node = children[2 * node + (table[offset[node] + each] > cut[node])]
        ends.append(node)
    return ends


def add_counts(block: Block, node: np.ndarray, quantities: list, sums: np.ndarray) -> None:
    """Adds the rows of each node below ``len(sums)`` to ``sums`` by (node, quantity, cell), the last cell being the total.

    ``None`` among the quantities stands for the number of rows.
    """
    size = sums.shape[2] - 1
    order = np.argsort(node, kind="stable")
    order = order[: np.searchsorted(node[order], len(sums))]
    for at in range(0, len(order), COUNTED):
        rows = order[at : at + COUNTED]
        first, last = node[rows[0]], node[rows[-1]] + 1
        begin = block.row_starts[rows]
        cells = block.row_starts[rows + 1] - begin
        ends = np.cumsum(cells)
        code = block.codes[np.arange(ends[-1]) + np.repeat(begin - ends + cells, cells)].astype(np.intp)
        if last - first > 1:
            code += np.repeat((node[rows] - first) * size, cells)
        for q, values in enumerate(quantities):
            found = np.bincount(code, None if values is None else np.repeat(values[rows], cells), (last - first) * size)
            sums[first:last, q, :-1] += found.reshape(-1, size)
            sums[first:last, q, -1] += np.bincount(node[rows] - first, None if values is None else values[rows], last - first)


def best_split(sums: np.ndarray, usual: np.ndarray, offered: np.ndarray, least: int) -> tuple:
    """``gain, column, bin, total, left`` of a node, from its sums by (quantity, cell).

    The quantities are rows, targets and, if rows have weights, weights.  The last cell holds the node's total.
    """
    total, cells = sums[:, -1], sums[:, :-1].reshape(len(sums), len(usual), -1).copy()
    cells[:, np.arange(len(usual)), usual] += total[:, None] - cells.sum(-1)
    left = np.cumsum(cells, axis=-1)[..., :-1]
    right = total[:, None, None] - left
    weight = 2 if len(sums) > 2 else 0
    fits = (left[0] >= least) & (right[0] >= least) & offered[:, None]
    if not fits.any():
        return -1.0, 0, 0, total, total
    gain = np.full(fits.shape, -1.0)
    gain[fits] = left[1][fits] ** 2 / left[weight][fits] + right[1][fits] ** 2 / right[weight][fits] - total[1] ** 2 / total[weight]
    column, cut = np.unravel_index(np.argmax(gain), gain.shape)
    return float(gain[column, cut]), int(column), int(cut), total, left[:, column, cut]


class Boosting:
    """Boosted trees over ``vec (label, features, ...)``, trained on the rows for which ``trains`` holds.

    Without ``newton`` every tree fits the gradient of the logistic loss for labels of -1 and 1, and the
    first fits these labels themselves, as in MLlib's ``GBTClassifier``.  With it, leaves hold Newton
    steps from the log-odds ``start``.
    """

    def __init__(self, vec: DataFrame, p, trains: Column | None = None, newton: bool = False, start: float = 0.0) -> None:
        self.p, self.newton, self.trees = p, newton, []
        self.spark = vec.sparkSession
        trains = F.lit(True) if trains is None else F.coalesce(trains, F.lit(False))
        kept = [c for c in vec.columns if c != "features"]
        rows = vec.select(*kept, F.col("label").alias("_label"), trains.alias("_trains"), vector_to_array("features").alias("_features"))
        learned = rows.where("_trains").select("_features")
        count = learned.count()
        if not count:
            raise ValueError("no rows to train on")
        # a little more than the sample, so that few rows are taken whole
        share = min(1.0, max(SAMPLE, p.max_bins**2) / count)
        sample = _matrix((learned if share == 1 else learned.sample(share, p.seed)).toArrow()["_features"].combine_chunks())
        self.cuts = [cuts_of(v, min(p.max_bins, 256)) for v in sample.T]
        self.usual = np.array([np.bincount(np.searchsorted(c, v)).argmax() for c, v in zip(self.cuts, sample.T, strict=True)], np.uint8)
        self.kept = T.StructType([f for f in vec.schema if f.name != "features"])
        packed = rows.mapInArrow(_blocks(self.cuts, self.usual, start), "block binary")
        read = lambda part, rows: (replace(pickle.loads(r[0]), part=part) for r in rows)
        first = packed.rdd.mapPartitionsWithIndex(read).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        # packed by all tasks before fewer of them pass over the blocks
        tasks = math.ceil(first.map(lambda b: len(b.codes)).sum() / TASK_CELLS)
        self.blocks = first.coalesce(max(1, min(tasks, self.spark.sparkContext.defaultParallelism)))
        self._recent: list[tuple[Tree, float]] = []
        self._stored, self._old = first, []

    def again(self, p) -> "Boosting":
        """An untrained model with other settings over the same packed rows, which stay until this one is released."""
        if self.trees or (p.seed, p.max_bins) != (self.p.seed, self.p.max_bins):
            raise ValueError("rows can be shared before training, by models with the same seed and bins")
        other = copy(self)
        other.p, other.trees, other._recent, other._stored, other._old = p, [], [], None, []
        return other

    def grow(self, rounds: int, remember: bool = False) -> "Boosting":
        """Adds ``rounds`` trees; ``margins`` can then be read for them if they are to be remembered."""
        self._since = len(self.trees) if remember else None
        for _ in range(rounds):
            if len(self._recent) == RECENT:
                self._store()
            tree = self._tree()
            self.trees.append(tree)
            self._recent.append((tree, self.weight(len(self.trees) - 1)))
        return self

    def weight(self, number: int) -> float:
        return 1.0 if number == 0 and not self.newton else self.p.eta

    def margins(self, rounds: int) -> DataFrame:
        """All rows without their features, and ``_margins`` after each of the last ``rounds`` rounds."""
        self._store()
        schema = T.StructType([*self.kept, T.StructField("_margins", T.ArrayType(T.DoubleType()))])

        def unpack(batches):
            for batch in batches:
                for kept, margins in zip(batch["kept"], batch["margins"], strict=True):
                    table = pa.ipc.open_stream(kept.as_py()).read_all().combine_chunks()
                    values = np.frombuffer(margins.as_py()).reshape(table.num_rows, rounds)
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, rounds), pa.int32()), pa.array(values.ravel()))
                    yield from table.append_column("_margins", lists).to_batches()

        rows = self.blocks.map(lambda b: (b.kept, b.margins[-rounds:].T.tobytes()))
        return self.spark.createDataFrame(rows, "kept binary, margins binary").mapInArrow(unpack, schema)

    def _store(self) -> None:
        if not self._recent:
            return
        recent, usual = self._recent, self.usual
        keep = 1 if self._since is None else len(self.trees) - self._since

        def add(block: Block) -> Block:
            margins = [block.margins[-1]]
            for (tree, weight), node in zip(recent, leaves(block, [tree for tree, _ in recent], usual), strict=True):
                margins.append(margins[-1] + weight * np.array(tree.value)[node])
            return replace(block, margins=np.concatenate([block.margins, margins[1:]])[-keep:])

        if self._stored:
            self._old.append(self._stored)
        self.blocks = self._stored = self.blocks.map(add).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._recent = []

    def release(self) -> None:
        for blocks in (*self._old, self._stored):
            if blocks:
                blocks.unpersist()

    def _tree(self) -> Tree:
        p, tree, number, columns = self.p, Tree(), len(self.trees), len(self.usual)
        value = lambda s: float(s[1] / s[-1 if self.newton else 0]) if s[0] else 0.0
        live, sums = [0], self._sums(tree, [0])
        for depth in range(p.max_depth):
            smaller = []
            for node in live:
                gain, column, cut, total, left = best_split(sums[node], self.usual, _offered(p, number, node, columns), max(1, p.min_child_weight))
                if not tree.column:
                    tree.add(total[0], value(total))
                if gain > 1e-12 * max(1.0, total[0]):
                    tree.column[node], tree.cut[node], tree.gain[node] = column, cut, gain / total[0]
                    tree.children[node] = pair = tuple(tree.add(s[0], value(s)) for s in (left, total - left))
                    tree.depth = depth + 1
                    if max(tree.rows[n] for n in pair) >= 2 * p.min_child_weight:
                        smaller.append((node, *sorted(pair, key=lambda n: tree.rows[n])))
            if not smaller or depth + 1 == p.max_depth:
                break
            # only the smaller child is counted; the other one has the rest
            counted = self._sums(tree, [few for _, few, _ in smaller])
            sums = counted | {many: sums[node] - counted[few] for node, few, many in smaller}
            live = sorted(n for n in sums if tree.rows[n] >= 2 * p.min_child_weight)
        return tree

    def _sums(self, tree: Tree, live: list[int]) -> dict[int, np.ndarray]:
        """Sums by (quantity, cell) of each node in ``live``: a cell for each column and bin, and one for the total."""
        p, newton, usual, recent, number = self.p, self.newton, self.usual, self._recent, len(self.trees)
        quantities, cells = 3 if newton else 2, len(usual) * _width(self.cuts) + 1
        index = np.full(max(len(tree.column), 1), len(live))
        index[live] = np.arange(len(live))

        def count(blocks: Iterable[Block]) -> Iterator[tuple[int, np.ndarray]]:
            sums = np.zeros((len(live), quantities, cells))
            for block in blocks:
                margin = block.margins[-1]
                *before, now = leaves(block, [*(one for one, _ in recent), tree], usual)
                for (one, weight), node in zip(recent, before, strict=True):
                    margin = margin + weight * np.array(one.value)[node]
                drawn = np.random.default_rng([p.seed, number, block.part, block.number]).random(len(margin)) < p.subsample
                if newton:
                    chance = 0.5 * (1 + np.tanh(margin / 2))
                    values = [block.labels - chance, np.maximum(chance * (1 - chance), 2 / FRACTION)]
                else:
                    sign = 2.0 * block.labels - 1
                    values = [sign if number == 0 else 2 * sign * (1 - np.tanh(sign * margin))]
                values = [None, *(np.round(v * FRACTION) / FRACTION for v in values)]
                add_counts(block, np.where(drawn & block.trains, index[now], len(live)), values, sums)
            flat = sums.ravel()
            yield from ((at, flat[at : at + PIECE]) for at in range(0, len(flat), PIECE))

        found, tasks = self.blocks.mapPartitions(count), self.blocks.getNumPartitions()
        sums = np.zeros(len(live) * quantities * cells)
        if tasks * len(sums) > DIRECT:
            found = found.reduceByKey(np.add, min(math.ceil(len(sums) / PIECE), tasks))
        for at, piece in found.collect():
            sums[at : at + len(piece)] += piece
        while self._old:
            self._old.pop().unpersist()
        return dict(zip(live, sums.reshape(len(live), quantities, cells), strict=True))


def _offered(p, number: int, node: int, columns: int) -> np.ndarray:
    """The columns that a node may split on: a share drawn for each node."""
    if p.colsample >= 1:
        return np.ones(columns, bool)
    order = np.random.default_rng([p.seed, number, node]).permutation(columns)
    return order < np.ceil(p.colsample * columns)
