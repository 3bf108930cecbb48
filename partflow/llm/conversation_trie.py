"""The prefix trie of conversations: which of them begin with the same turns.

Each conversation gives one prefix for each of its turns.  A count-min sketch over all
prefixes screens them: its estimate is never too low, so a prefix with an estimate of one
belongs to a single conversation.  Such prefixes, the tails of the conversations, become
nodes where they stand.  Only prefixes that may be shared are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partflow.llm.texts import map_batches, stored

#: Counters in each of the sketch's two rows. Only one bit of a counter is kept, whether it exceeds
#: one, so the sketch takes 16 MB for each row, however many conversations there are.
CELLS = 1 << 27
#: Bits in one value of ``bitmap_construct_agg``.
_BITMAP = 32_768
#: Ids that differ only in so many last bits are joined to one string at a time.
_ID_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def _cell(key: Column, row: int, cells: int) -> Column:
    """The counter of a prefix in one row of the sketch; the rows follow each other."""
    return F.pmod(F.xxhash64(key, F.lit(row)), F.lit(cells)) + row * cells


def _crowded_cells(keys: DataFrame, cells: int) -> np.ndarray:
    """One bit for each counter: whether it counted more than one of the ``keys (key)``."""
    counted = (
        keys.select(F.explode(F.array(*(_cell(F.col("key"), row, cells) for row in (0, 1)))).alias("cell"))
        .groupBy("cell").count().where("count > 1")
    )
    maps = counted.groupBy((F.col("cell") / _BITMAP).cast("long").alias("part")).agg(
        F.bitmap_construct_agg((F.col("cell") % _BITMAP)).alias("bits")
    )
    sketch = np.zeros((-(-2 * cells // _BITMAP), _BITMAP // 8), np.uint8)
    for part, bits in maps.toLocalIterator():
        sketch[part] = np.frombuffer(bits, np.uint8)
    return sketch.ravel()


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row for each turn: the prefix that ends with it, as two 64-bit hashes, and the one before.

    A prefix hash combines the hashes of its turns and their places, so it is a running value.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    hashed = turns.select(
        "conv_id", "turn",
        F.xxhash64(F.lit(1), role, text).alias("turn_a"), F.xxhash64(F.lit(2), role, text).alias("turn_b"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "turn_a", "turn_b")
    so_far, whole = order.rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy("conv_id")
    placed = hashed.withColumn("depth", F.row_number().over(order).cast("long")).select(
        "*", *(F.xxhash64("depth", f"turn_{s}").alias(f"own_{s}") for s in "ab")
    )
    running = placed.select(
        "conv_id", "depth", "own_a", "own_b",
        F.bit_xor("own_a").over(so_far).alias("a"), F.bit_xor("own_b").over(so_far).alias("b"),
        (F.sum("words").over(so_far) - F.col("words")).alias("before"),
        F.count(F.lit(1)).over(whole).alias("n_turns"), F.sum("words").over(whole).alias("n_words"),
    )
    return running.select(
        "conv_id", "depth", F.struct("a", "b").alias("node"),
        F.struct(F.col("a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("b").bitwiseXOR(F.col("own_b")).alias("b")).alias("parent"),
        "before", "n_turns", "n_words",
    )


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, cells: int = CELLS
) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns (conv_id, turn, role, text)``, and where conversations end.

    A node of depth d stands for all conversations, its members, that begin with the same d
    turns; the root has depth 0 and no turn.  A missing role or text counts as empty.  Turns
    are ordered by ``turn``, missing numbers first; turns with equal numbers by their contents'
    hash.  ``conversations (conv_id)`` may name conversations without turns, which end in the root.

    The first table has one row for each node: ``node`` and ``parent`` (hashes that identify
    them), ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes of the subtree) and ``saved_words`` (words of
    the subtree's turns that need not be stored again for further members).  The second has
    ``node, conv_id`` for the conversations that end in a node that may have other members;
    all others end in a childless node of their own.

    A conversation that is its node's smallest member is so in all deeper nodes too.  So the
    first such depth of each conversation tells which of its words are saved, and sums over
    the members of a node answer for its whole subtree.  ``cells`` sets the size of the
    sketch, not the result.  Other columns are ignored.  Without any conversation both tables
    are empty.
    """
    spark = turns.sparkSession
    prefixes = stored(_prefixes(turns), "prefixes")
    sketch = spark.sparkContext.broadcast(_crowded_cells(prefixes.select(F.col("node.a").alias("key")), cells))

    @F.pandas_udf("boolean")
    def crowded(first: pd.Series, second: pd.Series) -> pd.Series:
        bits = sketch.value
        one, two = ((bits[c.to_numpy() >> 3] >> (c.to_numpy() & 7)) & 1 for c in (first, second))
        return pd.Series((one & two).astype(bool))

    def may_be_shared(prefix: str) -> Column:
        return crowded(*(_cell(F.col(f"{prefix}.a"), row, cells) for row in (0, 1)))

    screened = stored(
        prefixes.withColumns({"shared": may_be_shared("node"), "below_shared": may_be_shared("parent") | (F.col("depth") == 1)}),
        "screened-prefixes",
    )
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    none = F.lit(0).cast("long")
    members = screened.where("depth = 1").select(
        "conv_id", none.alias("depth"), root.alias("node"), F.lit(None).cast("struct<a: bigint, b: bigint>").alias("parent"),
        none.alias("before"), "n_turns", "n_words",
    )
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().join(members.select("conv_id"), "conv_id", "left_anti")
        members = members.unionByName(silent.select(
            "conv_id", *(F.lit(None).cast(members.schema[c].dataType).alias(c) if c == "parent" else
                         (root if c == "node" else none).alias(c) for c in members.columns[1:])
        ))
    possible = stored(members.unionByName(screened.where("shared").select(members.columns)), "shared-prefixes")
    single = screened.where("not shared")

    # where each conversation is its node's smallest member for the first time, and whether it leads to a leaf of its own
    ends_here = F.col("depth") == F.col("n_turns")
    led = possible.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("before").alias("before"),
        F.every(ends_here).alias("leaf"),
    )
    leads = led.select("conv_id", "depth", "before", "leaf").unionByName(
        single.where("below_shared").select("conv_id", "depth", "before", F.lit(True).alias("leaf"))
    ).groupBy("conv_id").agg(
        F.min("depth").alias("lead_depth"), F.min("before").alias("lead_before"), F.max("leaf").alias("leaf")
    )
    grouped = stored(
        possible.join(leads, "conv_id", "left").groupBy("node").agg(
            F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
            F.count(F.lit(1)).alias("n_convs"),
            F.count_if((F.col("depth") < F.col("n_turns")) & (F.col("depth") + 1 >= F.col("lead_depth"))).alias("n_children"),
            F.count_if("leaf").alias("n_leaves"),
            F.sum(F.greatest(F.coalesce("lead_before", "n_words") - F.col("before"), none)).alias("saved_words"),
        ),
        "shared-nodes",
    )

    def alone(rows: DataFrame) -> DataFrame:
        return rows.select(
            "node", "parent", "conv_id", "depth", F.lit(1).cast("long").alias("n_convs"),
            (F.col("depth") < F.col("n_turns")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
            none.alias("saved_words"),
        )

    columns = ["node", "conv_id", "depth", "parent", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words"]
    top = grouped.where("depth = 0").select("conv_id").first()
    parents = grouped.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = grouped.unionByName(alone(single.where("below_shared")))
    nodes = (
        below.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns)
        .unionByName(below.where("depth = 1").withColumn("parent_conv_id", F.lit(top and top[0]).cast("long")).select(columns))
        .unionByName(
            # a parent that was not grouped is this conversation's own
            below.where("depth > 1").join(parents, "parent", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "conv_id")).select(columns)
        )
        .unionByName(alone(single.where("not below_shared")).withColumn("parent_conv_id", F.col("conv_id")).select(columns))
    )
    return nodes, possible.where(ends_here).select("node", "conv_id")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for the consecutive rows of each node."""
    node, state = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (a, b) == node:
                state.update(b"," + ids.encode())
            else:
                if node is not None:
                    done.append((*node, state.hexdigest()))
                node, state = (a, b), hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(*node, state.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digests = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digests, pa.string())], ["a", "b", "digest"])


def ids_digest(ends: DataFrame) -> DataFrame:
    """``node, digest``: SHA-256, in lowercase hex, of each node's ``conv_id`` values in rising order, joined by commas.

    The ids reach the digest in pieces of bounded length, so no list of all ids is ever built.
    """
    pieces = ends.groupBy("node", F.shiftright("conv_id", _ID_BITS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    ordered = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node.a", "node.b", "ids")
    return map_batches(ordered, _digest, "a bigint, b bigint, digest string").select(F.struct("a", "b").alias("node"), "digest")
