"""Shards of equal row counts that keep linked documents together.

Balanced label propagation: every document starts in a shard of its own choice.
Groups of linked documents then move to the shard where most of their members
are, as far as the quotas of the shards allow.  Unlinked documents fill the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partflow.llm.texts import read_table, stored
from partflow.session import shuffle_partitions

#: Parts in which a shard takes the groups that ask for it.
LOTS = 256


def _draw(*columns: str | Column) -> Column:
    """A number from 0 to 1 that depends on the columns' values only."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _chosen(table: dict[int, float], key: str | Column) -> Column:
    """The value of a table with one entry per shard."""
    return F.element_at(F.array(*(F.lit(float(table[s])) for s in range(len(table)))), F.col(key) + 1)


def propagate_labels(linked: DataFrame, shards: int, quota: int, rounds: int = 4) -> DataFrame:
    """``link, part, shard, whole`` of the groups in ``linked (id, link, part, shard)``.

    Groups of more than 1/32 of a quota are few, at most 32 for each shard; they take the
    emptiest shards first, the largest before the others.  Those that fit no shard whole take
    what is left of one.  In each round every other group asks for the shard that holds most of
    its members, weighted by free room.  If a shard is asked for more than its room, some of
    the groups wait.  Groups that still wait after the last round go wherever they fit, and only
    those that fit nowhere are missing in the result.
    """
    spread = stored(linked.groupBy("link", "part", "shard").agg(F.count(F.lit(1)).alias("n")), "link-shards")
    size = spread.groupBy("link", "part").agg(F.sum("n").alias("n"))
    room = dict.fromkeys(range(shards), quota)
    placed = []
    for row in size.where(F.col("n") > quota / 32).orderBy(F.desc("n"), "link", "part").collect():
        target = max(room, key=room.get)
        placed.append((row["link"], row["part"], target, row["n"] <= room[target]))
        room[target] = max(0, room[target] - row["n"])
    schema = "link long, part int, shard int, whole boolean"
    settled = [linked.sparkSession.createDataFrame(placed, schema)]
    waiting = stored(spread.join(F.broadcast(settled[0]), ["link", "part"], "left_anti"), "link-shards")
    for turn in range(rounds):
        wish = F.struct(F.col("n") * _chosen(room, "shard"), _draw("link", "shard"), "shard")
        lot = F.floor(_draw("link", "part", F.lit(turn)) * LOTS).cast("int")
        asked = stored(
            waiting.groupBy("link", "part").agg(F.max(wish).alias("wish"), F.sum("n").alias("n")).select(
                "link", "part", "n", F.col("wish.shard").alias("shard"), lot.alias("lot")
            ),
            "link-wishes",
        )
        # each shard takes lots of groups in order, as long as they fit
        taken, full = dict.fromkeys(room, LOTS), set()
        for r in sorted(asked.groupBy("shard", "lot").agg(F.sum("n").alias("n")).collect()):
            if r["shard"] in full:
                continue
            if r["n"] > room[r["shard"]]:
                full.add(r["shard"])
                taken[r["shard"]] = r["lot"]
            else:
                room[r["shard"]] -= r["n"]
        moves = asked.where(F.col("lot") < _chosen(taken, "shard"))
        settled.append(moves.select("link", "part", "shard", F.lit(True).alias("whole")))
        if not full:
            break
        waiting = stored(waiting.join(moves.select("link", "part"), ["link", "part"], "left_anti"), "link-shards")
    else:
        settled.append(_fitted(waiting.groupBy("link", "part").agg(F.sum("n").alias("n")), room))
    return reduce(DataFrame.unionByName, settled)


def _fitted(groups: DataFrame, room: dict[int, int]) -> DataFrame:
    """``link, part, shard, whole`` of the ``groups (link, part, n)`` that fit into any shard's ``room``, large ones first.

    Groups of one size are alike, so the places are dealt by size and by a group's number within its size.
    """
    cell = F.pmod(F.xxhash64("link", "part"), F.lit(shuffle_partitions(groups.sparkSession)))
    groups = stored(groups.withColumn("cell", cell), "waiting-links")
    counts = stored(groups.groupBy("n", "cell").agg(F.count(F.lit(1)).alias("groups")), "waiting-sizes")
    room, places = dict(room), []
    for row in counts.groupBy("n").agg(F.sum("groups").alias("groups")).orderBy(F.desc("n")).collect():
        first = 0
        for shard in sorted(room, key=room.get, reverse=True):
            fit = min(row["groups"] - first, room[shard] // row["n"])
            if fit <= 0:
                break
            places.append((row["n"], first, first + fit, shard))
            first += fit
            room[shard] -= fit * row["n"]
    before = Window.partitionBy("n").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("n", "cell", F.coalesce(F.sum("groups").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("n", "cell").orderBy("link", "part")) - 1
    numbered = groups.withColumn("number", number).join(offsets, ["n", "cell"]).withColumn("number", F.col("number") + F.col("offset"))
    table = groups.sparkSession.createDataFrame(places, "n long, first long, end long, shard int")
    here = (numbered["n"] == table["n"]) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end"))
    return numbered.join(F.broadcast(table), here).select("link", "part", "shard", F.lit(True).alias("whole"))


def balanced_shards(rows: DataFrame, shards: int) -> DataFrame:
    """Adds ``shard`` and ``slot`` to ``rows (id, link, ...)``; rows with equal links belong together.

    Shards differ by one row at most, and the slots of a shard run from 0 without
    gaps.  A link that more rows share than fit one shard is split into parts.
    What is over a shard's quota after label propagation goes to shards with free
    slots, unlinked rows first; a group that fits a shard is never cut.  An empty table gives an empty result.
    """
    groups = stored(rows.groupBy("link").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "links")
    total = rows.count()
    quotas = {s: total // shards + (s < total % shards) for s in range(shards)}
    quota = max(1, total // shards)
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / quota)).cast("int")
    start = F.pmod(F.xxhash64("id", F.lit("start")), F.lit(shards)).cast("int")
    started = stored(
        rows.join(groups, "link", "left").select(*rows.columns, F.coalesce(part, F.lit(0)).alias("part"),
                                                 start.alias("start"), F.col("n").isNotNull().alias("linked")),
        "shard-starts",
    )
    homes = stored(
        propagate_labels(started.where("linked").withColumn("shard", F.col("start")), shards, quota), "link-homes"
    )
    # places within a shard: whole groups first, then those that fit no shard, then the rest; by cells of bounded size
    cells = shuffle_partitions(rows.sparkSession)
    wanted = stored(
        started.join(homes, ["link", "part"], "left").select(
            *rows.columns,
            F.coalesce("shard", "start").alias("shard"),
            (F.when(F.col("whole"), 0).when(~F.col("whole"), cells).otherwise(2 * cells)
             + F.pmod(F.xxhash64("id"), F.lit(cells))).alias("cell"),
        ),
        "wanted-shards",
    )
    counts = wanted.groupBy("shard", "cell").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    in_cell = Window.partitionBy("shard", "cell").orderBy("id")
    placed = wanted.withColumn("place", F.row_number().over(in_cell) - 1).join(F.broadcast(offsets), ["shard", "cell"])
    placed = placed.withColumn("place", F.col("place") + F.col("offset"))

    found = {s: 0 for s in range(shards)} | {r["shard"]: r["n"] for r in wanted.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
    over, free, over_before, targets = 0, 0, {}, []
    for s in range(shards):
        over_before[s] = over
        over += max(0, found[s] - quotas[s])
        if found[s] < quotas[s]:
            targets.append((free, s, found[s]))
            free += quotas[s] - found[s]
    surplus = F.col("place") - _chosen(quotas, "shard")
    queue = (_chosen(over_before, "shard") + surplus).cast("long")
    new_shard, new_slot = F.col("shard"), F.col("place").cast("long")
    for first, s, filled in targets:
        here = (surplus >= 0) & (queue >= first)
        new_shard = F.when(here, s).otherwise(new_shard)
        new_slot = F.when(here, queue - first + filled).otherwise(new_slot)
    return placed.select(*rows.columns, new_shard.cast("int").alias("new_shard"), new_slot.alias("slot")).withColumnRenamed(
        "new_shard", "shard"
    )


def shard_documents(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` of every document; equal texts are linked.

    ``size`` is the text's UTF-8 length plus 8; null has length 0 and counts as an
    empty text.  Other input columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("link"),
        ),
        "document-sizes",
    )
    return balanced_shards(rows, shards).withColumnRenamed("id", "doc_id").drop("link")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    return shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
