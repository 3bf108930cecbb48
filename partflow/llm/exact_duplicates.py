"""Exact duplicates with a split between very frequent texts and all others.

A Misra-Gries summary (Spark's ``approx_top_k``) names the digests that may be
frequent.  Their exact counts and winners are then computed; that table has a
fixed maximum size, so it is broadcast and settles those rows without a
shuffle.  The remaining groups are small and are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partflow.llm.texts import read_table, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent: int = 1_000,
    tracked: int = 20_000,
) -> DataFrame:
    """One row per document: its group of equal texts and the document that stays.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  The largest id of a group stays.  ``frequent`` bounds the broadcast
    table and ``tracked`` the counters of the Misra-Gries summary.  Returns
    ``doc_id, keep_id, group_size, kept, digest`` (SHA-256, binary); other
    input columns are ignored.  Rows without an id stay only if no row of their
    group has one.  An empty table gives an empty result.
    """
    folded = F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER)
    keyed = stored(
        docs.select(F.col(id_col).alias("doc_id"), F.unhex(F.sha2(folded, 256)).alias("digest")),
        "exact-duplicates",
    ).withColumn("short", F.xxhash64("digest"))

    candidates = keyed.select(
        F.explode(F.expr(f"approx_top_k(short, {frequent}, {tracked})")).alias("top")
    ).select(F.col("top.item").alias("short"))
    winner = [F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")]
    winners = stored(
        keyed.join(F.broadcast(candidates), "short").groupBy("digest").agg(*winner).where("group_size > 1"),
        "frequent-texts",
    )

    group = Window.partitionBy("digest")
    rest = keyed.join(F.broadcast(winners), "digest", "left_anti").select(
        "doc_id",
        F.max("doc_id").over(group).alias("keep_id"),
        F.count(F.lit(1)).over(group).alias("group_size"),
        "digest",
    )
    settled = keyed.join(F.broadcast(winners), "digest").select("doc_id", "keep_id", "group_size", "digest")
    return settled.unionByName(rest).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns."""
    dropped = exact_duplicates(docs, id_col, text_col).where("not kept").select(F.col("doc_id").alias("_dropped"))
    # hashing the few dropped ids spares sorting whole texts
    return docs.join(dropped.hint("shuffle_hash"), F.col(id_col) == F.col("_dropped"), "left_anti")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
