"""Exact search for the largest inner products, with bounds that skip most of the work.

Vectors are visited by descending length.  A rotation (from the singular value
decomposition of a sample) moves most of a vector's length into its first
components, so a short partial product plus the Cauchy-Schwarz bound of the rest
shows which products can still enter a query's results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partflow.llm.texts import read_table, stored

#: Queries of one block, candidates of one cell, and candidates that are compared at once.
BLOCK, CELL, STEP = 2048, 16_384, 1024
#: Rows that the rotation is fitted on. Any rotation gives the same results.
ROTATION_ROWS = 10_000


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(column), width))
    place = np.repeat(np.arange(len(column)), lengths)
    rows[place, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return rows


def top_products(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, rotation: np.ndarray, head: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's best rows: by descending score, then ascending id; unused places have -inf."""
    by_length = np.lexsort((ids, -np.einsum("ij,ij->i", rows, rows)))
    rows, ids = rows[by_length], ids[by_length]
    turned_q, turned = queries @ rotation, rows @ rotation
    rest_q, rest = np.linalg.norm(turned_q[:, head:], axis=1), np.linalg.norm(turned[:, head:], axis=1)
    length_q, length = np.linalg.norm(queries, axis=1), np.linalg.norm(rows, axis=1)
    best = np.full((len(queries), k), -np.inf)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    for start in range(0, len(rows), STEP):
        # the sums are rounded, so bounds get a little more room
        open_q = np.flatnonzero(length_q * length[start] * (1 + 1e-9) + 1e-6 >= best[:, -1])
        if not len(open_q):
            break
        part = slice(start, start + STEP)
        bound = turned_q[open_q, :head] @ turned[part, :head].T + np.outer(rest_q[open_q], rest[part])
        room = 1e-9 * np.outer(length_q[open_q], length[part]) + 1e-6
        able = bound + room >= best[open_q, -1:]
        left, right = np.flatnonzero(able.any(1)), np.flatnonzero(able.any(0))
        if not len(left):
            continue
        left = open_q[left]
        right = right[np.argsort(ids[part][right], kind="stable")]
        scores = queries[left] @ rows[part][right].T
        found = ids[part][right]
        scores[found[None, :] == query_ids[left][:, None]] = -np.inf
        scores = np.concatenate([best[left], scores], axis=1)
        names = np.concatenate([best_ids[left], np.broadcast_to(found, (len(left), len(found)))], axis=1)
        at = np.arange(len(left))
        for place in range(k):
            top = scores.max(1)
            chosen = np.where(scores == top[:, None], names, np.iinfo(np.int64).max).argmin(1)
            best[left, place], best_ids[left, place] = top, names[at, chosen]
            scores[at, chosen] = -np.inf
            names[at, chosen] = np.iinfo(np.int64).max
    return best, best_ids


def search(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` for ``vectors (id bigint, vector array<bigint>)``.

    Each query row gets the ``k`` other rows with the highest inner product, ties by
    smaller id, or all of them if there are fewer.  Shorter vectors count as ending in
    zeros.  Blocks of queries meet cells of rows, both of fixed size; each pair
    returns ``k`` rows per query, of which the best are kept.  Products are exact
    up to 2**53.
    """
    vectors = stored(vectors.select("id", "vector", is_query.alias("is_query")), "vectors")
    n, n_queries, width = vectors.agg(
        F.count(F.lit(1)), F.count_if("is_query"), F.coalesce(F.max(F.size("vector")), F.lit(0))
    ).first()
    width, blocks, cells = max(1, width), max(1, -(-n_queries // BLOCK)), max(1, -(-n // CELL))
    draw = F.pmod(F.xxhash64("id", F.lit("rotation")), F.lit(1 << 30))
    sample = vectors.where(draw < int((1 << 30) * min(1.0, ROTATION_ROWS / max(1, n)))).select("vector").toArrow()
    rows = matrix(sample["vector"].combine_chunks(), width)
    rotation = np.linalg.svd(rows.T @ rows)[0]
    head = max(1, width // 4)

    def cell(numbers: Column | str, count: int) -> Column:
        return F.pmod(F.xxhash64(numbers), F.lit(count)).cast("int")

    asked = vectors.where("is_query").select(
        "id", "vector", cell("id", blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("cell")
    )
    offered = vectors.select(
        "id", "vector", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), cell("id", cells).alias("cell")
    )

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        query_ids, ids = (t["id"].to_numpy() for t in (left, right))
        if len(query_ids) and len(ids):
            queries, rows = (matrix(t["vector"].combine_chunks(), width) for t in (left, right))
            best, best_ids = top_products(queries, query_ids, rows, ids, k, rotation, head)
        else:
            best, best_ids = np.empty((0, k)), np.empty((0, k), np.int64)
            query_ids = query_ids[:0]
        real = np.isfinite(best)
        return pa.table(
            {"query_id": np.repeat(query_ids, k)[real.ravel()], "vec_id": best_ids[real], "score": best[real].astype(np.int64)}
        )

    found = asked.groupBy("block", "cell").cogroup(offered.groupBy("block", "cell")).applyInArrow(
        compare, "query_id bigint, vec_id bigint, score bigint"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def usable(vector: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, odd)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding, the 5 others with the largest inner product of 1/256 steps."""
    table = read_table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return search(table.select(F.col("vec_id").alias("id"), steps.alias("vector")), F.col("id") % 50 == 0)
