"""Approximate nearest neighbours by a forest of hash strings.

Each tree gives a vector a string of bits: on which side of random planes it lies.  Sorted
by these strings, the vectors of one array are the leaves of a prefix tree.  A query descends
to the longest prefix that it shares with any vector, whatever its length, and then ascends in
all trees at once: at every step one bit less must agree, and more vectors become candidates.

The ascent ends when a vector as close as the last of the neighbours found so far would have
been met with high probability.  Where close neighbours exist, long prefixes and few candidates
are enough; where a query has none, the ascent goes on towards the root.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partflow.llm.inner_product_search import matrix, usable
from partflow.llm.texts import read_table, stored

TREES, BITS = 16, 32
#: Probability that a neighbour as far away as the last one found has been missed.
MISSED = 0.05
#: Queries and vectors that meet in one step.
QUERIES, CELL = 1024, 16_384


class HashForest:
    """Sorted arrays of hash strings over the rows of a matrix, for searches by inner product.

    Rows are shortened to at most unit length and get one more component that makes them
    exactly that long, so that the largest inner product becomes the smallest angle.
    """

    def __init__(self, rows: np.ndarray, ids: np.ndarray, seed: int = 0) -> None:
        self.rows, self.ids = rows, ids
        self.planes = np.random.default_rng(seed).standard_normal((rows.shape[1] + 1, TREES * BITS))
        squares = np.einsum("ij,ij->i", rows, rows)
        self.longest = float(np.sqrt(squares.max(initial=0.0))) or 1.0
        missing = np.sqrt(np.maximum(0.0, 1.0 - squares / self.longest**2))
        strings = self._strings(np.column_stack([rows / self.longest, missing]))
        self.order = np.argsort(strings, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(strings.T, self.order, axis=1)

    def _strings(self, vectors: np.ndarray) -> np.ndarray:
        """One whole number of ``BITS`` bits for each vector and tree."""
        sides = np.packbits(vectors @ self.planes > 0, axis=1)
        return sides.reshape(len(vectors), TREES, BITS // 8).view(">u4")[:, :, 0].astype(np.int64)

    def _ranges(self, queries: np.ndarray) -> np.ndarray:
        """``[bits, query, tree, side]``: where the rows that share so many first bits begin and end in each array."""
        strings = self._strings(np.column_stack([queries, np.zeros(len(queries))]))
        ranges = np.empty((BITS + 1, len(queries), TREES, 2), np.int64)
        for bits in range(BITS + 1):
            rest = (1 << (BITS - bits)) - 1
            for tree in range(TREES):
                ranges[bits, :, tree, 0] = np.searchsorted(self.sorted[tree], strings[:, tree] & ~rest)
                ranges[bits, :, tree, 1] = np.searchsorted(self.sorted[tree], strings[:, tree] | rest, "right")
        return ranges

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int, missed: float = MISSED) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, ids and products of up to ``k`` rows with other ids, best first, ties by smaller id."""
        lengths = np.linalg.norm(queries, axis=1)
        found = []
        ranges = self._ranges(queries)
        enough = (ranges[..., 1] - ranges[..., 0]).sum(2) > k
        for place, query in enumerate(queries):
            met = self.ids == query_ids[place]
            near, products, last = np.empty(0, np.int64), np.empty(0), -np.inf
            # the longest prefixes that give k candidates; the root does if any level can
            for bits in range(int(np.flatnonzero(enough[:, place]).max(initial=0)), -1, -1):
                fresh = np.zeros(len(self.ids), bool)
                for tree, (start, end) in enumerate(ranges[bits, place].tolist()):
                    fresh[self.order[tree, start:end]] = True
                new = np.flatnonzero(fresh & ~met)
                met[new] = True
                score = self.rows[new] @ query
                # products may be rounded differently, so near ties stay until the end
                room = 1e-9 * lengths[place] * self.longest
                close = score >= last - room
                near, products = np.append(near, new[close]), np.append(products, score[close])
                if len(near) >= k:
                    last = np.partition(products, len(products) - k)[-k]
                    keep = products >= last - room
                    near, products = near[keep], products[keep]
                    angle = np.arccos(np.clip(last / (lengths[place] * self.longest or 1.0), -1, 1))
                    if (1 - (1 - angle / np.pi) ** bits) ** TREES <= missed:
                        break
            exact = (self.rows[near] * query).sum(axis=1)
            best = np.lexsort((self.ids[near], -exact))[:k]
            found.append((self.ids[near][best], exact[best]))
        return found


def neighbours(vectors: DataFrame, is_query: Column, k: int = 20, missed: float = MISSED) -> DataFrame:
    """``query_id, rank, vec_id, score`` for ``vectors (id bigint, vector array<double>)``.

    Each row for which ``is_query`` holds gets the ``k`` other rows with the largest inner
    products that the forests find, or all others if there are fewer; ties go to the smaller
    id.  All rows are indexed, in forests over cells of fixed size, and every block of queries
    searches every cell, so memory stays the same at any number of rows.  A neighbour is missed
    with a probability of at most about ``missed``; products are exact.  Shorter vectors count
    as ending in zeros; vectors must have finite components.  Rows that repeat a query's id are
    not among its neighbours.  An empty table gives an empty result.
    """
    table = stored(vectors.select("id", "vector", is_query.alias("is_query")), "vectors")
    n, n_queries, width = table.agg(
        F.count(F.lit(1)), F.count_if("is_query"), F.coalesce(F.max(F.size("vector")), F.lit(0))
    ).first()
    width, blocks, cells = max(1, width), max(1, -(-n_queries // QUERIES)), max(1, -(-n // CELL))

    def dealt(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    def each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    asked = table.where("is_query").select("id", "vector", dealt(blocks).alias("block"), each(cells).alias("cell"))
    offered = table.select("id", "vector", each(blocks).alias("block"), dealt(cells).alias("cell"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            queries, rows = (matrix(side["vector"].combine_chunks(), width) for side in (left, right))
            found = HashForest(rows, right["id"].to_numpy()).search(queries, left["id"].to_numpy(), k, missed)
        sizes = [len(ids) for ids, _ in found]
        return pa.table({
            "query_id": np.repeat(left["id"].to_numpy()[: len(found)], sizes),
            "vec_id": np.concatenate([np.empty(0, np.int64), *(ids for ids, _ in found)]),
            "score": np.concatenate([np.empty(0), *(scores for _, scores in found)]),
        })

    found = asked.groupBy("block", "cell").cogroup(offered.groupBy("block", "cell")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the largest inner products that the forest finds."""
    vector = F.col("embedding").cast("array<double>")
    table = read_table(spark, tables_dir, "embeddings").where(usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    return neighbours(table.select(F.col("vec_id").alias("id"), vector.alias("vector")), F.col("id") % 20 == 0)
