"""Exact global order without a single-partition window.

``Window.orderBy`` with no partition key moves every row into one task.  This
plan gives the same answers (neighbours, positions, running sums) at any scale:

1. Range-partition the narrow rows on the full sort key.  Spark's range
   partitioner samples the key, so a hot value (one tick shared by a third of
   the parts) is split across buckets by the tie-breaking key.
2. Window functions inside each bucket: neighbour values, positions and running
   sums.  No window holds more than a bucket, even if all rows are one group.
3. Aggregate one summary row per (bucket, group) - count, first and last
   values, sums - window over that small table and broadcast it back to fix
   the bucket edges.  Its size is bounded by buckets + groups.

The bucketed rows are written once with a reliable checkpoint before both
branches read them.  Two range exchanges over the same input sample different
boundaries, so without that cut the summary could describe other buckets than
the rows it is joined to; the checkpoint also keeps the assignment fixed when a
lost executor forces recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partflow.session import cut_lineage, shuffle_partitions

_B = "_bucket"


def ordered_scan(
    df: DataFrame,
    order: list[str],
    *,
    partition_by: list[str] | tuple = (),
    neighbours: list[str] | tuple = (),
    sums: list[str] | tuple = (),
    num_buckets: int | None = None,
) -> DataFrame:
    """Neighbours, positions and running sums in a total order, per group.

    ``order`` columns sort ascending with NULLs last and must make the order
    total within each ``partition_by`` group (end with a unique key).  Adds
    ``_position`` (0-based within the group), ``_prev_<c>`` / ``_next_<c>``
    for every ``neighbours`` column (NULL at the group's edges) and
    ``_cum_<c>`` (inclusive running sum) for every ``sums`` column.
    """
    spark = df.sparkSession
    n = num_buckets or shuffle_partitions(spark)
    group_cols = list(partition_by)
    sort_exprs = [F.col(c).asc() for c in group_cols] + [F.col(c).asc_nulls_last() for c in order]
    ranged = cut_lineage(
        df.repartitionByRange(n, *sort_exprs)
        .withColumn(_B, F.spark_partition_id())
    )

    inside = Window.partitionBy(_B, *group_cols).orderBy(*(F.col(c).asc_nulls_last() for c in order))
    local = {"_lpos": F.row_number().over(inside) - 1}
    for c in neighbours:
        local |= {f"_lprev_{c}": F.lag(c).over(inside), f"_lnext_{c}": F.lead(c).over(inside)}
    so_far = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in sums:
        local[f"_lcum_{c}"] = F.coalesce(F.sum(c).over(so_far), F.lit(0))
    scanned = ranged.withColumns(local)

    key = F.struct(*[e for c in order for e in (F.col(c).isNull(), F.col(c))])
    aggs = [F.count(F.lit(1)).alias("_bcount")]
    for c in neighbours:
        aggs += [F.min_by(c, key).alias("_bfirst_" + c), F.max_by(c, key).alias("_blast_" + c)]
    for c in sums:
        aggs.append(F.sum(c).alias("_bsum_" + c))
    summary = ranged.groupBy(_B, *group_cols).agg(*aggs)
    w = Window.partitionBy(*group_cols).orderBy(_B)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    edge = [
        F.col(_B),
        *[F.col(c) for c in group_cols],
        F.col("_bcount"),
        F.coalesce(F.sum("_bcount").over(before), F.lit(0)).alias("_offset"),
    ]
    for c in neighbours:
        edge += [
            F.lag("_blast_" + c).over(w).alias("_eprev_" + c),
            F.lead("_bfirst_" + c).over(w).alias("_enext_" + c),
        ]
    for c in sums:
        edge.append(F.coalesce(F.sum("_bsum_" + c).over(before), F.lit(0)).alias("_eoff_" + c))
    edges = summary.select(*edge)

    joined = scanned.join(F.broadcast(edges), [_B, *group_cols])
    out = [F.col(c) for c in df.columns]
    out.append((F.col("_offset") + F.col("_lpos")).alias("_position"))
    first = F.col("_lpos") == 0
    last = F.col("_lpos") == F.col("_bcount") - 1
    for c in neighbours:
        out.append(F.when(first, F.col("_eprev_" + c)).otherwise(F.col("_lprev_" + c)).alias("_prev_" + c))
        out.append(F.when(last, F.col("_enext_" + c)).otherwise(F.col("_lnext_" + c)).alias("_next_" + c))
    for c in sums:
        out.append((F.col("_eoff_" + c) + F.col("_lcum_" + c)).alias("_cum_" + c))
    return joined.select(*out)


def with_positions(df: DataFrame, order: list[str], *, key: str = "Id", partition_by: list[str] | tuple = ()) -> DataFrame:
    """Adds ``_position``, the 0-based place in ``order``, to rows with a unique ``key``.

    Only the key and the columns that decide the order are sorted; wide rows get their
    position by a join on the key.
    """
    narrow = list(dict.fromkeys([key, *partition_by, *order]))
    placed = ordered_scan(df.select(*narrow), order, partition_by=partition_by)
    if set(df.columns) == set(narrow):
        return placed
    return df.join(placed.select(key, "_position"), key)
