"""Neighbouring-part features: Id gaps in a global order.

Parts are released in batches; a part's Id minus the Id of the part processed
just before (or after) it tells where it sits in its batch.  The order is
global over train and test parts, so these run on :func:`ordered_scan`, which
never funnels the table through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partflow.plans.ordering import ordered_scan

EDGE = 999999
FILE_EDGE = 9999999


def gap_code(fwd: Column, rev: Column) -> Column:
    """``1 + 2*[forward gap > 1] + [reverse gap < -1]``: 1 to 4."""
    return (F.lit(1) + F.lit(2) * (fwd > 1).cast("int") + (rev < -1).cast("int")).cast("int")


def id_gaps(
    parts: DataFrame,
    order: list[str],
    *,
    key: str = "Id",
    edge: int | None = EDGE,
    partition_by: list[str] | tuple = (),
    names: tuple[str, str] = ("id_diff", "id_diff_reverse"),
    num_buckets: int | None = None,
) -> DataFrame:
    """Adds ``Id - previous Id`` and ``Id - next Id`` in the order ``order`` (NULLs last).

    ``order`` should end with the key so the order is total.  Where a part has
    no neighbour the gap is ``edge`` (NULL when ``edge`` is None).
    """
    scanned = ordered_scan(parts, order, partition_by=partition_by, neighbours=[key], num_buckets=num_buckets)
    fwd = F.col(key) - F.col(f"_prev_{key}")
    rev = F.col(key) - F.col(f"_next_{key}")
    if edge is not None:
        fwd, rev = F.coalesce(fwd, F.lit(edge)), F.coalesce(rev, F.lit(edge))
    return scanned.select(*[F.col(c) for c in parts.columns], fwd.alias(names[0]), rev.alias(names[1]))


def previous_value_diff(parts: DataFrame, value: str, order: list[str], *, first: float, key: str = "Id") -> DataFrame:
    """``value`` minus the previous row's ``value`` in ``order``; ``first`` on the first row."""
    scanned = ordered_scan(parts, order, neighbours=[value])
    diff = F.coalesce(F.col(value) - F.col(f"_prev_{value}"), F.lit(first))
    return scanned.select(*[F.col(c) for c in parts.columns], diff.alias(f"{value}_diff"))
