"""Row-wise station features.

Every feature here is a narrow projection: one ``select`` built from array
functions, no shuffle, no Python.  A station is visited when any of its dates
is present; which columns belong to a station follows
:func:`partflow.functions.names.members` (substring rule by default).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partflow.functions.names import members, station_no
from partflow.functions.sqltext import ident

MEASURES = ("start_date", "end_date", "time_span")


def _arr(cols: list[str]) -> Column:
    # One parsed SQL string rather than one Column object per member column.
    return F.expr("array(" + ", ".join(ident(c) for c in cols) + ")")


def null_count(cols: list[str]) -> Column:
    """Missing cells among ``cols`` in a row (blank strings are values)."""
    if not cols:
        return F.lit(0)
    return (F.lit(len(cols)) - F.size(F.array_compact(_arr(cols)))).cast("int")


def time_span(cols: list[str]) -> tuple[Column, Column, Column]:
    """First date, last date and span over ``cols``; NULL when none is present."""
    if not cols:
        n = F.lit(None).cast("double")
        return n, n, n
    a = _arr(cols)
    start, end = F.array_min(a), F.array_max(a)
    return start, end, end - start


def all_present(cols: list[str]) -> Column:
    return F.expr("forall(array(" + ", ".join(ident(c) for c in cols) + "), x -> x IS NOT NULL)")


def station_groups(date_cols: list[str], stations: list[str], match: str = "substring") -> dict[str, list[str]]:
    return {s: members(s, date_cols, match) for s in stations}


def station_spans(groups: dict[str, list[str]]) -> dict[str, tuple[Column, Column, Column]]:
    return {s: time_span(cols) for s, cols in groups.items()}


def part_time_span_columns(date_cols: list[str]) -> list[Column]:
    start, end, span = time_span(date_cols)
    return [start.alias("start_date"), end.alias("end_date"), span.alias("time_span")]


def visit_flag(cols: list[str]) -> Column:
    if not cols:
        return F.lit(0)
    return F.exists(_arr(cols), lambda x: x.isNotNull()).cast("int")


def station_visit_columns(groups: dict[str, list[str]]) -> list[Column]:
    """``<st>_active`` (any date present) and their sum ``active_ts_cnt``."""
    flags = {s: visit_flag(cols) for s, cols in groups.items()}
    out = [f.alias(f"{s}_active") for s, f in flags.items()]
    out.append(F.aggregate(F.array(*flags.values()), F.lit(0), lambda a, x: a + x).alias("active_ts_cnt"))
    return out


def complete_flag(cols: list[str]) -> Column:
    return all_present(cols).cast("int")


def station_complete_columns(groups: dict[str, list[str]], family: str, present: Column | None = None) -> list[Column]:
    """``<st>_num_active`` / ``<st>_cat_active``: 1 when every cell of the station is present.

    ``present`` marks rows that exist in the family (after an outer join); a
    missing row counts as incomplete and its total is NULL.
    """
    tag = "num" if family == "numeric" else "cat"
    flags = {}
    for s, cols in groups.items():
        if not cols:
            continue
        f = complete_flag(cols)
        flags[s] = f if present is None else F.when(present, f).otherwise(F.lit(0))
    out = [f.alias(f"{s}_{tag}_active") for s, f in flags.items()]
    total = F.aggregate(F.array(*flags.values()), F.lit(0), lambda a, x: a + x) if flags else F.lit(0)
    if present is not None:
        total = F.when(present, total)
    out.append(total.alias(f"{tag}_active_ts_cnt"))
    return out


def rank_arrays(values: list[Column]) -> Column:
    """0-based rank of each entry when sorted ascending, NULLs last, ties by index.

    Sorting structs ``(is_null, value, index)`` and inverting the permutation
    with a second sort keeps it inside generated code.
    """
    arr = F.array(*[F.struct(v.isNull().alias("n"), v.alias("v"), F.lit(i).alias("i")) for i, v in enumerate(values)])
    ordered = F.array_sort(arr)
    inverse = F.array_sort(F.transform(ordered, lambda x, p: F.struct(x["i"].alias("i"), p.alias("r"))))
    return F.transform(inverse, lambda x: x["r"])


def station_rank_long(groups: dict[str, list[str]], measures=MEASURES, visited_only: bool = False,
                      names=("start_rank", "end_rank", "span_rank")) -> Column:
    """Long form: an array of ``(station, <rank per measure>)`` structs to ``inline``."""
    stations = sorted(groups, key=station_no)
    spans = station_spans({s: groups[s] for s in stations})
    rank_cols = []
    for m in measures:
        vals = [spans[s][MEASURES.index(m)] for s in stations]
        ranks = rank_arrays(vals)
        if visited_only:
            nulls = F.array(*[v.isNull() for v in vals])
            ranks = F.zip_with(ranks, nulls, lambda r, n: F.when(n, F.lit(-1)).otherwise(r))
        rank_cols.append(ranks)
    names = list(names)[: len(measures)]
    return F.arrays_zip(F.array(*[F.lit(s) for s in stations]).alias("station"),
                        *[r.alias(n) for r, n in zip(rank_cols, names)])


def station_span_long(groups: dict[str, list[str]]) -> Column:
    """Array of ``(station, start_date, end_date, time_span)`` for active stations only."""
    stations = sorted(groups, key=station_no)
    items = []
    for s in stations:
        start, end, span = time_span(groups[s])
        items.append(F.struct(F.lit(s).alias("station"), start.alias("start_date"),
                              end.alias("end_date"), span.alias("time_span")))
    return F.filter(F.array(*items), lambda x: x["start_date"].isNotNull())
