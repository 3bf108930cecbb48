"""Column profiles on small tables built here, with copies of rows, NULL cells
and columns that differ only on a repeated row."""

import itertools
from partflow.sources.parts import distinct_parts, distinct_wide_parts

SCHEMA = "Id long, L0_S0_F1 double, L0_S0_F2 double, L0_S0_F3 double, L0_S1_F4 double, L0_S1_F5 double"
ROWS = [
    (1, 1.0, 1.0, 1.0, None, None),
    (1, 1.0, 1.0, 1.0, None, None),   # copy of Id 1
    (2, None, None, 2.0, 5.0, 5.0),
    (3, 3.0, 3.0, 3.0, None, 7.0),
    (4, 0.0, 0.0, None, 6.0, 6.0),
    (4, 0.0, 0.0, None, 6.0, 6.0),   # copy of Id 4: F3 differs from F1 only here
]


def brute_duplicates(rows, names):
    """Earliest equal column within the same station, comparing every row (NULL equals NULL)."""
    cols = {n: [r[i + 1] for r in rows] for i, n in enumerate(names)}
    out = {}
    for a, b in itertools.combinations(names, 2):
        if a.split("_F")[0] == b.split("_F")[0] and cols[a] == cols[b] and b not in out:
            out[b] = a
    return out


def test_wide_copy_removal_matches_key_removal(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    a = sorted(distinct_wide_parts(df).collect())
    b = sorted(distinct_parts(df).collect())
    assert a == b
    assert [r["Id"] for r in a] == [1, 2, 3, 4]
    assert distinct_wide_parts(df).columns == df.columns


def test_wide_copy_removal_keeps_column_order_when_key_is_not_first(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).select("L0_S0_F2", "Id", "L0_S1_F5")
    out = distinct_wide_parts(df)
    assert out.columns == ["L0_S0_F2", "Id", "L0_S1_F5"]
    assert sorted(out.collect(), key=lambda r: r["Id"]) == sorted(distinct_parts(df).collect(), key=lambda r: r["Id"])
