import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from partflow.plans.ordering import ordered_scan


def brute(pdf, group, order):
    pdf = pdf.copy()
    pdf["_null"] = pdf[order[0]].isna()
    pdf = pdf.sort_values(group + ["_null"] + order, na_position="last").reset_index(drop=True)
    g = pdf.groupby(group, sort=False) if group else pdf.groupby(lambda _: 0)
    pdf["_position"] = g.cumcount()
    pdf["_prev_Id"] = g["Id"].shift(1)
    pdf["_next_Id"] = g["Id"].shift(-1)
    pdf["_cum_w"] = g["w"].cumsum()
    return pdf


def run(spark, rows, buckets, group):
    pdf = pd.DataFrame(rows, columns=["g", "t", "Id", "w"])
    df = spark.createDataFrame(rows, "g string, t double, Id long, w long")
    got = ordered_scan(df, ["t", "Id"], partition_by=group, neighbours=["Id"], sums=["w"],
                       num_buckets=buckets).toPandas()
    want = brute(pdf, group, ["t", "Id"])
    key = (group or []) + ["Id"]
    got = got.sort_values(key).reset_index(drop=True)
    want = want.sort_values(key).reset_index(drop=True)
    for c in ["_position", "_prev_Id", "_next_Id", "_cum_w"]:
        a = got[c].astype("float").to_numpy()
        b = want[c].astype("float").to_numpy()
        assert np.array_equal(np.nan_to_num(a, nan=-7), np.nan_to_num(b, nan=-7)), c


def test_hot_value_and_nulls(spark):
    rows = [("a", 5.0 if i % 3 else None, i, i % 4) for i in range(3000)]
    rows += [("b", 1.0, 10_000 + i, 1) for i in range(500)]
    run(spark, rows, 7, ["g"])
    run(spark, rows, 3, [])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["x", "y"]), st.one_of(st.none(), st.integers(0, 4)),
                          st.integers(0, 3)), min_size=1, max_size=60),
       st.integers(1, 6))
def test_matches_brute_force(spark, items, buckets):
    rows = [(g, None if t is None else float(t), i, w) for i, (g, t, w) in enumerate(items)]
    run(spark, rows, buckets, ["g"])
    run(spark, rows, buckets, [])
