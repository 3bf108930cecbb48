"""Hand-worked fixtures: small tables built here, with odd rows (ties, gaps in Id,
a part with no dates, the L0_S1 / L0_S10 prefix clash)."""

import math

import pytest
from pyspark.sql import functions as F
from partflow.operators import metrics as mt
from partflow.operators import stations as st
from partflow.operators.neighbours import gap_code, id_gaps, previous_value_diff

DATE_COLS = ["L0_S1_D1", "L0_S10_D2", "L1_S24_D3", "L1_S24_D4", "L3_S32_D5", "L3_S33_D6"]
ROWS = [
    (1, 1, 0, 10.0, None, 11.0, 12.5, None, 13.0),
    (2, 0, None, 10.0, None, None, None, 12.0, None),
    (3, 1, 1, None, 10.0, None, None, 14.0, None),
    (5, 1, 0, None, 4.5, None, None, None, 6.0),
    (7, 0, None, 15.0, None, None, None, None, 16.0),
    (8, 0, None, None, None, None, None, None, None),
    (9, 1, 1, 20.25, 21.0, None, None, 22.0, None),
    (12, 1, 0, None, 2.0, None, None, 3.0, 3.0),
]
# Id: (start, end, forward gap, reverse gap, gap code, route code, start diff)
EXPECTED = {
    1: (10.0, 13.0, -4, -1, 1, 101, -12345), 2: (10.0, 12.0, 1, -1, 1, 110, 0),
    3: (10.0, 14.0, 1, -4, 2, 210, 0), 5: (4.5, 6.0, -7, 4, 1, 101, -5),
    7: (15.0, 16.0, 4, -2, 4, 401, 10), 8: (None, None, -1, 999999, 1, 100, -24),
    9: (20.25, 22.0, 2, 1, 3, 310, 29), 12: (2.0, 3.0, 999999, 7, 3, 311, -18),
}


@pytest.fixture(scope="module")
def dates(spark):
    schema = "Id long, is_train int, Response int, " + ", ".join(f"{c} double" for c in DATE_COLS)
    return spark.createDataFrame(ROWS, schema)


def test_date_fixture(spark, dates):
    start, end, _ = st.time_span(DATE_COLS)
    s32 = st.visit_flag(["L3_S32_D5"]).alias("s32")
    s33 = st.visit_flag(["L3_S33_D6"]).alias("s33")
    parts = dates.select("Id", start.alias("start_date"), end.alias("end_date"), s32, s33)
    g = id_gaps(parts, ["start_date", "Id"], num_buckets=3)
    code = gap_code(F.col("id_diff"), F.col("id_diff_reverse"))
    g = g.select("*", code.alias("gap"), (100 * code + 10 * F.col("s32") + F.col("s33")).alias("route"))
    filled = parts.select("Id", F.coalesce("start_date", F.lit(-9.0)).alias("s"))
    d = previous_value_diff(filled, "s", ["Id"], first=-12345.0).select("Id", F.col("s_diff").cast("long").alias("sdd"))
    got = {r["Id"]: r for r in g.join(d, "Id").collect()}
    for i, (s, e, fwd, rev, gc, route, sdd) in EXPECTED.items():
        r = got[i]
        assert (r["start_date"], r["end_date"], r["id_diff"], r["id_diff_reverse"], r["gap"], r["route"], r["sdd"]) == \
            (s, e, fwd, rev, gc, route, sdd), i
    flagged = sorted(i for i, r in got.items() if r["route"] in (110, 310))
    assert flagged == [2, 9]


def test_substring_station_rule(dates):
    exact = st.visit_flag(["L0_S1_D1"])
    from partflow.functions.names import members
    substring = st.visit_flag(members("L0_S1", DATE_COLS))
    r = dates.where("Id = 3").select(exact.alias("e"), substring.alias("s")).first()
    assert (r["e"], r["s"]) == (0, 1)


def test_station_ranks_are_permutations(dates):
    from partflow.functions.names import members
    groups = {s: members(s, DATE_COLS) for s in ["L0_S1", "L0_S10", "L1_S24", "L3_S32", "L3_S33"]}
    rows = dates.select("Id", st.station_rank_long(groups).alias("r")).select("Id", F.inline("r")).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["Id"], []).append(r["start_rank"])
    for ranks in by_id.values():
        assert sorted(ranks) == list(range(5))


def test_visited_rank_example(spark):
    from partflow.functions.names import members
    cols = ["L0_S0_D1", "L0_S1_D2", "L0_S2_D3"]
    df = spark.createDataFrame([(1, None, 3.0, 5.0)], "Id long, L0_S0_D1 double, L0_S1_D2 double, L0_S2_D3 double")
    groups = {s: members(s, cols, match="exact") for s in ["L0_S0", "L0_S1", "L0_S2"]}
    r = df.select(F.inline(st.station_rank_long(groups, measures=("start_date",), visited_only=True))).collect()
    assert [x["start_rank"] for x in r] == [-1, 0, 1]


SCORES = [(1, 0.1, 0), (2, 0.2, 0), (3, 0.4, 0), (4, 0.4, 1), (5, 0.7, 1), (6, 0.9, 1)]


def test_mcc_curve_fixture(spark):
    s = spark.createDataFrame(SCORES, "Id long, score double, label int")
    c = {r["threshold"]: r for r in mt.mcc_curve(s).collect()}
    want = {0.1: (3, 1, 2, 0, 0.447214), 0.2: (3, 2, 1, 0, 0.707107), 0.4: (2, 3, 0, 1, 0.707107),
            0.7: (1, 3, 0, 2, 0.447214), 0.9: (0, 3, 0, 3, 0.0)}
    for t, (tp, tn, fp, fn, m) in want.items():
        r = c[t]
        assert (r["tp"], r["tn"], r["fp"], r["fn"]) == (tp, tn, fp, fn)
        assert math.isclose(r["mcc"], m, abs_tol=1e-6)
    b = mt.best_threshold(mt.mcc_curve(s)).first()
    assert b["threshold"] == 0.4
    direct = mt.confusion(s, (F.col("score") > 0.4).cast("int")).first()["mcc"]
    assert math.isclose(direct, b["mcc"])


def test_auc_and_one_class(spark):
    s = spark.createDataFrame(SCORES, "Id long, score double, label int")
    auc = mt.roc_auc(s).first()["auc"]
    pos = [x for _, x, y in SCORES if y == 1]
    neg = [x for _, x, y in SCORES if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert math.isclose(auc, want)
    one = spark.createDataFrame([(1, 0.3, 0), (2, 0.5, 0)], "Id long, score double, label int")
    assert mt.roc_auc(one).first()["auc"] is None
    assert mt.confusion(one, (F.col("score") > 0.4).cast("int")).first()["mcc"] == 0.0


FIT = [(1, "a", 1), (2, "a", 0), (3, "b", 1), (4, None, 0)]
APPLY = [(11, "a", 1), (12, "b", 0), (13, "c", 0), (14, None, 0)]
