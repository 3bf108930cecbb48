"""Jobs that join, count and tag the part families."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.functions.names import KEY, LABEL, STATION_COLUMN_SQL, members, station_columns, station_no, trimmed
from partflow.jobs.common import date_columns, labels, part_spans, station_list, tables
from partflow.operators import stations as st
from partflow.operators.joins import full_outer_on_key, join_families as join_on_key, update_by_key
from partflow.operators.neighbours import FILE_EDGE, id_gaps as gaps
from partflow.session import cut_lineage, work_dir
from partflow.sources.parts import FAMILIES, PartTables, distinct_parts, distinct_wide_parts

_TAG = {"date": "", "numeric": "num_", "categorical": "cat_"}


def _family_rows(t: PartTables, family: str, cols: list) -> DataFrame:
    return distinct_parts(t.stacked(family).select(KEY, *cols))


def row_null_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cells per part in each family; NULL when the part has no row there."""
    t = tables(spark, tables_dir)
    frames = [_family_rows(t, f, [st.null_count(t.columns(f)).alias(f"{_TAG[f]}null_col_count")]) for f in FAMILIES]
    return full_outer_on_key(frames).select(KEY, "null_col_count", "num_null_col_count", "cat_null_col_count")


_FAMILY_UNION_SQL = """
ids AS (SELECT Id FROM train_date UNION SELECT Id FROM test_date UNION SELECT Id FROM train_numeric
        UNION SELECT Id FROM test_numeric UNION SELECT Id FROM train_categorical UNION SELECT Id FROM test_categorical),
dd AS (SELECT DISTINCT * FROM (SELECT * FROM train_date UNION ALL BY NAME SELECT * FROM test_date)),
nn AS (SELECT DISTINCT * FROM (SELECT * EXCLUDE (Response) FROM train_numeric UNION ALL BY NAME SELECT * FROM test_numeric)),
cc AS (SELECT DISTINCT * FROM (SELECT * FROM train_categorical UNION ALL BY NAME SELECT * FROM test_categorical)),
ld AS (UNPIVOT dd ON COLUMNS('^L\\d+_S\\d+_D\\d+$') INTO NAME col VALUE v),
ln AS (UNPIVOT nn ON COLUMNS('^L\\d+_S\\d+_F\\d+$') INTO NAME col VALUE v),
lc AS (UNPIVOT cc ON COLUMNS('^L\\d+_S\\d+_F\\d+$') INTO NAME col VALUE v)"""

ROW_NULL_COUNT_SQL = f"""WITH {_FAMILY_UNION_SQL},
nd AS (SELECT dd.Id, CAST((SELECT count(*) FROM (DESCRIBE train_date) WHERE column_name LIKE 'L%') - count(ld.v) AS INT) AS c
       FROM dd LEFT JOIN ld USING (Id) GROUP BY dd.Id),
nu AS (SELECT nn.Id, CAST((SELECT count(*) FROM (DESCRIBE test_numeric) WHERE column_name LIKE 'L%') - count(ln.v) AS INT) AS c
       FROM nn LEFT JOIN ln USING (Id) GROUP BY nn.Id),
nc AS (SELECT cc.Id, CAST((SELECT count(*) FROM (DESCRIBE train_categorical) WHERE column_name LIKE 'L%') - count(lc.v) AS INT) AS c
       FROM cc LEFT JOIN lc USING (Id) GROUP BY cc.Id)
SELECT ids.Id, nd.c AS null_col_count, nu.c AS num_null_col_count, nc.c AS cat_null_col_count
FROM ids LEFT JOIN nd USING (Id) LEFT JOIN nu USING (Id) LEFT JOIN nc USING (Id)"""


def _station_groups(t: PartTables, family: str) -> dict:
    return st.station_groups(t.columns(family), station_list(t))


def station_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visited stations, and stations with all numeric / categorical cells present, per part."""
    t = tables(spark, tables_dir)
    dg = _station_groups(t, "date")
    d = _family_rows(t, "date", [st.station_visit_columns(dg)[-1]])
    frames = [d]
    for fam in ("numeric", "categorical"):
        g = _station_groups(t, fam)
        frames.append(_family_rows(t, fam, [st.station_complete_columns(g, fam)[-1]]))
    return full_outer_on_key(frames).select(KEY, "active_ts_cnt", "num_active_ts_cnt", "cat_active_ts_cnt")


_STN_SQL = """
stn AS (SELECT DISTINCT regexp_extract(column_name, '^(L\\d+_S\\d+)_', 1) AS station,
               CAST(regexp_extract(column_name, '^L\\d+_S(\\d+)_', 1) AS INT) AS sno
        FROM (DESCRIBE train_date) WHERE column_name LIKE 'L%'),
ncols AS (SELECT column_name AS col FROM (DESCRIBE test_numeric) WHERE column_name LIKE 'L%'),
ccols AS (SELECT column_name AS col FROM (DESCRIBE test_categorical) WHERE column_name LIKE 'L%'),
nsz AS (SELECT stn.station, count(*) AS k FROM stn JOIN ncols ON contains(ncols.col, stn.station) GROUP BY 1),
csz AS (SELECT stn.station, count(*) AS k FROM stn JOIN ccols ON contains(ccols.col, stn.station) GROUP BY 1),
npres AS (SELECT ln.Id, stn.station, count(*) AS k FROM ln JOIN stn ON contains(ln.col, stn.station) GROUP BY 1, 2),
cpres AS (SELECT lc.Id, stn.station, count(*) AS k FROM lc JOIN stn ON contains(lc.col, stn.station) GROUP BY 1, 2),
ncomp AS (SELECT nn.Id, nsz.station, CASE WHEN coalesce(npres.k, 0) = nsz.k THEN 1 ELSE 0 END AS f
          FROM nn CROSS JOIN nsz LEFT JOIN npres ON npres.Id = nn.Id AND npres.station = nsz.station),
ccomp AS (SELECT cc.Id, csz.station, CASE WHEN coalesce(cpres.k, 0) = csz.k THEN 1 ELSE 0 END AS f
          FROM cc CROSS JOIN csz LEFT JOIN cpres ON cpres.Id = cc.Id AND cpres.station = csz.station)"""

STATION_VISIT_COUNTS_SQL = f"""WITH {_FAMILY_UNION_SQL}, {_STN_SQL},
act AS (SELECT dd.Id, CAST(count(DISTINCT stn.station) AS INT) AS a
        FROM dd LEFT JOIN ld ON ld.Id = dd.Id LEFT JOIN stn ON contains(ld.col, stn.station) GROUP BY dd.Id),
na AS (SELECT Id, CAST(sum(f) AS INT) AS a FROM ncomp GROUP BY Id),
ca AS (SELECT Id, CAST(sum(f) AS INT) AS a FROM ccomp GROUP BY Id)
SELECT ids.Id, act.a AS active_ts_cnt, na.a AS num_active_ts_cnt, ca.a AS cat_active_ts_cnt
FROM ids LEFT JOIN act USING (Id) LEFT JOIN na USING (Id) LEFT JOIN ca USING (Id)"""


def station_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per part and station: all numeric cells present, all categorical cells present."""
    t = tables(spark, tables_dir)
    stations = station_list(t)
    groups = {fam: _station_groups(t, fam) for fam in ("numeric", "categorical")}
    kept = [s for s in stations if groups["numeric"][s] or groups["categorical"][s]]

    def flags(fam):
        g = groups[fam]
        return F.array(*[st.complete_flag(g[s]) if g[s] else F.lit(None).cast("int") for s in kept])

    def absent(fam):
        g = groups[fam]
        return F.array(*[F.lit(0 if g[s] else None).cast("int") for s in kept])

    num = _family_rows(t, "numeric", [flags("numeric").alias("_n")])
    cat = _family_rows(t, "categorical", [flags("categorical").alias("_c")])
    j = num.join(cat, KEY, "full")
    z = F.arrays_zip(F.array(*[F.lit(s) for s in kept]).alias("station"),
                     F.coalesce("_n", absent("numeric")).alias("num_active"),
                     F.coalesce("_c", absent("categorical")).alias("cat_active"))
    return j.select(KEY, F.inline(z))


STATION_COMPLETE_SQL = f"""WITH {_FAMILY_UNION_SQL}, {_STN_SQL},
pids AS (SELECT Id FROM nn UNION SELECT Id FROM cc),
kept AS (SELECT station FROM nsz UNION SELECT station FROM csz)
SELECT p.Id, k.station,
  CASE WHEN nsz.k IS NULL THEN NULL ELSE CAST(coalesce(ncomp.f, 0) AS INT) END AS num_active,
  CASE WHEN csz.k IS NULL THEN NULL ELSE CAST(coalesce(ccomp.f, 0) AS INT) END AS cat_active
FROM pids p CROSS JOIN kept k LEFT JOIN nsz ON nsz.station = k.station LEFT JOIN csz ON csz.station = k.station
LEFT JOIN ncomp ON ncomp.Id = p.Id AND ncomp.station = k.station
LEFT JOIN ccomp ON ccomp.Id = p.Id AND ccomp.station = k.station"""


def time_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time span over visited stations and over complete numeric / categorical stations."""
    t = tables(spark, tables_dir)
    dg = _station_groups(t, "date")
    _, _, span = st.time_span(date_columns(t))
    d = _family_rows(t, "date", [span.alias("time_span"), st.station_visit_columns(dg)[-1]])
    frames = [d]
    for fam in ("numeric", "categorical"):
        frames.append(_family_rows(t, fam, [st.station_complete_columns(_station_groups(t, fam), fam)[-1]]))
    j = d.join(frames[1], KEY, "left").join(frames[2], KEY, "left")

    def ratio(c):
        return F.col("time_span") / (F.lit(1e-9) + F.col(c))

    return j.select(KEY, ratio("active_ts_cnt").alias("time_per_TS"),
                    ratio("num_active_ts_cnt").alias("time_per_TS_num"),
                    ratio("cat_active_ts_cnt").alias("time_per_TS_cat"))


TIME_PER_STATION_SQL = f"""WITH {_FAMILY_UNION_SQL}, {_STN_SQL},
sp AS (SELECT dd.Id, max(ld.v) - min(ld.v) AS span, count(DISTINCT stn.station) AS a
       FROM dd LEFT JOIN ld ON ld.Id = dd.Id LEFT JOIN stn ON contains(ld.col, stn.station) GROUP BY dd.Id),
na AS (SELECT Id, sum(f) AS a FROM ncomp GROUP BY Id),
ca AS (SELECT Id, sum(f) AS a FROM ccomp GROUP BY Id)
SELECT sp.Id, sp.span / (1e-9 + sp.a) AS time_per_TS, sp.span / (1e-9 + na.a) AS time_per_TS_num,
       sp.span / (1e-9 + ca.a) AS time_per_TS_cat
FROM sp LEFT JOIN na USING (Id) LEFT JOIN ca USING (Id)"""


def attach_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All parts of the date tables and the labelled table, with the label (NULL for test parts)."""
    t = tables(spark, tables_dir)
    d = distinct_parts(t.stacked("date", columns=[]).select(KEY, F.lit(True).alias("in_date")))
    j = d.join(labels(t), KEY, "full")
    return j.select(KEY, LABEL, F.coalesce("in_date", F.lit(False)).alias("in_date"))


ATTACH_LABELS_SQL = """WITH d AS (SELECT Id FROM train_date UNION SELECT Id FROM test_date),
y AS (SELECT DISTINCT Id, Response FROM train_numeric)
SELECT coalesce(d.Id, y.Id) AS Id, y.Response, d.Id IS NOT NULL AS in_date FROM d FULL JOIN y ON d.Id = y.Id"""


def _first_date(cols: list[str], station: str) -> str:
    return min(members(station, cols, match="exact"), key=lambda c: station_columns([c])[0].number)


def attach_station_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flags for reaching S32, S33 and S34 (first date present and >= 0), left-joined to parts."""
    t = tables(spark, tables_dir)
    cols = date_columns(t)
    chosen = {k: _first_date(cols, s) for k, s in (("s32", "L3_S32"), ("s33", "L3_S33"), ("s34", "L3_S34"))}
    flags = [F.coalesce(F.col(c) >= 0, F.lit(False)).cast("int").alias(k) for k, c in chosen.items()]
    d = distinct_parts(t.stacked("date", columns=list(chosen.values())).select(KEY, *flags))
    parts = distinct_parts(t.stacked("numeric", columns=[])).select(KEY)
    return parts.join(d, KEY, "left").select(KEY, *chosen)


ATTACH_STATION_FLAGS_SQL = """WITH p AS (SELECT Id FROM train_numeric UNION SELECT Id FROM test_numeric),
d AS (SELECT DISTINCT Id, L3_S32_D724 AS a, L3_S33_D737 AS b, L3_S34_D744 AS c FROM
      (SELECT Id, L3_S32_D724, L3_S33_D737, L3_S34_D744 FROM train_date UNION ALL
       SELECT Id, L3_S32_D724, L3_S33_D737, L3_S34_D744 FROM test_date))
SELECT p.Id, CASE WHEN d.Id IS NULL THEN NULL WHEN d.a >= 0 THEN 1 ELSE 0 END AS s32,
       CASE WHEN d.Id IS NULL THEN NULL WHEN d.b >= 0 THEN 1 ELSE 0 END AS s33,
       CASE WHEN d.Id IS NULL THEN NULL WHEN d.c >= 0 THEN 1 ELSE 0 END AS s34
FROM p LEFT JOIN d USING (Id)"""


def start_times(t: PartTables) -> DataFrame:
    """``Id, StartTime``: the earliest date of each date row (NULL if it has none)."""
    start, _, _ = st.time_span(date_columns(t))
    return distinct_parts(t.stacked("date").select(KEY, start.alias("StartTime")))


def update_start_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """StartTime from the date tables for parts that have a date row, -1 for the others."""
    t = tables(spark, tables_dir)
    parts = distinct_parts(t.stacked("numeric", columns=[])).select(KEY, F.lit(-1.0).alias("StartTime"))
    return update_by_key(parts, start_times(t), "StartTime", -1.0).select(KEY, "StartTime", "matched")


_START_SQL = """
p AS (SELECT Id FROM train_numeric UNION SELECT Id FROM test_numeric),
dd AS (SELECT DISTINCT * FROM (SELECT * FROM train_date UNION ALL BY NAME SELECT * FROM test_date)),
ld AS (UNPIVOT dd ON COLUMNS('^L\\d+_S\\d+_D\\d+$') INTO NAME col VALUE v),
s AS (SELECT dd.Id, min(ld.v) AS st FROM dd LEFT JOIN ld USING (Id) GROUP BY dd.Id)"""

UPDATE_START_TIME_SQL = f"""WITH {_START_SQL}
SELECT p.Id, CASE WHEN s.Id IS NULL THEN -1.0 ELSE s.st END AS StartTime, s.Id IS NOT NULL AS matched
FROM p LEFT JOIN s USING (Id)"""


def ingest_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index of every part: split, label, which families hold it and how often it repeats.

    One aggregation on ``Id`` over the six key projections (with map-side
    partial counts) replaces six joins.
    """
    t = tables(spark, tables_dir)
    rows = None
    for fam in FAMILIES:
        for split in ("train", "test"):
            df = t.raw(fam, split)
            y = F.col(LABEL) if LABEL in df.columns else F.lit(None).cast("int")
            part = df.select(KEY, F.lit(fam).alias("_f"), F.lit(split == "train").alias("_t"), y.alias("_y"))
            rows = part if rows is None else rows.unionByName(part)
    counts = [F.count_if((F.col("_f") == f) & (F.col("_t") == (s == "train"))).cast("int")
              for f in FAMILIES for s in ("train", "test")]
    agg = rows.groupBy(KEY).agg(
        F.bool_or("_t").alias("is_train"),
        F.max("_y").alias(LABEL),
        *[F.count_if(F.col("_f") == f).alias(f"_in_{f}") for f in FAMILIES],
        F.greatest(*counts).alias("copies"),
    )
    return agg.select(KEY, "is_train", LABEL, *[(F.col(f"_in_{f}") > 0).alias(f"in_{f}") for f in FAMILIES], "copies")


INGEST_PARTS_SQL = """WITH r AS (
  SELECT Id, 'date' AS f, 'train_date' AS tb, true AS t, NULL::INT AS y FROM train_date
  UNION ALL SELECT Id, 'date', 'test_date', false, NULL FROM test_date
  UNION ALL SELECT Id, 'numeric', 'train_numeric', true, Response FROM train_numeric
  UNION ALL SELECT Id, 'numeric', 'test_numeric', false, NULL FROM test_numeric
  UNION ALL SELECT Id, 'categorical', 'train_categorical', true, NULL FROM train_categorical
  UNION ALL SELECT Id, 'categorical', 'test_categorical', false, NULL FROM test_categorical),
c AS (SELECT Id, tb, count(*) AS n FROM r GROUP BY 1, 2)
SELECT Id, bool_or(t) AS is_train, max(y) AS Response, bool_or(f = 'date') AS in_date,
       bool_or(f = 'numeric') AS in_numeric, bool_or(f = 'categorical') AS in_categorical,
       CAST((SELECT max(n) FROM c WHERE c.Id = r.Id) AS INT) AS copies
FROM r GROUP BY Id"""


def column_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family, line, station and number of every station column of the three train tables."""
    t = tables(spark, tables_dir)
    rows = [(c, fam) for fam in FAMILIES for c in t.raw(fam, "train").columns]
    names = spark.createDataFrame(rows, "column_name string, family string")
    rx = STATION_COLUMN_SQL
    return names.where(F.col("column_name").rlike(rx)).select(
        "column_name", "family",
        F.regexp_extract("column_name", rx, 1).cast("int").alias("line"),
        F.regexp_extract("column_name", rx, 2).cast("int").alias("station_no"),
        F.concat(F.lit("L"), F.regexp_extract("column_name", rx, 1), F.lit("_S"),
                 F.regexp_extract("column_name", rx, 2)).alias("station"),
        F.regexp_extract("column_name", rx, 4).cast("int").alias("number"),
    )


COLUMN_CATALOG_SQL = """WITH c AS (
  SELECT column_name, 'date' AS family FROM (DESCRIBE train_date)
  UNION ALL SELECT column_name, 'numeric' FROM (DESCRIBE train_numeric)
  UNION ALL SELECT column_name, 'categorical' FROM (DESCRIBE train_categorical))
SELECT column_name, family, CAST(regexp_extract(column_name, '^L(\\d+)_', 1) AS INT) AS line,
       CAST(regexp_extract(column_name, '_S(\\d+)_', 1) AS INT) AS station_no,
       regexp_extract(column_name, '^(L\\d+_S\\d+)_', 1) AS station,
       CAST(regexp_extract(column_name, '_[DF](\\d+)$', 1) AS INT) AS number
FROM c WHERE regexp_matches(column_name, '^L\\d+_S\\d+_[DF]\\d+$')"""


def joined_families(t: PartTables, how: str = "inner") -> DataFrame:
    """The three families joined on Id, train and test stacked with ``is_train``.

    In a full join the tag comes from whichever family has the part.
    """
    d = distinct_wide_parts(t.stacked("date"))
    n = distinct_wide_parts(t.stacked("numeric", label=True)).withColumnRenamed("is_train", "_numeric")
    c = distinct_wide_parts(t.stacked("categorical")).withColumnRenamed("is_train", "_categorical")
    tag = F.coalesce("is_train", "_numeric", "_categorical")
    return join_on_key([d, n, c], how).withColumn("is_train", tag).drop("_numeric", "_categorical")


def join_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per part holding its date, numeric and categorical cells."""
    return joined_families(tables(spark, tables_dir))


def gap_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label, start time and the four neighbour-id gaps (file order and start-time order).

    The train rows and the test rows (without a label) are written as two tables; the result reads them back.
    """
    t = tables(spark, tables_dir)
    parts = distinct_parts(t.stacked("numeric", columns=[], label=True))
    parts = update_by_key(parts.withColumn("StartTime", F.lit(-1.0)), start_times(t), "StartTime", -1.0)
    parts = parts.select(KEY, "is_train", LABEL, "StartTime", (~F.col("is_train")).alias("_test"))
    g = gaps(parts, ["_test", KEY], edge=FILE_EDGE, names=("id_diff_file", "id_diff_file_reverse"))
    g = gaps(g, ["StartTime", KEY], edge=FILE_EDGE, names=("id_diff_time", "id_diff_time_reverse"))
    g = cut_lineage(g.select(KEY, "is_train", LABEL, "StartTime", "id_diff_file", "id_diff_file_reverse",
                             "id_diff_time", "id_diff_time_reverse"))
    train, test = (f"{work_dir(spark, 'gap_feature_table')}/{split}" for split in ("train", "test"))
    g.where("is_train").drop("is_train").write.parquet(train)
    g.where("not is_train").drop("is_train", LABEL).write.parquet(test)
    both = spark.read.parquet(train).withColumn("is_train", F.lit(True)).unionByName(
        spark.read.parquet(test).withColumn("is_train", F.lit(False)), allowMissingColumns=True)
    return both.select(*g.columns)


GAP_FEATURE_TABLE_SQL = f"""WITH {_START_SQL},
q AS (SELECT DISTINCT Id, true AS is_train, Response FROM train_numeric
      UNION ALL SELECT DISTINCT Id, false, NULL FROM test_numeric),
r AS (SELECT q.*, CASE WHEN s.Id IS NULL THEN -1.0 ELSE s.st END AS StartTime FROM q LEFT JOIN s USING (Id))
SELECT Id, is_train, Response, StartTime,
  coalesce(Id - lag(Id) OVER wf, 9999999) AS id_diff_file, coalesce(Id - lead(Id) OVER wf, 9999999) AS id_diff_file_reverse,
  coalesce(Id - lag(Id) OVER wt, 9999999) AS id_diff_time, coalesce(Id - lead(Id) OVER wt, 9999999) AS id_diff_time_reverse
FROM r WINDOW wf AS (ORDER BY is_train DESC, Id), wt AS (ORDER BY StartTime ASC NULLS LAST, Id)"""


def time_order_id_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id gaps to the previous and next part in start-time order, train and test parts together.

    Parts are those of the numeric tables; a part without a date row starts at
    -1.  Ties in start time are ordered by Id.  The first and last part get the
    edge value.  The order is global, so it runs through the bucketed scan.
    """
    t = tables(spark, tables_dir)
    parts = distinct_parts(t.stacked("numeric", columns=[]))
    parts = update_by_key(parts.withColumn("StartTime", F.lit(-1.0)), start_times(t), "StartTime", -1.0)
    g = gaps(parts.select(KEY, "is_train", "StartTime"), ["StartTime", KEY], edge=FILE_EDGE,
             names=("id_diff_time", "id_diff_time_reverse"))
    return g.select(KEY, "is_train", "StartTime", "id_diff_time", "id_diff_time_reverse")


TIME_ORDER_ID_GAPS_SQL = f"""WITH {_START_SQL},
q AS (SELECT DISTINCT Id, true AS is_train FROM train_numeric UNION ALL SELECT DISTINCT Id, false FROM test_numeric),
r AS (SELECT q.*, CASE WHEN s.Id IS NULL THEN -1.0 ELSE s.st END AS StartTime FROM q LEFT JOIN s USING (Id))
SELECT Id, is_train, StartTime,
  coalesce(Id - lag(Id) OVER wt, 9999999) AS id_diff_time, coalesce(Id - lead(Id) OVER wt, 9999999) AS id_diff_time_reverse
FROM r WINDOW wt AS (ORDER BY StartTime ASC NULLS LAST, Id)"""
