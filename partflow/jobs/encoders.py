"""Fill and encoding jobs on one categorical column and on the whole part tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.functions.names import KEY, LABEL
from partflow.jobs.assemble import joined_families
from partflow.jobs.common import labels, tables
from partflow.operators import encoding as enc
from partflow.operators.sampling import alternating_split
from partflow.sources.parts import distinct_parts

COLUMN = "L1_S24_F473"


def target_encode(spark: SparkSession, tables_dir: str, column: str = COLUMN) -> DataFrame:
    """Test parts' category replaced by its mean failure label among training parts."""
    t = tables(spark, tables_dir)
    cat = distinct_parts(t.raw("categorical", "train").select(KEY, column))
    fit = cat.join(labels(t), KEY)
    apply = distinct_parts(t.raw("categorical", "test").select(KEY, column))
    return enc.target_encode(fit, apply, column).select(KEY, "encoded")


TARGET_ENCODE_SQL = """WITH f AS (SELECT DISTINCT c.Id, c.L1_S24_F473 AS v, n.Response FROM train_categorical c
                        JOIN (SELECT DISTINCT Id, Response FROM train_numeric) n USING (Id)),
m AS (SELECT v, avg(Response) AS m FROM f WHERE v IS NOT NULL GROUP BY v),
a AS (SELECT DISTINCT Id, L1_S24_F473 AS v FROM test_categorical),
e AS (SELECT a.Id, m.m FROM a LEFT JOIN m USING (v))
SELECT Id, coalesce(m, (SELECT avg(m) FROM e)) AS encoded FROM e"""


def target_encode_loo(spark: SparkSession, tables_dir: str, column: str = COLUMN) -> DataFrame:
    """Leave-one-out encoding fitted on even-position training parts, applied to odd ones."""
    t = tables(spark, tables_dir)
    cat = distinct_parts(t.raw("categorical", "train").select(KEY, column))
    parts = alternating_split(cat.join(labels(t), KEY))
    fit = parts.where(F.col("split") == "visible")
    apply = parts.where(F.col("split") == "blind").select(KEY, column, LABEL)
    return enc.target_encode_loo(fit, apply, column).select(KEY, "encoded")


TARGET_ENCODE_LOO_SQL = """WITH p AS (SELECT c.Id, c.v, n.Response, row_number() OVER (ORDER BY c.Id) - 1 AS pos
  FROM (SELECT DISTINCT Id, L1_S24_F473 AS v FROM train_categorical) c JOIN (SELECT DISTINCT Id, Response FROM train_numeric) n USING (Id)),
m AS (SELECT v, avg(Response) AS m FROM p WHERE pos % 2 = 0 AND v IS NOT NULL GROUP BY v HAVING count(*) >= 2),
a AS (SELECT * FROM p WHERE pos % 2 = 1),
e AS (SELECT a.Id, (m.m * (SELECT count(*) FROM a) - a.Response) / ((SELECT count(*) FROM a) - 1) AS e FROM a LEFT JOIN m USING (v))
SELECT Id, coalesce(e, (SELECT avg(e) FROM e)) AS encoded FROM e"""


def label_encode(spark: SparkSession, tables_dir: str, column: str = COLUMN) -> DataFrame:
    """Integer codes of one category column fitted once over train and test together."""
    t = tables(spark, tables_dir)
    parts = distinct_parts(t.stacked("categorical", columns=[column]))
    codes = enc.label_codes(parts, column)
    return enc.label_encode(parts, column, codes).select(KEY, "code")


LABEL_ENCODE_SQL = """WITH p AS (SELECT DISTINCT Id, L1_S24_F473 AS v FROM (SELECT Id, L1_S24_F473 FROM train_categorical
                                                    UNION ALL SELECT Id, L1_S24_F473 FROM test_categorical)),
c AS (SELECT v, CAST(row_number() OVER (ORDER BY v COLLATE C) AS INT) AS code FROM (SELECT DISTINCT v FROM p WHERE v IS NOT NULL))
SELECT Id, CAST(CASE WHEN p.v IS NULL THEN 0 ELSE c.code END AS INT) AS code FROM p LEFT JOIN c USING (v)"""


def fill_mode(spark: SparkSession, tables_dir: str, column: str = COLUMN) -> DataFrame:
    """Missing cells of one category column filled with its mode, or 'missing'."""
    t = tables(spark, tables_dir)
    parts = distinct_parts(t.stacked("categorical", columns=[column]))
    return enc.fill_mode(parts, column).select(KEY, F.col(column).alias("value"))


FILL_MODE_SQL = """WITH p AS (SELECT DISTINCT Id, L1_S24_F473 AS v FROM (SELECT Id, L1_S24_F473 FROM train_categorical
                                                    UNION ALL SELECT Id, L1_S24_F473 FROM test_categorical)),
k AS (SELECT v, count(*) AS n FROM p WHERE v IS NOT NULL GROUP BY v),
f AS (SELECT CASE WHEN (SELECT count(*) FROM k) >= 2 THEN (SELECT v FROM k ORDER BY n DESC, v COLLATE C LIMIT 1) ELSE 'missing' END AS f)
SELECT Id, coalesce(v, (SELECT f FROM f)) AS value FROM p"""


def fill_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined part tables with every missing cell filled by its family's sentinel:
    -9 for dates, -999999 for measurements, '-1' for categories."""
    t = tables(spark, tables_dir)
    df = joined_families(t, "full")
    df = enc.fill_sentinel(df, enc.SENTINELS["date"], t.columns("date"))
    df = enc.fill_sentinel(df, enc.SENTINELS["all"], t.columns("numeric", "test"))
    return enc.fill_sentinel(df, enc.SENTINELS["categorical"], t.columns("categorical"))
