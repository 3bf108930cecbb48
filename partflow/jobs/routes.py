"""How parts move between stations."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.functions.names import KEY, LABEL
from partflow.jobs.common import labels, part_spans, tables
from partflow.plans.ordering import ordered_scan
from partflow.session import cut_lineage
from partflow.sources.parts import PartTables, distinct_parts

_STATION = re.compile(r"(L\d+_S(\d+))_")


def _moves(t: PartTables) -> tuple[DataFrame, Column]:
    """``Id`` and the move ``m`` from stop ``a`` to stop ``b``, each with its time ``at`` and the number of its station; and their names.

    A part arrives at a station at the smallest of the station's dates (NaN
    counts as missing).  Its path is its visited stations by arrival, ties by station
    number; a move is a pair of neighbours on the path.  Paths are built inside each
    row, so only short arrays pass the copy removal.
    """
    columns: dict[tuple[int, str], list[str]] = {}
    for column in t.columns("date"):
        name, number = _STATION.match(column).groups()
        columns.setdefault((int(number), name), []).append(f"nullif({column}, double('NaN'))")
    stops = ", ".join(
        f"struct({dates[0] if len(dates) == 1 else f'least({", ".join(dates)})'} AS at, {i} AS station)"
        for i, (_, dates) in enumerate(sorted(columns.items()))
    )
    path = F.expr(f"array_sort(filter(array({stops}), x -> x.at IS NOT NULL))")
    paths = distinct_parts(t.stacked("date").select(KEY, path.alias("path")))
    moves = paths.where("size(path) > 1").select(
        KEY, F.explode(F.expr("transform(sequence(1, size(path) - 1), i -> struct(path[i - 1] AS a, path[i] AS b))")).alias("m"))
    return moves, F.array(*(F.lit(name) for _, name in sorted(columns)))


def station_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each move between two stations: how many parts make it, how long it takes, how often they fail."""
    t = tables(spark, tables_dir)
    moves, names = _moves(t)
    found = moves.join(labels(t), KEY, "left").select(
        F.col("m.a.station").alias("a"), F.col("m.b.station").alias("b"), F.expr("m.b.at - m.a.at AS time"), LABEL
    ).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n_parts"), F.avg("time").alias("mean_time"), F.max("time").alias("max_time"),
        F.count(LABEL).alias("n_labelled"), F.coalesce(F.sum(LABEL), F.lit(0)).cast("long").alias("failures"),
    )
    return found.select(
        names[F.col("a")].alias("from_station"), names[F.col("b")].alias("to_station"), "n_parts", "mean_time", "max_time",
        "n_labelled", "failures", F.try_divide("failures", "n_labelled").alias("failure_rate"),
    )


STATION_FLOW_SQL = r"""WITH d AS (SELECT * FROM train_date UNION ALL SELECT * FROM test_date),
v AS (UNPIVOT d ON COLUMNS(* EXCLUDE (Id)) INTO NAME c VALUE x),
a AS (SELECT Id, regexp_extract(c, '^(L\d+_S\d+)_', 1) AS s, CAST(regexp_extract(c, '_S(\d+)_', 1) AS INT) AS n, min(x) AS t
      FROM v WHERE NOT isnan(x) GROUP BY ALL),
m AS (SELECT Id, s AS from_station, lead(s) OVER w AS to_station, lead(t) OVER w - t AS time FROM a
      WINDOW w AS (PARTITION BY Id ORDER BY t, n)),
l AS (SELECT DISTINCT Id, Response FROM train_numeric)
SELECT from_station, to_station, count(*) AS n_parts, avg(time) AS mean_time, max(time) AS max_time,
  count(Response) AS n_labelled, CAST(coalesce(sum(Response), 0) AS BIGINT) AS failures,
  CASE WHEN count(Response) > 0 THEN sum(Response) / count(Response) END AS failure_rate
FROM m LEFT JOIN l USING (Id) WHERE to_station IS NOT NULL GROUP BY ALL"""


def station_queues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where parts pile up: how many wait for each station, how long, and when its queue was longest.

    A part waits for the next station on its path from its arrival at the last one until its
    arrival there.  The queue at any moment is the running sum of parts that begin to wait less
    those that arrive, over the distinct times of a station, so a busy station is no single task.
    """
    moves, names = _moves(tables(spark, tables_dir))
    waits = moves.select(F.col("m.b.station").alias("station"), F.col("m.a.at").alias("begins"), F.col("m.b.at").alias("ends"))
    totals = waits.groupBy("station").agg(
        F.count(F.lit(1)).alias("n_parts"), F.count_if(F.col("ends") > F.col("begins")).alias("n_waiting"),
        F.avg(F.col("ends") - F.col("begins")).alias("mean_wait"))
    changes = waits.where("ends > begins").select("station", F.expr("stack(2, begins, 1L, ends, -1L) AS (at, change)")).groupBy(
        "station", "at").agg(F.sum("change").alias("change"))
    longest = ordered_scan(changes, ["at"], partition_by=["station"], sums=["change"]).groupBy("station").agg(
        F.max(F.struct(F.col("_cum_change").alias("length"), (-F.col("at")).alias("before"))).alias("q"))
    return totals.join(longest, "station", "left").select(
        names[F.col("station")].alias("station"), "n_parts", "n_waiting", "mean_wait",
        F.coalesce("q.length", F.lit(0)).alias("longest_queue"), (-F.col("q.before")).alias("queue_time"))


STATION_QUEUES_SQL = r"""WITH d AS (SELECT * FROM train_date UNION ALL SELECT * FROM test_date),
v AS (UNPIVOT d ON COLUMNS(* EXCLUDE (Id)) INTO NAME c VALUE x),
a AS (SELECT Id, regexp_extract(c, '^(L\d+_S\d+)_', 1) AS s, CAST(regexp_extract(c, '_S(\d+)_', 1) AS INT) AS n, min(x) AS t
      FROM v WHERE NOT isnan(x) GROUP BY ALL),
m AS (SELECT lead(s) OVER w AS station, t AS begins, lead(t) OVER w AS ends FROM a WINDOW w AS (PARTITION BY Id ORDER BY t, n)),
c AS (SELECT station, t, sum(k) AS k FROM (SELECT station, begins AS t, 1 AS k FROM m WHERE ends > begins
      UNION ALL SELECT station, ends, -1 FROM m WHERE ends > begins) GROUP BY ALL),
q AS (SELECT station, t, sum(k) OVER (PARTITION BY station ORDER BY t) AS k FROM c),
b AS (SELECT station, max(k) AS k, arg_max(t, (k, -t)) AS t FROM q GROUP BY station)
SELECT m.station, count(*) AS n_parts, count(*) FILTER (WHERE ends > begins) AS n_waiting, avg(ends - begins) AS mean_wait,
  CAST(coalesce(any_value(b.k), 0) AS BIGINT) AS longest_queue, any_value(b.t) AS queue_time
FROM m LEFT JOIN b ON b.station = m.station WHERE m.station IS NOT NULL GROUP BY m.station"""


def parts_near_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each test part, the closest known failures before and after it in start-time order, and how many places away.

    The running number of failures up to a part names both: the last failure before it has
    that number, the next one the number after.  So one ordered scan and two joins on that
    number are enough, however many parts lie in between.
    """
    t = tables(spark, tables_dir)
    start = F.nanvl("start_date", F.lit(None).cast("double")).alias("start")
    parts = part_spans(t).select(KEY, "is_train", start).join(labels(t), KEY, "left").select(
        KEY, "is_train", "start", F.coalesce(F.col("is_train") & (F.col(LABEL) == 1), F.lit(False)).cast("long").alias("failed")
    )
    placed = cut_lineage(ordered_scan(parts, ["start", KEY], sums=["failed"]))
    failures = placed.where("failed = 1")
    before = failures.select(F.col("_cum_failed").alias("number"), F.col(KEY).alias("previous_failure"), F.col("_position").alias("at"))
    after = failures.select((F.col("_cum_failed") - 1).alias("number"), F.col(KEY).alias("next_failure"), F.col("_position").alias("then"))
    tested = placed.where("not is_train").withColumnRenamed("_cum_failed", "number")
    return tested.join(before, "number", "left").join(after, "number", "left").select(
        KEY, "previous_failure", (F.col("_position") - F.col("at")).alias("previous_distance"),
        "next_failure", (F.col("then") - F.col("_position")).alias("next_distance"),
    )


PARTS_NEAR_FAILURES_SQL = """WITH d AS (SELECT *, true AS is_train FROM train_date UNION ALL SELECT *, false FROM test_date),
v AS (UNPIVOT d ON COLUMNS(* EXCLUDE (Id, is_train)) INTO NAME c VALUE x),
s AS (SELECT Id, min(x) AS start FROM v WHERE NOT isnan(x) GROUP BY Id),
f AS (SELECT DISTINCT Id, true AS failed FROM train_numeric WHERE Response = 1),
o AS (SELECT Id, is_train, is_train AND coalesce(failed, false) AS failed, row_number() OVER (ORDER BY start NULLS LAST, Id) AS n
      FROM (SELECT DISTINCT Id, is_train FROM d) LEFT JOIN s USING (Id) LEFT JOIN f USING (Id)),
w AS (SELECT *, last_value(CASE WHEN failed THEN {'id': Id, 'n': n} END IGNORE NULLS) OVER (ORDER BY n ROWS UNBOUNDED PRECEDING) AS p,
  first_value(CASE WHEN failed THEN {'id': Id, 'n': n} END IGNORE NULLS) OVER (ORDER BY n ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS q FROM o)
SELECT Id, p.id AS previous_failure, n - p.n AS previous_distance, q.id AS next_failure, q.n - n AS next_distance FROM w WHERE NOT is_train"""
