"""Shared part-level views used by several jobs.

Every view drops copies (rows sharing an Id are exact copies) after projecting
to the columns it needs, so the exchange that removes them carries narrow rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.functions.names import KEY, LABEL, stations
from partflow.operators import stations as st
from partflow.sources.parts import PartTables, distinct_parts


def tables(spark: SparkSession, tables_dir: str) -> PartTables:
    return PartTables(spark, tables_dir)


def date_columns(t: PartTables) -> list[str]:
    return t.columns("date")


def station_list(t: PartTables) -> list[str]:
    """The stations named by the date columns (every station has dates)."""
    return stations(date_columns(t))


def part_spans(t: PartTables) -> DataFrame:
    """``Id, is_train, start_date, end_date, time_span`` for every date row."""
    d = t.stacked("date")
    return distinct_parts(d.select(KEY, "is_train", *st.part_time_span_columns(date_columns(t))))


def labels(t: PartTables) -> DataFrame:
    """Distinct ``Id, Response`` of the labelled train numeric table."""
    return distinct_parts(t.raw("numeric", "train").select(KEY, LABEL))


def numeric_ids(t: PartTables) -> DataFrame:
    """Distinct ``Id, is_train`` of the numeric tables."""
    return distinct_parts(t.stacked("numeric", columns=[]))


def family_ids(t: PartTables, family: str) -> DataFrame:
    return distinct_parts(t.stacked(family, columns=[]))


def scored_parts(t: PartTables) -> DataFrame:
    """Labelled train parts with a stand-in score ``((Id mod 1000) + 600 y) / 1600``.

    The metric jobs accept any ``(label, score)`` table; this deterministic score
    has ties and a planted signal, so curves and thresholds are exercised on
    the real part list without a model.
    """
    y = F.col(LABEL)
    s = ((F.col(KEY) % 1000) + 600 * y).cast("double") / 1600.0
    return labels(t).select(KEY, y.alias("label"), s.alias("score"))
