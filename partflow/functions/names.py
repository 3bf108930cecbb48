"""Station column names: parsing, station membership and feature-name mapping.

Station columns are named ``L<line>_S<station>_<D|F><number>``.  ``D`` marks a
date; ``F`` serves numeric and categorical columns alike, so the family comes
from the table a column belongs to.  Names are schema metadata, so parsing them
happens once on the driver; the per-row work stays in Spark expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

STATION_COLUMN = re.compile(r"^L(\d+)_S(\d+)_([DF])(\d+)$")
STATION_COLUMN_SQL = r"^L(\d+)_S(\d+)_([DF])(\d+)$"
KEY = "Id"
LABEL = "Response"
# Suffixes that neighbour-gap features add to the column they are derived from.
GAP_SUFFIXES = ("_id_diff", "_reverse", "_magic")


@dataclass(frozen=True)
class StationColumn:
    name: str
    line: int
    station_no: int
    kind: str
    number: int

    @property
    def station(self) -> str:
        return f"L{self.line}_S{self.station_no}"


def parse(name: str) -> StationColumn | None:
    m = STATION_COLUMN.match(name)
    if not m:
        return None
    return StationColumn(name, int(m.group(1)), int(m.group(2)), m.group(3), int(m.group(4)))


def station_columns(names: list[str]) -> list[StationColumn]:
    """Parsed station columns, in number order."""
    parsed = [p for p in (parse(n) for n in names) if p is not None]
    return sorted(parsed, key=lambda p: p.number)


def stations(names: list[str]) -> list[str]:
    """Distinct station prefixes ordered by station number."""
    seen = {}
    for p in station_columns(names):
        seen[p.station] = (p.station_no, p.line)
    return sorted(seen, key=lambda s: seen[s])


def station_no(station: str) -> int:
    return int(station.split("_S")[1])


def members(station: str, names: list[str], match: str = "substring") -> list[str]:
    """Columns that belong to a station.

    ``match='substring'`` keeps every column whose name contains the prefix, so
    ``L0_S1`` also takes ``L0_S10``..``L0_S19``; this is how the features were
    defined originally and it is the default.  ``match='exact'`` uses the
    parsed station.
    """
    cols = [p for p in station_columns(names)]
    if match == "exact":
        return [p.name for p in cols if p.station == station]
    return [p.name for p in cols if station in p.name]


def base_feature(col: Column) -> Column:
    """Map a gap feature to the column it derives from (drops the gap suffixes)."""
    stripped = F.regexp_replace(col, "_id_diff|_reverse|_magic", "")
    return F.when(col.contains("id_diff"), stripped).otherwise(col)


def trimmed(col: Column) -> Column:
    """Names from text lists: surrounding blanks, tabs and line ends removed."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")
