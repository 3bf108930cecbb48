"""Reading the six part tables with declared schemas.

The three families (dates, numeric, categorical) each come as a train table and
a test table.  Column types are declared from the header pattern, never
inferred: ``Id`` is a long, ``Response`` an int, date and numeric station
columns doubles, categorical station columns strings.  Only the header is read
to build the schema; Parquet scans then prune to the columns a query uses.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partflow.functions.names import KEY, LABEL, parse
from partflow.functions.sqltext import ident

FAMILIES = ("date", "numeric", "categorical")
SPLITS = ("train", "test")


#: Cells in double quotes may hold commas, line breaks and doubled quotes; blanks count; an odd number or row is an error.
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True, "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def table_name(family: str, split: str) -> str:
    return f"{split}_{family}"


def declared_schema(names: list[str], family: str) -> T.StructType:
    """Schema from the header: types follow the column-name pattern and family."""
    fields = []
    for n in names:
        if n == KEY:
            fields.append(T.StructField(n, T.LongType(), False))
        elif n == LABEL:
            fields.append(T.StructField(n, T.IntegerType(), True))
        elif parse(n) is not None:
            kind = parse(n).kind
            if kind == "D" or family != "categorical":
                fields.append(T.StructField(n, T.DoubleType(), True))
            else:
                fields.append(T.StructField(n, T.StringType(), True))
        else:
            raise ValueError(f"unexpected column {n!r} in the {family} family")
    return T.StructType(fields)


def header(spark: SparkSession, path: str, fmt: str = "parquet") -> list[str]:
    """Column names only; for CSV the first line, for Parquet the footer."""
    if fmt == "csv":
        return spark.read.options(**CSV_OPTIONS).csv(path).columns
    return spark.read.parquet(path).columns


def read_table(spark: SparkSession, path: str, family: str, fmt: str = "parquet") -> DataFrame:
    schema = declared_schema(header(spark, path, fmt), family)
    reader = spark.read.schema(schema)
    if fmt == "csv":
        # Empty cells are missing values, and so are NaN and empty strings.
        empty = {T.DoubleType(): "double('NaN')", T.StringType(): "''"}
        cells = [f"nullif({ident(f.name)}, {empty[f.dataType]}) AS {ident(f.name)}" if f.dataType in empty else ident(f.name) for f in schema]
        return reader.options(**CSV_OPTIONS).csv(path).selectExpr(*cells)
    return reader.parquet(path)


class PartTables:
    """The six raw tables of one data set folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.tables_dir = tables_dir
        self.fmt = fmt
        self._cache: dict[tuple[str, str], DataFrame] = {}

    def raw(self, family: str, split: str) -> DataFrame:
        key = (family, split)
        if key not in self._cache:
            path = table_path(self.tables_dir, table_name(family, split), self.fmt)
            self._cache[key] = read_table(self.spark, path, family, self.fmt)
        return self._cache[key]

    def columns(self, family: str, split: str = "train") -> list[str]:
        """Station columns of a family, in header order."""
        return [c for c in self.raw(family, split).columns if parse(c) is not None]

    def stacked(self, family: str, columns: list[str] | None = None, label: bool = False) -> DataFrame:
        """Train and test rows of a family stacked by name with an ``is_train`` tag.

        Test tables lack the label; it is padded with NULL when ``label`` is set.
        Copies are not removed here; callers project first, then drop copies.
        """
        parts = []
        for split in SPLITS:
            df = self.raw(family, split)
            cols = [KEY] + (columns if columns is not None else self.columns(family, split))
            if label and LABEL in df.columns:
                cols = cols + [LABEL]
            elif label:
                df = df.withColumn(LABEL, F.lit(None).cast("int"))
                cols = cols + [LABEL]
            tag = "true" if split == "train" else "false"
            parts.append(df.selectExpr(*[ident(c) for c in cols], f"{tag} AS is_train"))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


#: Wide rows that one task should hold at most.
TASK_ROWS = 20_000


def wide_row_tasks(df: DataFrame) -> int:
    """Tasks among which the rows of a wide table should be dealt.

    Missing cells take almost no room in a shuffle but eight bytes each in memory, so tasks that
    Spark sizes by their shuffled bytes can need gigabytes.  The number of rows shows what they need.
    """
    return max(1, math.ceil(df.select(KEY).count() / TASK_ROWS))


def distinct_parts(df: DataFrame) -> DataFrame:
    """One row per Id.  Rows sharing an Id are exact copies, so keeping any is exact.

    Hashing on the key alone (not every column) keeps the exchange narrow and
    lets later joins on ``Id`` reuse the same partitioning.  Columns that a
    later step does not use are pruned from the scan.
    """
    return df.dropDuplicates([KEY])


def distinct_wide_parts(df: DataFrame) -> DataFrame:
    """One row per Id, for steps that go on to use every column of a wide table.

    The non-key columns travel as one struct under a single ``any_value``
    instead of one aggregate buffer per column, which is several times faster
    on tables with hundreds of columns.  The plan is a sort-based aggregate
    with a partial (map-side) step, so a large group of copies collapses inside
    each task before the shuffle, and the output stays hash-partitioned on
    ``Id``.  The struct keeps every column, so the scan is not pruned: select
    the needed columns first, or use :func:`distinct_parts`.
    """
    rest = [c for c in df.columns if c != KEY]
    if not rest:
        return df.distinct()
    row = "any_value(struct(" + ", ".join(ident(c) for c in rest) + "))"
    one = df.groupBy(KEY).agg(F.expr(row).alias("_row"))
    if df.columns[0] == KEY:
        return one.select(KEY, "_row.*")
    return one.selectExpr(*[ident(c) if c == KEY else f"_row.{ident(c)} AS {ident(c)}" for c in df.columns])
