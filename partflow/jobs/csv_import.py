"""Import of the part tables from headed CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.functions.names import KEY
from partflow.operators.profile import long_values
from partflow.sources.parts import FAMILIES, SPLITS, PartTables, table_name, table_path


def import_csv(spark: SparkSession, csv_dir: str, tables_dir: str) -> DataFrame:
    """Loads the six files ``<table>.csv`` of ``csv_dir`` and writes them as typed tables to ``tables_dir``.

    Types follow the header and the table, whatever the cells hold.  Empty cells, NaN and
    empty strings are missing; everything else returns unchanged.  The result describes what
    was written, one row for each table and column: type, rows, cells with a value, different
    values, and the smallest and largest number.
    """
    received, written = PartTables(spark, csv_dir, "csv"), PartTables(spark, tables_dir)
    found = []
    for family in FAMILIES:
        for split in SPLITS:
            name = table_name(family, split)
            received.raw(family, split).write.parquet(table_path(tables_dir, name))
            table = written.raw(family, split)
            types = {f.name: f.dataType.simpleString() for f in table.schema}
            words = [c for c, kind in types.items() if kind == "string"]
            numbers = [c for c in types if c not in words and c != KEY]
            # an Id may have more digits than a double holds
            values = [(table.select(F.lit(KEY).alias("column_name"), F.col(KEY).alias("value")), "value")]
            values += [(long_values(table, columns, kind), number) for columns, kind, number in
                       ((numbers, "double", "value"), (words, "string", None)) if columns]
            kinds = F.create_map(*(F.lit(x) for pair in types.items() for x in pair))
            for cells, number in values:
                bound = F.col(number).cast("double") if number else F.lit(None).cast("double")
                # equal cells are counted in each task first, so a frequent value costs little
                counted = cells.groupBy("column_name", "value").count()
                found.append(counted.groupBy("column_name").agg(
                    F.sum("count").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("count"))), F.lit(0)).alias("non_null"),
                    F.count("value").alias("distinct_values"), F.min(bound).alias("min_value"), F.max(bound).alias("max_value"),
                ).select(F.lit(name).alias("table_name"), "column_name", kinds[F.col("column_name")].alias("column_type"),
                         "n_rows", "non_null", "distinct_values", "min_value", "max_value"))
    return reduce(DataFrame.unionByName, found)
