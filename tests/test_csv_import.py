"""Import of part tables from CSV files written by another program."""

import csv

from partflow.jobs.csv_import import import_csv
from partflow.sources.parts import PartTables

# made-up cells that are easily changed on the way
CELLS = ["a,b", 'say "T1"', "two\nlines", "cr\r\nlf", "  outer  ", "Größe 漢", "", "back\\", "#1", " ", "NaN", "null", "a,b"]
NUMBERS = ["0.1", "1e-300", "123456789.12345679", "-0.30000000000000004", "", "NaN", "5"]


def write(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n").writerows([header, *rows])


def test_nothing_is_lost(spark, tmp_out):
    for split in ("train", "test"):
        label = ["Response"] if split == "train" else []
        write(f"{tmp_out}/{split}_date.csv", ["Id", "L0_S0_D1", "L0_S1_D5"], [[i, x, ""] for i, x in enumerate(NUMBERS)])
        write(f"{tmp_out}/{split}_numeric.csv", ["Id", "L0_S0_F0", *label], [[2**60 + i, x, *[i % 2] * len(label)] for i, x in enumerate(NUMBERS)])
        write(f"{tmp_out}/{split}_categorical.csv", ["Id", "L0_S0_F2", "L0_S0_F4"], [[i, x, ""] for i, x in enumerate(CELLS)])
    found = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in import_csv(spark, tmp_out, f"{tmp_out}/tables").collect()}
    loaded = PartTables(spark, f"{tmp_out}/tables")
    assert [r[1] for r in loaded.raw("categorical", "train").orderBy("Id").collect()] == [x or None for x in CELLS]
    assert [r[1] for r in loaded.raw("numeric", "test").orderBy("Id").collect()] == [
        None if x in ("", "NaN") else float(x) for x in NUMBERS]
    assert found["train_categorical", "L0_S0_F2"] == ("string", 13, 12, 11, None, None)
    assert found["train_categorical", "L0_S0_F4"] == ("string", 13, 0, 0, None, None)
    assert found["test_date", "L0_S1_D5"] == ("double", 7, 0, 0, None, None)
    assert found["train_numeric", "Response"] == ("int", 7, 7, 2, 0.0, 1.0)
    assert found["test_numeric", "Id"][:4] == ("bigint", 7, 7, 7) and len(found) == 17
