"""SQL text for expressions over hundreds of columns.

The part tables are wide.  Building one ``Column`` object per column costs a
round trip from Python to the JVM each time (plus one more when the Python
object is collected), which at a few thousand columns adds seconds to every
job before Spark runs anything.  These helpers write the same expression as one
SQL string that Spark parses in a single call.  The plan is identical: the
string is parsed into the same Catalyst expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ident(name: str) -> str:
    """A column name as a quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def struct_array(rows: list[dict[str, str]]) -> str:
    """``array(named_struct(...), ...)`` from rows of ``{field: sql}``."""
    items = []
    for r in rows:
        items.append("named_struct(" + ", ".join(f"{text(k)}, {v}" for k, v in r.items()) + ")")
    return "array(" + ", ".join(items) + ")"


def long_form(rows: list[dict[str, str]]) -> Column:
    """Generator column: one output row per entry, fields as columns (``inline`` of a struct array)."""
    return F.expr(f"inline({struct_array(rows)})")


def stack(pairs: list[tuple[str, str]], names: tuple[str, str]) -> str:
    """``stack`` generator turning ``(label sql, value sql)`` pairs into rows of two columns."""
    body = ", ".join(f"{a}, {b}" for a, b in pairs)
    return f"stack({len(pairs)}, {body}) AS ({ident(names[0])}, {ident(names[1])})"

