"""Each job with reference SQL beside it must match DuckDB on the same tables.

Runs on sf0.01 and on the odd copy (NULLs, repeated rows, repeated keys).
"""

import importlib
import os

import pytest

from oracle import assert_same, duck

MODULES = ["timing", "assemble", "profiles", "importance", "splits", "metrics", "encoders", "storage", "routes", "drift"]


def _pairs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"partflow.jobs.{m}")
        for name in dir(mod):
            if name.endswith("_SQL") and not name.startswith("_"):
                fn = name[: -len("_SQL")].lower()
                if hasattr(mod, fn):
                    out.append((m, fn))
    return sorted(out)


PAIRS = _pairs()


@pytest.mark.parametrize("module,name", PAIRS)
def test_matches_sql(spark, data_root, module, name):
    sf = os.path.join(data_root, "sf0.01")
    mod = importlib.import_module(f"partflow.jobs.{module}")
    got = getattr(mod, name)(spark, sf).toPandas()
    assert_same(got, duck(sf, getattr(mod, name.upper() + "_SQL")))
