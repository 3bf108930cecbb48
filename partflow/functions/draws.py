"""Repeatable uniform draws keyed by a seed and the part Id.

``u`` is the first 8 hex digits of ``md5('<seed>:<Id>')`` divided by 2**32.  It
depends only on the seed and the key, never on partitioning or row order, so a
split or sample is identical after a task retry or on another cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, key: str | Column = "Id") -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
