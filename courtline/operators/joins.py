"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL, keeping one copy of each key.

    Spark plans ``<=>`` keys as ordinary hash keys, so this shuffles like a
    normal equi-join.
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{c}" for c in keys])
