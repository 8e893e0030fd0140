"""Small literal tables built inside the JVM (no Python rows in the plan)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _fields(schema: str | T.StructType) -> list[tuple[str, str]]:
    """(name, SQL type) pairs of a DDL string such as ``"year int, round_group string"``."""
    if isinstance(schema, T.StructType):
        return [(f.name, f.dataType.simpleString()) for f in schema.fields]
    out, depth, start = [], 0, 0
    for i, ch in enumerate(schema + ","):
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        elif ch == "," and depth == 0:
            name, typ = schema[start:i].strip().split(None, 1)
            out.append((name.strip("`"), typ.strip()))
            start = i + 1
    return out


def _sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, (int, float)):
        return repr(v)
    if isinstance(v, dt.datetime):
        return f"TIMESTAMP '{v.isoformat(sep=' ')}'"
    if isinstance(v, dt.date):
        return f"DATE '{v.isoformat()}'"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_rows(spark: SparkSession, rows: Sequence[tuple], schema: str | T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` (a short, fixed list such as a year grid), as one
    ``VALUES`` relation."""
    fields = _fields(schema)
    if not rows:
        return empty_frame(spark, schema)
    values = ", ".join("(" + ", ".join(_sql_literal(v) for v in row) + ")" for row in rows)
    cols = ", ".join(f"c{i}" for i in range(len(fields)))
    select = ", ".join(f"CAST(c{i} AS {t}) AS `{n}`" for i, (n, t) in enumerate(fields))
    return spark.sql(f"SELECT {select} FROM VALUES {values} AS t({cols})")


def empty_frame(spark: SparkSession, schema: str | T.StructType) -> DataFrame:
    """An empty DataFrame with ``schema``."""
    select = ", ".join(f"CAST(NULL AS {t}) AS `{n}`" for n, t in _fields(schema))
    return spark.sql(f"SELECT {select} WHERE FALSE")
