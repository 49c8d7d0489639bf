"""Compare a Spark DataFrame with a DuckDB query over the same parquet tables.

Both sides are brought to plain Python values: instants as epoch
microseconds, wall clocks and dates as ISO text, so no time zone enters the
comparison.  Rows are compared as sorted multisets; floats with a relative
tolerance.
"""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["access_log", "log_stream", "legacy_log", "access_records", "host_flags", "combined_log", "delivery_log"]


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, (T.TimestampNTZType, T.DateType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss") if isinstance(
                f.dataType, T.TimestampNTZType
            ) else c.cast("string")
        cols.append(c.alias(f.name))
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return df.columns, rows


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    names = rel.columns
    exprs = []
    for n, ty in zip(names, rel.types):
        q = f'"{n}"'
        s = str(ty)
        if s.startswith("TIMESTAMP WITH TIME ZONE"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif s == "TIMESTAMP":
            exprs.append(f"strftime({q}, '%Y-%m-%d %H:%M:%S') AS {q}")
        elif s == "DATE":
            exprs.append(f"CAST({q} AS VARCHAR) AS {q}")
        elif s == "HUGEINT":
            exprs.append(f"CAST({q} AS BIGINT) AS {q}")
        else:
            exprs.append(q)
    rows = con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()
    con.close()
    return names, [tuple(r) for r in rows]


def _key(row: tuple):
    return tuple((v is None, "" if v is None else (round(v, 9) if isinstance(v, float) else v)) for v in row)


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> bool:
    if len(left) != len(right):
        return False
    for a, b in zip(sorted(left, key=_key), sorted(right, key=_key)):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=1e-12):
                    return False
            elif x != y:
                return False
    return True


def assert_same(df: DataFrame, sql: str, data_dir: str) -> None:
    names, got = spark_rows(df)
    exp_names, expected = duckdb_rows(sql, data_dir)
    assert names == exp_names, (names, exp_names)
    if not same_rows(got, expected):
        g, e = set(got), set(expected)
        raise AssertionError(
            f"{len(got)} vs {len(expected)} rows; only in spark: {sorted(g - e, key=_key)[:5]}; "
            f"only in duckdb: {sorted(e - g, key=_key)[:5]}"
        )
