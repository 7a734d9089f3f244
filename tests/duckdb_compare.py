"""Compare a Spark result with DuckDB SQL stating the same result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("patients", "encounters", "conditions", "procedures", "observations", "medications",
          "immunizations", "readmission_predictions", "trial_runs", "new_conditions", "new_procedures",
          "new_observations", "new_medications", "new_immunizations")


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v)) if abs(v) < 2 ** 53 else (2, v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    return (6, str(v))


def rows_of(df) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same(spark_df, con, sql: str):
    got = rows_of(spark_df)
    want = sql_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n duckdb {w}"
