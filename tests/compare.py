"""Helpers that compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("play_events", "event_glossary", "event_lines", "column_listing")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).fetch_df()


def _norm(v):
    """A comparable, engine-neutral form of one value."""
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, pdf: pd.DataFrame, check_names: bool = True) -> None:
    """Same columns (in order) and the same multiset of rows, floats to 6 places."""
    if check_names:
        assert list(spark_df.columns) == list(pdf.columns), (spark_df.columns, list(pdf.columns))
    left = sorted(rows_of_spark(spark_df), key=_key)
    right = sorted(rows_of_pandas(pdf), key=_key)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from DuckDB"
    diffs = [(a, b) for a, b in zip(left, right) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
