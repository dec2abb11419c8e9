"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

SQL_DIR = Path(__file__).resolve().parent.parent / "granary"

TABLES = (
    "collections", "granules", "link_entries", "item_docs",
    "archive_items", "store_files", "searches", "run_requests",
)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (np.datetime64, datetime.datetime)):
        v = pd.Timestamp(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        if v == v.normalize():
            return v.date().isoformat()
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return round(v, 6)
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    out = []
    for r in df.collect():
        d = r.asDict(recursive=True)
        vals = []
        for c in cols:
            v = d[c]
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = pd.Timestamp(v)
            elif hasattr(v, "hour") and hasattr(v, "date"):
                v = pd.Timestamp(v)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=repr)


def compare(df, root: str, sql: str) -> tuple[bool, str]:
    expected = rows_of(duckdb_result(root, sql), df.columns)
    actual = spark_rows(df)
    if expected == actual:
        return True, f"{len(actual)} rows match"
    missing = [r for r in expected if r not in set(actual)]
    extra = [r for r in actual if r not in set(expected)]
    return False, (
        f"expected {len(expected)} rows, got {len(actual)}; "
        f"missing {missing[:3]} extra {extra[:3]}"
    )
