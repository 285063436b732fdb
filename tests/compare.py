"""Helpers to compare a Spark result with DuckDB's answer as row multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("flow_records", "source_files", "ingest_ledger", "label_catalog", "flow_features",
          "window_scores", "packet_log", "model_weights")


def duck_answer(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return round(float(v), digits)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int = 6) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=repr)


def spark_rows(sdf, digits: int = 6) -> tuple[list[str], list[tuple]]:
    rows = sdf.collect()
    cols = sdf.columns
    pdf = pd.DataFrame([[r[c] for c in cols] for r in rows], columns=cols)
    for c in cols:
        pdf[c] = pdf[c].apply(lambda v: v.asDict(recursive=True) if hasattr(v, "asDict") else
                              [x.asDict() if hasattr(x, "asDict") else x for x in v] if isinstance(v, list) else v)
    return cols, rows_of(pdf, cols, digits)
