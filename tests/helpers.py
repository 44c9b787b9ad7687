"""Helpers to build small raw tables and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from clicktrail.sources.conform import Sources
from clicktrail.sources.schemas import ALL_EVENTS, RAW_SCHEMAS

DAY = dt.datetime(2024, 1, 1)


def at(hms: str) -> dt.datetime:
    h, m, s = (int(x) for x in hms.split(":"))
    return DAY.replace(hour=h, minute=m, second=s)


def raw_frame(spark, table: str, rows: list[dict]):
    schema = RAW_SCHEMAS[table] if table in RAW_SCHEMAS else ALL_EVENTS
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def sources_of(spark, **tables) -> Sources:
    """Sources made of the given raw rows; absent tables are empty, and per-event tables
    come from the event log filtered by name."""
    frames = {t: raw_frame(spark, t, tables.get(t, [])) for t in RAW_SCHEMAS}
    return Sources(spark, "/nonexistent-source-folder", frames)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return round(float(v), 6)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.datetime64):
        return pd.Timestamp(v).to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def normalized_rows(pdf: pd.DataFrame) -> list[tuple]:
    pdf = pdf.astype(object).where(pdf.notna(), None)
    return [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(got: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    if not ordered:
        got, expected = sorted(got, key=sort_key), sorted(expected, key=sort_key)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for i, (g, e) in enumerate(zip(got, expected)):
        assert g == e, f"row {i}: {g} != {e}"
