"""Shared test helpers: building bronze-shaped rows and comparing row multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from wardflow.schema import BRONZE_COLUMNS, BRONZE_DDL

T0 = dt.datetime(2026, 1, 2, 3, 0, tzinfo=dt.timezone.utc)


def rows_of(spark, records: list[dict]):
    """A raw encounters-shaped DataFrame: unspecified columns NULL, landing columns filled."""
    full = []
    for i, r in enumerate(records):
        row = {c: None for c in BRONZE_COLUMNS}
        row["encounter_id"] = str(i + 1)
        row["source_file"] = "landing/site_0001/encounters_20260101.csv"
        row["landed_at"] = T0
        row.update(r)
        full.append(tuple(row[c] for c in BRONZE_COLUMNS))
    return spark.createDataFrame(full, BRONZE_DDL)


def norm(v, digits=6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)
