"""Helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import math
import os
from decimal import Decimal

from shelfwise.plans import changes, checks, dimensions, estimates, history, loads, quality, reports

JOB_MODULES = [checks, quality, loads, dimensions, reports, changes, estimates, history]


def data_dir(name: str) -> str:
    """A folder of raw tables below TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def job(name: str):
    """The job registered under ``name`` (jobs are named after what they compute)."""
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


def norm(value):
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in df.collect()), key=repr)


def plain_rows(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in rows), key=repr)
