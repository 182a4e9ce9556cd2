"""Every runnable job by name, for the command line and for scheduling tools."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import changes, checks, dimensions, estimates, loads, nightly, quality, reports

_MODULES = [checks, quality, loads, dimensions, reports, changes, estimates, nightly]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public job functions of the plan modules: name -> job(spark, source_dir)."""
    found = {}
    for module in _MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params[:2]]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names == ["spark", "source_dir"] and rest_optional:
                found[name] = fn
    return dict(sorted(found.items()))
