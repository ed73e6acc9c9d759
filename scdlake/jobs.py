"""Registry of the batch jobs by name, for command-line use.

Every job takes ``(spark, root)`` - ``root`` being the folder with the input
tables - and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scdlake.plans import dimension, inspection, layers, refresh, reporting, runs

MODULES = (layers, reporting, inspection, dimension, runs, refresh)


def registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public job functions of the plan modules, by name."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code is None or code.co_argcount < 2 or code.co_varnames[:2] != ("spark", "root"):
                continue
            out[name] = fn
    return out
