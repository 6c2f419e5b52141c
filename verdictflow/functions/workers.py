"""Shipping Python callables to Spark's Python workers.

Functions defined in this package are pickled by value when they run inside
``mapInPandas``, so executors need not have the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark import cloudpickle

PACKAGE = __name__.split(".")[0]


def ship_by_value(fn: Callable) -> None:
    """Pickle ``fn``'s module by value when it belongs to this package."""
    module = getattr(fn, "__module__", None) or ""
    if module == PACKAGE or module.startswith(PACKAGE + "."):
        cloudpickle.register_pickle_by_value(sys.modules[module])
