"""Shipping task-side Python code to executors.

Functions run inside ``applyInPandas`` are pickled by reference when their module is
importable on the driver, which fails on executors where the package is not installed.
Registering a module makes its functions travel by value with each job instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
