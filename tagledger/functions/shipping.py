"""Shipping Python code to executors that may not have this package installed."""

from __future__ import annotations

import sys
from types import ModuleType

from pyspark import cloudpickle


def by_value(*modules: ModuleType | str | None) -> None:
    """Pickle functions of these modules by value, so Python workers need not import them."""
    for module in modules:
        if isinstance(module, str):
            module = sys.modules.get(module)
        if module is not None and module.__name__ != "__main__":
            cloudpickle.register_pickle_by_value(module)
