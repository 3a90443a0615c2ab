"""Registry for looking up built-in jobs by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tableprep import jobs


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find functions in this package whose positional parameters are ``spark`` and ``data_dir``."""
    registry = {}
    for module in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            if inspect.getfullargspec(function).args == ["spark", "data_dir"]:
                registry[name] = function
    return dict(sorted(registry.items()))
