"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from caremart import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the functions in ``plans`` and ``streaming`` that take ``spark, source_dir`` first."""
    return _find_jobs_by_dir_param("source_dir")


def discover_drop_dir_jobs() -> dict[str, Job]:
    """Return the jobs that read the drop directory directly, taking ``spark, drop_dir`` first."""
    return _find_jobs_by_dir_param("drop_dir")


def _find_jobs_by_dir_param(folder: str) -> dict[str, Job]:
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", folder]
    }
