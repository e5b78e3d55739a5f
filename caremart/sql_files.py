"""Load SQL files from the ``sql`` directory of the package that owns them."""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from importlib import resources

_INCLUDE = re.compile(r"\{\{([\w.]+)\}\}")


def read_sql(package: str, name: str) -> str:
    """Read ``sql/<name>.sql`` from ``package`` and expand its includes.

    ``{{fragment}}`` includes the common table expressions from that file in ``sources/sql``,
    and ``{{plans.fees.name}}`` includes the named file from another ``caremart`` package.
    """

    def resolve_include(match: re.Match) -> str:
        subpackage, _, fragment = match[1].rpartition(".")
        return read_sql(f"caremart.{subpackage or 'sources'}", fragment).strip()

    return _INCLUDE.sub(
        resolve_include, _file(package, name).read_text(encoding="utf-8")
    )


def has_specification(job: Callable) -> bool:
    """Return whether ``job`` has reference SQL; estimates and models cannot be expressed in SQL."""
    package = _get_job_package(job)
    return bool(package) and _file(package, job.__name__).is_file()


def read_reference_sql(job: Callable) -> str:
    """Read the DuckDB query that defines the default output of ``job`` independently of Spark."""
    return read_sql(_get_job_package(job), job.__name__)


def _get_job_package(job: Callable) -> str:
    return sys.modules[job.__module__].__package__


def _file(package: str, name: str):
    return resources.files(package) / "sql" / f"{name}.sql"
