"""Distribution of this package to the executors that run its Python code."""

from __future__ import annotations

import io
import uuid
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from caremart.storage import create_scratch_location

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    root = Path(__file__).parent
    with _shipping_lock:
        # A package imported from an archive was already distributed via ``--py-files``.
        if spark.sparkContext in _shipped_contexts or not root.is_dir():
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in root.rglob("*.py"):
                archive.write(module, module.relative_to(root.parent))
        target = (
            create_scratch_location(spark, "library")
            / f"{root.name}-{uuid.uuid4().hex}.zip"
        )
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.qualified())
        _shipped_contexts.add(spark.sparkContext)
