"""Shared helpers for reading landed files."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_COLUMNS = ("file_id", "file_name", "landed_at")


def decode_bytes(content: Column, encoding: str = "UTF-8") -> Column:
    """Decode binary content to a string without failing on invalid bytes."""
    if encoding != "UTF-8":
        return F.decode(content, encoding)
    return F.make_valid_utf8(content.cast("string"))


def file_text(encoding: str = "UTF-8") -> Column:
    """Decode a file's ``content`` and strip any leading byte-order mark."""
    text = decode_bytes(F.col("content"), encoding)
    has_bom = text.startswith("\N{BYTE ORDER MARK}")
    return F.when(has_bom, F.substr(text, F.lit(2))).otherwise(text)


def file_named(
    prefixes: Sequence[str] = ("",), containing: str = "", suffix: str = ""
) -> Column:
    """Return whether ``file_name`` matches one of the prefixes, the substring and the suffix."""
    name = F.col("file_name")
    has_prefix = reduce(operator.or_, [name.startswith(prefix) for prefix in prefixes])
    return has_prefix & name.contains(containing) & name.endswith(suffix)
