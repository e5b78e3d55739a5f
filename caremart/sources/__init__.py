"""Data sources: record-system tables, uploaded workbooks and landed files."""

from caremart.sources.tables import Sources

__all__ = ["Sources"]
