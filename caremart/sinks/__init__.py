"""Output sinks: warehouse tables and exported reports."""

from caremart.sinks.warehouse import Table, Warehouse

__all__ = ["Table", "Warehouse"]
