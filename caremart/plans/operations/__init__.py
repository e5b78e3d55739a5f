"""Warehouse operations: the nightly pipeline, reloads and quality checks on incoming data."""
