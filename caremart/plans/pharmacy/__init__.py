"""Prescribed and dispensed drugs."""
