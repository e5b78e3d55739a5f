"""Visits that sites book in spreadsheets instead of the record system."""
