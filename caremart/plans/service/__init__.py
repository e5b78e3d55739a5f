"""Complaints, satisfaction, activity counts and management indicators."""
