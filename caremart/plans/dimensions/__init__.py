"""Dimension tables for people, code lists, locations and external registries."""
