"""Spark jobs that build the data warehouse for a home-care and outpatient provider."""
