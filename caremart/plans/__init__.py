"""Jobs, grouped by business domain.

A job is a function ``job(spark, source_dir, ...)`` that returns its result. Jobs that persist data
also take ``warehouse_dir``; if it is omitted, they write to a temporary warehouse in scratch space.
"""
