"""Table-valued functions for analyst queries, defined in SQL so Spark inlines them in the plan.

SELECT c.cohort, code_list.code
FROM cohorts AS c LEFT JOIN LATERAL split_codes(c.diagnoses) AS code_list
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import SparkSession

from caremart.sql_files import read_sql

# In dependency order: a function may call those listed before it.
TABLE_FUNCTIONS = ("split_list", "split_codes")
_registration_lock = Lock()


def register_table_functions(spark: SparkSession) -> None:
    """Register any ``TABLE_FUNCTIONS`` not yet defined in this session."""
    with _registration_lock:
        for name in TABLE_FUNCTIONS:
            if not spark.catalog.functionExists(name):
                spark.sql(read_sql(__package__, name))
