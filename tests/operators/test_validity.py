import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from caremart.operators.frames import literal_table
from caremart.operators.validity import with_valid_version
from tests.support import at, to_multiset

VERSION_SCHEMA = (
    "person int, valid_from timestamp_ntz, valid_to timestamp_ntz, version int"
)
TIME_UNITS = [
    timedelta(**{unit: 1})
    for unit in ("microseconds", "seconds", "hours", "days", "weeks")
]


@pytest.mark.parametrize("origin", ["2023-05-01", "1970-01-01"])
def test_point_in_time_join_matches_brute_force(spark, origin):
    rng = random.Random(origin)

    def jitter(timestamp):
        return timestamp + rng.randint(-3, 30) * rng.choice(TIME_UNITS)

    start_times = [jitter(jitter(at(origin))) for _ in range(400)]
    versions = [
        (rng.choice([0, *range(60)]), start, jitter(start), version)
        for version, start in enumerate(start_times)
    ]
    versions += [
        (1, at(origin), None, 999),
        (2, at("1900-01-01"), at("9999-12-31"), -1),
    ]
    rows = [
        (person, timestamp)
        for person, *bounds, _ in versions[:-2]
        for bound in bounds
        for timestamp in (
            bound - TIME_UNITS[0],
            bound,
            bound + TIME_UNITS[0],
            jitter(bound),
            jitter(bound),
        )
    ]
    rows += [rows[0], (None, at(origin)), (1, None), (77, at(origin))]

    def get_expected_version(person, timestamp):
        valid_versions = [
            version
            for version_person, start, end, version in versions
            if version_person == person
            and end
            and timestamp
            and start <= timestamp <= end
        ]
        return max(valid_versions, default=None)

    result_df = with_valid_version(
        literal_table(spark, rows, "person int, moment timestamp_ntz"),
        literal_table(spark, versions, VERSION_SCHEMA),
        "person",
        "moment",
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, get_expected_version(*row)) for row in rows
    )


def test_scales_to_hot_key_with_overlapping_versions(spark):
    """A naive all-pairs join on this input would require ten billion comparisons."""
    num_rows = 100_000
    events_df = spark.range(num_rows).select(
        "id",
        F.lit(9).alias("person"),
        F.expr("timestamp_ntz'2023-01-01' + make_dt_interval(0, 0, int(id))").alias(
            "moment"
        ),
    )
    versions_df = events_df.select(
        "person",
        F.col("moment").alias("valid_from"),
        F.expr("moment + interval 30 days").alias("valid_to"),
        F.col("id").alias("version"),
    )
    result_df = with_valid_version(events_df, versions_df, "person", "moment")
    assert result_df.where(F.col("version") == F.col("id")).count() == num_rows
