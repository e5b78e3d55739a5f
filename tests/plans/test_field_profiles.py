"""Tests that compare field profiles built from stored summaries with exact statistics."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from caremart.operators.frames import literal_table
from caremart.plans.operations.field_profiles import (
    FIELD_SUMMARIES,
    merged_field_profile,
    read_stored_profile,
    summarize_load,
)
from tests.support import at, to_multiset


def measure_value(value):
    if isinstance(value, datetime):
        return (value - datetime(1970, 1, 1)) // timedelta(seconds=1)
    if isinstance(value, date):
        return (value - date(1970, 1, 1)).days
    return len(value) if isinstance(value, str) else float(value)


def extract_field_entries(rows, array_columns):
    entries = defaultdict(list)
    for row in rows:
        for name, value in row.items():
            if name not in array_columns:
                entries[name].append(value)
            for element in filter(None, value or []) if name in array_columns else ():
                for field_name, field_value in element.items():
                    entries[f"{name}.{field_name}"].append(field_value)
    return entries


def assert_profiles(profile, entries):
    measures = sorted(measure_value(value) for value in entries if value is not None)
    count = len(measures)
    frequencies = Counter(measures)
    assert (profile.entries, profile.null_count) == (len(entries), len(entries) - count)
    assert (profile.min_value, profile.max_value) == (measures[0], measures[-1])
    for quantile, estimate in ((0.5, profile.p50), (0.95, profile.p95)):
        min_rank = math.floor((quantile - 0.01) * count)
        max_rank = math.ceil((quantile + 0.01) * count)
        assert estimate in measures[max(min_rank, 1) - 1 : max_rank]
    max_frequency = max(frequencies.values())
    assert abs(profile.top_count - max_frequency) <= 0.01 * count
    assert max_frequency - frequencies[profile.top_value] <= 0.01 * count


def test_merged_profile_matches_full_table_after_rerun(spark, data_dir, warehouse_dir):
    sample_dir = data_dir / "sf0.1"
    array_columns = {"specialties", "contacts"}
    for _ in range(2):
        profile_df = merged_field_profile(
            spark, str(sample_dir), warehouse_dir, "people, fee_versions"
        )
    profiles = {(row.table_name, row.field): row for row in profile_df.collect()}
    for table in ("people", "fee_versions"):
        rows = pq.read_table(sample_dir / f"{table}.parquet").to_pylist()
        for field, entries in extract_field_entries(rows, array_columns).items():
            assert_profiles(profiles.pop((table, field)), entries)
    assert not profiles


def test_sketches_stay_small_and_accurate_across_large_dissimilar_loads(
    spark, warehouse
):
    value_col = (
        F.when(F.col("id") % 40 == 0, 77).otherwise(F.col("id") ** 2).alias("value")
    )
    loads = {"early": spark.range(150_000), "late": spark.range(150_000, 200_000)}
    for name, df in loads.items():
        summarize_load(warehouse, name, {"t": df.select(value_col)})
    entries = [n * n if n % 40 else 77 for n in range(200_000)]
    assert_profiles(read_stored_profile(warehouse).first(), entries)
    assert_profiles(read_stored_profile(warehouse, "late").first(), entries[150_000:])
    sketch_size = F.length("ranks") + F.length("frequent.sketch")
    assert warehouse.read(FIELD_SUMMARIES).where(sketch_size > 60_000).isEmpty()


def test_profiles_nested_types_non_finite_numbers_and_empty_table(spark, warehouse):
    schema = """`a.b` double, grid array<array<int>>, tags map<string, boolean>,
        inner struct<seen timestamp_ntz, never string>"""
    pre_epoch = dict(seen=at("1969-12-31 23:59:59.5"))
    rows = [
        (math.nan, [[1, None], None, [1, 4]], [("ñ😀", True)], pre_epoch),
        (-math.inf, None, None, None),
        (2.0, [], [], pre_epoch),
    ]
    df = literal_table(spark, rows, schema)
    summarize_load(warehouse, "only", {"t": df, "empty": df.select("grid").limit(0)})
    assert to_multiset(read_stored_profile(warehouse).drop("p95")) == to_multiset(
        [
            ("t", "a.b", 3, 2, 2.0, 2.0, 2.0, 2.0, 1),
            ("t", "grid", 3, 0, 1.0, 4.0, 1.0, 1.0, 2),
            ("t", "tags.key", 1, 0, 2.0, 2.0, 2.0, 2.0, 1),
            ("t", "tags.value", 1, 0, 1.0, 1.0, 1.0, 1.0, 1),
            ("t", "inner.seen", 3, 1, -1.0, -1.0, -1.0, -1.0, 2),
            ("t", "inner.never", 3, 3, *[None] * 4, 0),
            ("empty", "grid", 0, 0, *[None] * 4, 0),
        ]
    )
