"""Tests for the prescription fields load. All data, including the truncated file, is synthetic."""

from caremart.plans.pharmacy.prescription_fields import (
    FIELD_CATALOGUE,
    prescription_fields_load,
)
from caremart.plans.pharmacy.prescriptions import UNREADABLE_FILES
from tests.examples import landed
from tests.support import at, to_multiset

JAN, FEB, MAR = (at(f"2023-0{month}-01") for month in (1, 2, 3))


def test_new_fields_are_stored_and_catalogued_without_duplicating_files(
    spark, source_of, warehouse, warehouse_dir
):
    payloads = {
        FEB: '[{"a": [1, 2]}]',
        MAR: '[{"a": ["x"], "Nuevo": true}]',
        JAN: '[{"a": [3]}]',
    }
    files = [landed("prescriptions", '[{"a"')]
    files += [
        landed("prescriptions", payload) | {"landed_at": landed_at}
        for landed_at, payload in payloads.items()
    ]
    for batch in (files[:2], files):
        fields_df = prescription_fields_load(
            spark, source_of(landed_files=batch), warehouse_dir
        )
    assert to_multiset(fields_df.select("file_id", "path")) == to_multiset(
        [(2, "$.a[0]"), (2, "$.a[1]"), (3, "$.a[0]"), (3, "$.Nuevo"), (4, "$.a[0]")]
    )
    assert to_multiset(warehouse.read(FIELD_CATALOGUE)) == to_multiset(
        [
            ("$.a[]", "number", JAN),
            ("$.a[]", "string", MAR),
            ("$.Nuevo", "boolean", MAR),
        ]
    )
    assert to_multiset(
        warehouse.read(UNREADABLE_FILES).select("file_id")
    ) == to_multiset([(1,)])
