"""Tests for the prescription schema drift report. All prescriptions are synthetic."""

from caremart.plans.pharmacy.prescription_drift import prescription_field_drift
from tests.examples import landed
from tests.support import assert_matches_reference_sql, at

DOCUMENTS = {
    "2023-01": '[{"a": [1, "x"], "b[0]": null}, 3]',
    "2023-02": '[{"a": [], "b[0]": true}]',
    "2023-05": '[{"a": [2, 2]}, {"a": [null]}]',
}


def test_out_of_order_and_repeated_monthly_loads_match_full_load(
    spark, source_of, warehouse_dir
):
    source = source_of(
        landed_files=[
            landed("prescriptions", payload) | {"landed_at": at(f"{month}-01")}
            for month, payload in DOCUMENTS.items()
        ]
    )
    for month in ("2023-05", "2023-01", "2023-02", "2023-01"):
        report_df = prescription_field_drift(spark, source, warehouse_dir, month)
    assert_matches_reference_sql(
        prescription_field_drift, source, report_df.columns, report_df.collect()
    )
