"""Check each job's output against expected rows computed by hand, independently of its SQL."""

import pytest

from caremart.catalog import discover_jobs
from tests.examples import (
    bookings,
    clinical,
    dimensions,
    fees,
    finance,
    home_care,
    operations,
    pharmacy,
    respiratory,
    scheduling,
    service,
)
from tests.support import to_multiset, run_selected_jobs, write_sources

EXAMPLE_MODULES = [bookings, clinical, dimensions, fees, finance, home_care]
EXAMPLE_MODULES += [operations, pharmacy, respiratory, scheduling, service]
EXAMPLES = {
    f"{example.job}: {example.about}": example
    for module in EXAMPLE_MODULES
    for example in module.EXAMPLES
}
JOBS = discover_jobs()
# These jobs have no exact result, so they are validated against brute force and held-out rows.
APPROXIMATE_JOBS = {
    "approx_active_patients",
    "approx_waiting_quantiles",
    "no_show_risk_model",
}
APPROXIMATE_JOBS |= {"merged_field_profile"}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    source_dirs = {name: tmp_path_factory.mktemp("example") for name in EXAMPLES}

    def run_example(name):
        job, _, tables, columns, _ = EXAMPLES[name]
        return (
            JOBS[job](spark, write_sources(source_dirs[name], tables))
            .select(*columns)
            .collect()
        )

    return run_selected_jobs(request, test_example, run_example)


@pytest.mark.parametrize("name", EXAMPLES, ids=lambda name: EXAMPLES[name].job)
def test_example(name, results):
    assert to_multiset(results[name].result()) == to_multiset(EXAMPLES[name].rows), name


def test_every_job_has_an_example():
    assert {example.job for example in EXAMPLES.values()} == set(
        JOBS
    ) - APPROXIMATE_JOBS
