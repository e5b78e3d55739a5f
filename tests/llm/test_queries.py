"""Test the queries on sample data, edge-case rows, conflicting extra columns and empty tables."""

import random

import pytest

from caremart.llm import queries
from caremart.sql_files import has_specification
from tests.llm.conftest import TABLES
from tests.llm.support import INTERNAL_COLUMN_NAMES, generate_text
from tests.support import assert_matches_reference_sql, to_multiset, run_selected_jobs

QUERIES = {
    query.__name__: query
    for query in (
        queries.document_languages,
        queries.archived_pages,
        queries.toxicity_scores,
        queries.tokenized_documents,
        queries.page_main_texts,
        queries.benchmark_overlap,
        queries.near_duplicate_groups,
        queries.temperature_mixture,
        queries.license_findings,
        queries.exact_duplicate_groups,
        queries.personal_data_spans,
    )
}
TEXT = generate_text(random.Random(0), 300)
EDGE_CASE_TEXTS = [
    (1, TEXT),
    (1, TEXT),
    (None, TEXT),
    (2, None),
    (3, ""),
    (4, "\0 😀"),
    (5, TEXT * 20),
]
EDGE_CASE_TABLES = dict(
    documents=[(*row, "aa" if row[0] == 1 else None, None) for row in EDGE_CASE_TEXTS],
    labels=[(1, 1), (1, 0), (2, 1), (None, 1), (3, None), (99, 0)],
    benchmark=[(1, TEXT[:200]), (1, TEXT[:200]), (None, "😀"), (2, None), (3, "")],
    pages=[(page_id, None, html) for page_id, html in EDGE_CASE_TEXTS],
)


@pytest.fixture(scope="module")
def odd_results(request, spark, corpus_of):
    corpus_dirs = (
        corpus_of(**EDGE_CASE_TABLES),
        corpus_of(INTERNAL_COLUMN_NAMES, **EDGE_CASE_TABLES),
        corpus_of(),
    )

    def run_query(name):
        result_dfs = [QUERIES[name](spark, corpus_dir) for corpus_dir in corpus_dirs]
        return corpus_dirs[0], [(df.dtypes, df.collect()) for df in result_dfs]

    return run_selected_jobs(
        request, test_odd_rows_extra_columns_and_no_rows, run_query
    )


@pytest.mark.parametrize("name", QUERIES)
def test_odd_rows_extra_columns_and_no_rows(name, odd_results):
    corpus_dir, ((dtypes, rows), (extra_cols_dtypes, extra_cols_rows), empty_result) = (
        odd_results[name].result()
    )
    assert len(rows) == len(EDGE_CASE_TEXTS)
    assert (extra_cols_dtypes, to_multiset(extra_cols_rows)) == (
        dtypes,
        to_multiset(rows),
    )
    assert empty_result == (dtypes, [])
    if has_specification(QUERIES[name]):
        assert_matches_reference_sql(
            QUERIES[name], corpus_dir, list(dict(dtypes)), rows, TABLES
        )


@pytest.mark.parametrize("query", [*filter(has_specification, QUERIES.values())])
def test_matches_reference_sql_on_sample_data(spark, samples, query):
    result_df = query(spark, samples)
    assert_matches_reference_sql(
        query, samples, result_df.columns, result_df.collect(), TABLES
    )
