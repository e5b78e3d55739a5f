"""An inverted index of a corpus, partitioned by document into size-bounded segments.

Each task indexes its own input, so building the index needs no shuffle, and the posting list of a
term that appears in every document is spread across all segments.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.frames import to_utf8_bytes
from caremart.llm.words import normalize_text
from caremart.llm.workers import Batches, Columns, map_batches, group_rows_by_size
from caremart.storage import materialize

SEGMENT_BYTES = 16 << 20
INDEX_SCHEMA = """
    segment long, term binary, documents int, occurrences long,
    numbers array<int>, counts array<int>, doc_ids array<long>"""
_POSTING_LISTS_PER_BATCH = 10_000


def build_index(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Build an inverted index of all terms and materialize it for reuse across searches.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    segment has one row per term, with segment-local document ``numbers`` and term frequencies in
    ``counts``. A header row with a null term stores document lengths in ``counts`` and is the only
    row with ``doc_ids``. ``documents`` and ``occurrences`` are the length and sum of ``counts``.

    Texts without terms, including null and empty ones, are skipped. Long texts are indexed in full,
    even if the segment then exceeds ``segment_bytes``. Duplicate rows are indexed separately, null
    ids are preserved, other columns are ignored, and empty input produces an empty index.
    """

    def index_partition(batches: Batches) -> Iterator[Columns]:
        for segment_id, rows in group_rows_by_size(batches, "text", segment_bytes):
            yield from _build_segment_rows(segment_id, rows)

    texts_df = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        to_utf8_bytes(text_col).alias("text"),
    )
    return materialize(map_batches(texts_df, index_partition, INDEX_SCHEMA))


def _build_segment_rows(segment_id: int, rows: pa.Table) -> Iterator[Columns]:
    texts = (normalize_text(text.as_py()).strip() or None for text in rows["text"])
    normalized = pa.array(texts, pa.binary())
    doc_ids = rows["doc_id"].filter(normalized.is_valid())
    if not (num_docs := len(doc_ids)):
        return
    words = pc.ascii_split_whitespace(normalized.drop_null().view(pa.string()))
    doc_lengths = pc.list_value_length(words).to_numpy()
    yield {
        "segment": [segment_id],
        "term": [None],
        "documents": [num_docs],
        "occurrences": [doc_lengths.sum()],
        "numbers": [np.arange(num_docs, dtype=np.int32)],
        "counts": [doc_lengths],
        "doc_ids": [doc_ids.to_pylist()],
    }

    encoded = words.flatten().dictionary_encode()
    term_doc_keys = encoded.indices.to_numpy().astype(np.int64) * num_docs + np.repeat(
        np.arange(num_docs), doc_lengths
    )
    term_doc_keys, term_freqs = np.unique(term_doc_keys, return_counts=True)
    terms = encoded.dictionary.view(pa.binary())
    offsets = term_doc_keys.searchsorted(np.arange(len(terms) + 1) * num_docs).astype(
        np.int32
    )
    postings = {
        "segment": np.full(len(terms), segment_id),
        "term": terms,
        "documents": np.diff(offsets),
        "occurrences": np.add.reduceat(term_freqs, offsets[:-1]),
        "numbers": pa.ListArray.from_arrays(
            offsets, (term_doc_keys % num_docs).astype(np.int32)
        ),
        "counts": pa.ListArray.from_arrays(offsets, term_freqs.astype(np.int32)),
        "doc_ids": pa.nulls(len(terms), pa.list_(pa.int64())),
    }
    for start in range(0, len(terms), _POSTING_LISTS_PER_BATCH):
        yield {
            name: values[start : start + _POSTING_LISTS_PER_BATCH]
            for name, values in postings.items()
        }
