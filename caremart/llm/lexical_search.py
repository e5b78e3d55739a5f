"""Top-k search over an inverted index, with exact integer BM25 scores.

Queries are processed in size-bounded blocks. For each block, the index is filtered to the posting
lists of the query terms and repartitioned by segment. Each task scans its segments in sequence with
a running top-k per query, so it prunes more as it goes. Only the top-k hits are shuffled again.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caremart.llm.frames import to_utf8_bytes
from caremart.llm.posting_lists import TopK, Postings, rank_segment
from caremart.llm.words import split_words
from caremart.llm.workers import Batches, Columns, map_batches, group_rows_by_size
from caremart.operators.frames import literal_table, stack
from caremart.operators.joins import join_aggregate
from caremart.storage import materialize

QUERY_BLOCK_BYTES = 2 << 20
_HITS_SCHEMA = "query binary, doc_id long, score long"


@dataclass(frozen=True)
class RankingConfig:
    """BM25 scoring parameters and the result limit.

    Attributes:
        places: The maximum number of documents returned per query.
        saturation_tenths: BM25's k1 (term frequency saturation), in tenths.
        length_percent: BM25's b (document length normalization), as a percentage.
        short_share: A posting list is short if its term appears in at most this fraction of all
            documents. Affects performance only, never the results.
    """

    places: int = 10
    saturation_tenths: int = 8
    length_percent: int = 75
    short_share: float = 0.1

    def __post_init__(self) -> None:
        if (
            self.places < 1
            or self.saturation_tenths < 0
            or not 0 <= self.length_percent <= 100
        ):
            raise ValueError(f"{self} is out of range")


class _QueryBlock(NamedTuple):
    """Weighted terms for a block of queries, with the corpus statistics needed to score them."""

    queries: dict[bytes, list[tuple[bytes, int]]]
    short_terms: set[bytes]
    documents: int
    occurrences: int


def search(
    index: DataFrame,
    queries: DataFrame,
    ranking: RankingConfig = RankingConfig(),
    id_col: str = "item_id",
    text_col: str = "text",
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return each query's top-k documents with a positive score from a ``build_index`` table.

    Let N be the document count, L the total term count, df a term's document frequency, and tf its
    frequency in a document of length n. Each occurrence of that term in the query adds::

        floor(1000 ln((2N + 2) / (2df + 1))) * (10**9 tf // (1000 tf + saturation_tenths * m))
        where m = 100 - length_percent + length_percent * n * N // L

    Ties are broken by ascending id, nulls last. Null, empty and unmatched queries return no rows,
    and the result is empty if either input is. Long queries are not truncated. Duplicate query rows
    are deduplicated, while different texts with the same id are ranked separately. Other columns
    are ignored.

    Returns:
        A DataFrame with ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``.
    """
    spark = index.sparkSession
    items_df = queries.select(
        F.col(id_col).alias("item_id"), to_utf8_bytes(text_col).alias("text")
    )
    items_df = items_df.withColumn("query", F.unhex(F.sha2("text", 256)))
    corpus_stats = (
        index.where(F.isnull("term"))
        .agg(F.sum("documents"), F.sum("occurrences"))
        .first()
    )

    hit_dfs = [literal_table(spark, [], _HITS_SCHEMA)]
    for texts in _iter_query_blocks(items_df, block_bytes):
        hit_dfs.append(_search_block(index, texts, *corpus_stats, ranking))
    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    ranked_df = stack(hit_dfs).withColumn("rank", F.row_number().over(rank_window))
    top_k_df = ranked_df.where(F.col("rank") <= ranking.places)
    query_keys_df = items_df.select("item_id", "query").distinct()
    return join_aggregate(query_keys_df, top_k_df, ["query"], "inner").select(
        "item_id", "rank", "doc_id", "score"
    )


def _iter_query_blocks(
    items_df: DataFrame, block_bytes: int
) -> Iterator[dict[bytes, bytes]]:
    """Yield distinct texts keyed by digest, collecting about ``block_bytes`` at a time."""

    def assign_block_ids(batches: Batches) -> Iterator[Columns]:
        for block_id, rows in group_rows_by_size(batches, "text", block_bytes):
            yield {"block": [block_id] * len(rows), **rows.to_pydict()}

    texts_df = items_df.select("query", "text").distinct()
    (total_bytes,) = texts_df.agg(F.sum(F.length("text"))).first()
    # Each block costs an index scan, so use few partitions to keep the block count low.
    repartitioned_df = texts_df.repartition(
        1 + (total_bytes or 0) // (16 * block_bytes)
    )
    blocks_df = materialize(
        map_batches(
            repartitioned_df, assign_block_ids, "block long, query binary, text binary"
        )
    )
    for (block_id,) in blocks_df.select("block").distinct().collect():
        rows = blocks_df.where(F.col("block") == block_id).toArrow().to_pydict()
        yield dict(zip(rows["query"], rows["text"]))


def _search_block(
    index: DataFrame,
    texts: dict[bytes, bytes],
    num_docs: int,
    total_terms: int,
    ranking: RankingConfig,
) -> DataFrame:
    spark = index.sparkSession
    query_term_freqs = {
        query: Counter(split_words(text)) for query, text in texts.items()
    }
    terms = [(term,) for term in {None}.union(*query_term_freqs.values())]
    postings_df = join_aggregate(
        index, F.broadcast(literal_table(spark, terms, "term binary")), ["term"], "semi"
    )
    doc_freq_table = (
        postings_df.dropna(subset="term")
        .groupBy("term")
        .agg(F.sum("documents"))
        .toArrow()
    )
    doc_freqs = dict(zip(*doc_freq_table.to_pydict().values()))
    idf = {
        term: math.floor(1000 * math.log((2 * num_docs + 2) / (2 * count + 1)))
        for term, count in doc_freqs.items()
    }
    query_weights = {
        query: [
            (term, freq * idf[term])
            for term, freq in term_freqs.items()
            if idf.get(term)
        ]
        for query, term_freqs in query_term_freqs.items()
    }
    short_terms = {
        term
        for term, count in doc_freqs.items()
        if count <= ranking.short_share * num_docs
    }
    broadcast_block = spark.sparkContext.broadcast(
        _QueryBlock(query_weights, short_terms, num_docs, total_terms)
    )

    def search_partition(batches: Batches) -> Iterator[Columns]:
        return _find_top_hits(_iter_segments(batches), broadcast_block.value, ranking)

    segments_df = postings_df.drop("documents", "occurrences").repartition("segment")
    hits_df = materialize(
        map_batches(
            segments_df.sortWithinPartitions("segment", "term"),
            search_partition,
            _HITS_SCHEMA,
        )
    )
    broadcast_block.unpersist()
    return hits_df


def _iter_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the rows of each segment in turn, regardless of input batch boundaries."""

    def split_by_segment() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, starts = np.unique(batch["segment"].to_numpy(), return_index=True)
            for start, end in zip(starts, [*starts[1:], len(batch)]):
                yield batch[start:end]

    for _, chunks in groupby(
        split_by_segment(), lambda chunk: chunk["segment"][0].as_py()
    ):
        yield from pa.Table.from_batches(chunks).combine_chunks().to_batches()


def _find_top_hits(
    segments: Iterator[pa.RecordBatch], block: _QueryBlock, ranking: RankingConfig
) -> Iterator[Columns]:
    top_hits = {query: TopK(ranking.places) for query in block.queries}
    for segment in segments:
        doc_ids = segment["doc_ids"][0].values
        ids = doc_ids.fill_null(0).to_numpy()
        null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
        impact_lists = _build_impact_lists(segment, block, ranking)
        for query, term_weights in block.queries.items():
            short_postings, long_postings = [], []
            for term, weight in term_weights:
                if term in impact_lists:
                    doc_numbers, impacts, max_impact = impact_lists[term]
                    postings = (
                        short_postings if term in block.short_terms else long_postings
                    )
                    postings.append(
                        Postings(doc_numbers, impacts, weight, weight * max_impact)
                    )
            rank_segment(short_postings, long_postings, ids, null_mask, top_hits[query])
    scores, ids, null_mask = map(
        np.concatenate,
        zip(*[(hits.scores, hits.ids, hits.unnamed) for hits in top_hits.values()]),
    )
    queries = [query for query, hits in top_hits.items() for _ in hits.scores]
    yield {"query": queries, "doc_id": pa.array(ids, mask=null_mask), "score": scores}


def _build_impact_lists(
    segment: pa.RecordBatch, block: _QueryBlock, ranking: RankingConfig
) -> dict[bytes, tuple]:
    """Map each term to its document numbers, impacts (unweighted scores) and maximum impact."""
    doc_lengths = segment["counts"][0].values.to_numpy().astype(np.int64)
    postings = segment[1:]
    b_percent = ranking.length_percent
    norms = (
        100 - b_percent + b_percent * doc_lengths * block.documents // block.occurrences
    )
    doc_numbers = postings["numbers"].flatten().to_numpy().astype(np.int64)
    term_freqs = postings["counts"].flatten().to_numpy().astype(np.int64)
    impacts = (
        10**9
        * term_freqs
        // (1000 * term_freqs + ranking.saturation_tenths * norms[doc_numbers])
    )
    ends = np.cumsum(postings["numbers"].value_lengths().to_numpy()).tolist()
    return {
        term: (
            doc_numbers[start:end],
            impacts[start:end],
            int(impacts[start:end].max()),
        )
        for term, start, end in zip(postings["term"].to_pylist(), [0, *ends], ends)
    }
