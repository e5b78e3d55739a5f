"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

A *window* is a fixed number of consecutive words from a benchmark item, represented as a set of
positional word shingles. A document span of the same length matches the window if it has the
required fraction of these shingles at the same positions. A fraction of 1 means an exact match.

1. A single scan reduces each document to *excerpts*: the spans whose shingles pass a Bloom filter
   of the benchmark's shingles. The filter has a bounded size and no false negatives. A larger
   benchmark only sends more candidates to the join; filtered-out text is never shuffled.
2. Each window's shingles are ranked by corpus frequency. If ``m`` of them may be missing, any match
   must contain one of the ``m + 1`` rarest, so only that prefix is joined. A very common phrase is
   therefore not used as a join key if the window has enough rarer ones.
3. Length and position filters prune candidates that cannot fit the window. The rest are verified
   against the actual words, so hash collisions cannot affect the result.

The benchmark side of each join is broadcast if its measured size is small enough. Otherwise the
shingles and windows that occur most often in the corpus are salted to avoid skew.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.llm.frames import (
    broadcast_or_join_groups,
    unique_column_name,
    to_utf8_bytes,
)
from caremart.llm.words import (
    HashedTexts,
    BloomFilter,
    hash_words,
    shingle_hashes,
    split_words,
)
from caremart.llm.workers import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    with_text_fields,
)
from caremart.operators.joins import join_aggregate
from caremart.storage import materialize

_MAX_FILTER_CELLS = 1 << 22


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching benchmark text.

    Attributes:
        window_words: Words per window. A shorter, non-empty item forms a single window.
        shingle_words: Words per shingle. A shorter window forms a single shingle.
        containment: The fraction of a window's shingles that must match by position. Values below
            1 tolerate word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(f"impossible overlap: {self}")

    def may_miss(self, num_shingles: int) -> int:
        """Return how many of ``num_shingles`` shingles may be missing from a match."""
        return num_shingles - math.ceil(round(self.containment * num_shingles, 9))

    @property
    def most_shingles(self) -> int:
        """The number of shingles in a full window."""
        return self.window_words - self.shingle_words + 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Report which words of each document are covered by a matching benchmark window.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased.

    Null text is treated as empty in both inputs. Each row is evaluated independently, even if its
    id is null or duplicated. Duplicate item ids are listed once; an item with a null id still
    matches but is not listed. Other columns are ignored. An empty benchmark leaves every document
    clean, and an empty corpus produces an empty result.

    Returns:
        ``doc_id``, ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` (as sorted strings) and
        ``spans``, the zero-based ranges of matched words from ``start`` to ``end`` (exclusive).
    """
    items = materialize(_tokenize_benchmark(benchmark))
    shingle_length = F.least(F.size("words"), F.lit(overlap.shingle_words))
    lengths = sorted(
        length for (length,) in items.select(shingle_length).distinct().collect()
    )
    slack = overlap.may_miss(overlap.most_shingles)
    extract_excerpts = partial(
        _extract_excerpts,
        _build_shingle_filter(items, overlap.shingle_words),
        lengths,
        slack,
    )
    scanned_docs = materialize(
        with_text_fields(
            docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
            "text",
            extract_excerpts,
            "n_words long, excerpts array<struct<start: long, words: string>>",
        )
        .drop("text")
        .withColumn("row_key", F.monotonically_increasing_id())
    )
    windows = materialize(_build_benchmark_windows(items, overlap.window_words))
    shingles = _build_document_shingles(scanned_docs, lengths, overlap.window_words)
    prefixes = materialize(_select_prefix_shingles(windows, shingles, overlap))
    matches = materialize(_verified(shingles, prefixes))
    return _build_contamination_report(scanned_docs, matches, windows)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all columns.

    Rows are identified by id and text hash, so a clean row is kept even if a contaminated row has
    the same id.
    """
    key_col = unique_column_name(docs, "row_key")
    row_key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed_docs = docs.withColumn(key_col, row_key)
    report = find_contamination(keyed_docs, benchmark, overlap, key_col, text_col)
    # Materialize the keys so Spark knows their size and can avoid shuffling the texts if it is small.
    contaminated_keys = materialize(
        report.where("contaminated").select(F.col("doc_id").alias(key_col)).distinct()
    )
    return keyed_docs.join(contaminated_keys, key_col, "left_anti").drop(key_col)


def _tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    def normalize(texts: Sequence[bytes]) -> list[tuple[str]]:
        return [(_join_words(split_words(text)),) for text in texts]

    items = benchmark.select(
        F.col("item_id").cast("string"), to_utf8_bytes("text").alias("text")
    )
    normalized = with_text_fields(items, "text", normalize, "sentence string")
    return normalized.where(F.col("sentence") != "").select(
        "item_id", "text", F.split("sentence", " ").alias("words")
    )


def _join_words(words: Sequence[bytes]) -> str:
    """Join words with spaces. Latin-1 decodes any bytes losslessly, even invalid UTF-8."""
    return b" ".join(words).decode("latin-1")


def _build_shingle_filter(items: DataFrame, shingle_words: int) -> BloomFilter:
    """Build the Bloom filter on the executors, collecting at most ``_MAX_FILTER_CELLS`` cells (32 MB)."""
    (word_count,) = items.agg(F.sum(F.size("words"))).first()
    cell_count = min(1 << (4 * (word_count or 0)).bit_length(), _MAX_FILTER_CELLS)

    def compute_cell_masks(batches: Batches) -> Iterator[Columns]:
        for chunk in split_batches(batches, "text"):
            hashed_items = [
                hash_words(split_words(text)) for text in chunk["text"].to_pylist()
            ]
            shingles = [
                shingle_hashes(item, min(len(item), shingle_words))
                for item in hashed_items
            ]
            cells, bits = BloomFilter.place(np.concatenate(shingles), cell_count)
            yield {"cell": cells, "bits": bits.view(np.int64)}

    cell_masks = map_batches(
        items.select("text"), compute_cell_masks, "cell long, bits long"
    )
    merged_masks = (
        cell_masks.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom_filter = BloomFilter(cell_count)
    bloom_filter.cells[merged_masks["cell"].to_numpy()] = (
        merged_masks["bits"].to_numpy().view(np.uint64)
    )
    return bloom_filter


def _extract_excerpts(
    known: BloomFilter, lengths: Sequence[int], slack: int, texts: Sequence[bytes]
) -> Iterator[tuple[int, list[tuple[int, str]]]]:
    """Yield each text's word count and its spans within ``slack`` words of a Bloom filter hit."""
    hashed_texts = HashedTexts(texts)
    hits_by_text = defaultdict(list)
    for length in lengths:
        filter_hits = known.passes(shingle_hashes(hashed_texts.words, length))
        for text_index, positions in hashed_texts.by_text(filter_hits, length):
            hits_by_text[text_index].append((positions, length))
    for text_index, word_count in enumerate(hashed_texts.word_counts.tolist()):
        if text_index not in hits_by_text:
            yield word_count, []
            continue
        covered = np.zeros(word_count, bool)
        for positions, length in hits_by_text[text_index]:
            for offset in range(-slack, length + slack):
                covered[(positions + offset).clip(0, word_count - 1)] = True
        spans = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(
            -1, 2
        )
        words = split_words(texts[text_index])
        yield word_count, [
            (start, _join_words(words[start:end])) for start, end in spans.tolist()
        ]


def _ngram_offsets(words: Column, length: Column | int) -> Column:
    """Return the zero-based start offsets of all n-grams of ``length`` words."""
    last_offset = F.size(words) - length
    return F.when(last_offset >= 0, F.sequence(F.lit(0), last_offset)).otherwise(
        F.array().cast("array<int>")
    )


def _ngram_at(words: Column, offset: Column, length: Column | int) -> Column:
    return F.array_join(F.slice(words, offset + 1, length), " ")


def _build_benchmark_windows(items: DataFrame, window_words: int) -> DataFrame:
    words = F.col("words")
    length = F.least(F.size(words), F.lit(window_words))
    windows = F.transform(
        _ngram_offsets(words, length), lambda offset: _ngram_at(words, offset, length)
    )
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def _build_document_shingles(
    scanned_docs: DataFrame, lengths: Sequence[int], window_words: int
) -> DataFrame:
    """Explode excerpts into shingles, each with the context that an enclosing window could cover."""
    words, length = F.col("words"), F.col("length")

    def build_shingle(offset: Column) -> Column:
        words_before = F.least(offset, window_words - length)
        words_from_offset = F.least(F.size(words) - offset, F.lit(window_words))
        return F.struct(
            F.xxhash64(_ngram_at(words, offset, length)).alias("shingle"),
            (F.col("start") + offset).alias("position"),
            words_before.alias("before"),
            words_from_offset.alias("onwards"),
            _ngram_at(
                words, offset - words_before, words_before + words_from_offset
            ).alias("context"),
        )

    return (
        scanned_docs.select("row_key", F.inline("excerpts"))
        .withColumn("words", F.split("words", " "))
        .withColumn("length", F.explode(F.lit(list(lengths)).cast("array<int>")))
        .select(
            "row_key",
            F.inline(F.transform(_ngram_offsets(words, length), build_shingle)),
        )
    )


def _select_prefix_shingles(
    windows: DataFrame, shingles: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Select each distinct window's rarest shingles, at least one of which any match must contain."""
    words = F.col("words")
    length = F.col("shingle_words")
    allowed_misses = F.lit(
        [overlap.may_miss(count + 1) for count in range(overlap.most_shingles)]
    )
    hashes = F.transform(
        _ngram_offsets(words, length), lambda i: F.xxhash64(_ngram_at(words, i, length))
    )
    window_shingles = (
        windows.select("window")
        .distinct()
        .withColumn("words", F.split("window", " "))
        .withColumn(
            "shingle_words", F.least(F.size(words), F.lit(overlap.shingle_words))
        )
        .select(
            "window",
            "shingle_words",
            F.size(words).alias("window_words"),
            F.get(allowed_misses, F.size(words) - length).alias("may_miss"),
            F.posexplode(hashes).alias("offset", "shingle"),
        )
    )
    frequencies = shingles.groupBy("shingle").agg(F.count("*").alias("uses"))
    sort_key = F.struct(F.zeroifnull("uses").alias("uses"), "shingle", "offset")
    return (
        join_aggregate(window_shingles, frequencies, ["shingle"])
        .groupBy("window", "window_words", "shingle_words", "may_miss")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("by_rarity"))
        .select("*", F.inline(F.slice("by_rarity", 1, F.col("may_miss") + 1)))
        .where(F.col("uses") > 0)
        .drop("by_rarity")
    )


def _verified(shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    window_size = F.col("window_words")
    offset = F.col("offset")
    shingle_size = F.col("shingle_words")
    length_filter = F.col("before") + F.col("onwards") >= window_size
    position_filter = (offset <= F.col("before")) & (
        window_size - offset <= F.col("onwards")
    )
    candidate_words = F.slice(
        F.split("context", " "), F.col("before") - offset + 1, window_size
    )
    same_words = F.zip_with(
        candidate_words, F.split("window", " "), lambda left, right: left == right
    )
    match_flags = F.col("same_words")
    missing_shingles = F.filter(
        _ngram_offsets(match_flags, shingle_size),
        lambda i: F.array_contains(F.slice(match_flags, i + 1, shingle_size), False),
    )
    return (
        broadcast_or_join_groups(shingles, prefixes, "shingle", "uses", by="row_key")
        .where(length_filter & position_filter)
        .withColumn("same_words", F.when(position_filter, same_words))
        .where(F.size(missing_shingles) <= F.col("may_miss"))
        .select(
            "row_key",
            "window",
            "window_words",
            (F.col("position") - offset).alias("start"),
        )
    )


def _build_contamination_report(
    scanned_docs: DataFrame, matches: DataFrame, windows: DataFrame
) -> DataFrame:
    covered_position = F.explode(
        F.sequence("start", F.col("start") + F.col("window_words") - 1)
    )
    matched_words = (
        matches.select("row_key", covered_position.alias("word"))
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("word")).alias("hit"))
    )
    positions = F.col("hit")
    span_starts = F.filter(
        positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
    )
    spans = F.zip_with(
        span_starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
    window_counts = matches.groupBy("window").agg(F.count("*").alias("uses"))
    matched_windows = materialize(
        join_aggregate(windows, window_counts, ["window"], "inner")
    )
    matched_items = (
        broadcast_or_join_groups(
            matches.select("row_key", "window"),
            matched_windows,
            "window",
            "uses",
            by="row_key",
        )
        .groupBy("row_key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    match_summary = matched_words.join(matched_items, "row_key").select(
        "row_key", F.size(positions).alias("n_hit"), "item_ids", spans.alias("spans")
    )
    return scanned_docs.join(match_summary, "row_key", "left").select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").cast("long").alias("n_hit"),
        F.isnotnull("n_hit").alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
