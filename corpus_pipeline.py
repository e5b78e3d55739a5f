"""Pipeline that turns raw documents into token files for training.

Each stage consumes the previous stage's output. Results are materialized as Parquet in shared
scratch space, so losing an executor never forces earlier stages to be recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm.decontamination import drop_contaminated
from caremart.llm.frames import read_table
from caremart.llm.language_id import filter_by_language, train_language_profiles
from caremart.llm.mixing import mix_sources, with_positions, word_count
from caremart.llm.queries import EVEN_MIX, write_and_audit_tokens
from caremart.llm.simhash import SimHashConfig, drop_near_duplicates
from caremart.storage import materialize


def known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Filter documents to ``languages`` (default: all trained languages) and set ``lang``.

    Texts that are null, contain no letters or match no language profile are dropped. Documents with
    a null ``lang`` are still classified, long texts are scored in full, and duplicate rows get the
    same result. If no profile can be trained from the documents, the result is empty.
    """
    return filter_by_language(docs, train_language_profiles(docs), languages)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest ID per SimHash cluster.

    All shingles of a long text contribute to its hash. Null and empty texts form one cluster.
    """
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a shorter item in full.

    Null and empty texts are kept, and an empty benchmark drops nothing. Long texts are scanned in
    full, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to flatten the source distribution at the same total size, with one row per sample.

    Null is treated as a separate source, and sources with no words are dropped. Duplicate rows are
    sampled equally often, and long texts are never truncated.
    """
    nested_df = docs.select("doc_id", "source", F.struct("*").alias("document"))
    return mix_sources(nested_df, EVEN_MIX, tokens=word_count("document.text")).select(
        "document.*"
    )


def token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows to token files and return each row's location and token ID checksum.

    Rows are written in mixture order, which interleaves sources and places repeated rows one epoch
    apart. A null text is encoded as just the end token, and long texts are never truncated.
    """
    positioned_df = with_positions(docs.select("doc_id", "source", "text"))
    return write_and_audit_tokens(positioned_df, folder, order_col="position")


STAGES = [
    ("language_id", known_languages),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_text),
    ("source_mixing", mixed_sources),
    ("token_files", token_files),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    token_dir: str | None = None,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` in the selected languages and return the final output.

    Token files are written to ``token_dir``, a new shared directory, or to scratch space by default.
    Extra columns pass through the first four stages unchanged, and empty input gives empty output.
    """
    first, *middle, last = (stage for _, stage in STAGES)
    stages = [
        partial(first, languages=languages),
        *middle,
        partial(last, folder=token_dir),
    ]
    docs = read_table(spark, sf_dir, "documents")
    for stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
