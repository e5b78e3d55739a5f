"""Corpus-level queries that run each operator with its production settings.

A corpus directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.llm import toxicity
from caremart.llm.decontamination import find_contamination
from caremart.llm.exact_dedup import find_exact_duplicates
from caremart.llm.frames import read_table
from caremart.llm.identifiers import IDENTIFIER_KINDS
from caremart.llm.language_id import identify_languages, train_language_profiles
from caremart.llm.lexical_index import build_index
from caremart.llm.lexical_search import search
from caremart.llm.licenses import scan_licenses
from caremart.llm.main_text import extract_main_text, train_labeller
from caremart.llm.mixing import MixTarget, mix_sources, word_count
from caremart.llm.sanitization import TERM_KIND, find_revealing_terms, sanitize
from caremart.llm.simhash import find_near_duplicates
from caremart.llm.token_files import read_token_files, write_token_files
from caremart.llm.warc_reader import read_archives, resolve_revisits
from caremart.llm.warc_writer import write_archives
from caremart.llm.whitening import (
    FixedPoint,
    fit_whitening,
    identity_error,
    whiten,
    with_deviation,
)
from caremart.storage import materialize, create_scratch_location

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
# Near-uniform source weights, subject to a cap of four epochs on the smallest source.
EVEN_MIX = MixTarget(entropy=0.9999, max_epochs=4)
EMBEDDING_SCALE = FixedPoint(steps=1024, origin=100_000)


def is_held_out() -> Column:
    """Flag the 20% of documents held out of language profile training. Null ids are not flagged."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained without the ``held_out`` rows."""
    docs = read_table(spark, source_dir, "documents")
    profiles = train_language_profiles(docs.where(~is_held_out()))
    return identify_languages(docs, profiles).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, source_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives and read back each page's record metadata.

    Archives are written to ``folder``, which defaults to a scratch location.
    """
    pages = read_table(spark, source_dir, "pages")
    archives = write_archives(
        pages, folder or create_scratch_location(spark, "warc").uri
    )
    records = materialize(
        read_archives(archives, inline_bytes=0).drop("payload", "path", "url")
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    return resolve_revisits(records, payload_cols).select(
        "page_id",
        *payload_cols,
        "record_type",
        F.col("original_page_id").alias("refers_to"),
        "status",
    )


def toxicity_scores(
    spark: SparkSession, source_dir: str, threshold: float = 0.5, kinds: int = 3
) -> DataFrame:
    """Return each document's toxicity flag with its overall and per-subtype probabilities.

    The labels are binary, so subtypes are derived by clustering. The classifier chain predicts the
    subtypes first, then uses them and the text to predict the overall label. The threshold is
    inclusive.
    """
    docs, labels = (
        read_table(spark, source_dir, name) for name in ("documents", "labels")
    )
    examples = toxicity.labelled_sample(docs, labels, [toxicity.OVERALL_CATEGORY])
    model = toxicity.train_chain(examples, [toxicity.OVERALL_CATEGORY], kinds=kinds)
    *subtype_cols, overall_col = (f"{category}_score" for category in model.links)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        (F.col(overall_col) >= threshold).alias("toxic"),
        overall_col,
        *subtype_cols,
    )


def tokenized_documents(
    spark: SparkSession,
    source_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files and read back each document's position."""
    return write_and_audit_tokens(
        read_table(spark, source_dir, "documents"), folder, tokenizer_dir
    )


def write_and_audit_tokens(
    docs: DataFrame,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
    order_col: str | None = None,
) -> DataFrame:
    """Write token files and read back each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    Files are written to ``folder``, which defaults to a scratch location. The vocabulary is loaded
    from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    folder = folder or create_scratch_location(docs.sparkSession, "tokens").uri
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, folder, tokenizer_path, END_ID, order_col=order_col)
    return read_token_files(docs.sparkSession, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main text using a labeller trained on a sample of the pages."""
    pages = read_table(spark, source_dir, "pages")
    return extract_main_text(pages, train_labeller(pages)).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Fingerprints are linked when their Hamming distance is at most 2.
    """
    return find_near_duplicates(read_table(spark, source_dir, "documents"))


def temperature_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with flattened source weights, one row per sampled copy."""
    docs = read_table(spark, source_dir, "documents")
    token_counts = materialize(
        docs.select("doc_id", "source", word_count("text").alias("n_tokens"))
    )
    return mix_sources(token_counts, EVEN_MIX, tokens=F.col("n_tokens"))


def license_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's detected licences, their strictest terms and the notice locations."""
    docs = read_table(spark, source_dir, "documents")
    return scan_licenses(docs).select("doc_id", "licenses", "terms", "notices")


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, preferring the longest, then the first."""
    docs = read_table(spark, source_dir, "documents")
    return find_exact_duplicates(docs, prefer=F.coalesce(F.length("text"), F.lit(0)))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locate each document's identifiers and any terms associated with one across the corpus.

    ``spans`` lists every match as kind:start:end. ``base_sha256`` hashes that list with the term
    spans excluded, and ``sanitized_sha256`` hashes the text with all spans replaced.
    """

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    docs = read_table(spark, source_dir, "documents")
    identifier_spans = F.filter("spans", lambda span: span.kind != TERM_KIND)
    return sanitize(docs, find_revealing_terms(docs)).select(
        "doc_id",
        *[count_spans(kind.name) for kind in IDENTIFIER_KINDS],
        F.sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(TERM_KIND),
        F.sha2("sanitized", 256).alias("sanitized_sha256"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top eight whitened components of each finite embedding, with fit diagnostics.

    ``deviation`` is n^2 times the vector's squared distance from the mean. It is exact, or null
    on 64-bit overflow. ``identity_error`` is computed on the returned components.
    """
    embeddings = read_table(spark, source_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    model = fit_whitening(embeddings, scale=EMBEDDING_SCALE)
    whitened = materialize(
        with_deviation(whiten(embeddings, model), model).drop("embedding")
    )
    return whitened.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained), "pos").alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    docs, benchmark = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return search(build_index(docs), benchmark)
