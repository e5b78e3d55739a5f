"""Main text extraction from web pages, using a bidirectional LSTM to classify blocks.

Each page is parsed into a sequence of leaf blocks. The model in ``block_labeller`` reads each
block's tag path, hashed words and shape features in both directions, and its predictions alone
determine which blocks are kept.

The model is trained on a bounded sample of pages, labelled from their known main text or from
unambiguous markup. The sampled articles are also rendered in thousands of synthetic layouts so that
the model generalises beyond the sampled sites. All training examples are built on the executors.

Extraction is a single scan with no shuffle; the model weights are about half a megabyte.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.block_features import PageFeatures, extract_page_features
from caremart.llm.block_labeller import BlockLabeller, Example, fit_labeller
from caremart.llm.frames import bounded_sample, to_utf8_bytes
from caremart.llm.html_blocks import Block, extract_leaf_blocks
from caremart.llm.page_furniture import infer_weak_labels
from caremart.llm.page_layouts import generate_synthetic_page
from caremart.llm.workers import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    with_text_fields,
)

BLOCK_SEPARATOR = "\n\n"

_BLOCKS_PER_BATCH = 8192


@dataclass(frozen=True)
class LabellerTrainingConfig:
    """Training settings for the block labeller. These limits do not apply to extraction.

    Attributes:
        max_sequences: Maximum number of sampled pages, and of training sequences taken from them.
        sequence_blocks: Maximum blocks per sequence; longer sampled pages are split.
        layouts: Number of synthetic pages to generate from the sampled articles.
        layout_characters: Maximum characters of an article used to generate a synthetic page.
        units: LSTM hidden state size per direction.
        epochs: Number of passes over the training examples.
    """

    max_sequences: int = 600
    sequence_blocks: int = 60
    layouts: int = 8000
    layout_characters: int = 2000
    units: int = 16
    epochs: int = 3
    seed: int = 0


def train_labeller(
    pages: DataFrame,
    training: LabellerTrainingConfig = LabellerTrainingConfig(),
    html_col: str = "html",
    main_text_col: str | None = None,
) -> BlockLabeller:
    """Train a block labeller on a sample of ``pages``. Training is deterministic.

    ``main_text_col`` optionally holds the ground-truth main text, with blocks separated by blank
    lines. If it is null or omitted, labels are inferred from the markup. Duplicate pages count
    once. If no page can be labelled, training uses only synthetic pages of random words.
    """
    ground_truth = F.col(main_text_col) if main_text_col else F.lit(None)
    candidates = pages.select(
        to_utf8_bytes(html_col).alias("html"),
        ground_truth.cast("string").alias("known"),
    )
    sequences = map_batches(
        bounded_sample(candidates, training.max_sequences, training.seed),
        partial(_build_sampled_examples, training),
        "example binary, article string",
    )
    sampled_rows = sequences.orderBy(F.xxhash64("example")).take(training.max_sequences)
    articles = [article for _, article in sampled_rows if article] or [""]
    synthetic_df = map_batches(
        pages.sparkSession.range(training.layouts),
        partial(_generate_synthetic_examples, articles, training.seed),
        "example binary",
    )
    examples = [
        pickle.loads(row.example) for row in sampled_rows + synthetic_df.collect()
    ]
    return fit_labeller(examples, training.units, training.epochs, training.seed)


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's main blocks, in order and separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages produce an empty string. Long pages are processed whole as one sequence,
    malformed HTML is parsed on a best-effort basis, and blocks scoring 0.5 or less are dropped. All
    rows are preserved, including duplicates. ``n_blocks`` and ``n_main_blocks`` count the blocks
    classified and kept. Existing columns with any of these three names are overwritten.
    """
    schema = "text string, n_blocks long, n_main_blocks long"
    return with_text_fields(pages, html_col, partial(main_texts, labeller), schema)


def main_texts(
    labeller: BlockLabeller, pages: Sequence[bytes]
) -> list[tuple[str, int, int]]:
    """Return the main text, total block count and main block count for each page."""
    parsed = [_parse_blocks(page) for page in pages]
    results = [("", 0, 0)] * len(pages)
    for page_indices in _batch_by_length(parsed):
        batch = PageFeatures.joined(
            [extract_page_features(parsed[idx]) for idx in page_indices]
        )
        main_masks = np.split(
            labeller.predict(batch) > 0.5, np.cumsum(batch.block_counts)
        )
        for idx, is_main in zip(page_indices, main_masks):
            main_blocks = [block.text for block in compress(parsed[idx], is_main)]
            results[idx] = (
                BLOCK_SEPARATOR.join(main_blocks),
                len(is_main),
                len(main_blocks),
            )
    return results


def generate_synthetic_example(article: str, seed: int) -> Example:
    """Render the article's words in a seeded random layout and return its features and labels."""
    html, labels = generate_synthetic_page(article.split(), seed)
    return extract_page_features(extract_leaf_blocks(html)), np.array(labels, float)


def _parse_blocks(html: bytes) -> list[Block]:
    return extract_leaf_blocks(html.decode("utf-8-sig", errors="replace"))


def _label_blocks(blocks: Sequence[Block], main_text: str | None) -> np.ndarray:
    if main_text is None:
        return infer_weak_labels(blocks)
    main_blocks = {
        " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
    }
    return np.array([block.text in main_blocks for block in blocks], float)


def _build_sampled_examples(
    training: LabellerTrainingConfig, batches: Batches
) -> Iterator[Columns]:
    for chunk in split_batches(batches, "html"):
        examples, articles = [], []
        for page in chunk.to_pylist():
            blocks = _parse_blocks(page["html"])
            labels = _label_blocks(blocks, page["known"])
            for start in range(0, len(blocks), training.sequence_blocks):
                span = slice(start, start + training.sequence_blocks)
                if not np.isnan(labels[span]).all():
                    examples.append(
                        pickle.dumps(
                            (extract_page_features(blocks[span]), labels[span])
                        )
                    )
                    main_text = " ".join(
                        block.text
                        for block in compress(blocks[span], labels[span] == 1)
                    )
                    articles.append(main_text[: training.layout_characters])
        yield {"example": examples, "article": articles}


def _generate_synthetic_examples(
    articles: Sequence[str], seed: int, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        layout_ids = batch["id"].to_pylist()
        examples = (
            generate_synthetic_example(articles[i % len(articles)], seed << 32 | i)
            for i in layout_ids
        )
        yield {"example": [pickle.dumps(example) for example in examples]}


def _batch_by_length(pages: Sequence[Sequence[Block]]) -> Iterator[list[int]]:
    """Yield indices of non-empty pages, batched to fit ``_BLOCKS_PER_BATCH`` after padding."""
    batch: list[int] = []
    for length, idx in sorted(
        (len(page), idx) for idx, page in enumerate(pages) if page
    ):
        if batch and length * (len(batch) + 1) > _BLOCKS_PER_BATCH:
            yield batch
            batch = []
        batch.append(idx)
    if batch:
        yield batch
