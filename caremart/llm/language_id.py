"""Language identification using hyperdimensional computing.

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by *binding* its letter
vectors: each is rotated by its offset from the end, then they are multiplied element-wise. A text
profile *bundles* (sums) its trigram vectors, and a language prototype is the profile of all texts
with that label. The predicted language is the prototype with the highest cosine similarity.

Trigrams are weighted by the rounded square root of their count, so one repeated word cannot
dominate a text. Rounding keeps all sums integral, making them independent of partitioning.
"""

from __future__ import annotations

import hashlib
import sys
import unicodedata
from collections.abc import Iterator, Sequence, Sized
from dataclasses import dataclass
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caremart.llm.frames import unique_column_name, to_utf8_bytes
from caremart.llm.workers import (
    Batches,
    Columns,
    split_batches,
    map_batches,
    with_text_fields,
)

UNDETERMINED = "und"

_LETTER_BITS = 21
_LETTERS_PER_STEP = 1 << 22
_TEXTS_PER_PRODUCT = 256
_TRIGRAMS_PER_PRODUCT = 1024


@dataclass(frozen=True)
class LetterVectorConfig:
    """Letter vector settings. More ``dimensions`` (a multiple of 8) distinguish more languages."""

    dimensions: int = 2048
    seed: int = 0

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Encode each trigram as a row vector of +1 and -1."""
        vectors = np.ones((len(trigrams), self.dimensions), np.int8)
        for rotation in range(3):
            code_points = trigrams >> rotation * _LETTER_BITS & (1 << _LETTER_BITS) - 1
            letters, inverse = np.unique(code_points, return_inverse=True)
            letter_vectors = np.stack(
                [_letter_vector(self, letter) for letter in letters.tolist()]
            )
            vectors *= np.roll(letter_vectors, rotation, axis=1)[inverse]
        return vectors

    def bundle(
        self, counted: Sequence[tuple[np.ndarray, np.ndarray]], dtype: type
    ) -> np.ndarray:
        """Build one profile vector per (distinct trigrams, counts) pair."""
        encoded = pa.array(
            np.concatenate([grams for grams, _ in counted])
        ).dictionary_encode()
        trigrams = encoded.dictionary.to_numpy()
        col_idx = encoded.indices.to_numpy()
        row_idx = np.repeat(
            np.arange(len(counted)), [len(grams) for grams, _ in counted]
        )
        weights = np.rint(np.sqrt(np.concatenate([counts for _, counts in counted])))
        profiles = np.zeros((len(counted), self.dimensions), dtype)
        for start in range(0, len(trigrams), _TRIGRAMS_PER_PRODUCT):
            tile = trigrams[start : start + _TRIGRAMS_PER_PRODUCT]
            in_tile = np.flatnonzero((col_idx >= start) & (col_idx < start + len(tile)))
            weight_matrix = np.zeros((len(counted), len(tile)), dtype)
            weight_matrix[row_idx[in_tile], col_idx[in_tile] - start] = weights[in_tile]
            profiles += weight_matrix @ self.bind(tile).astype(dtype)
        return profiles


@dataclass(frozen=True, eq=False)
class LanguageProfiles:
    """A trained model: the sorted language labels and one prototype row per language."""

    space: LetterVectorConfig
    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """The three-sigma similarity bound for a text that shares no trigrams with a language."""
        return 3 / self.space.dimensions**0.5

    def predict(self, texts: Sequence[bytes]) -> Iterator[tuple[str, float]]:
        """Yield the predicted language and its cosine similarity for each text."""
        if not self.languages:
            yield from [(UNDETERMINED, 0.0)] * len(texts)
            return
        prototype_norms = np.linalg.norm(self.prototypes, axis=1)
        for start in range(0, len(texts), _TEXTS_PER_PRODUCT):
            counted = [
                count_trigrams(text)
                for text in texts[start : start + _TEXTS_PER_PRODUCT]
            ]
            profiles = self.space.bundle(counted, np.float32).astype(np.float64)
            norm_products = np.outer(np.linalg.norm(profiles, axis=1), prototype_norms)
            similarities = profiles @ self.prototypes.T / np.maximum(norm_products, 1)
            nearest = similarities.argmax(axis=1)
            scores = similarities.max(axis=1).clip(0, 1)
            for (trigrams, _), lang_idx, score in zip(
                counted, nearest, scores.tolist()
            ):
                yield (
                    (self.languages[lang_idx], score)
                    if len(trigrams)
                    else (UNDETERMINED, 0.0)
                )


def train_language_profiles(
    labelled_df: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    space: LetterVectorConfig = LetterVectorConfig(),
    max_languages: int | None = 1024,
) -> LanguageProfiles:
    """Train one prototype per language on all of its texts, without truncation.

    Trigram counts are pre-aggregated map-side and shuffled by language and trigram, so a dominant
    language does not cause skew. Only the prototypes are collected to the driver. Exceeding
    ``max_languages`` raises an error, as it suggests the wrong label column; None disables the
    limit. Rows with a null language or no letters are ignored. Duplicate rows are counted each
    time they occur.
    """
    training_df = labelled_df.where(F.col(lang_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"),
        to_utf8_bytes(text_col).alias("text"),
    )
    counts_df = (
        map_batches(
            training_df, _count_by_language, "lang string, trigram long, uses long"
        )
        .groupBy("lang", "trigram")
        .agg(F.sum("uses").alias("uses"))
    )
    build_partials = partial(_build_partial_prototypes, space, max_languages)
    partials_df = map_batches(
        counts_df, build_partials, "lang string, part array<double>"
    )
    prototype_vector = F.sort_array(F.collect_list(F.struct("dimension", "value")))[
        "value"
    ]
    lang_prototypes = (
        partials_df.select("lang", F.posexplode("part").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(prototype_vector)
    )
    lang_prototypes = (
        lang_prototypes.collect()
        if max_languages is None
        else lang_prototypes.take(max_languages + 1)
    )
    _check_language_count(lang_prototypes, max_languages)
    lang_prototypes.sort()
    prototypes = np.array([vector for _, vector in lang_prototypes]).reshape(
        -1, space.dimensions
    )
    return LanguageProfiles(
        space, tuple(language for language, _ in lang_prototypes), prototypes
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), classifying each full text independently.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties are broken by language name, ascending. All rows are preserved, including
    duplicates, and existing columns with either output name are overwritten.
    """
    return with_text_fields(
        docs, text_col, profiles.predict, "lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_score: float | None = None,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Keep documents in one of ``languages`` and write the predicted language to ``lang_col``.

    By default, any trained language is accepted if it scores better than chance. This drops only
    texts without letters and texts that resemble none of the trained languages.
    """
    pred_col = unique_column_name(docs, "found")
    score_col = unique_column_name(docs, "score")
    scored_df = with_text_fields(
        docs, text_col, profiles.predict, f"{pred_col} string, {score_col} double"
    )
    allowed = set(profiles.languages if languages is None else languages) - {
        UNDETERMINED
    }
    threshold = profiles.chance_score if min_score is None else min_score
    filtered_df = scored_df.where(
        F.col(pred_col).isin(sorted(allowed)) & (F.col(score_col) >= threshold)
    )
    return filtered_df.withColumn(lang_col, F.col(pred_col)).drop(pred_col, score_col)


def count_trigrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams centred on a letter, and their counts.

    Text is case-folded, and non-letters are treated as word boundaries, encoded as 0. Each trigram
    packs its three code points into one integer.
    """
    padded = unicodedata.normalize("NFC", f" {text.decode(errors='replace')} ")
    if len(padded) <= _LETTERS_PER_STEP:
        return _count_chunk_trigrams(padded)
    starts = range(0, len(padded), _LETTERS_PER_STEP)
    chunk_counts = [
        _count_chunk_trigrams(padded[i : i + _LETTERS_PER_STEP + 2]) for i in starts
    ]
    all_trigrams, counts = map(np.concatenate, zip(*chunk_counts))
    trigrams, inverse = np.unique(all_trigrams, return_inverse=True)
    return trigrams, np.bincount(inverse, counts).astype(np.int64)


def _count_chunk_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    letters = _case_fold_table()[np.frombuffer(text.encode("utf-32-le"), "<u4")].astype(
        np.int64
    )
    trigrams = (
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    )
    return np.unique(trigrams[letters[1:-1] != 0], return_counts=True)


@cache
def _case_fold_table() -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalpha() else 0 for c in characters), np.int32
    )


@lru_cache(maxsize=8192)
def _letter_vector(space: LetterVectorConfig, letter: int) -> np.ndarray:
    digest = hashlib.shake_128(f"{space.seed}:{letter}".encode()).digest(
        space.dimensions // 8
    )
    return np.unpackbits(np.frombuffer(digest, np.uint8)).astype(np.int8) * 2 - 1


def _split_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_by_language(batches: Batches) -> Iterator[Columns]:
    for chunk in split_batches(batches, "text"):
        for language, rows in _split_by_language(chunk):
            trigrams, counts = count_trigrams(b" ".join(rows["text"].to_pylist()))
            yield {
                "lang": pa.repeat(language, len(counts)),
                "trigram": trigrams,
                "uses": counts,
            }


def _check_language_count(languages: Sized, most: int | None) -> None:
    if most is not None and len(languages) > most:
        raise ValueError(
            f"there are more than {most} languages; raise max_languages to learn them"
        )


def _build_partial_prototypes(
    space: LetterVectorConfig, most: int | None, batches: Batches
) -> Iterator[Columns]:
    partials: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, rows in _split_by_language(batch):
            counted = rows["trigram"].to_numpy(), rows["uses"].to_numpy()
            partials[language] = (
                partials.get(language, 0) + space.bundle([counted], np.float64)[0]
            )
        _check_language_count(partials, most)
    yield {"lang": list(partials), "part": list(partials.values())}
