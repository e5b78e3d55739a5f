"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import string
from array import array
from collections.abc import Iterable
from functools import lru_cache
from itertools import cycle, islice

from tokenizers import Tokenizer

REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 48
# ASCII punctuation, excluding characters commonly used in special tokens.
_TRAILING_PUNCTUATION = "".join(
    char for char in string.punctuation if char not in "<|>[]"
)
# The Latin, Greek and Cyrillic letters, none of which combines with adjacent characters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
# Covers all the whitespace, casing and trailing punctuation that word-by-word encoding relies on.
_PROBE_TEXT = (
    " It's a  Test,\tof\nWORDS.\r\n\x0b\x0cé-mail: 12 Año?! (x); Straße ÉTÉ, ΟΔΟΣ Слово. "
    + " ".join(
        f"a{letter}b{mark}"
        for letter, mark in zip(_LETTERS, cycle(_TRAILING_PUNCTUATION))
    )
).encode()


class TextEncoder:
    """Encodes a full text as unsigned 32-bit token ids, without adding special tokens.

    Tokenizers that ignore case and whitespace encode a word identically in any context. For those,
    caching each word's ids is many times faster than running the tokenizer on every text. A probe
    text detects whether the tokenizer qualifies; if not, each text is passed to it whole.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = _WordTokenCache(self._tokenizer)
        self.word_by_word = self._from_words(_PROBE_TEXT) == _encode(
            self._tokenizer, _PROBE_TEXT
        )

    def encode(self, text: bytes) -> bytes:
        """Return the token ids of a UTF-8 text, replacing invalid bytes with U+FFFD."""
        return (
            self._from_words(text)
            if self.word_by_word
            else _encode(self._tokenizer, text)
        )

    def _from_words(self, text: bytes) -> bytes:
        return b"".join(map(self._words.__getitem__, text.split()))


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return the per-process encoder, so that tasks in the same process share its word cache."""
    return TextEncoder(definition)


class _WordTokenCache(dict):
    """A lazily populated cache of token ids for up to ``REMEMBERED_WORDS`` words.

    A word of plain letters is a single pre-token, and normalization maps it letter by letter.
    Normalizing with a lookup table and calling the tokenizer's model directly is much faster.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._spellings = _build_letter_normalization_map(tokenizer)
        self._plain = frozenset(map(chr, self._spellings))

    def __missing__(self, word: bytes) -> bytes:
        stripped = word.rstrip(_TRAILING_PUNCTUATION.encode())
        letters = stripped.decode(errors="replace")
        if not (letters and self._plain.issuperset(letters)):
            ids = _encode(self._tokenizer, word)
        elif stripped != word:
            ids = self[stripped.lower()] + self[word[len(stripped) :]]
        elif word != word.lower():
            ids = self[word.lower()]
        else:
            tokens = self._model.tokenize(letters.translate(self._spellings))
            ids = _as_bytes([token.id for token in tokens])
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                # Frequent words tend to be cached first, so evict the newer half.
                for key in list(islice(self, REMEMBERED_WORDS // 2, None)):
                    del self[key]
            self[word] = ids
        return ids


def _build_letter_normalization_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each letter's code point to its normalized form, skipping letters that split a word."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    has_wordlike_token = any(
        set(token) <= set(_LETTERS + _TRAILING_PUNCTUATION) for token in added_tokens
    )
    if normalizer is None or pre_tokenizer is None or has_wordlike_token:
        return {}
    normalization_map = {}
    for letter in _LETTERS:
        pre_tokens = pre_tokenizer.pre_tokenize_str(
            normalizer.normalize_str(f"a{letter}b")
        )
        if len(pre_tokens) == 1:
            normalization_map[ord(letter)] = pre_tokens[0][0][1:-1]
    return normalization_map


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    return _as_bytes(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


def _as_bytes(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()
