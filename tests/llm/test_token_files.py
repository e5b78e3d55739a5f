import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from caremart.llm import simple8b, tokenization
from caremart.llm.queries import tokenized_documents
from caremart.llm.token_files import read_token_files, write_token_files
from caremart.llm.tokenization import TextEncoder
from tests.llm.support import generate_text, read_table_rows
from tests.support import to_multiset

TEXT_FRAGMENTS = [
    *"aBzJIΣßé1.,!?'-<|> \t\n\x0b\x1c\x85\xa0̇̌中😀",
    "'s",
    "THE",
    "<|endoftext|>",
]


def generate_skewed_ids(count):
    return np.minimum(np.random.default_rng(0).zipf(1.2, count), 2**32 - 1).astype(
        np.uint32
    )


@pytest.mark.parametrize(
    "ids",
    [
        [],
        [0],
        [2**32 - 1] * 3,
        [7] * 5000,
        range(3000),
        [*range(9000)] * 2,
        generate_skewed_ids(50_000),
    ],
    ids=len,
)
def test_simple8b_round_trips_arbitrary_ranges(ids):
    ids = np.array(ids, np.uint32)
    packed = simple8b.encode(ids)
    for start, stop in [
        (0, None),
        (0, 1),
        (1023, 1025),
        (1024, 2048),
        (2999, 9999),
        (10**6, None),
    ]:
        assert np.array_equal(packed.decode(start, stop), ids[start:stop])


def test_simple8b_words_match_reference_greedy_encoder():
    ids = np.concatenate(
        [generate_skewed_ids(5000), np.arange(10**6, 10**6 + 700, dtype=np.uint32)]
    )
    packed = simple8b.encode(ids)
    ranks = {token: rank for rank, token in enumerate(packed.dictionary.tolist(), 1)}
    words = []
    for start in range(0, len(ids), simple8b.BLOCK_IDS):
        codes = [
            ranks.get(token, 0)
            for token in ids[start : start + simple8b.BLOCK_IDS].tolist()
        ]
        while codes:
            layouts = enumerate(
                zip(
                    simple8b.SELECTOR_COUNTS.tolist(),
                    simple8b.SELECTOR_BIT_WIDTHS.tolist(),
                )
            )
            selector, (count, width) = next(
                (s, (n, w))
                for s, (n, w) in layouts
                if n <= len(codes) and max(codes[:n]) < 2**w
            )
            words.append(
                selector << 60
                | sum(c << i * width for i, c in enumerate(codes[:count]))
            )
            codes = codes[count:]
    assert packed.words.tolist() == words
    assert len({word >> 60 for word in words}) > 6 and len(packed.escapes) > 700


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder_and_tokenizer(request, vocabulary):
    tokenizer_json = vocabulary.with_name(request.param).read_text(encoding="utf-8")
    encoder = TextEncoder(tokenizer_json)
    assert encoder.word_by_word == request.param.startswith("word")
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(max_examples=500, deadline=None, database=None)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text())
def test_encoder_matches_tokenizer(encoder_and_tokenizer, text):
    encoder, tokenizer = encoder_and_tokenizer
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text.encode()), np.uint32).tolist() == expected


def test_encoder_matches_tokenizer_on_unicode_words(encoder_and_tokenizer):
    (encoder, tokenizer), rng = encoder_and_tokenizer, random.Random(0)
    alphabet = [*filter(str.isalpha, map(chr, range(0x600))), *"Aas.,!'%)" * 30]
    text = " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 4))) for _ in range(30_000)
    )
    assert (
        np.frombuffer(encoder.encode(text.encode()), "u4").tolist()
        == tokenizer.encode(text).ids
    )


def test_word_cache_eviction_preserves_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_WORDS", 50)
    text = generate_text(random.Random(0), 3000)
    encoder = TextEncoder(vocabulary.read_text("utf-8"))
    expected = Tokenizer.from_file(str(vocabulary)).encode(text).ids
    assert np.frombuffer(encoder.encode(text.encode()), np.uint32).tolist() == expected


def test_documents_round_trip_in_doc_id_order(
    spark, texts, vocabulary, tmp_path, many_partitions
):
    rng = random.Random(1)
    output_dir = str(tmp_path / "token files")
    rows = [(i, generate_text(rng, 20)) for i in range(-5, 200)]
    rows += [
        (7, rows[12][1]),
        (200, None),
        (201, ""),
        (202, generate_text(rng, 400_000)),
        (None, "last"),
    ]
    write_token_files(
        texts(*rng.sample(rows, len(rows))), output_dir, vocabulary, end_id=2
    )
    # Simulate an orphaned shard from a failed task attempt.
    Path(output_dir, "shards", "part-000000-lost.s8b").write_bytes(b"S8BTOK01")

    tokenizer = Tokenizer.from_file(str(vocabulary))
    expected = []
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        ids = np.array([*tokenizer.encode(text or "").ids, 2], "<u4")
        expected.append((doc_id, offset, len(ids), ids.tobytes()))
        offset += len(ids)
    assert to_multiset(read_token_files(spark, output_dir)) == to_multiset(expected)
    assert len(list(Path(output_dir, "shards").iterdir())) > 5
    with pytest.raises(FileExistsError):
        write_token_files(texts(), output_dir, vocabulary, end_id=2)


def test_samples_round_trip_and_corruption_is_detected(
    spark, samples, vocabulary, tmp_path
):
    audit_df = tokenized_documents(spark, samples, str(tmp_path))
    tokenizer = Tokenizer.from_file(str(vocabulary))
    assert to_multiset(audit_df.select("doc_id", "ids_crc32")) == to_multiset(
        (
            row["doc_id"],
            zlib.crc32(np.array([*tokenizer.encode(row["text"]).ids, 2], "<u4")),
        )
        for row in read_table_rows(samples, "documents")
    )
    shard = next((tmp_path / "shards").iterdir())
    shard.write_bytes(shard.read_bytes()[:-1] + b"\x01")
    with pytest.raises(PySparkException, match="damaged"):
        audit_df.collect()
