"""Tests for PII sanitization. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
import regex

from caremart.llm.queries import personal_data_spans
from caremart.llm.sanitization import (
    REDACTION_PLACEHOLDER,
    WORD_PATTERN,
    SanitizationPolicy,
    find_revealing_terms,
    sanitize,
)
from caremart.operators.frames import literal_table
from tests.llm.support import generate_text, read_table_rows
from tests.support import to_multiset, get_physical_plan, count_shuffled_rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a B é 😀 . . - + @ % ( ) 0 1 7 25 255 256 007 \ufeff".split(),
    *[
        " ",
        " ",
        "\n",
        "a@b.c",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+34 600 12",
        "000000000000",
    ],
]


def parse_entity(entity_type, value):
    """Return (entity type, normalized value) for a valid candidate, otherwise None."""
    digits = re.sub("[^0-9]", "", value)
    luhn_sum = sum(
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    if (
        entity_type == "email"
        or entity_type == "ip"
        and max(map(int, value.split("."))) <= 255
    ):
        return entity_type, value.lower()
    if entity_type == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0:
        return entity_type, digits
    return (
        (entity_type, digits)
        if entity_type == "phone" and 9 <= len(digits) <= 15
        else None
    )


def mentions(text):
    spans = [
        (match.start(), match.end(), entity)
        for entity_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if (entity := parse_entity(entity_type, match[0]))
    ]
    return sorted(spans, key=lambda span: span[0])


def extract_context_words(text, window_size=SanitizationPolicy.context_words):
    """Yield each word match outside entity mentions, with adjacent entities within the window."""
    gap_start, previous_entity = 0, None
    for mention_start, mention_end, entity in [
        *mentions(text),
        (len(text), len(text), None),
    ]:
        words = list(
            regex.finditer(
                WORD_PATTERN, text, pos=gap_start, endpos=max(gap_start, mention_start)
            )
        )
        for i, word in enumerate(words):
            neighbours = [(previous_entity, i + 1), (entity, len(words) - i)]
            yield word, {
                neighbour
                for neighbour, distance in neighbours
                if neighbour and distance <= window_size
            }
        gap_start = max(gap_start, mention_end)
        previous_entity = entity


def compute_reference_disclosures(texts, policy, normalize_term=str.lower):
    term_counts = Counter()
    context_counts = Counter()
    cooccurrences = Counter()
    source_texts = defaultdict(set)
    for text in texts:
        for word, nearby_entities in extract_context_words(text, policy.context_words):
            term_counts[term := normalize_term(word[0])] += 1
            for entity in nearby_entities:
                context_counts[entity] += 1
                cooccurrences[entity, term] += 1
                source_texts[entity, term].add(text)
    disclosures, total_words = {}, term_counts.total()
    for (entity, term), count in cooccurrences.items():
        if len(source_texts[entity, term]) >= policy.min_texts:
            prior = context_counts[entity] / total_words
            disclosure = math.log(count / term_counts[term] / prior) / -math.log(prior)
            if disclosure >= policy.max_disclosure:
                disclosures[term] = max(disclosures.get(term, 0), disclosure)
    return disclosures


def compute_reference_rows(docs):
    revealing_terms = compute_reference_disclosures(
        [text for _, text in docs], SanitizationPolicy()
    )
    for doc_id, text in docs:
        entity_spans = [
            (entity[0], start, end) for start, end, entity in mentions(text)
        ]
        words = (word for word, _ in extract_context_words(text))
        term_spans = [
            ("term", *word.span())
            for word in words
            if word[0].lower() in revealing_terms
        ]
        entity_spans_str, all_spans_str = (
            ",".join(
                ":".join(map(str, span))
                for span in sorted(spans, key=lambda span: span[1])
            )
            for spans in (entity_spans, entity_spans + term_spans)
        )
        counts = [
            sum(span[0] == entity_type for span in entity_spans)
            for entity_type in PATTERNS
        ]
        yield doc_id, *counts, hashlib.sha256(
            entity_spans_str.encode()
        ).hexdigest(), all_spans_str, len(term_spans)


@pytest.fixture(scope="module")
def letters():
    """Return texts where each name appears only next to its identifier; all contain 'regards'."""
    rng = random.Random(0)
    identifier_by_name = {
        "Quiroga": "jq@example.org",
        "Xalvo": "+34 600 123 456",
        "Thessaly": "10.0.0.7",
    }
    signed_letters = [
        f"{generate_text(rng, 30)} regards {name} {identifier} {generate_text(rng, 30)}"
        for name, identifier in list(identifier_by_name.items()) * 3
    ]
    return signed_letters + [f"{generate_text(rng, 200)} regards" for _ in range(60)]


def test_sample_results_match_reference(spark, samples):
    docs = [
        (row["doc_id"], row["text"] or "")
        for row in read_table_rows(samples, "documents")
    ]
    result_df = personal_data_spans(spark, samples).drop("sanitized_sha256")
    assert to_multiset(result_df) == to_multiset(compute_reference_rows(docs))


def test_fuzzed_identifiers_match_reference(spark, corpus_of, letters):
    rng = random.Random(1)
    fuzzed_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(1500)
    ]
    docs = list(enumerate(fuzzed_texts + letters))
    result_df = personal_data_spans(spark, corpus_of(documents=docs)).drop(
        "sanitized_sha256"
    )
    assert to_multiset(result_df) == to_multiset(compute_reference_rows(docs))


def test_disclosure_scores_match_reference(texts, letters, nothing_to_fall_back_on):
    policy = SanitizationPolicy(context_words=4, max_disclosure=0.3)
    result_df = find_revealing_terms(texts(*enumerate(letters)), policy).select(
        "term", "disclosure"
    )
    expected = compute_reference_disclosures(letters, policy)
    assert expected["quiroga"] == pytest.approx(1) and expected["regards"] < 0.6
    assert dict(result_df.collect()) == pytest.approx(expected)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_generalizes_terms_when_safe_and_redacts_otherwise(
    request, spark, texts, letters, broadcasts
):
    if not broadcasts:
        request.getfixturevalue("nothing_to_fall_back_on")
    taxonomy_rows = [("QUIROGA", "x"), ("regards", "x")]
    taxonomy_df = literal_table(spark, taxonomy_rows, "term string, broader string")
    revealing_terms_df = find_revealing_terms(
        texts(*enumerate(letters)), taxonomy=taxonomy_df
    )
    docs_df = texts(
        (1, "😀 QUIROGA, xalvo and Thessaly: a@b.co; Xalvos"), (2, "regards"), (3, None)
    )
    assert to_multiset(
        sanitize(docs_df, revealing_terms_df).select("doc_id", "sanitized")
    ) == to_multiset(
        [
            (1, f"😀 x, {REDACTION_PLACEHOLDER} and th*: [EMAIL]; Xalvos"),
            (2, "regards"),
            (3, ""),
        ]
    )


def test_duplicate_texts_count_once_toward_min_texts(texts):
    duplicates = [(n, "Xalvo writes from a@b.co") for n in range(50)]
    assert find_revealing_terms(texts(*duplicates, (50, "other words"))).isEmpty()


def test_redacts_skewed_term_without_broadcast_or_python_udfs(
    texts, letters, nothing_to_fall_back_on
):
    docs_df = texts(*enumerate(letters + [letters[0]] * 400))
    sanitized_df = sanitize(docs_df, find_revealing_terms(docs_df))
    assert (
        sanitized_df.where("sanitized LIKE '%regards [REMOVED] [EMAIL]%'").count()
        == 403
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(sanitized_df))


def test_only_texts_with_a_revealing_term_are_shuffled(
    texts, letters, nothing_to_fall_back_on
):
    docs_df = texts(*enumerate(letters))
    sanitized_df = sanitize(docs_df, find_revealing_terms(docs_df))
    assert sanitized_df.columns == ["doc_id", "text", "sanitized", "spans"]
    assert sanitized_df.count() == len(letters)
    # The join shuffles only the nine signed letters and their nine term lists.
    assert count_shuffled_rows(sanitized_df) == 18


def test_scans_long_texts_without_truncation(spark, corpus_of):
    long_runs = (
        f"{'a' * 300_000} {'1' * 300_000} x {'1 ' * 100_000}x a@b{'.c' * 50_000}"
    )
    docs = [(1, long_runs), (2, "é a@b.co " * 20_000)]
    result_df = personal_data_spans(spark, corpus_of(documents=docs))
    assert to_multiset(result_df.select("doc_id", "n_email", "n_card")) == to_multiset(
        [(1, 1, 0), (2, 20_000, 0)]
    )
