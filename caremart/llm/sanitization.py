"""Redact personal data and the terms that could be used to re-identify it.

Masking an address is not enough if a surname that always co-occurs with it remains. Each detected
identifier is treated as a *protected entity* e, and corpus statistics measure how much each term t
reveals about it. Over all words outside identifiers, p(e) is the fraction in the context window of
a mention of e, and p(e|t) is the same fraction among occurrences of t. Identifying e takes
-log p(e) bits, of which t supplies the pointwise mutual information log(p(e|t) / p(e)). The
fraction supplied is the term's *disclosure*, which is 1 for a term that only occurs near e
(Sanchez and Batet, "C-sanitized", 2016).

A term that reaches the disclosure threshold is replaced by its generalisation if that is below the
threshold, and is redacted otherwise. Only built-in Spark functions are used. Counts are partially
aggregated before the shuffle, so frequent words and addresses do not create hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.llm.frames import (
    broadcast_or_join_groups,
    split_by_key_filter,
    unique_column_name,
    with_struct_fields,
)
from caremart.llm.identifiers import IDENTIFIER_KINDS, IdentifierKind, find_identifiers
from caremart.llm.spans import extract_gaps, let, matches, replace_spans
from caremart.operators.frames import with_column_no_pushdown
from caremart.operators.joins import join_aggregate
from caremart.storage import materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"


@dataclass(frozen=True)
class SanitizationPolicy:
    """Settings for identifier masking and revealing-term detection.

    Attributes:
        kinds: Identifier kinds to mask and treat as protected entities.
        context_words: Context window size, in words on each side of a mention. The window is
            truncated at an adjacent mention.
        max_disclosure: Fraction of an entity's information at or above which a term is replaced.
        min_texts: Minimum number of distinct texts in which a term must occur near an entity.
            A single text, even if duplicated, would associate any rare word with its neighbours.
        stem_length: Length of the prefix kept before '*' when generalising a term that has no
            taxonomy entry.
    """

    kinds: tuple[IdentifierKind, ...] = IDENTIFIER_KINDS
    context_words: int = 10
    max_disclosure: float = 0.95
    min_texts: int = 2
    stem_length: int = 2


def find_revealing_terms(
    docs: DataFrame,
    policy: SanitizationPolicy = SanitizationPolicy(),
    taxonomy: DataFrame | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Return a materialized table of lowercase terms that reach the disclosure threshold.

    ``taxonomy`` optionally maps a ``term`` to a ``broader`` one, such as a village to its region.
    If a term has several mappings, the minimum is used. Counts cover all words of all rows,
    including duplicate rows. Null and empty texts contribute nothing, and a corpus without
    identifiers yields no terms. The threshold is inclusive and applies to each entity.

    Returns:
        ``term``, its ``occurrences``, its maximum ``disclosure`` and its ``replacement``. The
        entities themselves are omitted so that the table can be reviewed.
    """
    passages = _split_passages(docs, text_col, policy.kinds)
    words = passages.select(F.explode("words").alias("word"))
    term_counts = words.groupBy(F.lower("word").alias("term")).agg(
        F.count("*").alias("occurrences")
    )
    vocabulary = materialize(
        _with_broader_terms(term_counts, taxonomy, policy.stem_length)
    )
    (total_words,) = vocabulary.agg(F.sum("occurrences")).first()
    contexts = materialize(_extract_entity_contexts(passages, policy.context_words))

    revealing_terms = _filter_disclosing_terms(
        contexts, vocabulary, total_words or 0, policy
    )
    broader_term = F.col("broader").alias("term")
    broader_counts = vocabulary.groupBy(broader_term).agg(
        F.sum("occurrences").alias("occurrences")
    )
    if taxonomy is None:
        broader_contexts = _with_broader_terms(contexts, None, policy.stem_length)
    else:
        keyed_contexts = contexts.withColumn("place", F.xxhash64("text_id", "entity"))
        broader_contexts = broadcast_or_join_groups(
            keyed_contexts, vocabulary, "term", "occurrences", by="place"
        )
    unsafe_broader = _filter_disclosing_terms(
        broader_contexts.withColumn("term", broader_term),
        broader_counts,
        total_words or 0,
        policy,
    )
    redactions = unsafe_broader.select(
        F.col("term").alias("broader"), F.lit(REDACTION_PLACEHOLDER).alias("instead")
    )
    replacement = F.coalesce("instead", "broader").alias("replacement")
    with_redactions = join_aggregate(revealing_terms, redactions, ["broader"])
    return materialize(
        with_redactions.select("term", "occurrences", "disclosure", replacement)
    )


def sanitize(
    docs: DataFrame,
    revealing_terms: DataFrame,
    policy: SanitizationPolicy = SanitizationPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add the ``sanitized`` text and the ``spans`` that were replaced in the original.

    Identifiers are masked with placeholders such as '[EMAIL]'. Whole-word matches of
    ``revealing_terms`` are replaced even in texts with no identifiers. Each span has ``kind``,
    ``start``, ``end`` and ``replacement``. Spans with the same start follow ``policy.kinds`` order.

    Null text is treated as empty, invalid UTF-8 becomes U+FFFD, and long texts are not truncated.
    Duplicate rows and null ids are preserved, and empty input gives empty output. Other columns
    pass through unless they share a name with an added column. Texts without revealing terms are
    almost never shuffled.
    """
    key_col = unique_column_name(docs, "row_key")
    temp_col = unique_column_name(docs, "held")
    # Key collisions are harmless: colliding rows are just searched for each other's terms too.
    keyed_docs = docs.withColumn(key_col, F.xxhash64(id_col, text_col))
    texts = keyed_docs.select(
        F.col(key_col).alias("row_key"), F.col(text_col).alias("text")
    )
    replacement_maps = materialize(
        _build_replacement_maps(texts, revealing_terms, policy.kinds)
    ).toDF(key_col, temp_col)
    candidates, non_candidates = split_by_key_filter(
        keyed_docs, key_col, replacement_maps.select(key_col)
    )
    with_replacements = candidates.join(replacement_maps, key_col, "left").unionByName(
        non_candidates, allowMissingColumns=True
    )

    text = _to_valid_utf8(text_col)
    spans = let(
        text,
        lambda valid_text: _find_redaction_spans(
            valid_text, F.col(temp_col), policy.kinds
        ),
    )
    with_spans = with_column_no_pushdown(with_replacements, temp_col, spans)
    output_fields = F.struct(
        replace_spans(text, F.col(temp_col)).alias("sanitized"),
        F.col(temp_col).alias("spans"),
    )
    return with_struct_fields(with_spans, output_fields).drop(key_col, temp_col)


def _to_valid_utf8(text_col: str) -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(text_col), F.lit("")))


def _split_passages(
    docs: DataFrame,
    text_col: str,
    kinds: tuple[IdentifierKind, ...],
    *passthrough_cols: str,
) -> DataFrame:
    """Split texts at mentions into rows of ``words`` with the entities ``before`` and ``after``."""
    texts = with_column_no_pushdown(
        docs.select(*passthrough_cols, text_col), "text", _to_valid_utf8(text_col)
    )
    text = F.col("text")
    mentions = F.col("found.mentions")
    scan_result = F.struct(
        find_identifiers(text, kinds).alias("mentions"), F.xxhash64(text).alias("id")
    )

    def build_passages(entities: Column) -> Column:
        return F.transform(
            extract_gaps(text, mentions),
            lambda gap, i: F.struct(
                F.col("found.id").alias("text_id"),
                F.get(entities, i - 1).alias("before"),
                F.get(entities, i).alias("after"),
                gap.text.alias("passage"),
            ),
        )

    passages = with_column_no_pushdown(texts, "found", scan_result).select(
        *passthrough_cols, F.inline_outer(let(mentions["entity"], build_passages))
    )
    return with_column_no_pushdown(
        passages, "words", F.regexp_extract_all("passage", F.lit(WORD_PATTERN), 0)
    )


def _extract_entity_contexts(passages: DataFrame, window_size: int) -> DataFrame:
    """Return one row per word occurrence and nearby entity, with at most two entities per word."""
    n_words = F.size("words")
    # Avoid double-counting a word between two mentions of the same entity.
    min_offset = F.when(F.col("before") == F.col("after"), window_size).otherwise(0)
    leading = F.slice("words", 1, window_size)
    trailing = F.slice(
        "words", F.greatest(n_words - window_size, min_offset) + 1, window_size
    )
    context_windows = F.array(
        F.struct(F.col("before").alias("entity"), leading.alias("words")),
        F.struct(F.col("after").alias("entity"), trailing.alias("words")),
    )
    return (
        passages.where(F.isnotnull("before") | F.isnotnull("after"))
        .select("text_id", F.inline(context_windows))
        .where(F.isnotnull("entity"))
        .select("text_id", "entity", F.explode("words").alias("word"))
        .select("text_id", "entity", F.lower("word").alias("term"))
    )


def _with_broader_terms(
    terms: DataFrame, taxonomy: DataFrame | None, stem_length: int
) -> DataFrame:
    """Add each term's generalisation. The fallback stem always masks at least one character."""
    prefix_length = F.least(F.lit(stem_length), F.length("term") - 1)
    stem = F.concat(F.left("term", prefix_length), F.lit("*"))
    if taxonomy is None:
        return terms.withColumn("broader", stem)
    broader_lookup = taxonomy.groupBy(F.lower("term").alias("term")).agg(
        F.min("broader").alias("broader")
    )
    return join_aggregate(terms, broader_lookup, ["term"]).withColumn(
        "broader", F.coalesce("broader", stem)
    )


def _filter_disclosing_terms(
    contexts: DataFrame,
    term_counts: DataFrame,
    total_words: int,
    policy: SanitizationPolicy,
) -> DataFrame:
    """Add the maximum ``disclosure`` to ``term_counts`` and keep rows that reach the threshold."""
    context_sizes = contexts.groupBy("entity").agg(F.count("*").alias("around"))
    cooccurrences = (
        contexts.groupBy("entity", "term")
        .agg(F.count("*").alias("together"), F.count_distinct("text_id").alias("texts"))
        .where(F.col("texts") >= policy.min_texts)
    )
    # Entities with equal counts score the same, so deduplicating leaves few rows per frequent term.
    distinct_counts = (
        join_aggregate(cooccurrences, context_sizes, ["entity"])
        .select("term", "together", "around")
        .distinct()
    )
    entity_information = F.log(F.lit(total_words) / F.col("around"))
    conditional_information = F.log(F.col("occurrences") / F.col("together"))
    disclosure = 1 - F.zeroifnull(
        F.try_divide(conditional_information, entity_information)
    )
    return (
        join_aggregate(distinct_counts, term_counts, ["term"], "inner")
        .groupBy(*term_counts.columns)
        .agg(F.max(disclosure).alias("disclosure"))
        .where(F.col("disclosure") >= policy.max_disclosure)
    )


def _build_replacement_maps(
    texts: DataFrame, revealing_terms: DataFrame, kinds: tuple[IdentifierKind, ...]
) -> DataFrame:
    """Build a term-to-replacement map for each ``row_key`` that has revealing terms."""
    words = _split_passages(texts, "text", kinds, "row_key").select(
        "row_key", F.explode("words")
    )
    terms = words.select("row_key", F.lower("col").alias("term"))
    matched_terms = broadcast_or_join_groups(
        terms, revealing_terms, "term", "occurrences", by="row_key"
    )
    entries = F.collect_set(F.struct("term", "replacement"))
    return matched_terms.groupBy("row_key").agg(
        F.map_from_entries(entries).alias("replacements")
    )


def _find_redaction_spans(
    text: Column, replacements: Column, kinds: tuple[IdentifierKind, ...]
) -> Column:
    def build_span(
        kind: Column, start: Column, end: Column, replacement: Column
    ) -> Column:
        fields = dict(kind=kind, start=start, end=end, replacement=replacement)
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def build_mention_span(mention: Column) -> Column:
        placeholder = F.concat(F.lit("["), F.upper(mention.kind), F.lit("]"))
        return F.when(
            mention.isNotNull(),
            build_span(mention.kind, mention.start, mention.end, placeholder),
        )

    def find_term_spans(gap: Column) -> Column:
        def build_term_span(word: Column) -> Column:
            replacement = F.try_element_at(replacements, F.lower(word.value))
            return build_span(
                F.lit(TERM_KIND),
                gap.start + word.start,
                gap.start + word.end,
                replacement,
            )

        words = matches(
            F.when(replacements.isNotNull(), gap.text).otherwise(""), WORD_PATTERN
        )
        return F.filter(
            F.transform(words, build_term_span),
            lambda span: span.replacement.isNotNull(),
        )

    def combine_spans(gap: Column, mention: Column) -> Column:
        return F.array_compact(
            F.array_append(find_term_spans(gap), build_mention_span(mention))
        )

    return let(
        find_identifiers(text, kinds),
        lambda mentions: F.flatten(
            F.zip_with(extract_gaps(text, mentions), mentions, combine_spans)
        ),
    )
