"""Exact deduplication: group by a 128-bit content hash, then verify byte for byte.

Uses only built-in Spark functions. Rows are grouped without their text. Only texts with a duplicate
hash are shuffled for comparison, and only one copy per input partition, so even a text that makes
up a third of the corpus adds very little shuffle cost.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.llm.frames import join_groups, split_by_key_filter
from caremart.operators.joins import join_aggregate, semi_join, anti_join
from caremart.storage import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """Remove all ``WHITE_SPACE`` characters from the text."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def md5_bytes(content: Column) -> Column:
    """Return the 128-bit MD5 digest. Crafted collisions are harmless, as content is also compared."""
    return F.unhex(F.md5(content))


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Callable[[Column], Column] = without_white_space,
    prefer: Column | None = None,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Map each row to the row to keep among those with the same normalized text.

    The row with the highest ``prefer`` value is kept, with ties broken by the smallest id.

    Null text is treated as empty. Null ids and preferences rank last. Repeated rows are counted
    and returned once per occurrence; rows are identified only by id, so all rows in a group that
    have the selected id are marked ``kept``. Texts are compared in full, regardless of length.
    Other columns are ignored, and empty input produces an empty result.

    Returns:
        ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest of the
        normalized text.
    """
    content = normalize(F.coalesce(F.col(text_col), F.lit("")))
    preference = F.lit(0) if prefer is None else prefer

    def hash_documents(df: DataFrame) -> DataFrame:
        projected = df.select(F.col(id_col), content, preference)
        digests = {
            "hash": content_hash(F.col("content")),
            "text_sha256": F.sha2("content", 256),
        }
        return projected.toDF("doc_id", "content", "preference").withColumns(digests)

    rows = materialize(hash_documents(docs).drop("content"))
    groups = materialize(_build_duplicate_groups(rows, "hash"))
    duplicates = _resolve_duplicates_by_hash(
        rows, groups.where(F.col("group_size") > 1)
    )
    candidates = hash_documents(
        split_by_key_filter(docs, id_col, duplicates.select("doc_id"))[0]
    )
    distinct_text_counts = (
        candidates.select("hash", "content").distinct().groupBy("hash").count()
    )
    collisions = materialize(distinct_text_counts.where(F.col("count") > 1))
    if collisions.isEmpty():
        return _resolve_duplicates_by_hash(rows, groups)
    colliding = semi_join(candidates, collisions, ["hash"])
    keys = ["hash", "content"]
    resolved = _flag_kept_rows(
        join_aggregate(
            colliding.drop("text_sha256"),
            _build_duplicate_groups(colliding, *keys),
            keys,
        )
    )
    return resolved.unionByName(
        _resolve_duplicates_by_hash(rows, anti_join(groups, collisions, ["hash"]))
    )


def _build_duplicate_groups(rows: DataFrame, *key: str) -> DataFrame:
    sort_key = F.struct(
        F.isnull("preference"),
        -F.col("preference"),
        F.isnull("doc_id"),
        F.col("doc_id"),
    )
    return rows.groupBy(*key).agg(
        F.min(sort_key)["doc_id"].alias("keep_id"),
        F.count("*").alias("group_size"),
        F.min("text_sha256").alias("text_sha256"),
    )


def _resolve_duplicates_by_hash(rows: DataFrame, groups: DataFrame) -> DataFrame:
    hashes = rows.select("doc_id", "hash")
    return _flag_kept_rows(
        join_groups(hashes, groups, "hash", "group_size", by="doc_id")
    )


def _flag_kept_rows(df: DataFrame) -> DataFrame:
    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return df.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )
