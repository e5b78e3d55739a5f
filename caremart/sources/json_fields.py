"""Parsing and flattening of schemaless JSON documents using Spark's VARIANT type."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caremart.operators.frames import (
    collect_column_definitions,
    deduplicate_names,
    stack,
    with_column_no_pushdown,
)
from caremart.sources.files import FILE_COLUMNS, file_text
from caremart.storage import materialize

# Nesting levels flattened in one stage. Only deeper nodes need another pass.
LEVELS_PER_PASS = 8
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Maps variant schema prefixes to JSON types, for every type except number.
_JSON_TYPES = dict(
    STRING="string", BOOLEAN="boolean", VOID="null", ARRAY="array", OBJECT="object"
)
_SCALAR_TYPE = re.compile(r"BIGINT|DOUBLE|BOOLEAN|DECIMAL\(.*")


def read_documents(files: DataFrame) -> DataFrame:
    """Explode each landed JSON array into rows with ``document_pos`` and a variant ``document``.

    A file is ``readable`` if it contains exactly one complete array. Unreadable files and empty
    arrays produce a single row with a null document. Duplicate keys keep the last value, as in most
    JSON parsers. Spark only supports this through a session setting, which this function enables.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value, so append a sentinel to detect trailing content.
    sentinel = uuid.uuid4().hex
    wrapped_json = F.concat(F.lit("["), file_text(), F.lit(f',["{sentinel}"]]'))
    parsed = F.from_json(wrapped_json, "array<array<variant>>", _STRICT_JSON)
    has_sentinel = F.get(F.get("arrays", 1), 0).cast("string").eqNullSafe(sentinel)
    is_readable = has_sentinel & F.get("arrays", 0).isNotNull()
    documents = F.posexplode_outer(F.when(F.col("readable"), F.get("arrays", 0)))
    return (
        with_column_no_pushdown(files, "arrays", parsed)
        .withColumn("readable", is_readable)
        .select(*FILE_COLUMNS, "readable", documents.alias("document_pos", "document"))
        .repartition("file_id", "document_pos")
    )


def json_type(value: Column) -> Column:
    """Return 'string', 'number', 'boolean', 'null', 'array' or 'object', or null for SQL NULL."""
    type_prefix = F.substring_index(F.schema_of_variant(value), "<", 1)
    type_map = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return F.coalesce(
        F.try_element_at(type_map, type_prefix), F.when(value.isNotNull(), "number")
    )


def string_at(document: Column | str, path: str) -> Column:
    """Return the string at a path such as '$.a.b', or null for other types, including numbers."""
    value = F.try_variant_get(document, path, "variant")
    return F.when(json_type(value) == "string", value.cast("string"))


def leaves(df: DataFrame, variant_col: str) -> DataFrame:
    """Flatten ``variant_col`` into one row per leaf, at any depth.

    A leaf is a scalar, a null, or an empty array or object. Rows without a document are retained
    with a null ``value_type``. The result is materialized to avoid reparsing on reuse.

    Returns:
        The remaining input columns; the leaf's ``path``, such as '$.a[0].b', with any '.', '[' or
        backslash in a key escaped by a backslash; ``parent_path``; ``field``, the path without
        array indices; ``value_type``; ``value_text`` for strings and booleans; and
        ``value_number``.
    """
    root_cols = {
        "path": F.lit("$"),
        "parent_path": F.lit(None).cast("string"),
        "field": F.lit("$"),
    }
    node = F.col(variant_col)
    is_leaf = ~F.col("_opened")
    value_type = F.col("value_type")
    value_cols = {
        "value_text": F.when(value_type.isin("string", "boolean"), node.cast("string")),
        "value_number": F.when(value_type == "number", node.cast("double")),
        variant_col: F.when(~is_leaf, node),
    }
    pending_df = df.withColumns(root_cols)
    leaf_dfs = []
    while not leaf_dfs or not pending_df.isEmpty():
        for _ in range(LEVELS_PER_PASS):
            pending_df = _expand_children(pending_df, variant_col)
        typed_df = pending_df.withColumn("value_type", F.when(is_leaf, json_type(node)))
        expanded_df = materialize(typed_df.withColumns(value_cols))
        leaf_dfs.append(expanded_df.where(is_leaf).drop(variant_col, "_opened"))
        pending_df = expanded_df.where(~is_leaf)
    return stack(leaf_dfs)


def expand_members(
    df: DataFrame, variant_col: str, reserved: tuple[str, ...] = ()
) -> DataFrame:
    """Replace ``variant_col`` with one column for each key found in any of its objects.

    Each column is cast to the common type of its values. Mixed types become strings, and nested
    values become JSON strings. Punctuation in names is replaced with underscores, and
    case-insensitive collisions get a numeric suffix.
    """
    members_df = _explode_variant(df.select(variant_col), variant_col).dropna(
        subset="key"
    )
    types_df = members_df.groupBy("key").agg(
        F.schema_of_variant_agg("value").alias("type")
    )
    column_defs = collect_column_definitions(types_df)
    other_cols = df.drop(variant_col).columns
    safe_names = [re.sub(r"\W", "_", member.key) or "member" for member in column_defs]
    member_cols = [
        F.col(variant_col)[key]
        .cast(dtype if _SCALAR_TYPE.fullmatch(dtype) else "string")
        .alias(name)
        for (key, dtype), name in zip(
            column_defs, deduplicate_names(safe_names, [*other_cols, *reserved])
        )
    ]
    member_map = F.try_variant_get(variant_col, "$", "map<string, variant>")
    return df.withColumn(variant_col, member_map).select(*other_cols, *member_cols)


def _explode_variant(df: DataFrame, variant_col: str) -> DataFrame:
    """Explode a variant into ``pos``, ``key`` and ``value``, all null if it has no children."""
    return df.lateralJoin(
        df.sparkSession.tvf.variant_explode_outer(F.col(variant_col).outer())
    )


def _expand_children(df: DataFrame, variant_col: str) -> DataFrame:
    """Explode objects and arrays by one level. Leaves are retained with ``_opened`` false."""
    is_expanded = F.isnotnull("pos")
    key_segment = F.concat(F.lit("."), F.regexp_replace("key", r"[.\[\\]", r"\\$0"))
    index_segment = F.concat(F.lit("["), F.col("pos").cast("string"), F.lit("]"))
    child_cols = {
        variant_col: F.coalesce("value", variant_col),
        "path": F.concat_ws("", "path", F.coalesce(key_segment, index_segment)),
        "parent_path": F.when(is_expanded, F.col("path")).otherwise(
            F.col("parent_path")
        ),
        "field": F.concat_ws(
            "", "field", F.coalesce(key_segment, F.when(is_expanded, "[]"))
        ),
        "_opened": is_expanded,
    }
    return (
        _explode_variant(df, variant_col)
        .withColumns(child_cols)
        .drop("pos", "key", "value")
    )
