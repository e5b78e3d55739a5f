"""String cleaning, normalization and matching."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"
# Strings that spreadsheet tools write for missing values when exporting them as text.
NULL_SENTINELS = ("None", "nan", "NAN", "NaT")
# Punctuation treated as word separators in column headers.
_BREAKS = "$@&/.:-"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def collapsed(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace to a single space."""
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def without_sentinels(text: Column) -> Column:
    """Replace values that exactly match one of ``NULL_SENTINELS`` with null."""
    return F.when(~text.isin(*NULL_SENTINELS), text)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def first_match(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract the first match of ``pattern`` or its capture ``group``; null if none matches."""
    return null_if_empty(F.regexp_extract(text, pattern, group))


def before_first(text: Column | str, separator: str) -> Column:
    """Return the substring before the first ``separator``, or the full string if not found."""
    return F.substring_index(text, separator, 1)


def after_first(text: Column | str, separator: Column | str) -> Column:
    """Return the substring after the first ``separator``, or null if not found."""
    separator = F.lit(separator)
    position = F.instr(text, separator)
    return F.when(position > 0, F.substr(text, position + F.length(separator)))


def before_last(text: Column, separator: str) -> Column:
    """Return the substring before the last ``separator``, or null if not found."""
    return F.left(
        text, F.length(text) - F.length(after_last(text, separator)) - len(separator)
    )


def after_last(text: Column, separator: str) -> Column:
    """Return the substring after the last ``separator``, or null if not found."""
    return F.when(text.contains(separator), F.substring_index(text, separator, -1))


def zero_pad(value: Column, width: int) -> Column:
    """Trim and left-pad with zeros to ``width``, without truncating longer values."""
    text = trimmed(value.cast("string"))
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def upper_first(text: Column) -> Column:
    """Uppercase the first character and leave the rest unchanged."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.substr(text, F.lit(2)))


def capitalised(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.left(text, F.lit(1))), F.lower(F.substr(text, F.lit(2))))


def upper_unaccented(text: Column | str) -> Column:
    """Uppercase and strip acute accents, which are entered inconsistently; preserve Ñ and Ü."""
    return F.translate(F.upper(text), "ÁÉÍÓÚ", "AEIOU")


def remove_non_ascii(text: Column | str) -> Column:
    """Remove all non-ASCII characters."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")


def ascii_folded(text: Column) -> Column:
    """Apply NFKD decomposition and drop non-ASCII characters: 'Nº é' becomes 'No e'.

    Decomposition is per character, so it can run as a map lookup inside the JVM.
    """
    folding_map = map_literal(_ascii_folds())
    tokens = F.regexp_extract_all(text, F.lit(r"[\x00-\x7F]+|[^\x00-\x7F]"), 0)
    return F.array_join(
        F.transform(
            tokens,
            lambda token: F.when(token < "\x80", token).otherwise(
                F.try_element_at(folding_map, token)
            ),
        ),
        "",
    )


def ascii_spelling(text: Column) -> Column:
    """Replace ñ with 'ni' before ``ascii_folded``, so 'año' does not become a different word."""
    return ascii_folded(F.replace(text, F.lit("ñ"), F.lit("ni")))


def normalize_unicode(text: Column, form: str) -> Column:
    """Apply Unicode normalization (e.g. NFC or NFD) in a pandas UDF, as Spark has no built-in."""
    return F.pandas_udf(lambda series: series.str.normalize(form), "string")(text)


def without_accents(text: Column) -> Column:
    """Strip combining marks, except a lone tilde forming ñ, and normalize to NFC."""
    mark_pattern = "[\N{COMBINING GRAVE ACCENT}-\N{COMBINING LATIN SMALL LETTER X}]"
    n_tilde_or_mark_pattern = (
        f"([nN]\N{COMBINING TILDE}(?!{mark_pattern}))|{mark_pattern}"
    )

    def strip_accents(series):
        stripped = series.str.normalize("NFD").str.replace(
            n_tilde_or_mark_pattern, r"\1", regex=True
        )
        return stripped.str.normalize("NFC")

    return F.pandas_udf(strip_accents, "string")(text)


def snake_name(heading: Column) -> Column:
    """A column name for a heading: 'Núm. Identificación' gives 'num_identificacion'."""
    words = collapsed(
        F.regexp_replace(ascii_spelling(F.lower(heading)), f"[{_BREAKS}]", " ")
    )
    return F.translate(words, " ", "_")


def snake_name_of(heading: str) -> str:
    """Compute ``snake_name`` in Python, for readers that select columns before Spark loads them."""
    decomposed = unicodedata.normalize("NFKD", heading.lower().replace("ñ", "ni"))
    ascii_text = decomposed.encode("ascii", "ignore").decode()
    return "_".join(re.findall(f"[^{WHITE_SPACE}{_BREAKS}]+", ascii_text))


def camel_name(snake: Column) -> Column:
    """Convert snake_case to camelCase: 'fecha_de_retiro' becomes 'fechaDeRetiro'."""
    parts = F.transform(
        F.split(snake, "_"),
        lambda part, i: F.when(i == 0, part).otherwise(upper_first(part)),
    )
    return F.array_join(parts, "")


def map_literal(mapping: Mapping[str, str]) -> Column:
    """Build a constant map from a single JSON literal to avoid constructing it entry by entry."""
    return F.from_json(
        F.lit(json.dumps(mapping, ensure_ascii=False)), "map<string, string>"
    )


@cache
def _ascii_folds() -> dict[str, str]:
    """Map non-ASCII characters to the ASCII part of their NFKD form, if any, common ones first."""
    first_two_planes = map(chr, range(0x80, 0x20000))
    folding_map = {
        character: unicodedata.normalize("NFKD", character)
        .encode("ascii", "ignore")
        .decode()
        for character in filter(unicodedata.decomposition, first_two_planes)
    }
    return {
        character: ascii_text
        for character, ascii_text in folding_map.items()
        if ascii_text
    }
