"""SQL LIKE with character classes, in the syntax analysts use in the medical record database.

'%' matches zero or more code points, '_' exactly one, '[a-cx]' one in the character class, and
'[^a-cx]' one outside it. Line breaks are ordinary characters. Within brackets, '%', '_', '[' and a
'-' that is not part of a range are literal. A pattern with an unclosed '[' matches nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANY, _NOTHING = ".", "(?!)"


def matches_wildcards(
    text: Column | str, pattern: str, escape: str | None = None
) -> Column:
    """Check whether the entire string matches the pattern (case- and accent-sensitive).

    Outside brackets, ``escape`` makes the next character literal; a trailing escape is itself
    literal. Worst-case time is O(len(text) * len(pattern)).
    """
    return F.rlike(text, F.lit(wildcard_to_regex(pattern, escape)))


def wildcard_to_regex(pattern: str, escape: str | None = None) -> str:
    """Translate a LIKE pattern to a Java regular expression.

    Segments between '%' wildcards have a fixed length, so the leftmost match of each is sufficient.
    An atomic group commits to that match, avoiding the catastrophic backtracking that a plain '.*'
    would cause on non-matching input.
    """
    if escape and len(escape) != 1:
        raise ValueError(f"the escape must be one character, not {escape!r}")
    escape_regex = re.escape(escape) if escape else _NOTHING
    segments = [""]
    for token in re.finditer(
        rf"{escape_regex}(.)|\[([^\]]*)\]|(.)", pattern, re.DOTALL
    ):
        escaped_char, class_body, char = token.groups()
        if char == "%":
            segments.append("")
        elif class_body is not None:
            segments[-1] += _build_char_class(class_body)
        else:
            segments[-1] += {"_": _ANY, "[": _NOTHING}.get(char) or _escape_char(
                escaped_char or char
            )
    if len(segments) == 1:
        return rf"(?s)\A{segments[0]}\z"
    prefix, *inner_segments, suffix = segments
    atomic_groups = "".join(
        f"(?>.*?{segment})" for segment in inner_segments if segment
    )
    return rf"(?s)\A{prefix}{atomic_groups}" + (rf".*?{suffix}\z" if suffix else "")


def _build_char_class(class_body: str) -> str:
    negation = "^" * class_body.startswith("^")
    items = re.findall("(.)(?:-(.))?", class_body[len(negation) :], re.DOTALL)
    ranges = [(low, high or low) for low, high in items if not high or low <= high]
    if not ranges:
        return _ANY if negation else _NOTHING
    return f"[{negation}{''.join(f'{_escape_char(low)}-{_escape_char(high)}' for low, high in ranges)}]"


def _escape_char(character: str) -> str:
    return rf"\x{{{ord(character):x}}}"
