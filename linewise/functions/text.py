"""Splitting text the way line-oriented jobs expect it.

Spark's ``split`` keeps trailing empty strings; classic line readers drop
them.  The helpers here give the classic behaviour with built-in
expressions only, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# One line end: CRLF, a lone LF or a lone CR (CRLF is tried first).
LINE_END_PATTERN = r"\r\n|\r|\n"

# A path segment that starts with "_" or "." marks job leftovers such as
# _SUCCESS, _temporary/ or .crc checksums; such files are not data.
MARKER_SEGMENT_PATTERN = r"(^|/)[_.]"

_REGEX_META = set("\\^$.|?*+()[]{}")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def regex_literal(sep: str) -> str:
    """Escape a one-character separator for use as a Java regular expression."""
    if len(sep) != 1:
        raise ValueError(f"separator must be one character, got {sep!r}")
    return "\\" + sep if sep in _REGEX_META else sep


def split_fields(value: Column | str, sep: str = " ") -> Column:
    """Split at every ``sep`` and drop trailing empty fields.

    An empty string gives one empty field, a string made only of separators
    gives no field, and inner or leading empty fields are kept.  A null
    string gives a null array.
    """
    v = _col(value)
    trimmed = F.rtrim(v, F.lit(sep))
    return (
        F.when(v.isNull(), F.lit(None).cast("array<string>"))
        .when(v == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, regex_literal(sep), -1))
    )


def strip_bom(content: Column | str) -> Column:
    """Drop one leading byte-order mark (U+FEFF)."""
    c = _col(content)
    return F.when(c.startswith(BOM), F.substr(c, F.lit(2))).otherwise(c)


def split_lines(content: Column | str) -> Column:
    """Split a file's text into lines at LF, CRLF or a lone CR.

    A final line end adds no line and an empty text has no lines, so
    ``"a\\n"`` gives ``["a"]`` and ``"a\\n\\n"`` gives ``["a", ""]``.
    """
    parts = F.split(_col(content), LINE_END_PATTERN, -1)
    return F.when(
        F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)


def is_marker_path(path: Column | str) -> Column:
    """True for paths with a segment starting with ``_`` or ``.``."""
    return _col(path).rlike(MARKER_SEGMENT_PATTERN)


# Java regular expression for leading or trailing Unicode white space.
EDGE_BLANKS = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def trim_white(c: str) -> Column:
    """A text column without white space at its ends."""
    return F.regexp_replace(F.col(c), EDGE_BLANKS, "")
