r"""Strict decimal integer parsing.

A valid number is an optional ``+`` or ``-`` followed by ASCII digits, with
leading zeros allowed, whose value fits the target width.  Spark's cast is
laxer (it trims blanks and accepts fractions in some modes), so the check is
a regular expression plus an exact range test on a decimal.  Patterns end in
``\z`` rather than ``$``, which in Java also matches before a final line
terminator such as U+2028.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1

SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parse(text: Column, lo: int, hi: int, max_digits: int, out_type: str) -> Column:
    sign = F.regexp_extract(text, r"^([+-]?)0*([0-9]+)\z", 1)
    digits = F.regexp_extract(text, r"^([+-]?)0*([0-9]+)\z", 2)
    as_decimal = F.concat(sign, digits).try_cast("decimal(20,0)")
    in_range = as_decimal.between(F.lit(lo).cast("decimal(20,0)"), F.lit(hi).cast("decimal(20,0)"))
    return F.when(
        text.rlike(SIGNED_DIGITS) & (F.length(digits) <= max_digits) & in_range,
        as_decimal.cast(out_type),
    )


def parse_int32(text: Column | str) -> Column:
    """The value of a signed 32-bit decimal integer string, else null."""
    return _parse(_col(text), INT32_MIN, INT32_MAX, 10, "int")


def parse_int64(text: Column | str) -> Column:
    """The value of a signed 64-bit decimal integer string, else null."""
    return _parse(_col(text), INT64_MIN, INT64_MAX, 19, "bigint")


def is_signed_digits(text: Column | str) -> Column:
    """True when the text is a sign and digits, whatever its magnitude."""
    return _col(text).rlike(SIGNED_DIGITS)


def trim_blanks(text: Column | str) -> Column:
    """Remove leading and trailing spaces and tabs."""
    return F.regexp_replace(_col(text), r"^[ \t]+|[ \t]+\z", "")
