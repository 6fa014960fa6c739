"""Region of a phone number from its first three digits."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Number prefix to region name, as the original phone-number lookup maps them.
PHONE_REGIONS = {
    "136": "beijing",
    "137": "shanghai",
    "138": "shenzhen",
}
# Region of every other prefix, and of numbers shorter than three digits.
DEFAULT_REGION = "foreign"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phone_digits(phone: Column | str) -> Column:
    """The number as decimal text without sign and leading zeros."""
    return F.regexp_replace(_col(phone).cast("string"), "^[+-]?0*", "")


def phone_region(
    phone: Column | str,
    regions: dict[str, str] | None = None,
    default: str = DEFAULT_REGION,
) -> Column:
    """Region named by the first three digits; null for a null number."""
    regions = PHONE_REGIONS if regions is None else regions
    digits = phone_digits(phone)
    prefix = F.substring(digits, 1, 3)
    expr = None
    for key, name in regions.items():
        cond = prefix == key
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    labelled = F.lit(default) if expr is None else expr.otherwise(default)
    return F.when(digits.isNull(), F.lit(None).cast("string")).otherwise(labelled)


def region_sql_body(regions: dict[str, str] | None = None, default: str = DEFAULT_REGION) -> str:
    regions = PHONE_REGIONS if regions is None else regions

    def q(s: str) -> str:
        return "'" + s.replace("'", "''") + "'"

    cases = " ".join(f"WHEN {q(k)} THEN {q(v)}" for k, v in regions.items())
    digits = "regexp_replace(phone, '^[+-]?0*', '')"
    return (
        f"CASE WHEN phone IS NULL THEN NULL "
        f"ELSE CASE substring({digits}, 1, 3) {cases} ELSE {q(default)} END END"
    )


def register_phone_region(
    spark: SparkSession,
    name: str = "phone_region",
    regions: dict[str, str] | None = None,
    default: str = DEFAULT_REGION,
) -> str:
    """Register ``name(phone)`` as a SQL function taking a number or text.

    It is a SQL function, not a Python UDF, so Catalyst inlines it into the
    plan and it runs in generated code.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(phone STRING) RETURNS STRING "
        f"RETURN {region_sql_body(regions, default)}"
    )
    return name
