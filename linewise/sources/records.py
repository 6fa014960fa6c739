"""Delimited text lines as typed records, with lines that do not fit set aside.

A line fits if it has exactly the fields of its format and every value reads as
its column's type.  Nothing is padded, cut or trimmed: quotes and white space are
ordinary characters, and trailing empty fields count.  An empty number is null,
an empty text stays empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.numbers import parse_int32, parse_int64
from linewise.functions.text import regex_literal


def parse_price(text: Column) -> Column:
    """A plain decimal number with at most two decimals that fits ``decimal(18,2)``, else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]{1,2})?\z"), text.try_cast("decimal(38,2)").try_cast("decimal(18,2)"))


PARSERS = {"int": parse_int32, "bigint": parse_int64, "decimal(18,2)": parse_price}


@dataclass(frozen=True, eq=False)
class LineFormat:
    """Columns of a record in order, what separates them, and whether files start with their names."""

    columns: dict[str, str]
    sep: str = ","
    header: bool = False


LOGINS = LineFormat({"user_id": "string", "login_time": "string", "login_place": "string"}, header=True)
ORDER_LINES = LineFormat({"order_id": "string", "user_id": "string", "product": "string", "price": "decimal(18,2)", "quantity": "int"})
ORDER_ITEMS = LineFormat({"order_id": "string", "item_id": "string", "price": "decimal(18,2)"}, sep=" ")
PHONE_FLOWS = LineFormat({"phone": "bigint", "flow": "bigint"})


def split_records(lines: DataFrame, form: LineFormat) -> tuple[DataFrame, DataFrame]:
    """The records of numbered ``lines``, and the lines that do not fit: ``path``, ``line_no``, ``value``.

    A first line that holds the column names is neither, if the format has a
    header.  Repeated lines all stay.
    """
    if form.header:
        lines = lines.where((F.col("line_no") > 1) | (F.col("value") != form.sep.join(form.columns)))
    fields = F.split("value", regex_literal(form.sep), -1)
    fits, values = F.size(fields) == len(form.columns), []
    for i, (name, kind) in enumerate(form.columns.items()):
        text = F.get(fields, i)
        value = text if kind == "string" else PARSERS[kind](text)
        fits = fits & ((text == "") | value.isNotNull())
        values.append(value.alias(name))
    return lines.where(fits).select(*values), lines.where(~F.coalesce(fits, F.lit(False))).select("path", "line_no", "value")
