"""Expressions for splitting CSV lines and validating their fields.

``from_csv`` is too permissive to validate input lines: it reads an unclosed quote as text and accepts ``1d``
and ``Infinity`` as numbers. These expressions reject such input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers in input files. XNA and XAP are valid categories.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Possessive quantifiers prevent backtracking and stack overflows on long fields.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|(?!"))[^,]*+'
_NUMBER_PATTERNS = {
    "bigint": r"\A *+[+-]?[0-9]++ *+\z",
    "double": r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Return null if it is empty or has an unclosed quote."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD}),")
    )
    return (
        F.when(line == "", None)
        .when(~line.contains('"'), F.split(line, ","))
        .when(
            line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"),
            F.transform(raw_fields, _unquote),
        )
    )


def _unquote(field: Column) -> Column:
    """Strip the enclosing quotes and unescape doubled quotes. Text after the closing quote is preserved."""
    quote_end = F.length(F.regexp_extract(field, rf"\A{_QUOTED}", 0))
    unescaped = F.replace(
        F.substr(field, F.lit(2), quote_end - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'), F.concat(unescaped, F.substr(field, quote_end + 1))
    ).otherwise(field)


def missing_to_null(field: Column) -> Column:
    """Replace exact matches of ``MISSING_TOKENS`` with null."""
    return F.when(~field.isin(*MISSING_TOKENS), field)


def parse_field(field: Column, data_type: str) -> Column:
    """Cast a field to ``data_type``, returning null if invalid. Numbers may have a sign and surrounding spaces."""
    if data_type in _NUMBER_PATTERNS:
        return F.when(
            field.rlike(_NUMBER_PATTERNS[data_type]), field.try_cast(data_type)
        )
    return field.try_cast(data_type)


def inferred_type(field: Column) -> Column:
    """Build an aggregate that infers a column's narrowest type. Missing values must already be null.

    Integer columns containing nulls and all-null columns are inferred as double.
    """
    return (
        F.when(F.bool_and(parse_field(field, "bigint").isNotNull()), "bigint")
        .when(
            F.bool_and(field.isNull() | field.rlike(_NUMBER_PATTERNS["double"])),
            "double",
        )
        .otherwise("string")
    )
