"""Parsing and validation of individual lines in the registry's delimited files.

Fields are split on unquoted separators. Inside quotes, a backslash escapes the next character, and
an unclosed quote runs to the end of the line. Spark's CSV parser is not used: it fails on lines
with very many fields, and some characters cause it to corrupt subsequent lines.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"

_QUOTED_TEXT = r'(?:[^"\\]++|\\.?+)*+'
_QUOTED_PREFIX = f'"{_QUOTED_TEXT}'


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only ASCII whitespace."""
    return ~line.rlike(r"\S")


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the line's last field has an opening quote but no closing quote."""
    return line.rlike(
        rf"(?s)^(?:{_field_pattern(SEPARATOR)}{SEPARATOR})*+{_QUOTED_PREFIX}\z"
    )


def field_count(line: Column) -> Column:
    """Count the line's fields, including empty fields and those with an unclosed quote."""
    return (
        F.regexp_count(line, F.lit(rf"(?s)\G{_field_pattern(SEPARATOR)}{SEPARATOR}"))
        + 1
    )


def fields(line: Column, separator: str = SEPARATOR) -> Column:
    """Split the line into an array of fields for :func:`get_field_value`.

    Enclosing quotes are stripped. A field with text after its closing quote is kept verbatim.
    """
    if len(separator) != 1 or separator in '"\\':
        raise ValueError(f"{separator!r} cannot separate fields.")
    escaped_sep = rf"\x{{{ord(separator):x}}}"
    quoted_pattern = rf'(?<="){_QUOTED_TEXT}(?="?+(?:{escaped_sep}|\z))'
    pattern = rf'(?s)\G"?({quoted_pattern}|(?<!"){_field_pattern(escaped_sep)})"?+{escaped_sep}?+'
    return F.regexp_extract_all(line, F.lit(pattern), 1)


def get_field_value(line_fields: Column, index: int) -> Column:
    """Return an element of :func:`fields` with quotes unescaped, or null if empty or missing."""
    value = F.get(line_fields, index)
    return F.when(value != "", F.replace(value, F.lit('\\"'), F.lit('"')))


def _field_pattern(separator: str) -> str:
    return f"(?:{_QUOTED_PREFIX})?+[^{separator}]*+"
