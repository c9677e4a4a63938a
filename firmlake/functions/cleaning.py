"""Cleaning rules that parse raw text into typed values. Invalid input yields null, not an error."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid numeric formats. Spark's casts alone also accept "NaN", "3d", hexadecimal and control
# characters, and they incur the cost of an exception for every rejected value.
_INTEGER = r"^\s*+[+-]?\d++\s*+\z"
_DECIMAL = r"^\s*+[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

# ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = ("  ", "\t", "\n", "\v", "\f", "\r")


def trimmed_or_null(text: Column) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.when(F.trim(text) != "", F.trim(text))


def upper_single_spaced(text: Column) -> Column:
    """Uppercase the text and collapse each run of ASCII whitespace to one space. Does not trim."""
    # Nearly all names are already clean, and substring checks are much cheaper than the regex.
    needs_cleanup = reduce(operator.or_, map(text.contains, _IRREGULAR_WHITESPACE))
    return F.upper(
        F.when(needs_cleanup, F.regexp_replace(text, r"\s+", " ")).otherwise(text)
    )


def digits(text: Column) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]", "")


def digits_and_mask(text: Column) -> Column:
    """Keep only a document number's digits and masking asterisks. May return an empty string."""
    return F.regexp_replace(text, "[^0-9*]", "")


def embedded_integer(text: Column) -> Column:
    """Parse an integer, ignoring everything except digits and hyphens: 'NJ 2062' returns 2062."""
    return F.coalesce(
        plain_integer(text), plain_integer(F.regexp_replace(text, "[^0-9-]", ""))
    )


def plain_integer(text: Column) -> Column:
    """Parse the entire string as an integer: ' 02' returns 2, but '2.0' returns null."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def decimal_comma_number(text: Column) -> Column:
    """Parse a finite number with dot thousands separators and a decimal comma, e.g. '1.234,56'."""
    normalized = F.replace(F.replace(text, F.lit(".")), F.lit(","), F.lit("."))
    number = F.regexp_substr(normalized, F.lit(_DECIMAL)).try_cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def is_finite(number: Column) -> Column:
    """Return whether the value is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < math.inf
