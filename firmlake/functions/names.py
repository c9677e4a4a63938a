"""Normalization and spelling variants for matching uppercase names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# The character that decoders substitute for invalid byte sequences.
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

# Uppercase letters in the Latin blocks that decompose into an ASCII letter and diacritics.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x180))
    if letter.isupper() and unicodedata.normalize("NFD", letter)[0].isascii()
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)

# Portuguese name particles, treated as stop words because they do not help identify anyone.
_PARTICLES = ["DA", "DAS", "DE", "DO", "DOS", "E"]


def normalize_name(name: Column) -> Column:
    """Strip accents and normalize whitespace, returning null if the name is blank."""
    unaccented = F.regexp_replace(
        F.translate(name, _ACCENTED, _UNACCENTED), r"\p{M}", ""
    )
    return F.nullif(normalize_whitespace(unaccented), F.lit(""))


def to_mojibake(name: Column) -> Column:
    """Simulate incorrectly decoding the name's Latin-1 bytes as UTF-8."""
    return F.regexp_replace(name, r"\P{ASCII}", REPLACEMENT_CHARACTER)


def abbreviate_middle_name(normalized_name: Column) -> Column:
    """Abbreviate the first middle name to an initial, e.g. 'ANA M. SOUZA'."""
    return F.regexp_replace(normalized_name, r"^(\S+ \S)\S+ ", "$1. ")


def is_distinctive(normalized_name: Column) -> Column:
    """Check for at least three distinct non-particle words, making name collisions unlikely."""
    return F.size(F.array_except(F.split(normalized_name, " "), F.lit(_PARTICLES))) >= 3


def normalize_whitespace(name: Column) -> Column:
    """Collapse each run of whitespace to a single ASCII space and trim the result."""
    return F.trim(F.regexp_replace(name, r"[\s\p{Z}]{2,}|[\s\p{Z}&&[^ ]]", " "))
