"""HTML link extraction that runs entirely in the JVM."""

import html
import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUE = r"""(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_ATTRIBUTE = rf"(?:[\s/]*+[^\s/>][^\s/>=]*+{_VALUE})"
_HREF = r"href(?=[\s/>=])"

# Scans the page in one left-to-right pass. Comments, scripts, styles and the attributes of other
# tags are matched only to skip them; group 1 captures an anchor's href attribute.
_MARKUP = "(?is)<(?:{})".format(
    "|".join(
        [
            r"!--(?:-?>|.*?(?:--!?>|\z))",
            r"script[\s/>].*?(?:</script[\s/>]|\z)",
            r"style[\s/>].*?(?:</style[\s/>]|\z)",
            rf"a(?=[\s/])(?:(?![\s/]*+{_HREF}){_ATTRIBUTE})*+"
            rf"[\s/]*+({_HREF}{_VALUE}){_ATTRIBUTE}*+[\s/]*+>",
            rf"[a-z][^\s/>]*+{_ATTRIBUTE}*+",
        ]
    )
)
_HREF_VALUE = r"""(?is)^href\s*+=?+\s*+(["']?)(.*)\1\z"""

# Tokenizes a value into HTML entities and plain text. In '?a&copy=1' the '=' is part of the token,
# so it matches no named entity and is not decoded, which is consistent with browser behavior.
_ENTITY_OR_TEXT = r"&#[0-9]++;?|&#[xX]\p{XDigit}++;?|&\p{Alnum}*+[;=]?|[^&]++"

# Named HTML entities, and the numeric codes that HTML decodes as Windows-1252 instead of Unicode.
_NAMED_ENTITIES_JSON = json.dumps(
    {f"&{name}": text for name, text in html.entities.html5.items()}
)
_FIRST_WINDOWS_CODE = 0x80
_LAST_WINDOWS_CODE = 0x9F
_WINDOWS_CHARACTERS = "".join(
    html.unescape(f"&#{code};")
    for code in range(_FIRST_WINDOWS_CODE, _LAST_WINDOWS_CODE + 1)
)


def extract_anchor_hrefs(page: Column) -> Column:
    """Return the decoded href of every ``a`` element that has one, in document order."""
    attributes = F.array_remove(F.regexp_extract_all(page, F.lit(_MARKUP), 1), "")
    values = F.transform(
        attributes, lambda attribute: F.regexp_extract(attribute, _HREF_VALUE, 2)
    )
    return F.transform(values, unescape_attribute)


def unescape_attribute(value: Column) -> Column:
    """Decode the named and numeric HTML entities in an attribute value."""
    tokens = F.regexp_extract_all(value, F.lit(_ENTITY_OR_TEXT), 0)
    decoded = F.array_join(F.transform(tokens, _decode_entity), "")
    return F.when(value.contains("&"), decoded).otherwise(value)


def _decode_entity(piece: Column) -> Column:
    entity_text = F.try_element_at(
        F.from_json(F.lit(_NAMED_ENTITIES_JSON), "map<string,string>"), piece
    )
    return (
        F.when(piece.startswith("&#"), _decode_numeric_entity(piece))
        .when(piece.startswith("&"), F.coalesce(entity_text, piece))
        .otherwise(piece)
    )


def _decode_numeric_entity(entity: Column) -> Column:
    code = F.coalesce(
        F.regexp_extract(entity, r"^&#(\d++)", 1).try_cast("int"),
        F.conv(
            F.regexp_extract(entity, r"[xX]0*(\p{XDigit}{1,6});?\z", 1), 16, 10
        ).cast("int"),
    )
    cp1252_char = F.substr(
        F.lit(_WINDOWS_CHARACTERS), code - (_FIRST_WINDOWS_CODE - 1), F.lit(1)
    )
    unicode_char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    return (
        F.when(code.between(_FIRST_WINDOWS_CODE, _LAST_WINDOWS_CODE), cp1252_char)
        .when(code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF), unicode_char)
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )
