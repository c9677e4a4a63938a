"""Synthetic annotated sentences for training the classifier when no labeled data is available.

In a format string, ``9`` is a random digit, ``x`` a lowercase letter, ``X`` an uppercase letter or
digit, ``H`` a hex digit and ``*`` any letter or digit. A trailing ``L`` is the Luhn check digit.
"""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from firmlake.llm.pii.expressions import let, luhn_remainder, quoted

_ALPHABETS = {
    "9": string.digits,
    "x": string.ascii_lowercase,
    "X": string.ascii_uppercase + string.digits,
    "H": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}


@dataclass(frozen=True)
class ExampleTemplate:
    """Combines a prefix from ``leads`` with a value in one of the ``formats``.

    An empty ``kind`` marks a negative example.
    """

    kind: str
    leads: tuple[str, ...]
    formats: tuple[str, ...]


_PHONES = (
    "(999) 999-9999",
    "999-999-9999",
    "999.999.9999",
    "099 9999 9999",
    "+9 (999) 999-9999",
)
_CARDS = (
    "999999999999999L",
    "9999.9999.9999.999L",
    "9999 9999 9999 999L",
    "9999-9999-9999-999L",
)
_MISTYPED_CARDS = ("9" * 16, "9999 9999 9999 9999")
_BARE_NUMBERS = ("9" * 9, "9" * 10, "9" * 11, "9" * 12)
_DIGESTS = ("H" * 18, "H" * 32, "H" * 40, "H" * 64)
_PASSWORDS = ("*" * 8, "*" * 12, "*" * 24, "xxxxxx99!", *_DIGESTS)
_RECORD_ID_PREFIXES = (
    "order ",
    "invoice no. ",
    "tracking number ",
    "serial ",
    "ref: ",
    "SKU ",
    "ISBN ",
)

EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "email",
        ("", "write to ", "contact: ", "e-mail "),
        (
            "xxxx [at] xxxxx [dot] xxx",
            "xxx.xxxxx(at)xxxxxx.xx",
            "xxxxx at xxxx dot xxx",
        ),
    ),
    ExampleTemplate(
        "ip",
        ("", "client ", "login from ", "IPv6 address "),
        (
            ":".join(["HHHH"] * 8),
            "2001:HHH::HHHH:HH",
            "fe80::HHHH:HHHH:HHH:HHHH",
            "HHHH:HH::H",
        ),
    ),
    ExampleTemplate("card", ("", "card ", "paid with ", "Visa: "), _CARDS),
    ExampleTemplate(
        "card", ("card number ", "credit card: ", "Visa "), _MISTYPED_CARDS
    ),
    ExampleTemplate("phone", ("", "call ", "Tel: ", "reach me on "), _PHONES),
    ExampleTemplate(
        "phone", ("call me on ", "phone: ", "mobile ", "fax "), _BARE_NUMBERS
    ),
    ExampleTemplate(
        "id_number", ("", "SSN ", "social security no. "), ("999-99-9999",)
    ),
    ExampleTemplate("id_number", ("SSN: ", "tax id "), ("999 99 9999",)),
    ExampleTemplate(
        "secret",
        ("password=", "pwd: ", 'token = "', "api_key=", "secret: "),
        _PASSWORDS,
    ),
    ExampleTemplate(
        "secret",
        ("", "key ", "Bearer "),
        ("AKIA" + "X" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32),
    ),
    ExampleTemplate(
        "",
        _RECORD_ID_PREFIXES,
        ("999-999-9999", "999-99-9999", "978-9-99-999999-9", "X" * 22),
    ),
    ExampleTemplate(
        "",
        ("", "about ", *_RECORD_ID_PREFIXES),
        (*_BARE_NUMBERS, *_MISTYPED_CARDS, "9" * 7, "9" * 22),
    ),
    ExampleTemplate(
        "",
        ("", "on ", "from ", "call on ", "scores "),
        (
            "2099-19-29",
            "1999-2099",
            "999 99 9999",
            "99 999 999",
            "1999 2099 2099",
            "9 99 9 99 9",
        ),
    ),
    ExampleTemplate(
        "", ("", "version ", "build ", "from "), ("9.99.9999.999", "19.9.19999.9")
    ),
    ExampleTemplate(
        "", ("", "at ", "time ", "from "), ("19:39:59", "9:39:59", ":".join(["HH"] * 6))
    ),
    ExampleTemplate(
        "",
        ("", "commit ", "sha256: ", "checksum=", "id "),
        (*_DIGESTS, "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH"),
    ),
    ExampleTemplate(
        "",
        ("Note: ", "name=", 'title = "', "see https:", "width: ", ""),
        (
            "x" * 9,
            "Xxxxxxxxxxxx.",
            "//xxx.xxxxxx.xxx/xxxx",
            "xxxxx_xxxxxxx_xxxx_2099",
            "9999.9999",
        ),
    ),
    ExampleTemplate(
        "",
        ("the key point: ", "a secret: ", "token: "),
        ("x" * 8, "x" * 11, "x" * 9 + "."),
    ),
)

_SENTENCE_PREFIXES = (
    "",
    "Xxxx xx xxxxxx ",
    "xxx xxxxx, xx xxxx. ",
    "xxxxxxx xxx xxxxxxxxx xxxx x ",
)
_SENTENCE_SUFFIXES = (
    "",
    ".",
    " xxx xxxxx.",
    ", xxxx xx",
    '" xxxxx',
    ". Xxxx",
    " 99.9 99999 xx",
)


def generate_synthetic_annotations(spark: SparkSession, n_examples: int) -> DataFrame:
    """Generate (text, spans) rows, where ``spans`` lists the (kind, start, end) of each PII value."""
    templates = ", ".join(
        f"struct('{template.kind}' AS kind, {_array_sql(template.leads)} AS leads, "
        f"{_array_sql(template.formats)} AS formats)"
        for template in EXAMPLE_TEMPLATES
    )
    padded_digits = "regexp_replace(parts[1], '[^0-9]', '') || '0'"
    check_digit = f"string((10 - {luhn_remainder(padded_digits)}) % 10)"
    return (
        spark.range(n_examples)
        .selectExpr("id", f"{_random_choice_sql(f'array({templates})', 1)} AS scene")
        .selectExpr(
            "id",
            "scene.kind",
            f"{_random_choice_sql('scene.leads', 2)} AS lead",
            f"array({_random_choice_sql(_array_sql(_SENTENCE_PREFIXES), 3)}, {_random_choice_sql('scene.formats', 4)}, "
            f"{_random_choice_sql(_array_sql(_SENTENCE_SUFFIXES), 5)}) AS formats",
        )
        .selectExpr(
            "*",
            f"transform(formats, (format, part) -> {_fill_format_sql('format')}) AS parts",
        )
        .selectExpr(
            "kind",
            "parts[0] || lead AS before",
            "if(endswith(formats[1], 'L'), "
            f"replace(parts[1], 'L', {check_digit}), parts[1]) AS value",
            "parts[2] AS after",
        )
        .selectExpr(
            "before || value || after AS text",
            "filter(array(struct(kind, length(before) AS start, length(before || value) AS end)), "
            "span -> span.kind != '') AS spans",
        )
    )


def _array_sql(values: tuple[str, ...]) -> str:
    return f"array({', '.join(map(quoted, values))})"


def _random_choice_sql(choices: str, salt: int) -> str:
    return let("_all", choices, f"_all[pmod(hash(id, {salt}), size(_all))]")


def _fill_format_sql(format_sql: str) -> str:
    placeholder_cases = " ".join(
        f"WHEN '{placeholder}' THEN substr('{alphabet}', pmod(hash(id, part, i), {len(alphabet)}) + 1, 1)"
        for placeholder, alphabet in _ALPHABETS.items()
    )
    chars = f"transform(split({format_sql}, ''), (mark, i) -> CASE mark {placeholder_cases} ELSE mark END)"
    return f"array_join({chars}, '')"
