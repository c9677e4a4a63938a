"""Regexes that generate candidate PII spans, and the features used to classify them.

Quantifiers are possessive and matches are attempted only at the start of a character run. This
does not change the results, but keeps Java's regex engine at linear time and constant stack depth
on very long words and digit runs.
"""

from dataclasses import dataclass

from firmlake.llm.pii.expressions import let, luhn_remainder, quoted, prefix_scan

KINDS = ("email", "ip", "card", "phone", "id_number", "secret")

_DIGITS = "regexp_replace(c.value, '[^0-9]+', '')"
_N_DIGITS = f"length({_DIGITS})"
_IS_CARD = f"if({_N_DIGITS} BETWEEN 13 AND 19, {luhn_remainder(_DIGITS)} = 0, false)"
_IS_IP = (
    "forall(split(c.value, '[.]'), part -> coalesce(try_cast(part AS INT), 256) <= 255)"
)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of ``pattern``.

    A match ``c`` that satisfies ``certain`` bypasses the classifier. ``possible`` is a cheap
    prefilter that must hold for any text containing a match; other texts skip the regex.
    """

    kind: str
    pattern: str
    certain: str = "false"
    possible: str = "has_digit"


GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain="true",
        possible="contains(text, '@')",
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", certain=_IS_IP),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", certain=_IS_CARD),
    CandidateGenerator(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", certain=f"{_N_DIGITS} BETWEEN 9 AND 15"
    ),
    # Email addresses obfuscated to evade scrapers.
    CandidateGenerator(
        "email",
        r"(?<![\w.%+-])[\w.%+-]++(?: ?[\[(]at[\])] ?| at (?=[\w-]++ dot ))"
        r"[\w-]++(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]++)++",
        possible="contains(text, 'at]') OR contains(text, 'at)') OR contains(text, ' dot ')",
    ),
    # IPv6 addresses; also matches other colon-separated hex strings.
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        possible="contains(text, ':')",
    ),
    # Numbers with alternative separators, without a country code, or next to other digit groups.
    CandidateGenerator(
        "card", r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})"
        r"[ .-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "id_number", r"(?<![0-9])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9])"
    ),
    # Values in key-value pairs, and long tokens containing a digit.
    CandidateGenerator(
        "secret",
        r"(?<=[=:] ?[\x22\x27]?)[^\s\x22\x27,;]{7,}[^\s\x22\x27,;.]",
        possible="contains(text, '=') OR contains(text, ':')",
    ),
    CandidateGenerator("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{20,}+"),
)

# Keywords shortly before a span that suggest it is a given kind of PII, or not PII at all.
CONTEXT_KEYWORDS = {
    "email": "mail|contact|write|reach",
    "ip": "ip|ipv6|host|client|address|from",
    "card": "card|visa|mastercard|amex|cc|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "id_number": "ssn|social|tax|national|insurance",
    "secret": "password|passwd|pwd|secret|token|key|bearer|auth",
}
NON_PII_KEYWORDS = (
    "order|invoice|isbn|version|build|commit|sha|checksum|serial|sku|ref|tracking|time"
)


def _preceded_by_keyword(keywords: str) -> str:
    return f"lower(c.before) RLIKE {quoted(rf'(?<![a-z])(?:{keywords})(?![a-z])')}"


_KIND_KEYWORD_CASES = " ".join(
    f"WHEN '{kind}' THEN {_preceded_by_keyword(keywords)}"
    for kind, keywords in CONTEXT_KEYWORDS.items()
)

FEATURES = {
    **{f"is_{kind}": f"c.kind = '{kind}'" for kind in KINDS},
    "length": "length(c.value)",
    "n_digits": _N_DIGITS,
    "n_lower": "regexp_count(c.value, '[a-z]')",
    "n_upper": "regexp_count(c.value, '[A-Z]')",
    "n_separators": "regexp_count(c.value, '[ .-]')",
    "n_spaces": "regexp_count(c.value, ' ')",
    "n_colons": "regexp_count(c.value, ':')",
    "n_alternations": "regexp_count(c.value, '[A-Za-z][0-9]')",
    "first_group": "length(regexp_extract(c.value, '^[0-9]*+', 0))",
    "passes_luhn": _IS_CARD,
    "has_plus": "startswith(c.value, '+')",
    "has_bracket": "contains(c.value, '(') OR contains(c.value, '[')",
    "has_slash": "contains(c.value, '/')",
    "has_double_colon": "contains(c.value, '::')",
    "has_key_prefix": "c.value RLIKE '^(?:AKIA|ghp_|sk[-_]|xox[bp]-)'",
    "own_cue": f"CASE c.kind {_KIND_KEYWORD_CASES} END",
    "impersonal_cue": _preceded_by_keyword(NON_PII_KEYWORDS),
    "glued_before": "right(c.before, 1) RLIKE '[A-Za-z0-9/_-]'",
    "glued_after": "c.after RLIKE '^[./_-]?[A-Za-z0-9]'",
}

FEATURE_VECTOR = (
    f"array({', '.join(f'int({feature})' for feature in FEATURES.values())})"
)
_CONTEXT_CHARS = 24
# Matches below this length are very common and too short to be an address, number or secret.
_MIN_UNCERTAIN_CHARS = 7


def candidates_sql() -> str:
    """Build SQL that extracts all candidates from the ``text`` column, which must not be null.

    It evaluates to an array of (kind, start, end, certain, features), with offsets in code points.
    """
    match_arrays = ", ".join(
        _generator_matches_sql(generator) for generator in GENERATORS
    )
    candidate_struct = (
        "struct(c.kind AS kind, c.end - length(c.value) AS start, c.end AS end, "
        f"c.certain AS certain, {FEATURE_VECTOR} AS features)"
    )
    candidates = f"transform(concat({match_arrays}), c -> {candidate_struct})"
    return let("has_digit", "text RLIKE '[0-9]'", candidates)


def _generator_matches_sql(generator: CandidateGenerator) -> str:
    """Build SQL for one generator's matches. Offsets are prefix sums of gap and match lengths."""
    pattern = quoted(generator.pattern)
    offset_deltas = "transform(found, (value, i) -> length(gaps[i]) + length(value))"
    match_struct = (
        f"struct('{generator.kind}' AS kind, found[i] AS value, stop AS end, "
        f"{let('c', 'struct(found[i] AS value)', generator.certain)} AS certain, "
        f"right(gaps[i], {_CONTEXT_CHARS}) AS before, left(gaps[i + 1], 2) AS after)"
    )
    matches = f"transform({prefix_scan(offset_deltas, '{} + {}')}, (stop, i) -> {match_struct})"
    filtered_matches = f"filter({matches}, c -> c.certain OR length(c.value) >= {_MIN_UNCERTAIN_CHARS})"
    return let(
        "found",
        f"if({generator.possible}, regexp_extract_all(text, {pattern}, 0), array())",
        f"if(size(found) = 0, array(), {let('gaps', f'split(text, {pattern})', filtered_matches)})",
    )
