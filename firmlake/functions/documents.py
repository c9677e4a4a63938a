"""Normalization and classification of company numbers (CNPJs) and partner document numbers."""

from itertools import cycle

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.cleaning import digits

CNPJ_LENGTH = 8

# Values of tipo_socio.
CORPORATE_PARTNER = 1
PERSON_PARTNER = 2

# The registry's placeholder document numbers for foreign partners, unmasked and masked.
FOURTEEN_NINES = "99999999999999"
SIX_NINES = "999999"
_SIX_NINES_AMONG_DIGITS = r"9(?:\D*+9){5}"

# Formats of a cleaned document number. The first matching pattern takes precedence.
_FORMAT_PATTERNS = {
    "empty": r"^\z",
    "nines": r"^(?:\**+9){6}[9*]*+\z",
    "masked": r"^\*{3}\d{6}\*{2}\z",
    "person": r"^\d{11}\z",
    "company": r"^\d{14}\z",
}

# Per document type: (number of digits before the two check digits, maximum weight).
_CHECK_DIGIT_PARAMS = {"person": (9, 11), "company": (12, 9)}


def match_foreign_partner_rule(document: Column, partner_type: Column) -> Column:
    """Return the matching foreign partner rule ('fourteen_nines' or 'six_nines'), or null."""
    rule = F.when(digits(document) == FOURTEEN_NINES, "fourteen_nines").when(
        partner_type == PERSON_PARTNER, "six_nines"
    )
    return F.when(document.rlike(_SIX_NINES_AMONG_DIGITS), rule)


def is_foreign(document: Column, partner_type: Column) -> Column:
    """Return whether any foreign partner rule matches. Never returns null."""
    return match_foreign_partner_rule(document, partner_type).isNotNull()


def shape(document: Column) -> Column:
    """Return the format: 'missing', 'empty', 'nines', 'masked', 'person', 'company' or 'other'."""
    document_format = F.when(document.isNull(), "missing")
    for name, pattern in _FORMAT_PATTERNS.items():
        document_format = document_format.when(document.rlike(pattern), name)
    return document_format.otherwise("other")


def classify_full_document(document: Column) -> Column:
    """Classify a cleaned, full number as 'person' or 'company'; null if neither or all nines."""
    type_cases = [
        F.when(document.rlike(_FORMAT_PATTERNS[name]), name)
        for name in _CHECK_DIGIT_PARAMS
    ]
    return F.when(document.rlike("[^9]"), F.coalesce(*type_cases))


def compute_check_digits(number: Column, document_type: Column) -> Column:
    """Compute the two expected modulo-11 check digits for a full number of the given type."""
    type_cases = []
    for name, (length, max_weight) in _CHECK_DIGIT_PARAMS.items():
        digit_cols = [
            F.ascii(F.substring(number, i + 1, 1)) - ord("0") for i in range(length)
        ]
        for _ in range(2):
            weights = cycle(range(2, max_weight + 1))
            weighted_sum = sum(
                digit * weight for digit, weight in zip(reversed(digit_cols), weights)
            )
            # Equivalent to 11 minus the remainder, or 0 if the remainder is less than 2.
            digit_cols.append(weighted_sum * 10 % 11 % 10)
        type_cases.append(
            F.when(document_type == name, F.concat_ws("", *digit_cols[-2:]))
        )
    return F.coalesce(*type_cases)


def generate_typo_variants(number: Column) -> Column:
    """Return all numbers that differ by one digit substitution or one adjacent transposition."""
    positions = F.sequence(F.lit(1), F.length(number))
    all_digits = F.lit(list("0123456789"))
    substitutions = F.transform(
        positions,
        lambda pos: F.transform(
            all_digits, lambda digit: F.overlay(number, digit, pos)
        ),
    )
    transpositions = F.transform(
        positions,
        lambda pos: F.overlay(number, F.reverse(F.substring(number, pos, 2)), pos),
    )
    return F.array_except(
        F.concat(F.flatten(substitutions), transpositions), F.array(number)
    )


def is_identified_corporate_partner(document: Column, partner_type: Column) -> Column:
    """Return whether the partner is a company with a non-placeholder 14-digit CNPJ."""
    return (
        (partner_type == CORPORATE_PARTNER)
        & (document != FOURTEEN_NINES)
        & document.rlike(_FORMAT_PATTERNS["company"])
    )


def extract_cnpj_root(document: Column) -> Column:
    """Extract the eight-digit CNPJ root shared by all branches of a company."""
    return F.substring(document, 1, CNPJ_LENGTH)


def normalize_cnpj(cnpj: Column) -> Column:
    """Strip non-digits from a CNPJ root and zero-pad it. Return null unless it has 1-8 digits."""
    number = digits(cnpj)
    return F.when(
        F.length(number).between(1, CNPJ_LENGTH), F.lpad(number, CNPJ_LENGTH, "0")
    )
