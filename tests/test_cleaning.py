import math
import re
from datetime import UTC, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from firmlake.functions import cleaning, clock, documents


def apply_rule(spark, rule, values):
    return spark.range(1).select(F.transform(F.lit(list(values)), rule)).first()[0]


@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (
            cleaning.trimmed_or_null,
            {" 01 ": "01", "  ": None, "": None, "\t": "\t", None: None},
        ),
        (
            cleaning.upper_single_spaced,
            {" a \t b\n": " A B ", "weiß\xa0ação": "WEISS\xa0AÇÃO"},
        ),
        (
            cleaning.digits_and_mask,
            {"***.123.456-**": "***123456**", "n/d": "", None: None},
        ),
        (
            cleaning.embedded_integer,
            {"NJ 20": 20, "1.5": 15, "206-2": None, "9" * 11: None},
        ),
        (
            cleaning.plain_integer,
            {" 02\t": 2, "-1": -1, "2.0": None, "PF": None, "2\x01": None},
        ),
        (
            cleaning.decimal_comma_number,
            {"1.234,56": 1234.56, "1,5E3": 1500.0, "R$ 5": None},
        ),
        (
            cleaning.decimal_comma_number,
            {"NaN": None, "3d": None, "1e999": None, " -,5 ": -0.5},
        ),
        (
            documents.shape,
            {None: "missing", "": "empty", "*99*9999": "nines", "99999": "other"},
        ),
        (
            documents.shape,
            {"***123456**": "masked", "1" * 11: "person", "1" * 14: "company"},
        ),
    ],
)
def test_rules_return_expected_values(spark, rule, cases):
    assert dict(zip(cases, apply_rule(spark, rule, cases))) == cases


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.text("019.,+-eE \tdß", max_size=6), min_size=60, max_size=120))
def test_rules_match_python_reference(spark, texts):
    def parse_number(text):
        try:
            value = float(text.replace(".", "").replace(",", "."))
        except ValueError:
            return None
        return value if math.isfinite(value) else None

    assert apply_rule(spark, cleaning.decimal_comma_number, texts) == list(
        map(parse_number, texts)
    )
    normalized = [re.sub(r"\s+", " ", text).upper() for text in texts]
    assert apply_rule(spark, cleaning.upper_single_spaced, texts) == normalized
    assert apply_rule(spark, cleaning.upper_single_spaced, normalized) == normalized


@pytest.mark.parametrize(
    ("document", "partner_type", "rule"),
    [
        ("99.999.999/9999-99", None, "fourteen_nines"),
        ("***999999**", 2, "six_nines"),
        ("1999999234", 2, "six_nines"),
        ("***999999**", 1, None),
        ("***999999**", None, None),
        (None, 2, None),
    ],
)
def test_foreign_partner_rule(spark, document, partner_type, rule):
    partner_cols = F.lit(document).cast("string"), F.lit(partner_type).cast("int")
    result_df = spark.range(1).select(
        documents.match_foreign_partner_rule(*partner_cols),
        documents.is_foreign(*partner_cols),
    )
    assert tuple(result_df.first()) == (rule, rule is not None)


def test_local_timestamp_applies_dst_and_truncates_to_seconds(spark):
    timestamps = [
        datetime(year, 1, 1, 2, 0, 0, 999_999, tzinfo=UTC) for year in (2018, 2025)
    ]
    formatted_df = spark.range(1).select(
        [clock.format_local_timestamp(clock.timestamp_literal(ts)) for ts in timestamps]
    )
    assert tuple(formatted_df.first()) == ("2018-01-01 00:00:00", "2024-12-31 23:00:00")
