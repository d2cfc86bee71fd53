import re
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumeledger.functions import cells, labels
from plumeledger.functions.names import name_key
from plumeledger.functions.numbers import percent
from tests.support import create_df

NUMBER_PATTERN = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
NUMBER_LIKE_STRINGS = st.one_of(
    st.from_regex(
        r" ?[+-]?[0159]{0,21}\.?[0459]{0,24}([eE][+-]?[0-2]{1,2})? ?", fullmatch=True
    ),
    st.text("0159.eE+-, \t\ndf_٣", max_size=6),
)


def evaluate_expression(spark, expression, values, schema="cell string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0] for row in create_df(spark, schema, rows).select(expression).collect()
    ]


def parse_exact_value(text):
    return Fraction(Decimal(text)) if NUMBER_PATTERN.fullmatch(text) else None


def parse_exact_quantity(text):
    value = parse_exact_value(text)
    if value is None:
        return None
    hundredths = int(abs(value) * 100 + Fraction(1, 2))
    return (
        Decimal(hundredths if value > 0 else -hundredths).scaleb(-2)
        if hundredths < 10**18
        else None
    )


def parse_exact_integer(text, bits):
    value = parse_exact_value(text)
    is_valid = (
        value is not None
        and value.denominator == 1
        and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    )
    return int(value) if is_valid else None


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(NUMBER_LIKE_STRINGS, min_size=40, max_size=60))
def test_numeric_parsers_match_exact_arithmetic(spark, texts):
    parsers = (cells.quantity, cells.emitted_quantity, cells.year, cells.registry_id)
    parsed_struct = F.struct(*[parser("cell") for parser in parsers])
    for text, actual in zip(texts, evaluate_expression(spark, parsed_struct, texts)):
        expected_emitted = (
            parse_exact_quantity(text) if parse_exact_value(text) else None
        )
        expected = (
            parse_exact_quantity(text),
            expected_emitted,
            parse_exact_integer(text, 16),
            parse_exact_integer(text, 64) or None,
        )
        assert tuple(actual) == expected, repr(text)


@pytest.mark.parametrize(
    ("rule", "cases"),
    [
        (
            cells.text,
            {
                "": None,
                "NA": None,
                "N/A": None,
                "null": None,
                "NaN": None,
                "na": "na",
                " NA": " NA",
            },
        ),
        (
            cells.quantity,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                " 1.2E+03 ": 1200,
                "0e99": 0,
                "1e-99999999999": 0,
                "1e2147483647": None,
                "9999999999999999.994": Decimal("9999999999999999.99"),
                "9999999999999999.995": None,
                "1,234.50": None,
                "12\n": None,
                "1d": None,
                "Infinity": None,
            },
        ),
        (
            cells.emitted_quantity,
            {
                "0.004": 0,
                "1e-400": 0,
                "1e-9999999": 0,
                "0.000": None,
                "-0e5": None,
                "-3": -3,
            },
        ),
        (
            cells.year,
            {
                "2019.0": 2019,
                "2.019e3": 2019,
                "-32768": -32768,
                "32768": None,
                "2019.00000000000000000000000000001": None,
                "1e-30": None,
                "FY2019": None,
            },
        ),
        (
            cells.registry_id,
            {
                "12": 12,
                "0012.0": 12,
                "0": None,
                "0.0": None,
                "12.5": None,
                str(2**63): None,
            },
        ),
        (
            cells.flag,
            {
                "true": True,
                "TRUE": True,
                " true": False,
                "1": False,
                "": False,
                None: False,
            },
        ),
        (
            name_key,
            {
                "Acme Steel, Inc.": "acme steel",
                "Ciment Québec LTÉE": "ciment québec",
                "Acme Ltd. North Plant": "acme north plant",
                "Zinc Corporation, L.L.C.": "zinc corporation",
                "Mill,North": "millnorth",
                "Corp-West": "-west",
                "éinc inc_ inc2": "éinc inc_ inc2",
                "\u00a0a\t\u2003b\n": "a b",
                "Lte\u0301e": "lte\u0301e",
                "Inc.": "",
                None: "",
            },
        ),
        (
            lambda name: labels.decode(F.col(name)),
            {"EC_WasteEmissions": "Waste", "ec_waste": "ec_waste", None: None},
        ),
    ],
)
def test_cleaning_rule_maps_strings_to_expected_values(spark, rule, cases):
    assert dict(zip(cases, evaluate_expression(spark, rule("cell"), cases))) == cases


def test_percent_rounds_half_to_even_only_on_exact_ties(spark):
    max_decimal = Decimal("9999999999999999.99")
    pairs = [
        (1, 800),
        (3, 800),
        (-1, 800),
        (3, -800),
        (2, 3),
        (0, -5),
        (max_decimal, "0.01"),
        ("500000000000.00", max_decimal),
    ]
    pairs = [tuple(map(Decimal, pair)) for pair in pairs]
    actual = evaluate_expression(
        spark,
        percent("part", "whole", 2),
        [*pairs, (1, 0)],
        "part decimal(18,2), whole decimal(18,2)",
    )
    assert actual == [
        *[round(Fraction(part) / Fraction(whole) * 100, 2) for part, whole in pairs],
        None,
    ]


def test_emitter_tier_thresholds_are_inclusive(spark):
    tonnes = [100000.0, 99999.99, 25000.0, 24999.99, 5.0, None]
    tiers = evaluate_expression(
        spark, labels.emitter_tier("tonnes"), tonnes, "tonnes double"
    )
    assert [tier.split()[0] for tier in tiers] == [
        "Top",
        "Large",
        "Large",
        "Reporting",
        "Reporting",
        "Reporting",
    ]


def test_display_formats(spark):
    tonnes = [Decimal("1234566.50"), Decimal("9999999999999999.99")]
    assert evaluate_expression(
        spark, labels.format_whole_tonnes("t"), tonnes, "t decimal(18,2)"
    ) == ["1,234,567", f"{10**16:,}"]
    percents = evaluate_expression(
        spark, labels.format_percent(F.col("f")), [2 / 3, 3.0, None], "f double"
    )
    assert percents == ["66.7%", "300.0%", None]
