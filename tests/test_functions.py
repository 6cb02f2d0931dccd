"""Tests for the rounding, parsing, text and URL column expressions."""

import csv
import io
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastekin.functions.numbers import (
    finite_or_null,
    parse_decimal,
    parse_digits,
    parse_bigint,
    round_half_up,
)
from tastekin.functions.text import split_csv_line, extract_json_array, strip
from tastekin.functions.urls import Site, parse_search_url
from tests.support import make_df

few_examples = settings(max_examples=5, deadline=None, database=None)


def evaluate_column(spark, column, values, data_type="string"):
    df = make_df(spark, list(enumerate(values)), f"n int, v {data_type}")
    return [row[1] for row in sorted(df.select("n", column).collect())]


def assert_column_cases(spark, column, cases, data_type="string"):
    assert dict(zip(cases, evaluate_column(spark, column, cases, data_type))) == cases


def test_rounds_half_up_and_tolerates_floating_point_error(spark):
    cases = {
        1.005: 1.01,
        3.1249999999999996: 3.13,
        3.124999: 3.12,
        -0.125: -0.13,
        None: None,
    }
    assert_column_cases(spark, round_half_up("v", 2), cases, "double")
    assert_column_cases(
        spark,
        round_half_up("v"),
        {1 / 1024: 0.000976563, 0.5999999999999999: 0.6},
        "double",
    )
    assert (
        str(evaluate_column(spark, round_half_up("v"), [-1e-12], "double")) == "[0.0]"
    )


@few_examples
@given(
    st.lists(st.integers(-(10**7), 10**7), min_size=50, max_size=50), st.integers(0, 4)
)
def test_rounding_matches_decimal_arithmetic(spark, numerators, scale):
    values = [Decimal(n).scaleb(-scale - 1) for n in numerators]
    expected = [
        float(v.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)) for v in values
    ]
    assert (
        evaluate_column(spark, round_half_up("v", scale), map(float, values), "double")
        == expected
    )


def test_rounding_rejects_scale_above_comparison_precision():
    with pytest.raises(ValueError, match="places"):
        round_half_up("v", 10)


def test_non_finite_numbers_become_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate_column(spark, finite_or_null("v"), values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_numbers_are_parsed_strictly(spark):
    invalid_cases = dict.fromkeys(
        ["", "-1", "+1", " 1", "1\n", "1e3", "١٢٣٤", "NaN", "3,5", ".5", "5."]
    )
    boundary_cases = {str(2**63 - 1): 2**63 - 1, str(2**63): None}
    assert_column_cases(
        spark, parse_bigint("v"), {"007": 7} | boundary_cases | invalid_cases
    )
    assert_column_cases(
        spark, parse_decimal("v"), {"4": 4.0, "03.50": 3.5} | invalid_cases
    )
    assert_column_cases(
        spark,
        parse_digits("v", 4, 4),
        {"2012": 2012, "212": None, "20120": None} | invalid_cases,
    )


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    full_width = "\N{IDEOGRAPHIC SPACE}"
    zero_width = "\N{ZERO WIDTH SPACE}"
    cases = {
        f"\t{full_width}a b\xa0\r\n": "a b",
        f" {zero_width}a": f"{zero_width}a",
        full_width: "",
    }
    assert_column_cases(spark, strip("v"), cases)


def test_split_csv_line_unquotes_only_fully_quoted_fields(spark):
    cases = {
        "": [""],
        "1,,": ["1", "", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        'a"b,c"d': ['a"b', 'c"d'],
        '"open,x': ['"open', "x"],
        '"a"b,c\\': ['"a"b', "c\\"],
        '"': ['"'],
    }
    assert_column_cases(spark, split_csv_line("v"), cases)


@few_examples
@given(
    st.lists(
        st.lists(st.text('a ,"\\影', max_size=6), min_size=2, max_size=4), min_size=30
    )
)
def test_csv_round_trip_preserves_fields(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate_column(spark, split_csv_line("v"), buffer.getvalue().splitlines())
        == records
    )


def test_extract_json_array_requires_valid_json_object(spark):
    invalid_inputs = [
        None,
        "",
        "<html>",
        '{"data": [1',
        '{"data": [1], "more":',
        '{"data": []} trailing',
        '{"data": []}]',
        "{'data': []}",
        '[{"data": []}]',
        '{"data": {}}',
        '{"data": "[]"}',
        '{"Data": []}',
    ]
    valid_cases = {
        '{"data": []}': [],
        '{"x": 1, "data": [1, null, {"a":2}]}': ["1", None, '{"a":2}'],
    }
    assert_column_cases(
        spark,
        extract_json_array("v", "data"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_urls_are_parsed_strictly(spark):
    site = Site("https://site.example")
    profile_url = "https://site.example/people/a.b_1/"
    invalid_cases = dict.fromkeys(
        [profile_url[:-1], profile_url + "?x", "https://siteXexample/people/a/"]
    )
    assert_column_cases(
        spark, site.profile_id("v"), {profile_url: "a.b_1"} | invalid_cases
    )
    assert_column_cases(spark, site.profile_url("v"), {"a.b_1": profile_url})
    list_page_cases = {
        f"{profile_url}wish?start=030": ("a.b_1", "wish", 30),
        f"{profile_url}wish?start=1234567890": (None, None, None),
        f"{profile_url}other?start=0": (None, None, None),
    }
    assert_column_cases(
        spark, F.struct(*site.list_parts("v").values()), list_page_cases
    )
    search_cases = {
        "s?t=a&start=40": ("s?t=a&start=", 40),
        "s?start=1&t=a": (None, None),
    }
    assert_column_cases(spark, F.struct(*parse_search_url("v").values()), search_cases)
