"""Edge case tests for column expressions. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from urllib.parse import quote_plus

import pytest

from lakeferry.functions import parsing, paths, text


@pytest.fixture
def check(frame):
    """Return a helper that asserts a column function maps each input string to its expected value."""

    def assert_cases(column_func, cases: dict) -> None:
        input_df = frame("text string", *zip(cases))
        assert dict(input_df.select("text", column_func("text")).collect()) == cases

    return assert_cases


def test_strip_newlines_does_not_insert_spaces(check):
    check(text.strip_newlines, {"a\r\nb\n": "ab", " a\t": " a\t", None: None})


def test_normalize_business_code_trims_spaces_then_leading_zeros(check):
    check(
        text.normalize_business_code,
        {" 0070 ": "70", "0 7": " 7", "000": None, "\t7": "\t7"},
    )


def test_url_quote_matches_quote_plus(check):
    check(
        text.url_quote,
        {
            value: quote_plus(value)
            for value in ("a b+c", "*~_.-", "%7E", "Привет😀", ":/?#")
        },
    )


def test_like_any_patterns_are_anchored_untrimmed_and_regex_escaped(check):
    cases = {
        "dbo.A": True,
        "sales.Orders": True,
        "sales.Order": False,
        "dboXA": False,
        "DBO.A": False,
        "x.[a]": False,
    }
    check(lambda name: text.like_any(name, "dbo.%;sales.Order_; x.[a]"), cases)
    check(
        lambda name: text.like_any(name, "Схема.[a]\\%", ignore_case=True),
        {"схема.[A]\\\n": True, "схема.a": False},
    )


def test_parsers_return_null_for_malformed_values(check):
    check(
        parsing.parse_date,
        {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024-2-9": None},
    )
    check(
        parsing.parse_unsigned_int,
        {"007": 7, "7\n": None, "+7": None, "9" * 19: None, "٧": None},
    )
    check(
        parsing.parse_quantity,
        {"-1.5": Decimal("-1.5"), "1.2345": None, "1e3": None, " 1": None},
    )
    check(
        parsing.parse_timestamp,
        {
            "2024-06-01 00:00:00.000": datetime(2024, 6, 1),
            "2024-06-01 23:59:60.000": None,
        },
    )


def test_json_fields_require_exact_name_and_type(check):
    valid_cases = {
        '{"a": "x", "b": [1]}': "x",
        ' {"a": "\\n"}\n': "\n",
        '{"a": ""}': "",
    }
    invalid_inputs = [
        '{"a": 1}',
        '{"A": "x"}',
        '{"a": "x"} junk',
        '{"a": "x"},{"a": "y"}',
        '[{"a": "x"}]',
        "{'a': 'x'}",
        "",
    ]
    invalid_inputs += ['{"a": "x"}] junk }', '{"a": "x"},{"_seal": "0"}] }', "null"]
    check(
        lambda value: parsing.json_string(parsing.json_object(value, ["a"])["a"]),
        valid_cases | dict.fromkeys(invalid_inputs),
    )
    boolean_cases = {'{"a": false}': False, '{"a": "true"}': None, '{"a": 1}': None}
    check(
        lambda value: parsing.json_boolean(parsing.json_object(value, ["a"])["a"]),
        boolean_cases,
    )


def test_path_functions_split_on_last_delimiter(check):
    check(paths.parent_dir, {"/a/b.csv": "/a", "/b.csv": ""})
    check(paths.file_stem, {"a.csv.bak": "a.csv", ".csv": ""})
    check(paths.file_extension, {"a.b.C": "C", "a.": "", "a": None})
