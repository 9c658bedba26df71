"""Tests for column functions against hand-written cases and Python's built-in parsers."""

import re
from collections.abc import Callable, Sequence
from datetime import date
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from bureaumill.functions import checks, convert
from bureaumill.functions.arrays import array_sum, running_sum
from bureaumill.functions.text import slice_text, strip, strip_left, zero_pad
from bureaumill.operators.frames import create_lookup_df


@pytest.fixture
def evaluate(spark):
    def apply_to_values(
        column_fn: Callable, values: Sequence, data_type: str = "string"
    ) -> list:
        df = create_lookup_df(spark, zip(values), f"value {data_type}")
        return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()

    return apply_to_values


def all_texts(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def parse_or_none(parser: Callable, text: str):
    try:
        return parser(text)
    except ValueError:
        return None


def test_slice_text_counts_code_points_and_allows_out_of_range_bounds(evaluate):
    texts = ["abcdef", "a\U00020bb7\U00020bb7d\nf", "abc", ""]
    assert evaluate(lambda col: slice_text(col, 2, 5), texts) == [
        text[2:5] for text in texts
    ]


def test_strip_handles_unicode_whitespace(evaluate):
    texts = all_texts("a \t\n\xa0\u3000\ufeff", 4)
    assert evaluate(strip, texts) == [text.strip() for text in texts]
    assert evaluate(strip_left, texts) == [text.lstrip() for text in texts]


def test_to_integer_matches_python_int(evaluate):
    texts = all_texts("07+-_ \xa0.", 5)
    assert evaluate(convert.to_integer, texts) == [
        parse_or_none(int, text) for text in texts
    ]


def test_to_amount(evaluate):
    cases = {
        "  $1420": 1420,
        "$ 90": 90,
        "$-75": -75,
        "$3 K": 3_000,
        "12M\n": 12_000_000,
        "1_0": 10,
        **dict.fromkeys(
            ["", "  ", "$", "K", "1.5K", "-$40", "$5k", "$$5", "5KM", "1 0", "٣"]
        ),
        **dict.fromkeys(["9" * 30, "9" * 18 + "M"]),
    }
    assert evaluate(convert.to_amount, list(cases)) == list(cases.values())


def test_to_amount_parses_integer_between_currency_symbol_and_unit(evaluate):
    def parse_amount(text: str) -> int:
        number, unit = re.fullmatch(r"\$?(.*?)([KM]?)", text.strip()).groups()
        return int(number) * {"": 1, "K": 10**3, "M": 10**6}[unit]

    texts = all_texts("3$-_ KM", 5)
    assert evaluate(convert.to_amount, texts) == [
        parse_or_none(parse_amount, text) for text in texts
    ]


def test_salary_mark_matches_only_at_end_of_string(evaluate):
    texts = ["$3500 NV", "$350 NV ", "$800NV\n", "NV"]
    assert evaluate(convert.salary_mark, texts) == ["NV", "", "", "NV"]
    assert evaluate(convert.without_salary_mark, texts) == [
        "$3500 ",
        "$350 NV ",
        "$800NV\n",
        "",
    ]


def test_to_date_parses_by_position(evaluate):
    def parse_date(text: str) -> date:
        text = text.strip()
        return date(month=int(text[:2]), day=int(text[3:5]), year=int(text[6:]))

    parts = [
        "02",
        "12",
        "13",
        "29",
        "30",
        "00",
        " 2",
        "2 ",
        "+2",
        "-2",
        "  ",
        "2x",
        "2_",
    ]
    years = ["2024", "2023", "1900", "1582", "0000", "9999", "20", "2", ""]
    years += [" 24", "+202", "-202", "2_24"]
    texts = [
        f"{month}{separator}{day}{separator}{year}"
        for month, day, year, separator in product(parts, parts, years, "/-\n 7")
    ]
    assert evaluate(convert.to_date, texts) == [
        parse_or_none(parse_date, text) for text in texts
    ]


def test_year_first_does_not_validate_dates(evaluate):
    assert evaluate(convert.year_first, ["03/2020", "13/2020", "03/20", "0", ""]) == [
        "202003",
        "202013",
        "2003",
        "0",
        "",
    ]


@pytest.mark.parametrize(
    ("check", "passing", "failing"),
    [
        (
            checks.month_format,
            ["03/2020", "13\n2020", "03/2"],
            ["", "       ", "03/2020\n", "03/"],
        ),
        (
            checks.optional_month_format,
            ["03/2020", "", " \t\xa0"],
            [" 3/2020", "03/202 "],
        ),
        (
            checks.date_format,
            ["01/31/2024", "99-99-9", "01/2024"],
            ["1/31/2024", "01/31/202 ", ""],
        ),
        (checks.month_or_date, ["03/2020", "01/31/2024"], ["", "03/2020   "]),
        (checks.month_or_date, ["01/31/20"], ["01/31/2"]),
        (checks.year_month, ["202013"], ["", "      ", "20203", "2020٣3"]),
        (
            checks.optional_year_month,
            ["202003", "", "      ", "202003 "],
            ["2020  ", "03/2020"],
        ),
        (
            checks.optional_member_number,
            ["123AB45678", " 123éb4 ", ""],
            ["123AB", "12 BAD 345"],
        ),
        (checks.optional_two_letters, ["AB", " Éé", "  "], ["A ", "A1", "ABC"]),
        (checks.optional_letters, ["MONTRÉAL", " A ", ""], ["ST JOHN", "A1"]),
        (
            checks.optional_person_name,
            ["O'NEIL ", "\tJO", "   "],
            [" JO", "A/B", "A*", "JO 2"],
        ),
        (checks.left_aligned, ["A ", "\tA"], ["", " A", "  "]),
        (checks.optional_left_aligned, ["A ", "", "  "], [" A"]),
        (checks.signed_score, ["00756", "  766"], ["", "     "]),
        (checks.signed_score, ["+0752", "-1   "], [" +752", "+ 752", "+"]),
        (checks.length_is(2), ["AB", " \U00020bb7B\t"], ["A ", "", "A B"]),
        (
            checks.length_at_most(4),
            ["", "  ST G  ", "\U00020bb7" * 4],
            ["TOWNS", "A   B"],
        ),
        (checks.one_of("L", " "), ["L", " "], ["", "l", "\t"]),
    ],
)
def test_validation_checks(evaluate, check, passing, failing):
    assert evaluate(check, passing + failing) == [True] * len(passing) + [False] * len(
        failing
    )


def test_zero_pad_does_not_truncate_large_numbers(evaluate):
    numbers = [0, 42, 9_999_999_999, 10_000_000_000, 123_456_789_012]
    padded = evaluate(lambda col: zero_pad(col, 10), numbers, "bigint")
    assert padded == [f"{number:010}" for number in numbers]


def test_running_sum(evaluate):
    arrays = [
        list(range(3, 3 + length)) for length in (*range(1, 35), 1023, 1024, 1025)
    ]
    assert evaluate(running_sum, arrays, "array<int>") == [
        list(accumulate(a)) for a in arrays
    ]


def test_array_sum_skips_nulls(evaluate):
    assert evaluate(array_sum, [[], [None], [4, None, -1]], "array<bigint>") == [
        0,
        0,
        3,
    ]
