"""Tests for column expressions, using hand-computed expected values."""

import math
import sys
from fractions import Fraction
from random import Random

import pytest

from tests.support.builders import create_df
from tumbleturn.functions.numbers import parsed_integer, parsed_number, rounded_ratio
from tumbleturn.functions.temporal import clock_time, iso_date
from tumbleturn.functions.text import WHITE_SPACE, normalised_id, trimmed


def applied(spark, column_func, inputs):
    df = create_df(spark, "text string", [(text,) for text in inputs])
    return dict(df.select("text", column_func("text")).collect())


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(WHITE_SPACE) == spaces - separators


def test_trimming_preserves_inner_whitespace(spark):
    cases = {f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b", WHITE_SPACE: "", None: None}
    assert applied(spark, trimmed, cases) == cases


def test_id_normalisation_is_idempotent(spark):
    cases = {
        **{
            "swmr1": "swmr01",
            "swmr001": "swmr01",
            "swmr0": "swmr00",
            "swmr000": "swmr00",
        },
        **{
            "swmr0123": "swmr123",
            "swmr100": "swmr100",
            "swmr0" + "9" * 30: "swmr" + "9" * 30,
        },
        **{
            "\tswmr7\N{NO-BREAK SPACE}": "swmr07",
            "swmr12\n": "swmr12",
            " ": "",
            None: None,
        },
        **{
            text: text
            for text in ("SWMR1", "swmr 1", "swmr1?", "swmr", "swmr٣", "xswmr1")
        },
    }
    assert applied(spark, normalised_id, cases) == cases
    assert applied(spark, normalised_id, cases.values()) == {
        v: v for v in cases.values()
    }


def test_id_normalisation_supports_custom_prefix_and_width(spark):
    cases = {"c.7": "c.007", "c.1234": "c.1234", "c.12": "c.012", "cx7": "cx7"}
    assert applied(spark, lambda column: normalised_id(column, "c.", 3), cases) == cases


def test_date_parsing_requires_valid_complete_iso_dates(spark):
    valid = ("2024-02-29", " 2024-02-29 ", "2024-02-29 23:59:59", "2024-02-29T00:00:00")
    invalid = (
        "2025",
        "3/6/2025",
        "2025-02-30",
        "2025-6-1",
        "2025-06-01 24:00:00",
        "",
        None,
    )
    cases = dict.fromkeys(valid, "2024-02-29") | dict.fromkeys(invalid)
    assert applied(spark, iso_date, cases) == cases


def test_times_are_normalised_to_24_hour_format(spark):
    cases = {
        **{"5:30 PM": "17:30:00", "6:07:30 pm": "18:07:30", "17:30:00": "17:30:00"},
        **{"12:05 AM": "00:05:00", "12:05 PM": "12:05:00", " 9:05 ": "09:05:00"},
        "1900-01-01 17:45:00": "17:45:00",
        **dict.fromkeys(
            ("junk", "5.30pm", "25:10:00", "0:30 AM", "5:30PM", "17:30:60", None)
        ),
        **dict.fromkeys(("2025-02-30 10:00:00", "2025-06-01T10:00:00")),
    }
    assert applied(spark, clock_time, cases) == cases


def test_number_parsing_requires_decimals_in_int32_range(spark):
    invalid = (
        "",
        " ",
        "abc",
        "NaN",
        "Infinity",
        "41,7",
        "1:02.40",
        "1d",
        "0x1",
        "2147483648",
        None,
    )
    cases = {" 13 ": 13.0, "+.5": 0.5, "5.": 5.0, "-1E2": -100.0} | dict.fromkeys(
        invalid
    )
    assert applied(spark, parsed_number, cases) == cases


def test_integer_parsing_truncates_toward_zero(spark):
    cases = {"13": 13, "13.9": 13, "-3.5": -3, "2147483647.9": 2147483647, "abc": None}
    assert applied(spark, parsed_integer, cases) == cases


@pytest.mark.parametrize("places", [1, 2])
def test_ratios_are_rounded_exactly(spark, places):
    rng = Random(1)
    ratios = [
        (rng.randint(-70_000, 70_000), rng.choice((8, 200, 2000))) for _ in range(500)
    ]
    ratios += [(64_990, 2000), (-1, 1000), (4 * 10**18, 10**13), (1, 0), (None, 3)]

    def compute_expected(numerator, denominator):
        if numerator is None or denominator == 0:
            return None
        scaled = math.floor(
            abs(Fraction(numerator, denominator)) * 10**places + Fraction(1, 2)
        )
        return (scaled if numerator > 0 else -scaled) / 10**places

    df = create_df(spark, "top bigint, bottom bigint", ratios)
    for numerator, denominator, actual in df.select(
        "*", rounded_ratio("top", "bottom", places)
    ).collect():
        assert actual == compute_expected(numerator, denominator)
