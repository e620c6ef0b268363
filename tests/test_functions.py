import math
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col

from shelfcast.functions import dates, pricing, text
from shelfcast.functions.grouping import join_null_safe
from shelfcast.sources.small_tables import create_small_table
from tests.comparison import row_multiset
from tests.samples import NAN


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, dtype, cases):
        input_df = create_small_table(
            spark, [(value,) for value in cases], f"discount {dtype}"
        )
        results = input_df.select(column_fn(col("discount"))).collect()
        assert [result for (result,) in results] == list(cases.values())

    return assert_cases


def test_null_if_missing_matches_only_exact_markers(check):
    cases = {
        "nan": None,
        "": None,
        None: None,
        "NaN": "NaN",
        " nan": " nan",
        "None": "None",
    }
    check(text.null_if_missing, "string", cases)


def test_decimal_parsing(check):
    valid = {"0.5": 0.5, "-.1": -0.1, "+2.": 2.0, "2.00e-01": 0.2, "0E0": 0.0}
    invalid = [
        "15%",
        "0,3",
        " 1",
        "1\n",
        "NaN",
        "inf",
        "1d",
        "0x1p0",
        ".",
        "e5",
        "١",
        None,
    ]
    check(text.decimal_number, "string", valid | dict.fromkeys(invalid))


def test_integer_parsing(check):
    valid = {"99": 99, " 0217 ": 217, "-5": -5, "+7": 7, str(2**63 - 1): 2**63 - 1}
    invalid = ["12.0", "K-104", "", "\t1", str(2**63), None]
    check(text.whole_number, "string", valid | dict.fromkeys(invalid))


def test_csv_fields(check):
    cases = {
        "a,b": ["a", "b"],
        ",a,": ["", "a", ""],
        '"a,b",c,""': ["a,b", "c", ""],
        ' "a",b"c': [' "a"', 'b"c'],
        '"open,b': ['"open', "b"],
        '"$1\\",x': ["$1\\", "x"],
    }
    check(text.csv_fields, "string", cases)


def test_csv_fields_matches_reference_on_all_short_lines(check):
    def reference_split(line):
        quote_end = line.find('"', 1)
        if (
            line.startswith('"')
            and quote_end > 0
            and line[quote_end + 1 : quote_end + 2] in ("", ",")
        ):
            field = line[1:quote_end]
            rest = line[quote_end + 1 :]
        else:
            field = line.partition(",")[0]
            rest = line[len(field) :]
        return [field, *reference_split(rest[1:])] if rest else [field]

    lines = (
        "".join(chars) for length in range(8) for chars in product('a,"', repeat=length)
    )
    check(text.csv_fields, "string", {line: reference_split(line) for line in lines})


def test_wildcard_pattern_matches_other_characters_literally(check):
    cases = {"a_1.csv": True, "a_.csv": True}
    cases |= {"a_1xcsv": False, "A_1.csv": False, "a_1.csv\n": False}
    check(lambda name: text.matches_wildcard(name, "a_*.csv"), "string", cases)


def test_strict_date_parsing_with_two_digit_fields(check):
    valid = {"01-08-18": date(2018, 1, 8), "12-31-95": date(2095, 12, 31)}
    invalid = ["1-8-18", "02-30-19", "13-07-20", "01-08-2018", "01-08-18 ", "tbd", None]
    cases = valid | dict.fromkeys(invalid)
    check(lambda day: dates.parse_date_strict(day, "MM-dd-yy"), "string", cases)


def test_rejects_non_numeric_date_format(spark):
    with pytest.raises(ValueError, match="numeric"):
        dates.parse_date_strict(col("day"), "dd MMM yyyy")


def test_week_of_year_is_iso_week_capped_at_52(check):
    cases = {
        date(2018, 12, 31): 1,
        date(2020, 12, 21): 52,
        date(2020, 12, 28): 52,
        None: None,
    }
    check(dates.week_of_year, "date", cases)


def test_whole_weeks_uses_floor_division(check):
    check(dates.whole_weeks, "int", {-8: -2, -7: -1, -1: -1, 0: 0, 6: 0, 7: 1})


def test_price_ratios(check):
    check(
        lambda _: pricing.price_ratio(),
        "double",
        {None: 1, NAN: 1, 0.25: 0.75, 1.5: -0.5},
    )
    log_cases = {
        None: 0,
        NAN: 0,
        0.5: math.log(0.5),
        -1.0: math.log(2),
        1.0: None,
        1.5: None,
    }
    check(lambda _: pricing.log_price_ratio(), "double", log_cases)


def test_is_promoted_requires_positive_discount(check):
    cases = {0.1: True, 0.0: False, -0.1: False, NAN: False, None: False}
    check(lambda _: pricing.is_promoted(), "double", cases)


def test_null_safe_join_matches_null_keys(spark):
    left = create_small_table(
        spark, [(None, 1), ("a", 2), ("b", 3)], "key string, x int"
    )
    right = create_small_table(spark, [(None, 10), ("a", 20)], "key string, y int")
    assert row_multiset(join_null_safe(left, right, ["key"])) == {
        (None, 1, 10): 1,
        ("a", 2, 20): 1,
    }
    assert row_multiset(join_null_safe(left, right, ["key"], "left_anti")) == {
        ("b", 3): 1
    }
