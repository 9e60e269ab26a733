import math
import re
from datetime import date, datetime

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridseries.functions import numbers, periods, text
from tests import support

few_large_examples = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, values, data_type="string"):
    df = support.create_df(spark, f"position int, x {data_type}", enumerate(values))
    return [
        result
        for _, result in support.collect_sorted_rows(
            df.select("position", column_fn(F.col("x")))
        )
    ]


def assert_cases(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


def test_coerce_number_accepts_only_decimals_and_infinity(spark):
    valid_cases = {
        " 12\n": 12,
        "12.": 12,
        ".5": 0.5,
        "+1E-3": 0.001,
        "2005.0": 2005,
        "-INFinity": -math.inf,
    }
    invalid_inputs = [
        "1,5",
        "2024p",
        "35f",
        "1d",
        "0x1p3",
        "1_000",
        "-",
        ".",
        "1e",
        "NaN",
        "",
        "\xa012",
        "１２",
        "1 2",
        None,
    ]
    assert_cases(
        spark, numbers.coerce_number, valid_cases | dict.fromkeys(invalid_inputs)
    )


@few_large_examples
@given(st.lists(st.text("0123456789.e+- ", max_size=6), min_size=100, max_size=200))
def test_coerce_number_matches_python_float(spark, strings):
    def parse_float(value):
        try:
            return float(value)
        except ValueError:
            return None

    assert evaluate(spark, numbers.coerce_number, strings) == [
        parse_float(value) for value in strings
    ]


def test_long_strings_are_not_truncated(spark):
    padding = " " * 30_000
    assert_cases(
        spark,
        numbers.coerce_number,
        {f"{padding}7{padding}": 7, "1" * 30_000 + "x": None},
    )
    assert_cases(
        spark, lambda x: text.matches_ignore_case(x, "final"), {f"{padding}FINAL": True}
    )


def test_strip_text_removes_only_unicode_whitespace(spark):
    whitespace = "".join(
        re.findall(r"[^\S\x1c-\x1f]", "".join(map(chr, range(0x3100))))
    )
    zero_width = "\N{ZERO WIDTH SPACE}I"
    assert_cases(
        spark,
        text.strip_text,
        {
            f"{whitespace}a b{whitespace}": "a b",
            "\t": "",
            zero_width: zero_width,
            None: None,
        },
    )


@few_large_examples
@given(st.lists(st.text("!a~é \t\x7f\x85\xa0", max_size=4), min_size=100, max_size=200))
def test_strip_text_matches_python_strip(spark, strings):
    assert evaluate(spark, text.strip_text, strings) == [
        value.strip() for value in strings
    ]


def test_regex_match_ignores_case_without_normalizing_unicode(spark):
    cases = {
        "CONSTRUCCIÓN": True,
        "construccio\N{COMBINING ACUTE ACCENT}n": False,
        None: False,
    }
    assert_cases(spark, lambda x: text.matches_ignore_case(x, "construcci[oó]n"), cases)


def test_fold_label_and_digit_shape(spark):
    label_cases = {
        "AÑO \xa0\tBase": "ano base",
        "An\N{COMBINING TILDE}o": "ano",
        "ﬁn": "ﬁn",
        None: None,
    }
    assert_cases(spark, text.fold_label, label_cases)
    assert_cases(spark, text.digit_shape, {"12,50": "9,9", "n.d.": "n.d."})


def test_content_hash(spark):
    digest = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    assert_cases(spark, text.content_hash, {b"abc": digest}, "binary")


@few_large_examples
@given(st.lists(st.integers(-(10**7), 10**7), min_size=100, max_size=200))
def test_round_half_even_matches_numpy(spark, thousandths):
    values = [0.125, 1.015, 0.545, *(count / 1000 for count in thousandths)]
    assert (
        evaluate(spark, numbers.round_half_even, values, "double")
        == np.round(values, 2).tolist()
    )


def test_is_finite_is_false_for_null_nan_and_infinity(spark):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, numbers.is_finite, values, "double") == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_month_and_quarter_labels_require_exact_match(spark):
    assert_cases(
        spark,
        periods.month_number,
        {"Ene": 1, "Dic": 12, "ene": None, "I": None, None: None},
    )
    assert_cases(
        spark, periods.quarter_number, {"I": 1, "IV": 4, "iv": None, "V": None}
    )


def test_year_parsing_and_range_validation(spark):
    assert_cases(
        spark,
        periods.stated_year,
        {"2024p": 2024, "2025 (p)": 2025, "20188": None, "p2024": None, "202": None},
    )
    edge_cases = {
        1677.9: None,
        1678.0: 1678,
        2005.7: 2005,
        2261.9: 2261,
        2262.0: None,
        1e300: None,
        math.inf: None,
    }
    assert_cases(spark, periods.valid_year, edge_cases, "double")


def test_period_dates_and_labels(spark):
    year = F.lit(2024)
    assert_cases(
        spark,
        lambda x: periods.quarter_end(year, x),
        {1: date(2024, 3, 31), 2: date(2024, 6, 30), 5: None},
        "int",
    )
    assert_cases(
        spark,
        lambda x: periods.month_start(year, x),
        {2: date(2024, 2, 1), 13: None, None: None},
        "int",
    )
    assert_cases(
        spark,
        lambda x: periods.quarter_label(year, x),
        {3: "2024Q3", None: None},
        "int",
    )
    assert_cases(spark, lambda x: periods.month_label(year, x), {3: "2024-03"}, "int")


def test_coerce_date_rejects_invalid_dates_and_formats(spark):
    invalid_inputs = ["2020-02-30", "0000-01-01", "2020-02-03 24:00:00"]
    invalid_inputs += ["2020-2-3", "2020", "2020-02-03T00:00:00", " 2020-02-03"]
    cases = {
        "1999-03-31 23:59:59": date(1999, 3, 31),
        "2020-02-29": date(2020, 2, 29),
        **dict.fromkeys(invalid_inputs),
    }
    assert_cases(spark, periods.coerce_date, cases | {"03/02/2020": None})
    day_first_cases = {
        "03/02/2020": date(2020, 2, 3),
        "30/02/2020": None,
        "3/2/2020": None,
    }
    assert_cases(
        spark, lambda x: periods.coerce_date(x, day_first=True), cases | day_first_cases
    )


def test_timestamps_ignore_session_time_zone(spark):
    dst_gap_timestamp = datetime(2026, 3, 29, 2, 30, 0, 500)
    with support.settings(spark, {"spark.sql.session.timeZone": "Europe/Madrid"}):
        formatted = periods.format_timestamp(
            periods.timestamp_ntz_literal(dst_gap_timestamp), "T"
        )
        assert spark.range(1).select(formatted).first()[0] == "2026-03-29T02:30:00"
