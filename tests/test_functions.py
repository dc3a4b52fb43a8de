"""Edge-case tests for column functions, with ANSI mode on and off."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from landfall import functions as fn
from landfall.functions.text import is_in_values
from landfall.functions.user import convert_columns, date_of_day_count
from landfall.operators.cleaning import fill_nulls
from landfall.session import overriding
from tests.samples import INF, NAN


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def expect(spark, request):
    """Yield a helper asserting that an expression on column ``v`` maps each key of ``cases`` to its value."""

    def assert_cases(column, dtype: str, cases: dict) -> None:
        df = spark.createDataFrame([(value,) for value in cases], f"v {dtype}")
        assert [
            result for (result,) in df.coalesce(1).select(column).collect()
        ] == list(cases.values())

    with overriding(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_sas_date_truncates_toward_zero_and_returns_null_out_of_range(expect):
    valid_cases = {
        0.0: date(1960, 1, 1),
        20513.0: date(2016, 2, 29),
        20545.9: date(2016, 4, 1),
        -1.9: date(1959, 12, 31),
    }
    boundary_cases = {-715509.9: date.min, 2936549.9: date.max}
    invalid_cases = dict.fromkeys([None, NAN, INF, -INF, -715510.0, 2936550.0, 1e12])
    expect(fn.sas_date("v"), "double", valid_cases | boundary_cases | invalid_cases)


def test_sas_date_from_text_parses_day_offsets(expect):
    cases = {
        "null": date(1960, 1, 1),
        "20454": date(2016, 1, 1),
        "20454.0": None,
        "x": None,
        "9" * 15: None,
    }
    expect(fn.sas_date_from_text("v"), "string", cases)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.none() | st.floats() | st.floats(-8e5, 3e6), min_size=40))
def test_sas_date_matches_python_implementation(spark, days):
    df = spark.createDataFrame([(value,) for value in days], "v double").select(
        fn.sas_date("v")
    )
    assert [day for (day,) in df.collect()] == [
        date_of_day_count(value) for value in days
    ]


def test_digits_date_parses_only_valid_eight_digit_dates(expect):
    invalid_cases = dict.fromkeys(
        [
            "20150229",
            "20161301",
            "00000101",
            "2016011",
            "201601011",
            "20160101\n",
            "D/S",
            None,
        ]
    )
    expect(
        fn.digits_date("v", "YYYYMMDD"),
        "string",
        {"20160229": date(2016, 2, 29), "00010101": date.min} | invalid_cases,
    )
    expect(
        fn.digits_date("v", "MMDDYYYY"),
        "string",
        {"07012016": date(2016, 7, 1), "01010000": None},
    )


def test_whole_number_returns_null_on_overflow(expect):
    int_cases = {
        1.9: 1,
        -1.9: -1,
        2147483647.9: 2**31 - 1,
        -2147483648.9: -(2**31),
        2.0**31: None,
        NAN: None,
        None: None,
    }
    expect(fn.whole_number("v", "int"), "double", int_cases)
    expect(
        fn.whole_number("v"),
        "double",
        {55000000001.0: 55000000001, -(2.0**63): -(2**63), 2.0**63: None, INF: None},
    )


def test_numeric_strings_are_parsed_strictly(expect):
    invalid_cases = dict.fromkeys(
        ["n/a", "12,500", "1e3", "NaN", "٣", "", "+", "5.", ".5", "1\x00", None]
    )
    expect(
        fn.integer_text("v"),
        "string",
        {"0103": 103, " \t-7\n": -7, "+4": 4, "7.0": None, "9" * 20: None}
        | invalid_cases,
    )
    expect(
        fn.decimal_text("v"),
        "string",
        {" -70.25\x0b": -70.25, "7": 7.0} | invalid_cases,
    )
    expect(
        fn.is_zero_text("v"),
        "string",
        {"000": True, " -0": True, "007": False, "0D": False, None: None},
    )


def test_trim_strips_only_spaces_and_lowercase_affects_only_ascii(expect):
    expect(
        fn.trimmed_or_null("v"),
        "string",
        {" NYC ": "NYC", "NYC\t": "NYC\t", "  ": None},
    )
    expect(fn.ascii_lower("v"), "string", {"SÃO Bel": "sÃo bel"})


def test_split_piece_returns_null_for_out_of_range_index(expect):
    expect(
        fn.split_piece("v", 1),
        "string",
        {"-70.25, 25.5": " 25.5", "1,": "", "-70.5": None, None: None},
    )
    expect(fn.split_piece("v", 1, "|"), "string", {"ab|cd": "cd"})


def test_decode_returns_default_for_unmapped_codes(expect):
    expect(
        fn.decode("v", {1: "one", 2: "two"}, "?"),
        "double",
        {1.0: "one", 2.0: "two", 1.5: "?", NAN: "?", None: "?"},
    )


def test_is_in_values_requires_no_escaping(expect):
    predicate = is_in_values("v", ["it's", "a\\b", "é${x}", None])
    expect(
        predicate,
        "string",
        {"it's": True, "a\\b": True, "é${x}": True, None: True, "its": False},
    )


def test_great_circle_distance_handles_antimeridian(spark):
    km = (
        spark.range(1)
        .select(fn.great_circle_km("179.5D", "0D", "(-179.5D)", "0D"))
        .first()[0]
    )
    assert km == pytest.approx(111.195, abs=0.001)


def test_fill_nulls_skips_incompatible_defaults(spark):
    values = [(None, NAN, None, None), ("", 2.0, None, 3.0)]
    df = spark.createDataFrame(values, "t string, n double, d date, m double")
    filled_df = fill_nulls(
        df, {"t": "NA", "n": 0.0, "d": "NA", "m": "NA", "absent": 1.0}
    )
    assert filled_df.collect() == [("NA", 0.0, None, None), ("", 2.0, None, 3.0)]


def test_custom_converter_receives_nulls_and_returns_declared_type(spark):
    df = spark.range(2).select(F.when(F.col("id") == 1, "00120").alias("flight"))
    converted_df = convert_columns(
        df, lambda text: -1 if text is None else int(text), "int", {"number": "flight"}
    )
    assert converted_df.dtypes[1] == ("number", "int")
    assert converted_df.collect() == [(None, -1), ("00120", 120)]
