import json
import re
import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallydesk.functions import codes, formats, json_text, names, numbers, seats, times


def apply(spark, column_fn, inputs, data_type="string"):
    df = spark.createDataFrame(list(enumerate(inputs)), f"id int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("id", column_fn(F.col("value"))).collect())
    ]


def assert_maps_to_expected(spark, column_fn, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


def test_count_parsing_accepts_only_plain_digits(spark):
    invalid_inputs = [
        None,
        "",
        "n/a",
        "1,204",
        "-1",
        "+1",
        "1.0",
        "1234567890",
        "12\n",
        "\t12",
        "1 2",
        "٣",
    ]
    cases = {
        "0": 0,
        " 12 ": 12,
        "007": 7,
        "999999999": 999_999_999,
        **dict.fromkeys(invalid_inputs),
    }
    assert_maps_to_expected(spark, numbers.readable_count, cases)


def test_percent_parsing_accepts_decimals(spark):
    cases = {
        "48": 48.0,
        " 48.25 ": 48.25,
        **dict.fromkeys(["48.", ".5", "1e2", "NaN", "4d"]),
    }
    assert_maps_to_expected(spark, numbers.readable_percent, cases)


def test_ratios_round_half_up_exactly(spark):
    cases = {
        (1, 8): 0.13,
        (29, 200): 0.15,
        (201, 200): 1.01,
        (2, 3): 0.67,
        (1, 0): None,
        (None, 4): None,
    }
    assert_maps_to_expected(
        spark,
        lambda pair: numbers.two_decimal_ratio(pair[0], pair[1]),
        cases,
        "array<bigint>",
    )


def test_whole_percent_rounds_half_to_even(spark):
    assert_maps_to_expected(
        spark,
        formats.whole_percent,
        {0.125: "12%", 0.875: "88%", 1.0: "100%", None: None},
        "double",
    )


def test_tenths_percent_omits_decimal_near_0_and_100(spark):
    cases = {
        0.48: "48.0%",
        0.4825: "48.2%",
        0.0094: "0%",
        0.0096: "1.0%",
        0.9996: "100%",
        None: None,
    }
    assert_maps_to_expected(spark, formats.tenths_percent, cases, "double")


def test_update_time_requires_valid_date_and_format(spark):
    cases = {
        "2020-11-04T03:15:09.1Z": datetime(2020, 11, 4, 3, 15, 9, 100_000),
        "2020-11-04T03:15:09.123456Z": datetime(2020, 11, 4, 3, 15, 9, 123_456),
        **dict.fromkeys(
            [
                "2020-11-04T03:15:09Z",
                "2020-02-30T03:15:09.1Z",
                "2020-11-04 03:15:09.1",
                None,
            ]
        ),
    }
    assert_maps_to_expected(spark, times.update_time, cases)


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_newsroom_time_applies_dst_regardless_of_session_time_zone(session, request):
    cases = {
        datetime(2020, 8, 12, 1, 5, 59): "Aug 11, 08:05 PM",
        datetime(2020, 11, 4, 6, 0): "Nov  4, 12:00 AM",
        datetime(2020, 11, 4, 18, 30): "Nov  4, 12:30 PM",
        datetime(2020, 10, 4, 7, 15): "Oct  4, 02:15 AM",
        None: None,
    }
    assert_maps_to_expected(
        request.getfixturevalue(session), times.newsroom_time, cases, "timestamp_ntz"
    )


def test_office_class_uses_first_matching_rule(spark):
    cases = {
        "U.S. Senator": "U.S. Senate",
        "U.S. Senator Special": "Local",
        "State Senator District 4 QUESTION": "State Senate",
        "CITY QUESTION 1": "Question",
        None: "Local",
    }
    assert_maps_to_expected(spark, seats.office_class, cases)


def test_row_hash_distinguishes_null_positions(spark):
    pairs = [("x", None), (None, "x"), ("x", ""), ("", "x")]
    hashes = apply(
        spark,
        lambda _: codes.row_hash(["value[0]", "value[1]"]),
        pairs,
        "array<string>",
    )
    assert len(set(hashes)) == len(pairs)


def test_name_normalization_matches_unicode_decomposition(spark):
    chars = [
        chr(codepoint)
        for codepoint in range(0x23, 0x2200)
        if unicodedata.category(chr(codepoint)) != "Cn"
    ]
    inputs = ['Ana "Nita" Núñez-Øre', "İsa Straße", "".join(chars)]
    expected = [
        re.sub(
            "[^a-z]",
            "",
            unicodedata.normalize("NFD", re.sub('"[^"]*"', "", name).lower()),
        )
        for name in inputs
    ]
    assert apply(spark, names.bare_name, inputs) == expected


def test_json_validation_matches_strict_parser(spark):
    def try_parse_json(text):
        try:
            return json.loads(text, parse_constant=int)
        except (TypeError, ValueError):
            return None

    # Synthetic JSON documents, most of them intentionally malformed.
    texts = [
        '{"a": [1, {"b": null}]}',
        ' \n{"a": 1, "a": 2}\r\n',
        "{}",
        "[]",
        '[{"a": "\\u00e9"}]',
        "3",
        '"{"',
        None,
        "",
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, 2',
        "{}]}",
        "[1],[2]",
        '[], "x"]}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": [1,]}',
        '{"a": "\t"}',
        '{"a": "\\x"}',
        "<html></html>",
    ]
    assert apply(spark, json_text.is_json_object, texts) == [
        isinstance(try_parse_json(text), dict) for text in texts
    ]
    assert apply(spark, json_text.is_json_array, texts) == [
        isinstance(try_parse_json(text), list) for text in texts
    ]


def test_numbers_are_counted_at_any_depth_but_not_in_strings(spark):
    assert_maps_to_expected(
        spark,
        json_text.count_numbers,
        {'[[1,-20],[[3.5e-2]],"4\\"5"]': 3, "[]": 0, None: 0},
    )
