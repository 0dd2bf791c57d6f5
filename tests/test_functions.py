import random
from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tenantlens.functions.payloads import decode_payload, encode_payload
from tenantlens.functions.text import count_occurrences, format_plain_decimal, user_name
from tenantlens.functions.times import DAY, split_span, utc_day
from tenantlens.operators.documents import with_json_object
from tenantlens.operators.reshape import cast_columns
from tests.support import at, collect_dicts, encoded, session_settings


def evaluate(spark, data_type, values, expression):
    """Evaluate an expression over column `x` and map each input value to its result."""
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    results = [row["y"] for row in collect_dicts(df.select(expression.alias("y")))]
    return dict(zip(values, results))


def test_decode_payload_requires_standard_base64_and_valid_utf8(spark):
    # The malformed payloads are synthetic test inputs.
    expected = {
        encoded("Größe 📈"): "Größe 📈",
        "YW\r\nJj\n": "abc",
        "": "",
        "77u/YQ==": "﻿a",
        None: None,
        "YQ": None,
        "YQ==YQ==": None,
        "YW J": None,
        "Y===": None,
        "-_-_": None,
        "/w==": None,
        "7aCA": None,
    }
    assert evaluate(spark, "string", expected, decode_payload("x")) == expected


def test_encode_payload_does_not_wrap_long_lines(spark):
    text = "Zürich\r\n" * 500
    assert evaluate(spark, "string", [text], encode_payload(F.col("x"))) == {
        text: encoded(text)
    }


def test_user_name_is_lowercased_and_trimmed(spark):
    expected = {
        " Ann@A.Example ": "ann@a.example",
        "A B": "a b",
        "  ": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, "string", expected, user_name("x")) == expected


def test_count_occurrences_ignores_overlapping_matches(spark):
    expected = {"ébébé": 1, "ébéébé": 2, "": 0}
    assert (
        evaluate(spark, "string", expected, count_occurrences("x", F.lit("ébé")))
        == expected
    )


def test_format_plain_decimal_returns_shortest_round_trip_string(spark):
    rng = random.Random(1)
    numbers = [0.0, 12.0, -3.5, 100.0, 1e-5, -1.25e-9, 1e7, 2e23, 0.1 + 0.2]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 12) for _ in range(200)]
    for number, text in evaluate(
        spark, "double", numbers, format_plain_decimal("x")
    ).items():
        shortest = format(Decimal(repr(number)), "f")
        assert float(text) == number
        assert len(text) == len(shortest if "." in shortest else f"{shortest}.0")


def test_columns_are_cast_by_name(spark):
    df = spark.createDataFrame(
        [("7", 1e-4, float("nan"))], "a string, b double, c double"
    )
    cast_df = cast_columns(df, {"a": "int", "b": "string", "c": "string"})
    assert collect_dicts(cast_df) == [{"a": 7, "b": "0.0001", "c": "NaN"}]


def test_utc_day_ignores_session_time_zone(spark):
    expected = {
        at(microseconds=-1): date(2025, 3, 2),
        at(): date(2025, 3, 3),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC): date(1969, 12, 31),
    }
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert evaluate(spark, "timestamp", expected, utc_day("x")) == expected


def test_spans_are_split_at_midnight_without_empty_intervals(spark):
    span_ends = split_span(F.lit(at(0.5)), "x", DAY)["span_end"]
    expected = {
        at(2.25): [at(1), at(2), at(2.25)],
        at(1): [at(1)],
        at(0.5): None,
        at(0): None,
    }
    assert evaluate(spark, "timestamp", expected, span_ends) == expected


def test_json_parsing_requires_single_well_formed_object(spark):
    valid_cases = {
        ' \n{"n": 1, "other": [{}]}\n': {"n": 1, "s": None},
        '{"s": "\\u00e9", "n": "not a number"}': {"n": None, "s": "é"},
        '{"n": 1, "n": 2}': {"n": 2, "s": None},
        "{}": {"n": None, "s": None},
    }
    # These inputs are intentionally malformed or are not a single JSON object.
    invalid_cases = [
        None,
        "",
        "null",
        "5",
        '[{"n":1}]',
        '{"n":1,"s":"cu',
        '{"n":1,}',
        "{'n':1}",
    ]
    invalid_cases += [
        '{"n":1} x',
        '{"n":1}}',
        '{"n":1}]',
        '{"n":1}]}',
        '{"n":1},{"n":2}',
        '{"n":tru}',
    ]
    invalid_cases += [
        '{"n":1,"x":NaN}',
        '{"s":"a\nb"}',
        '{"s":"\\x"}',
        '{"n":1}{"n":2}',
    ]
    invalid_cases += [
        '{"n":1}],"x":[1',
        '{"n":1},{"envelope seal":""}]}',
        '{"n":"x"}],"content":[{}',
    ]
    df = spark.createDataFrame(
        [(text,) for text in [*valid_cases, *invalid_cases]], "text string"
    )
    parsed_df = with_json_object(df, "text", "struct<n bigint, s string>", "document")
    assert {
        row["text"]: row["document"] for row in collect_dicts(parsed_df)
    } == valid_cases | dict.fromkeys(invalid_cases)
