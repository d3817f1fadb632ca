"""CSV fields, dates, numbers, JSON and names. The damaged texts are made up for the tests."""

import csv
import itertools
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from candlemill.functions import csv_text, names
from candlemill.operators import responses
from tests.comparing import collect_rows


def evaluate_expression(spark, texts, expression) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(collect_rows(df.select("text", expression(F.col("text")))))


def test_split_fields_matches_stdlib_csv_reader(spark):
    lines = [
        "".join(chars)
        for n in range(1, 7)
        for chars in itertools.product('a," ', repeat=n)
    ]
    lines.append('"' + 'long "" field, ' * 5000 + '",b')

    fields = evaluate_expression(spark, lines, csv_text.split_fields)

    assert fields == {line: next(csv.reader([line])) for line in lines}


def test_parse_date_accepts_only_valid_full_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-1-05",
        "2024-01",
        " 2024-01-05",
        "2024-01-05\n",
        "0000-01-01",
    ]
    expected = {
        "2024-02-29": date(2024, 2, 29),
        **dict.fromkeys([*invalid, "2024-01-05T10", "x"]),
    }

    assert evaluate_expression(spark, expected, csv_text.parse_date) == expected


def test_parse_decimal_rounds_directly_from_text(spark):
    valid = {
        "2.675": "2.68",
        "-2.675": "-2.68",
        "+.5": "0.5",
        "7.": "7",
        "1.5E+2": "150",
    }
    zeros = ["1e-999999999", "0e100", "-0.004"]
    invalid = [
        "1e36",
        "1e999999999999",
        "1,000",
        "1.2.3",
        "--",
        " 1",
        "1d",
        "0x10",
        "Infinity",
        "١",
    ]
    expected = {text: Decimal(number) for text, number in valid.items()}
    expected |= dict.fromkeys(zeros, Decimal(0)) | dict.fromkeys(invalid)

    assert (
        evaluate_expression(spark, expected, lambda col: csv_text.parse_decimal(col, 2))
        == expected
    )


def test_payload_must_be_single_valid_json_object(spark):
    invalid_payloads = [
        None,
        "",
        "null",
        "[{}]",
        '{"industry": "a"} and more',
        '{"industry": "a"}, {}',
        '{"industry": "a"}]',
        '{"industry": "a"}, {"_digest": ""}]',
        "{'industry': 'a'}",
        '{"x": NaN}',
        '{"industry": "a", "x": [1',
    ]
    expected = {
        ' {"industry": " \\u00e9", "sharesOutstanding": -9223372036854775808} ': (
            True,
            " é",
            -(2**63),
        ),
        '{"industry": 1, "sharesOutstanding": 9223372036854775808}': (True, None, None),
        '{"industry": ["a"], "sharesOutstanding": 1e3}': (True, None, None),
        '{"INDUSTRY": "a", "x": {"industry": "b"}, "x": 1}': (True, None, None),
        **dict.fromkeys(invalid_payloads, (False, None, None)),
    }
    df = spark.createDataFrame([(text, text) for text in expected], ["text", "payload"])

    parsed = collect_rows(responses.parse_responses(df))

    assert {text: tuple(values) for text, _, *values in parsed} == expected
    assert all(
        payload == (None if is_valid else text)
        for text, payload, is_valid, *_ in parsed
    )


def test_company_name_removes_every_literal_exchange_marker(spark):
    expected = {
        "ABO.BO": "ABO",
        "X.BO.BO": "X",
        "Y.NS": "Y.NS",
        "z.bo": "z.bo",
        "A.BOX": "AX",
    }

    assert evaluate_expression(spark, expected, names.company_name) == expected


def test_file_name_decoding_preserves_plus_signs(spark):
    expected = {"a%20b&%25c+.csv": "a b&%c+.csv", "a+b.csv": "a+b.csv"}

    assert evaluate_expression(spark, expected, names.decoded_file_name) == expected
