"""Tests comparing column expressions with known values and the standard library. All malformed input is synthetic."""

import csv
import hashlib
import hmac
import html as python_html
import json
from datetime import datetime

import pytest
from pyspark.sql.functions import col, to_json

from leafstack.functions import html
from leafstack.functions.aggregates import correlation
from leafstack.functions.parsing import (
    parse_decimal,
    parse_device_timestamp,
    parse_iso_timestamp,
    parse_json_number,
)
from leafstack.functions.sealing import canonical_json, hmac_sha256
from leafstack.sources.csv_text import parse_lines_with_header
from leafstack.sources.json_text import parse_json_variant, with_document
from leafstack.sources.tables import create_literal_df
from tests.building import NOON, values


def evaluate(spark, texts, expression):
    df = create_literal_df(
        spark, list(enumerate(texts)), "id int, text string"
    ).withColumn("json", parse_json_variant("text"))
    df = with_document(df, "text", "a string, b array<struct<c string>>")
    return [
        result
        for _, result in values(df.withColumn("result", expression), "id", "result")
    ]


def assert_evaluates_to(spark, expression, expected):
    assert (
        dict(zip(expected, evaluate(spark, expected, expression), strict=True))
        == expected
    )


def test_parse_decimal_accepts_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["", " 7", "7\n", "NaN", "Infinity", "1d", "1e3", "0x10", "1,5", "-", None]
    )
    assert_evaluates_to(
        spark, parse_decimal("text"), {"7": 7, "-0.5": -0.5, "+.5": 0.5} | invalid_cases
    )


def test_parse_json_number_accepts_quoted_and_unquoted_numbers(spark):
    valid_cases = {
        "21.5": 21.5,
        '"21.5"': 21.5,
        "1e-7": 1e-7,
        "2.5E30": 2.5e30,
        "0.00000001": 1e-8,
        "-3": -3,
    }
    assert_evaluates_to(
        spark,
        parse_json_number("json"),
        valid_cases | dict.fromkeys(['""', '"ERR"', '"NaN"', "true", "null", "[1]"]),
    )


def test_parse_iso_timestamp_accepts_only_valid_iso_formats(spark):
    valid_cases = {
        "2026-03-05": datetime(2026, 3, 5),
        "2026-03-05 12:00": NOON,
        "2026-03-05T12:00Z": NOON,
        "2026-03-05T13:00+01:00": NOON,
        "2026-03-05T06:30:00.250-05:30": NOON.replace(microsecond=250_000),
    }
    invalid_cases = dict.fromkeys(
        ["2026", "2026-02-30", "2026-3-5", "05/03/2026", "now"]
    )
    assert_evaluates_to(spark, parse_iso_timestamp("text"), valid_cases | invalid_cases)


def test_parse_device_timestamp_reads_numbers_as_seconds_and_strings_as_milliseconds(
    spark,
):
    valid_cases = {
        "1772712000": NOON,
        '"1772712000000"': NOON,
        "1772712000.5": NOON.replace(microsecond=500_000),
    }
    timestamp_expr = parse_device_timestamp("string(json)", "startswith(text, '\"')")
    assert_evaluates_to(
        spark,
        timestamp_expr,
        valid_cases | dict.fromkeys(['"unset"', "true", "1e30", '"' + "9" * 40 + '"']),
    )


def test_malformed_json_parses_to_null(spark):
    invalid_cases = dict.fromkeys(
        [
            '{"a": 1',
            '{"a": 1} x',
            '{"a": 1}, {"a": 2}',
            '{"a": 1}]',
            "{'a': 1}",
            "",
            None,
        ]
    )
    valid_cases = {' {"a": 1}\n': '{"a":1}', '{"a": 1, "a": 2}': '{"a":2}'}
    assert_evaluates_to(spark, to_json("json"), valid_cases | invalid_cases)
    assert_evaluates_to(
        spark,
        col("doc.a").cast("int"),
        dict(zip(valid_cases, (1, 2), strict=True)) | invalid_cases,
    )


def test_schema_mismatch_nulls_only_the_affected_field(spark):
    documents = {
        '{"b": 5, "a": 1}': '{"a":"1"}',
        '{"b": [{"c": 2}, 3, {"c": 4}], "a": 1}': '{"a":"1","b":[{"c":"2"},null,{"c":"4"}]}',
    }
    assert_evaluates_to(
        spark,
        to_json("doc"),
        documents | dict.fromkeys(['[{"a": 1}]', "null", "7", '{"a": NaN}']),
    )


def test_csv_parsing_matches_stdlib(spark):
    lines = ['a,"b, c",', '"say ""hi""",,""', ',x," y "', '"""",",",z']
    files_df = create_literal_df(
        spark, [("h1,h2,h3\r\n\r\n" + "\n".join(lines) + "\n",)], "file_text string"
    )
    assert values(parse_lines_with_header(files_df), "line_no", "fields") == list(
        enumerate(csv.reader(lines), 1)
    )


def test_canonical_json_matches_stdlib(spark):
    records = [
        {},
        {
            "b": 'é"\\/\t\x01\x1f\x7f',
            "a": "🌿",
            "É": "\\u00E9",
            "Z": "",
            "～": "1",
            "😀": "2",
        },
    ]
    df = create_literal_df(
        spark, [(json.dumps(record),) for record in records], "text string"
    )
    canonical_df = df.withColumn(
        "record", parse_json_variant("text").cast("map<string, string>")
    ).select(canonical_json("record"))
    expected = [
        json.dumps(record, sort_keys=True, separators=(",", ":")) for record in records
    ]
    assert [text for (text,) in canonical_df.collect()] == expected


# Dummy test keys: one short, and one longer than the SHA-256 block size.
@pytest.mark.parametrize("key", ["clé", "k" * 100])
def test_hmac_sha256_matches_stdlib(spark, key):
    expected = {
        text: hmac.new(key.encode(), text.encode(), hashlib.sha256).hexdigest()
        for text in ("", "Thaï")
    }
    assert_evaluates_to(spark, hmac_sha256(key, col("text")), expected)


def test_html_entities_are_decoded_once(spark):
    texts = [
        "C&ocirc;te &amp;amp; &#233;&#x20AC; &#x1F33F;",
        "R&D &bogus; &",
        "&lt;b&gt;",
    ]
    assert_evaluates_to(
        spark,
        html.decode_entities(col("text")),
        {text: python_html.unescape(text) for text in texts},
    )


def test_correlation_is_null_for_constant_column(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr(
        "id AS x", "0.1D AS flat", "if(id < 500, -id, NULL) AS y"
    )
    assert tuple(df.agg(correlation("x", "flat"), correlation("x", "y")).first()) == (
        None,
        pytest.approx(-1),
    )
