"""Tests for column expressions on text, timestamps, JSON and vectors."""

import itertools
import math
import re
from datetime import datetime, timezone

import numpy as np
import pytest
from hypothesis import strategies as st
from hypothesis import given, settings
from pyspark.sql import functions as F

from rolemill.functions import json_values, markup, matching, text, times, vectors
from rolemill.session import create_local_df
from tests.rows import make_vector


def evaluate(spark, column_fn, inputs, data_type="string") -> list:
    df = create_local_df(spark, zip(inputs), f"value {data_type}")
    return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def check(spark, column_fn, expected: dict) -> None:
    assert dict(zip(expected, evaluate(spark, column_fn, list(expected)))) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("aÉ😀 \t\n\x0b\x1c\x85\xa0​　", max_size=8), min_size=30))
def test_whitespace_handling_matches_python(spark, texts):
    assert evaluate(spark, text.strip, texts) == [t.strip() for t in texts]
    terms = [" ".join(t.split()).lower() for t in texts]
    assert evaluate(spark, text.normalize_term, texts) == terms
    collapsed = [re.sub(r"[\t-\r ]+", " ", t) for t in texts]
    assert evaluate(spark, text.collapse_whitespace, texts) == collapsed


def test_word_boundaries_are_unicode_aware(spark):
    check(
        spark,
        lambda value: text.find_whole_phrases(value, ["sql", "delta lake"]),
        {
            "sql": ["sql"],
            "sql,sql sql": ["sql"],
            "😀sql😀": ["sql"],
            "nosql sql_ sql2 ésql sql٣ 𝐚sql sql𝐛 𠀀sql": [],
            "(delta \n lake)": ["delta \n lake"],
            "delta lakes": [],
        },
    )


def test_html_is_converted_to_plain_text(spark):
    check(
        spark,
        markup.html_to_text,
        {
            "<p>Python &amp; SQL</p><br><b>Remote</b>": "Python & SQL \n Remote",
            "a &lt;b&gt; c": "a c",
            "<script>x()</script>y": "x() y",
            "&amp;amp; &apos; &copy 1 &#x41; &odd;": "&amp; ' © 1 A &odd;",
            "a<BR\n/>\xa0<br>b<>c<d\ne>f<g": "a\nb<>c f<g",
            "a\t\x0b b": "a b",
            "&#" + "9" * 5000 + ";": "\N{REPLACEMENT CHARACTER}",
            None: "",
        },
    )


def test_tag_stripping_matches_regex_for_all_short_bracket_sequences(spark):
    inputs = ["".join(chars) for chars in itertools.product("<>a ", repeat=6)]
    expected = [" ".join(re.sub("<[^>]+>", " ", html).split()) for html in inputs]
    assert evaluate(spark, markup.html_to_text, inputs) == expected


def test_long_run_of_unclosed_tags_is_preserved_as_text(spark):
    unclosed_tags = "<" * 2_000_000
    assert evaluate(spark, markup.html_to_text, [f"<p>{unclosed_tags}"]) == [
        unclosed_tags
    ]


def test_salary_coercion_defaults_invalid_values_to_zero(spark):
    valid_cases = {
        "1.9": 1,
        '"-1.9"': -1,
        '"1e5"': 100_000,
        '" 1_000 "': 1000,
        '".5e1"': 5,
        "true": 1,
    }
    invalid_inputs = (
        '"80,000"',
        '"90k"',
        '"12d"',
        '"1__0"',
        '"NaN"',
        '"inf"',
        '"true"',
        '"٣"',
        "[1]",
    )
    out_of_range = ("1e19", "9223372036854775808", "null", "false")
    check(
        spark,
        lambda value: json_values.coerce_to_integer(F.parse_json(value)),
        valid_cases | dict.fromkeys(invalid_inputs + out_of_range, 0),
    )


def test_parse_document_requires_exactly_one_json_value(spark):
    valid_inputs = ("[]", ' {"a": 1}\n', "null", "7")
    invalid_inputs = (
        "",
        "[1",
        "[1] x",
        "[1][2]",
        "1, 2",
        "1]",
        "[1,]",
        "{'a': 1}",
        None,
    )
    check(
        spark,
        lambda value: json_values.parse_document(value).isNotNull(),
        dict.fromkeys(valid_inputs, True) | dict.fromkeys(invalid_inputs, False),
    )


def test_timestamps_are_parsed_as_utc_regardless_of_session_timezone(cluster_like):
    def make_utc_datetime(*parts):
        return datetime(2025, *parts, tzinfo=timezone.utc)

    invalid_inputs = (
        None,
        "",
        "14/02/2025",
        "2025-02-30",
        "2025-01-01T25:00:00",
        "today",
        "10:00:00",
    )
    valid_cases = {
        "2025-01-31": make_utc_datetime(1, 31),
        "2025-01-31 09:00:00": make_utc_datetime(1, 31, 9),
        "2025-01-31T09:00:00.000001Z": make_utc_datetime(1, 31, 9, 0, 0, 1),
        "2025-01-31T23:30:00-02:00": make_utc_datetime(2, 1, 1, 30),
    }
    check(cluster_like, times.parse_iso, valid_cases | dict.fromkeys(invalid_inputs))


def test_timestamps_are_formatted_as_utc_regardless_of_session_timezone(cluster_like):
    timestamps = [
        datetime(2025, 1, 31, 9, 0, 0, micros, timezone.utc)
        for micros in (0, 1, 250_000)
    ]
    formatted = evaluate(cluster_like, times.iso_text, timestamps, "timestamp")
    assert formatted == [timestamp.isoformat() for timestamp in timestamps]


def test_salary_labels(spark):
    ranges = [[None, 9], [0, 9], [80_000, None], [80_000, 0], [80_000, 95_000], [-1, 0]]
    labels = evaluate(
        spark,
        lambda bounds: matching.salary_label(bounds[0], bounds[1]),
        ranges,
        "array<long>",
    )
    assert labels == [
        None,
        None,
        "$80,000+",
        "$80,000+",
        "$80,000\N{EN DASH}$95,000",
        "$-1+",
    ]


def test_vector_status(spark):
    non_finite = [
        [*make_vector(1)[:-1], value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    inputs = [
        make_vector(-1),
        make_vector(1e-40),
        None,
        [],
        make_vector(),
        make_vector(-0.0),
        *non_finite,
    ]
    expected = ["ok"] * 2 + ["wrong_width"] * 2 + ["zero"] * 2 + ["not_finite"] * 4
    assert evaluate(spark, vectors.vector_status, inputs, "array<float>") == expected
    assert evaluate(spark, vectors.is_sound, inputs, "array<float>") == [
        s == "ok" for s in expected
    ]


def test_vector_literals_round_half_to_even_at_any_magnitude(spark):
    edge_case_vector = make_vector(
        2**-10, 3 * 2**-10, -0.0, -1e-12, 0.99999994, 9.3e9, -3e38
    )
    random_vector = np.random.default_rng(0).normal(size=384) * np.logspace(
        -12, 12, 384
    )
    valid_vectors = [
        np.float32(vector).tolist() for vector in (edge_case_vector, random_vector)
    ]
    null_result, *results = evaluate(
        spark, vectors.norm_and_literal, [None, *valid_vectors], "array<float>"
    )
    assert null_result is None
    for vector, result in zip(valid_vectors, results):
        assert (
            result["literal"]
            == f"[{','.join(format(value, '.9f') for value in vector)}]"
        )
        assert result["norm"] == pytest.approx(math.hypot(*vector), rel=1e-14)
