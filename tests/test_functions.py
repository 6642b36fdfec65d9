"""Tests for column expressions: parsing, the AQI scale and deterministic means."""

import csv
import math
import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from hazecast.functions.index import index_band, parameter_sub_index, reaches_level
from hazecast.functions.numeric import forecast_delta, stable_mean, truncate_to_integer
from hazecast.functions.parsing import (
    calendar_date,
    csv_fields,
    finite_number,
    region_code,
    row_fingerprint,
)
from tests import brute_force
from tests.tables import EDGE_CASE_CODES, EDGE_CASE_DATES, EDGE_CASE_NUMBERS


def evaluate(spark, column, rows, schema):
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def generate_mutations(text: str) -> list[str]:
    """Return fuzz inputs made by inserting, replacing or deleting one character at each position of a valid value."""
    edits = product(
        range(len(text) + 1), (0, 1), ["", *"09 +-.:/eEdDfFxXpT\t\n\x00\x7f٣"]
    )
    return [
        text[:pos] + character + text[pos + num_replaced :]
        for pos, num_replaced, character in edits
    ]


@pytest.mark.parametrize(
    ("parser", "expected", "texts"),
    [
        (
            region_code,
            brute_force.code,
            [
                *EDGE_CASE_CODES,
                *generate_mutations("06"),
                *generate_mutations("123456789"),
            ],
        ),
        (
            calendar_date,
            brute_force.day,
            [
                *EDGE_CASE_DATES,
                *generate_mutations("2016-02-29"),
                *generate_mutations("0001-1-1 1"),
            ],
        ),
        (
            finite_number,
            brute_force.number,
            [
                *EDGE_CASE_NUMBERS,
                *generate_mutations("-1.5e3"),
                *generate_mutations("0x1p3"),
                *generate_mutations("7"),
            ],
        ),
    ],
)
def test_parsers_accept_valid_and_reject_invalid_values(spark, parser, expected, texts):
    actual = evaluate(spark, parser("text"), [(text,) for text in texts], "text string")
    assert dict(zip(texts, actual)) == {text: expected(text) for text in texts}


def test_csv_fields_matches_csv_module(spark):
    fields = [
        "",
        "a",
        '"a"',
        '""',
        '"a,b"',
        '"a"",""b"',
        " a ",
        '" a "',
        f'"{'x""' * 20_000}"',
    ]
    lines = [",".join(record) for record in product(fields, repeat=2)] + [
        ",,",
        'a,"b",',
    ]
    trimmed = F.transform(csv_fields("line"), lambda field: F.trim(field))
    actual = evaluate(spark, trimmed, [(line,) for line in lines], "line string")
    assert actual == [
        [field.strip().replace('"', '""') for field in record]
        for record in csv.reader(lines)
    ]


def test_csv_fields_stops_at_malformed_quoting(spark):
    # Synthetic line that would take minutes to match with a backtracking regex.
    line = "a,b," + " " * 20_000 + '"' + 'c,""' * 20_000
    assert evaluate(spark, csv_fields("line"), [(line,)], "line string") == [["a", "b"]]


def test_fingerprint_distinguishes_null_positions_and_field_boundaries(spark):
    rows = [
        (None, "a"),
        ("a", None),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        (None, None),
    ]
    fingerprints = evaluate(
        spark,
        F.struct(*row_fingerprint(["a", "b"]).values()),
        rows,
        "a string, b string",
    )
    assert len(set(fingerprints)) == len(set(rows))


def test_sub_index_at_and_between_breakpoints(spark):
    cases = {
        "44201": {
            0: 0,
            0.0275: 25.5,
            0.055: 51,
            0.063: 76,
            0.2009: 300.894737,
            0.201: 300,
        },
        "42401": {-2.01: 0, 18: 25.5, 56: 76, 1004: 499.505, 1005: 499},
        "42101": {7: 76, 9.5: 101, 50.5: 499},
        "42602": {77.5: 76, 231: 126, 2050: 499},
        "88502": {12.1: 51, 23.8: 76, math.nan: None},
        "88101": {45.5: 126, 600: 499, None: None},
        "TEMP": {10: None},
    }
    rows = [
        (code, value if value is None else float(value))
        for code, points in cases.items()
        for value in points
    ]
    actual = evaluate(
        spark, parameter_sub_index("value"), rows, "parameter string, value double"
    )
    assert actual == pytest.approx(
        [index for points in cases.values() for index in points.values()], abs=1e-6
    )


def test_alert_level_starts_at_the_breakpoint(spark):
    rows = [("44201", 0.071), ("44201", 0.0709), ("88101", 35.5), ("TEMP", 900.0)]
    assert evaluate(
        spark, reaches_level("v", 101), rows, "parameter string, v double"
    ) == [True, False, True, None]
    with pytest.raises(ValueError, match="level must be"):
        reaches_level("v", 100)


def test_index_band_lower_bound_is_inclusive(spark):
    actual = evaluate(
        spark,
        index_band("v"),
        [(-1.0,), (50.9,), (51.0,), (300.9,), (301.0,), (None,)],
        "v double",
    )
    assert actual == ["good", "good", "moderate", "very_unhealthy", "hazardous", None]


def test_truncate_to_integer_rounds_toward_zero(spark):
    rows = [(55.7,), (-3.7,), (55.99999999999,), (1e300,), (None,)]
    assert evaluate(spark, truncate_to_integer("v"), rows, "v double") == [
        55,
        -3,
        56,
        1e300,
        None,
    ]


def test_forecast_delta_ignores_floating_point_noise(spark):
    rows = [(75.0, 72.0), (0.1 + 0.2, 0.3), (None, 1.0)]
    assert evaluate(spark, forecast_delta("a", "b"), rows, "a double, b double") == [
        3,
        0,
        None,
    ]


@pytest.mark.parametrize("scale", [0.05, 1000.0])
def test_stable_mean_is_independent_of_partitioning(spark, scale):
    rng = random.Random(1)
    values = [round(rng.gauss(scale, scale / 3), 6) for _ in range(20_000)]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "v double")
    means = {
        df.repartition(num_partitions).agg(stable_mean("v")).first()[0]
        for num_partitions in (1, 3, 17)
    }
    assert means == {math.fsum(values) / len(values)}
