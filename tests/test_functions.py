"""Tests for the column expressions. Malformed strings and keys are synthetic."""

import itertools
import math
import random
import re
from datetime import date, datetime

import pytest

from macrotide.functions.documents import (
    sha256_hex,
    parse_json_object,
    to_canonical_json,
)
from macrotide.functions.months import month_diff
from macrotide.functions.numeric import round_float_noise, percent_change
from macrotide.functions.text import (
    mask_secret,
    read_date,
    read_integer,
    parse_utc_timestamp,
    read_number,
)


@pytest.fixture
def evaluate(frame):
    def evaluate_column(column, schema: str, inputs: list) -> list:
        df = frame(
            schema, [row if isinstance(row, tuple) else (row,) for row in inputs]
        )
        return df.select(column).toArrow().column(0).to_pylist()

    return evaluate_column


def test_read_date_accepts_only_strict_iso_format(evaluate):
    def reference_parse(text: str) -> date | None:
        try:
            return (
                date.fromisoformat(text)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
                else None
            )
        except ValueError:
            return None

    rng = random.Random(1)
    texts = [
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ]
    for _ in range(20_000):
        chars = list(rng.choice(["2024-11-15", "2024-1-15", "2024-1-5", "2024-11"]))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(chars) + 1)
            chars[pos : pos + rng.randrange(2)] = rng.choice("0129-+ T\né")
        texts.append("".join(chars))
    assert evaluate(read_date("text"), "text string", texts) == [
        reference_parse(text) for text in texts
    ]


def test_read_number_accepts_only_finite_decimals(evaluate):
    def reference_parse(text: str) -> float | None:
        match = re.fullmatch(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
        )
        return float(text) if match and math.isfinite(float(text)) else None

    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("07.e+- \tdf", repeat=length)
    ]
    texts += [
        "0x1p3",
        "0X1.8P1",
        "NaN",
        "-Infinity",
        "inf",
        "1e999",
        "9" * 400,
        "1_0",
        "١",
        "\x001",
        "1\x7f",
        "-1.25E+2",
    ]
    assert evaluate(read_number("text"), "text string", texts) == [
        reference_parse(text) for text in texts
    ]


def test_read_integer_rejects_fractions_and_overflow(evaluate):
    texts = ["47", "47.0", "4.7e1", "47.5", "1e10", "true", None]
    assert evaluate(read_integer("text", "int"), "text string", texts) == [
        47,
        47,
        47,
        None,
        None,
        None,
        None,
    ]


def test_timestamps_are_parsed_as_utc_regardless_of_session_time_zone(evaluate):
    texts = [
        "2026-07-02T02:00:00.000+02:00",
        "2026-07-01T23:00:00-01",
        "2026-07-02T00:00:00Z",
        "2026-07-02 00:00:00",
    ]
    invalid_texts = [
        "2026-02-30T00:00:00",
        "2026-07-02T00:00:00 Europe/Paris",
        "now",
        None,
    ]
    timestamps = evaluate(
        parse_utc_timestamp("text"),
        "text string",
        [*texts, "2026-07-02", *invalid_texts],
    )
    assert timestamps == [datetime(2026, 7, 2)] * 5 + [None] * 4


def test_parse_json_object_accepts_only_a_single_complete_object(evaluate):
    cases = {
        ' {"n": 1, "extra": [2]}\n': {"n": "1", "items": None},
        '{"items": [{"a": "x"}, 3, null]}': {
            "n": None,
            "items": [{"a": "x"}, None, None],
        },
        '{"items": {"a": "x"}, "n": "2"}': {"n": "2", "items": None},
        **dict.fromkeys(
            [
                '{"n": 1',
                '{"items": [{"a": "x"}',
                '{"n": 1} x',
                '{"n": 1}}',
                "{} {}",
                '{"items": [{},,{}]}',
            ]
        ),
        **dict.fromkeys(
            ["{'n': 1}", '{"n": NaN}', '[{"n": 1}]', "null", '""', "7", "", None]
        ),
        **dict.fromkeys(
            [
                '{"n":1},"x":1',
                '{"n":1},"closed":true} junk',
                '{},"body":{"n":1}',
                '{"n":1}] junk',
            ]
        ),
    }
    parsed = evaluate(
        parse_json_object("text", "n string, items array<struct<a string>>"),
        "text string",
        list(cases),
    )
    assert dict(zip(cases, parsed, strict=True)) == cases


def test_json_is_serialized_with_sorted_keys_and_hashed_as_utf8(evaluate):
    assert evaluate(
        to_canonical_json({"b": "b", "a": "a"}), "a int, b string", [(None, "é")]
    ) == ['{"a":null,"b":"é"}']
    assert evaluate(sha256_hex("text"), "text string", ["é"])[0].startswith(
        "4a99557e4033c3539de2eb65472017ca"
    )


def test_mask_secret_matches_literally(evaluate):
    cases = [
        ("k=a.+ aX+", "a.+"),
        ("aaa", "aa"),
        ("Key", "key"),
        ("text", ""),
        ("text", None),
        (None, "k"),
    ]
    masked = evaluate(
        mask_secret("text", "secret"), "text string, secret string", cases
    )
    assert masked == ["k=*** aX+", "***a", "Key", "text", "text", None]


def test_month_diff_counts_boundaries_not_whole_months(evaluate):
    pairs = [
        (date(2020, 1, 31), date(2020, 2, 1)),
        (date(2020, 1, 1), date(2020, 1, 31)),
        (date(2020, 1, 1), date(2018, 12, 31)),
    ]
    assert evaluate(month_diff("a", "b"), "a date, b date", pairs) == [1, 0, -13]


def test_round_float_noise_keeps_nine_decimals_at_any_magnitude(evaluate):
    rounded = evaluate(
        round_float_noise("x"),
        "x double",
        [0.35 - 0.1, -1e-15, 1 / 3, -1e300, 123456789.125, None],
    )
    assert list(map(repr, rounded)) == [
        "0.25",
        "0.0",
        "0.333333333",
        "-1e+300",
        "123456789.125",
        "None",
    ]


def test_percent_change_is_null_for_zero_or_null_base(evaluate):
    pairs = [(3.0, 2.0), (1.0, 0.0), (1.0, None)]
    assert evaluate(percent_change("a", "b"), "a double, b double", pairs) == [
        50,
        None,
        None,
    ]
