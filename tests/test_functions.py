"""Test column expressions against hand-computed values. The malformed strings are synthetic."""

import itertools
import math
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from gridmetrics.functions.electrical import energy_increment, power_factor
from gridmetrics.functions.labels import format_meter_label, repair_label
from gridmetrics.functions.numeric import clamp, finite_or_null, round_half_up
from gridmetrics.functions.times import (
    bucket_start,
    format_timestamp,
    from_epoch_seconds,
    parse_timestamp,
)
from gridmetrics.plans.sql import ISO_TIMESTAMP_PATTERN
from tests.builders import make_df
from tests.compare import to_arrow


@pytest.fixture
def check(spark):
    """Assert that an expression over column ``x`` maps each key of ``cases`` to its value."""

    def assert_cases(expression, data_type, cases):
        results = to_arrow(
            make_df(spark, [(value,) for value in cases], f"x {data_type}").select(
                expression
            )
        )
        assert dict(zip(cases, results.column(0).to_pylist(), strict=True)) == cases

    return assert_cases


def test_parse_timestamp_accepts_all_supported_formats(check):
    instant = datetime(2024, 2, 29, 0, 0, 5)
    cases = {
        "2024-02-29T00:00:05+00:00": instant,
        "2024-02-29T12:00:05+12:00": instant,
        "2024-02-28T20:30:05-03:30": instant,
        "2024-02-29 00:00:05": instant,
        "  2024-02-29T00:00:05Z ": instant,
        "2024-02-29T00:00:05.25+00:00": instant + timedelta(milliseconds=250),
        "2024-02-29T00:00:05.000001": instant + timedelta(microseconds=1),
    }
    check(parse_timestamp("x"), "string", cases)


def test_parse_timestamp_returns_null_for_invalid_input(check):
    non_timestamps = [
        None,
        "",
        "now",
        "epoch",
        "2024",
        "2024-02-29",
        "12:00:00",
        "2024-02-29T12:00",
    ]
    out_of_range = [
        "2023-02-29T00:00:00Z",
        "2024-13-01T00:00:00Z",
        "2024-02-29T24:00:00Z",
        "2024-02-29T23:59:60Z",
    ]
    malformed = [
        "2024-2-9T1:2:3",
        "2024-02-29T00:00:00.1234567Z",
        "2024-02-29T00:00:00 UTC",
        "2024-02-29T00:00:00Z\n",
    ]
    check(
        parse_timestamp("x"),
        "string",
        dict.fromkeys(non_timestamps + out_of_range + malformed),
    )


def parse_timestamp_reference(text):
    try:
        parsed = datetime.fromisoformat(text.strip())
    except ValueError:
        return None
    if re.fullmatch(f" *{ISO_TIMESTAMP_PATTERN} *", text) and abs(
        parsed.utcoffset()
    ) <= timedelta(hours=18):
        return parsed.astimezone(timezone.utc).replace(tzinfo=None)
    return None


def test_parse_timestamp_fast_path_matches_reference_on_mutated_input(check):
    canonical = "2024-02-29T13:45:56.123456+00:00"
    mutated = set()
    for positions in itertools.combinations(range(len(canonical)), 2):
        for characters in itertools.product("1 -+:.TZ\t", repeat=2):
            replacements = dict(zip(positions, characters, strict=True))
            mutated.add(
                "".join(
                    replacements.get(position, char)
                    for position, char in enumerate(canonical)
                )
            )
    for position, zone in itertools.product(
        range(24), ["+00:00", "+01", "-0100", " UTC", "GMT0"]
    ):
        mutated.add(canonical[:position] + zone + canonical[position + len(zone) :])
    check(
        parse_timestamp("x"),
        "string",
        {text: parse_timestamp_reference(text) for text in mutated},
    )


def test_formatted_epoch_seconds_omit_zero_fraction(check):
    cases = {
        1704067200.0: "2024-01-01T00:00:00+00:00",
        1704067205.25: "2024-01-01T00:00:05.250000+00:00",
        1704067200.9999997: "2024-01-01T00:00:01+00:00",
        -0.5: "1969-12-31T23:59:59.500000+00:00",
        **dict.fromkeys([None, math.nan, math.inf, 1e300]),
    }
    check(format_timestamp(from_epoch_seconds("x")), "double", cases)


def test_buckets_are_half_open_before_and_after_epoch(check):
    cases = {
        datetime(2024, 1, 1, 0, 4, 59, 999999): datetime(2024, 1, 1),
        datetime(2024, 1, 1, 0, 5): datetime(2024, 1, 1, 0, 5),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23, 55),
        None: None,
    }
    check(bucket_start("x", timedelta(minutes=5)), "timestamp", cases)


def test_labels_are_zero_padded_without_truncation(check):
    cases = {
        0: "MTR-00000",
        7: "MTR-00007",
        1234567: "MTR-1234567",
        -7: "MTR--0007",
        None: None,
    }
    check(format_meter_label("x"), "bigint", cases)


def test_malformed_labels_are_repaired(check):
    cases = {
        **dict.fromkeys(
            ["MTR-00042", "  mtr42 ", "Mtr\u2011000000042#junk7"], "MTR-00042"
        ),
        "MTR-000": "MTR-00000",
        "MTR-" + "9" * 30: "MTR-" + "9" * 30,
        **dict.fromkeys([None, "", "MTR-", "MTR--1", "xMTR-1", "MTR-\u0664"]),
    }
    check(repair_label("x"), "string", cases)


def test_round_half_up_rounds_ties_away_from_zero(check):
    cases = {
        0.0625: 0.063,
        -0.0625: -0.063,
        0.1875: 0.188,
        math.nextafter(0.0625, 0): 0.062,
        1e20: 1e20,
        None: None,
    }
    cases |= {
        1.0005: 1.001,
        4.0005: 4.001,
        0.5015: 0.502,
        -0.5015: -0.502,
        1.7e308: 1.7e308,
    }
    check(round_half_up("x", 3), "double", cases)
    check(round_half_up("x", 3).cast("string"), "double", {-0.0001: "0.0"})


def test_clamp_propagates_nulls(check):
    null_cases = dict.fromkeys([None, math.nan, math.inf, -math.inf])
    check(
        clamp(finite_or_null("x"), 0.0, 1.0),
        "double",
        {-1.0: 0.0, 0.5: 0.5, 2.0: 1.0, **null_cases},
    )


def test_power_factor_is_between_zero_and_one(check):
    cases = {1035.0: pytest.approx(0.9), 2000.0: 1.0, -100.0: 0.0, None: None}
    check(power_factor(F.col("x"), F.lit(1150.0)), "double", cases)
    check(power_factor(F.lit(0.0), F.col("x")), "double", {0.0: 0.0, -1e-6: None})


def test_energy_increment_rounds_to_integer_with_ties_upward(check):
    cases = {
        3600.0: 1000,
        1.0: 0,
        1.8: 1,
        -1.8: 0,
        -1.801: -1,
        **dict.fromkeys([None, math.nan, math.inf, 1e300], 0),
    }
    check(energy_increment("x", 1), "double", cases)
    check(energy_increment("x", 2.5), "double", {3600.0: 2500})
