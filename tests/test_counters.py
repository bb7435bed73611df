"""Test cumulative energy counters against hand-computed cases and a row-by-row reference."""

import math

from pyspark.sql import functions as F

from gridmetrics.analytics.counters import cumulative_energy
from gridmetrics.analytics.readings import latest_value, filter_valid_readings
from gridmetrics.sources.tables import TABLE_SCHEMAS, Tables
from tests.builders import make_df, reading, readings
from tests.compare import assert_same_frames, collect_sorted


def test_counters_are_rounded_and_clamped_at_zero_per_reading(spark):
    cases = {
        "plain": ([1080.0, 720.0], [0.0003, 0.0005]),
        "resumed": ([3600.0], [1.501]),
        "trickle": ([1.0] * 4, [0.0] * 4),
        "exporting": ([360.0, -720.0, 360.0], [0.0001, 0.0, 0.0001]),
        "unknown": ([360.0, None, math.nan, math.inf], [0.0001] * 4),
    }
    rows = [
        reading(0, meter_id=meter_id, active_pow=power)
        for meter_id, (powers, _) in cases.items()
        for power in powers
    ]
    saved_counters_df = make_df(
        spark,
        [("resumed", 1.5), ("unknown", math.nan)],
        TABLE_SCHEMAS["energy_counters"],
    )
    actual = collect_sorted(
        cumulative_energy(readings(spark, rows), saved_counters_df),
        "reading_id",
        "running_kwh",
    )
    assert [kwh for _, kwh in actual] == [
        kwh for _, expected in cases.values() for kwh in expected
    ]


def test_counters_match_reference_loop_with_custom_reading_interval(
    spark, awkward_tables
):
    readings_df = Tables(spark, awkward_tables).readings
    counters = {}
    expected = []
    for _, reading_id, meter_id, power in collect_sorted(
        filter_valid_readings(readings_df),
        "event_time",
        "reading_id",
        "meter_id",
        "active_pow",
    ):
        milliwatts = (
            round(power * 1000) if power is not None and math.isfinite(power) else 0
        )
        counters[meter_id] = max(
            counters.get(meter_id, 0) + (milliwatts * 5 + 1800) // 3600, 0
        )
        expected.append((reading_id, counters[meter_id] / 1e6))
    assert collect_sorted(
        cumulative_energy(readings_df, seconds_per_reading=5),
        "reading_id",
        "running_kwh",
    ) == sorted(expected)


def test_incremental_counters_match_full_recompute(spark, awkward_tables):
    readings_df = filter_valid_readings(Tables(spark, awkward_tables).readings)
    in_second_batch = F.month("event_time") == 9
    first_batch_df = cumulative_energy(readings_df.filter(~in_second_batch))
    counters_df = first_batch_df.groupBy("meter_id").agg(
        latest_value("running_kwh").alias("total_energy_kwh")
    )
    resumed_df = cumulative_energy(readings_df.filter(in_second_batch), counters_df)
    expected_df = cumulative_energy(readings_df).filter(in_second_batch)
    assert_same_frames(resumed_df.drop("opening_kwh"), expected_df.drop("opening_kwh"))
