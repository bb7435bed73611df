"""Test sketches and previews, whose output is non-deterministic, against exact results."""

import pytest
from pyspark.sql import functions as F

from gridmetrics.analytics.fleet import (
    QUANTILE_MEASURES,
    estimate_active_meters,
    estimate_measure_quantiles,
)
from gridmetrics.plans import feed_health, ingest, sql, windows
from tests.compare import run_sql, to_arrow, collect_sorted


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_active_meter_count_is_exact_at_low_cardinality(spark, tables):
    exact_sql = f"""
        SELECT grain, CASE grain WHEN 'hour' THEN {sql.time_bucket(60)} WHEN 'day' THEN {sql.time_bucket(1440)} END AS period,
               count(*) AS readings, count(DISTINCT meter_id) AS meters
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM {sql.METERED_READINGS}) GROUP BY ALL ORDER BY ALL"""
    expected = [tuple(row.values()) for row in run_sql(exact_sql, tables).to_pylist()]
    assert collect_sorted(feed_health.approx_active_meters(spark, tables)) == expected


def test_high_cardinality_count_is_within_tolerance_and_ignores_duplicates(spark):
    fleet_df = spark.range(200_000).select(
        F.col("id").cast("string").alias("meter_id"),
        F.timestamp_seconds(F.col("id") % 2 * 3600).alias("event_time"),
    )
    estimates = collect_sorted(estimate_active_meters(fleet_df), "grain", "meters")
    assert [meters for _, meters in estimates] == pytest.approx(
        [200_000, 200_000, 100_000, 100_000], rel=0.03
    )
    assert (
        collect_sorted(
            estimate_active_meters(fleet_df.union(fleet_df).repartition(5)),
            "grain",
            "meters",
        )
        == estimates
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    violations_sql = f"""
        WITH measured AS (
            FROM (SELECT {sql.time_bucket(60)} AS hour_start, unnest({list(QUANTILE_MEASURES)}) AS metric,
                         unnest([{", ".join(QUANTILE_MEASURES)}]) AS reading FROM {sql.TIMESTAMPED_READINGS})
            WHERE isfinite(reading))
        SELECT hour_start, metric, share, readings
        FROM (SELECT *, unnest([0.01, 0.5, 0.99]) AS share, unnest([p01, p50, p99]) AS estimate FROM estimates)
        FULL JOIN measured USING (hour_start, metric) GROUP BY ALL
        HAVING count(reading) IS DISTINCT FROM readings OR NOT bool_or(reading = estimate)
            OR count_if(reading < estimate) > (share + 0.003) * readings + 1
            OR count_if(reading <= estimate) < (share - 0.003) * readings - 1"""
    estimates = to_arrow(feed_health.approx_measure_quantiles(spark, tables))
    assert run_sql(violations_sql, tables, estimates=estimates).to_pylist() == []


def test_quantiles_are_within_tolerance_for_high_volume_hour(spark):
    rank = (F.col("id") * 7919 % 200_000).cast("double")
    measures_df = spark.range(200_000).withColumns(
        dict.fromkeys(QUANTILE_MEASURES, rank)
    )
    estimates_df = estimate_measure_quantiles(
        measures_df.withColumn("event_time", F.timestamp_seconds(F.lit(0)))
    )
    assert (
        collect_sorted(estimates_df, "p01", "p50", "p99")
        == [pytest.approx((2000, 100_000, 198_000), abs=600)] * 5
    )


@pytest.mark.parametrize(
    ("plan", "table"),
    [
        (ingest.preview_raw, ingest.RAW_TABLE_SCAN_SQL),
        (windows.preview_windows, windows.WINDOW_TABLE_SCAN_SQL),
    ],
    ids=["raw", "windows"],
)
def test_preview_returns_twenty_rows_from_source_table(spark, tables, plan, table):
    remaining_rows = run_sql(table, tables).to_pylist()
    preview_rows = to_arrow(plan(spark, tables)).to_pylist()
    assert len(preview_rows) == 20
    for row in preview_rows:
        approx_floats = {
            name: pytest.approx(value, nan_ok=True)
            for name, value in row.items()
            if isinstance(value, float)
        }
        assert row | approx_floats in remaining_rows
        remaining_rows.remove(row | approx_floats)
