"""Test physical plan properties that matter at scale but do not show up in results on small tables."""

import re

import pytest
from gridmetrics.operators.skew import MIN_SLICE_ROWS_SETTING
from gridmetrics.plans import energy, feed_health, windows
from tests.builders import at_minute


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan):
    """Return the operator names in a formatted plan, from the scan upward."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_window_averages_prune_columns_parse_once_and_preaggregate_before_single_shuffle(
    spark, small_tables, plan_of
):
    plan = plan_of(windows.meter_window_averages(spark, small_tables))
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 6
    assert plan.count("RLIKE") == 1
    assert operators(plan)[-4:-1] == ["HashAggregate", "Exchange", "HashAggregate"]
    assert operators(plan).count("Exchange") == 1


def test_cumulative_energy_uses_one_scan_and_one_shuffle_without_skew(
    spark, small_tables, configure, plan_of
):
    configure(MIN_SLICE_ROWS_SETTING, 10**9)
    operator_names = operators(plan_of(energy.cumulative_energy(spark, small_tables)))
    assert [
        operator_names.count(name)
        for name in ("Scan", "Exchange", "Sort", "BroadcastExchange")
    ] == [1, 1, 1, 0]


def test_second_pass_pushes_down_skewed_meter_filter(spark, small_tables, plan_of):
    assert re.search(
        r"PushedFilters: .*In\(meter_id",
        plan_of(energy.cumulative_energy(spark, small_tables)),
    )


def test_top_consumers_applies_window_group_limit_before_shuffle(
    spark, small_tables, plan_of
):
    operator_names = operators(plan_of(energy.top_consumers(spark, small_tables)))
    assert operator_names.index("WindowGroupLimit") < operator_names.index("Exchange")


def test_site_lookup_uses_salted_join_above_broadcast_threshold(
    spark, small_tables, no_broadcasts, plan_of
):
    plan = plan_of(feed_health.reading_quality_daily(spark, small_tables))
    assert re.search(r"hashpartitioning\(meter_id#\d+, _salt", plan)
