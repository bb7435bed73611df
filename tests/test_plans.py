"""Compare each plan with its reference SQL, run by DuckDB over the same tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pytest

from gridmetrics.operators.joins import BROADCAST_BYTES_SETTING
from gridmetrics.operators.skew import MIN_SLICE_ROWS_SETTING
from gridmetrics.plans.registry import discover_plans, get_reference_sql
from gridmetrics.streaming.replay import MIN_DELIVERIES_SETTING
from tests.compare import assert_same_rows, run_sql, to_arrow

PLANS = discover_plans()
WITH_SQL = [name for name, plan in PLANS.items() if get_reference_sql(plan)]
PLANS_WITH_LOOKUPS = [
    "coincident_peak_shares",
    "gateway_clock_repair",
    "grid_trace_sources",
    "landing_overwrite_losses",
    "reading_outlier_scores",
    "reading_quality_daily",
    "resent_file_detection",
    "rolling_power_anomalies",
    "sag_source_location",
    "stream_confirmed_sags",
    "stream_overcurrent_alarms",
    "stream_transformer_load",
    "time_of_use_bill",
    "transformer_mapping_check",
    "watermark_delay_sweep",
    "window_table_audit",
]
PLANS_WITH_SLICES = [
    "counter_regressions",
    "cumulative_energy",
    "frequency_events",
    "gateway_delivery_lag",
    "rolling_power_anomalies",
    "stream_overcurrent_alarms",
    "time_weighted_power",
    "voltage_excursions",
]
ORDERED_STREAMS = [
    "stream_confirmed_sags",
    "stream_cumulative_energy",
    "stream_drop_resent",
    "stream_high_load_sessions",
    "stream_latest_state_upsert",
    "stream_live_fleet_load",
    "stream_overcurrent_alarms",
    "stream_silence_alerts",
    "stream_transformer_load",
]
EMPTY_INPUT_RESULTS = {
    "approx_active_meters": [
        {"grain": "all", "period_start": None, "readings": 0, "meters": 0}
    ]
}


class Scenario(NamedTuple):
    tables: str
    plans: list[str]
    settings: dict[str, int]


SCENARIOS = {
    "sample": Scenario("small_tables", WITH_SQL, {MIN_SLICE_ROWS_SETTING: 10**9}),
    "awkward": Scenario("awkward_tables", WITH_SQL, {}),
    "crowded": Scenario(
        "crowded_tables",
        [*PLANS_WITH_SLICES, "resent_file_detection", "stream_confirmed_sags"],
        {},
    ),
    "empty": Scenario("empty_tables", list(PLANS), {}),
    "no_broadcasts": Scenario(
        "awkward_tables",
        PLANS_WITH_LOOKUPS,
        {BROADCAST_BYTES_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1},
    ),
    "more_batches": Scenario(
        "awkward_tables", ORDERED_STREAMS, {MIN_DELIVERIES_SETTING: 5}
    ),
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected test cases, run concurrently because tiny jobs spend most of their time waiting."""

    def run_plan(name, tables, settings):
        session = spark.newSession()
        for setting, value in settings.items():
            session.conf.set(setting, str(value))
        return to_arrow(PLANS[name](session, tables))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        futures = {}
        for case in selected_cases:
            scenario = SCENARIOS[case["scenario"]]
            tables = request.getfixturevalue(scenario.tables)
            futures[case["scenario"], case["name"]] = pool.submit(
                run_plan, case["name"], tables, scenario.settings
            )
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("scenario", "name"),
    [(key, name) for key in SCENARIOS for name in SCENARIOS[key].plans],
)
def test_plan_matches_reference_sql(request, results, scenario, name):
    result = results[scenario, name].result()
    tables_fixture = SCENARIOS[scenario].tables
    if reference_sql := get_reference_sql(PLANS[name]):
        assert_same_rows(
            result, run_sql(reference_sql, request.getfixturevalue(tables_fixture))
        )
    else:
        assert result.to_pylist() == EMPTY_INPUT_RESULTS.get(name, [])
    if tables_fixture in ("awkward_tables", "crowded_tables"):
        assert (
            result.num_rows > 0
        ), "the made-up tables should give every plan something to find"


def test_every_plan_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, plan in PLANS.items()
        if not inspect.getdoc(plan) or f"`{name}`" not in readme
    ] == []
