"""Test topology recovery and appliance disaggregation on synthetic sites with known ground truth."""

import numpy as np
import pytest

from gridmetrics.models.appliances import disaggregate
from gridmetrics.models.topology import recover_topology
from gridmetrics.plans import learning, network, sql
from gridmetrics.sources.tables import TABLE_SCHEMAS
from tests.builders import make_df, reading, readings, sites
from tests.compare import assert_same_rows, run_sql, to_arrow, collect_sorted

LOCAL_MIDNIGHT = 12 * 60


def generate_phase_readings(*phases, days=3, daily_volts=0.0):
    """Generate readings with per-phase voltage fluctuations, independent loads and shared daily seasonality."""
    rng = np.random.default_rng(0)
    rows = []
    num_intervals = 48 * days
    seasonality = daily_volts * np.sin(np.arange(num_intervals) * 2 * np.pi / 48)
    for meters in phases:
        phase_volts = rng.normal(230, 3, size=num_intervals) + seasonality
        for meter in meters:
            amps = rng.uniform(0, 20, size=num_intervals)
            volts = phase_volts - 0.4 * amps + rng.normal(0, 0.5, size=num_intervals)
            rows += [
                reading(30 * n, meter_id=meter, voltage=volts[n], current_amp=amps[n])
                for n in range(num_intervals)
            ]
    return rows


def test_topology_separates_transformers_over_long_history_with_shared_seasonality(
    spark,
):
    groups = ["ABC", "DEF", "GHI", "JKL"]
    readings_df = readings(
        spark, generate_phase_readings(*groups, days=60, daily_volts=3.3)
    )
    sites_df = sites(
        spark, **{meter: node for node, group in enumerate(groups) for meter in group}
    )
    nodes_df = make_df(
        spark,
        [(node, None, "transformer", None) for node in range(4)],
        TABLE_SCHEMAS["grid_nodes"],
    )
    result = collect_sorted(
        recover_topology(readings_df, sites_df, nodes_df),
        "meter_id",
        "group_id",
        "action",
    )
    assert result == [
        (meter, group[0], "confirm") for group in groups for meter in group
    ]


def test_site_mapping_is_corrected_by_majority_vote_per_voltage_group(spark):
    readings_df = readings(
        spark,
        [
            *generate_phase_readings("ABCDE", "FG", "HIJ", "K"),
            reading(0, meter_id="brief"),
        ],
    )
    sites_df = sites(
        spark, A=10, B=10, C=10, D=20, E=None, F=10, G=10, H=20, I=20, J=404, K=20
    )
    node_rows = [
        (1, None, "substation"),
        (2, 1, "feeder"),
        (3, 1, "feeder"),
        (4, 2, "line"),
        (10, 4, None),
        (20, 3, None),
    ]
    nodes_df = make_df(
        spark, [(*row, None) for row in node_rows], TABLE_SCHEMAS["grid_nodes"]
    )

    result_df = recover_topology(readings_df, sites_df, nodes_df)

    assert collect_sorted(
        result_df, "meter_id", "group_id", "node_id", "phase", "feeder_id", "action"
    ) == [
        *((meter, "A", 10, 1, 2, "confirm") for meter in "ABC"),
        ("D", "A", 10, 1, 2, "move"),
        ("E", "A", 10, 1, 2, "place"),
        *((meter, "F", 10, 2, 2, "confirm") for meter in "FG"),
        *((meter, "H", 20, 1, 3, "confirm") for meter in "HI"),
        ("J", "H", 20, 1, 3, "place"),
        ("K", "K", None, None, None, "inspect"),
    ]


def test_large_phase_forms_one_group_separate_from_correlated_phase(spark):
    phases = [[f"A{n:03}" for n in range(1000)], [f"B{n:03}" for n in range(40)]]
    # Shared daily seasonality gives even meters on different phases a correlation of about 0.8.
    readings_df = readings(
        spark, generate_phase_readings(*phases, days=2, daily_volts=9.0)
    )
    sites_df = sites(spark, **{meter: 1 for meters in phases for meter in meters})
    nodes_df = make_df(
        spark, [(1, None, "transformer", None)], TABLE_SCHEMAS["grid_nodes"]
    )
    result_df = (
        recover_topology(readings_df, sites_df, nodes_df)
        .select("group_id", "group_size", "phase", "action")
        .distinct()
    )
    assert collect_sorted(result_df) == [
        ("A000", 1000, 1, "confirm"),
        ("B000", 40, 2, "confirm"),
    ]


def test_proposed_moves_agree_with_the_mapping_check(spark, large_tables):
    suspects_df = network.transformer_mapping_check(spark, large_tables).select(
        "meter_id", "suspect"
    )
    result = (
        network.network_topology_recovery(spark, large_tables)
        .join(suspects_df, "meter_id")
        .toPandas()
    )
    assert result.suspect[result.action == "move"].mean() >= 0.9
    assert (result.action[~result.suspect] == "confirm").mean() >= 0.95


def make_day_readings(meter, *loads):
    """Build one local day of half-hourly readings: a 200 W, 50 var base load plus (start hour, end hour, W, var) loads."""
    rows = []
    for slot in range(48):
        active_loads = [
            (200.0, 50.0),
            *(
                (watts, var)
                for start, end, watts, var in loads
                if start <= slot / 2 < end
            ),
        ]
        watts, var = map(sum, zip(*active_loads, strict=True))
        rows.append(
            reading(
                LOCAL_MIDNIGHT + 30 * slot,
                meter_id=meter,
                active_pow=watts,
                reactive_pow=var,
            )
        )
    return rows


def test_disaggregation_recovers_synthetic_appliances_at_any_time_of_day(spark):
    charger = (1, 4, 7000.0, 0.0)
    heater = (14, 16, 2000.0, 0.0)
    lamp = (10, 11, 300.0, 0.0)
    compressor = [(start, start + 0.5, 1000.0, 600.0) for start in (20, 21, 22)]
    rows = make_day_readings("A", charger, heater, lamp, *compressor)
    assert dict(
        collect_sorted(disaggregate(readings(spark, rows)), "appliance", "kwh")
    ) == pytest.approx(
        {
            "always_on": 4.8,
            "vehicle_charging": 21.0,
            "heating": 4.0,
            "cooling": 1.5,
            "other": 0.3,
        }
    )


@pytest.mark.parametrize(
    "load",
    [(9, 18, 2500.0, 0.0), (8, 20, 6000.0, 2400.0), (13, 13.5, 1000.0, 600.0)],
    ids=["shop", "works", "one motor run"],
)
def test_business_hours_load_and_single_motor_run_are_not_heating_or_cooling(
    spark, load
):
    kwh_by_appliance = dict(
        collect_sorted(
            disaggregate(readings(spark, make_day_readings("A", load))),
            "appliance",
            "kwh",
        )
    )
    assert {name for name, kwh in kwh_by_appliance.items() if kwh > 0} == {
        "always_on",
        "other",
    }


def test_export_only_site_has_zero_consumption(spark):
    result_df = disaggregate(
        readings(spark, make_day_readings("A", (0, 24, -700.0, 0.0)))
    )
    assert set(collect_sorted(result_df, "kwh", "share")) == {(0.0, None)}


@pytest.mark.parametrize("name", ["medium_tables", "awkward_tables"])
def test_appliance_energy_sums_to_imported_energy(spark, request, name):
    tables = request.getfixturevalue(name)
    imported_sql = f"""
        SELECT meter_id, (interval_start + INTERVAL 12 HOUR)::DATE AS usage_date, sum(greatest(demand_kw, 0)) / 2 AS kwh
        FROM {sql.DEMANDS} GROUP BY ALL"""
    appliance_usage = to_arrow(learning.appliance_disaggregation(spark, tables))
    totals_sql = "SELECT meter_id, usage_date, sum(kwh) AS kwh FROM parts GROUP BY ALL HAVING min(parts.kwh) >= 0"
    assert_same_rows(
        run_sql(totals_sql, tables, parts=appliance_usage),
        run_sql(imported_sql, tables),
    )
