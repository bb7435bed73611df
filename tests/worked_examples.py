"""Small synthetic tables with hand-computed expected results. Inputs cover values at and just past each threshold."""

import math
from datetime import date
from typing import NamedTuple

from gridmetrics.schemas import FIELDS
from tests.awkward import HEADER
from tests.builders import at_minute, reading

MINUTES_PER_DAY = 1440
D0, D1, D2, D3 = (at_minute(day * MINUTES_PER_DAY).date() for day in range(4))


class Example(NamedTuple):
    expected: list[tuple]
    tables: dict[str, list[tuple]]


def make_example(*rows: dict, expect: list[tuple], **tables: list[tuple]) -> Example:
    """Build an example, assigning sequential reading IDs starting at 0."""
    columns = ("file_id", "gateway_id", "landed_at", *FIELDS)
    reading_rows = [
        (reading_id, *(row[name] for name in columns))
        for reading_id, row in enumerate(rows)
    ]
    return Example(expect, {"meter_readings": reading_rows, **tables})


def make_series(
    measure: str, values: dict[float, float], meter_id: str = "A", **fields: object
) -> list[dict]:
    """Build a meter's time series for one measure from a minute-to-value mapping."""
    return [
        reading(minute, meter_id=meter_id, **{measure: value}, **fields)
        for minute, value in values.items()
    ]


def kwh_series(
    values: dict[float, float], meter_id: str = "A", **fields: object
) -> list[dict]:
    return make_series("total_energy_kwh", values, meter_id, **fields)


def power_series(values: dict[float, float], meter_id: str = "A") -> list[dict]:
    return make_series("active_pow", values, meter_id)


def voltage_series(values: dict[float, float], meter_id: str = "A") -> list[dict]:
    return make_series(
        "voltage", values, meter_id, current_amp=None, active_pow=None, power_fact=None
    )


def register(**node_by_meter: int | None) -> list[tuple]:
    return [
        (meter_id, node, "home", "day", 10.0)
        for meter_id, node in node_by_meter.items()
    ]


def uploads(*files: tuple[str, list[str]]) -> list[tuple]:
    return [
        (file_id, name, at_minute(0), "\r\n".join(lines))
        for file_id, (name, lines) in enumerate(files, 1)
    ]


# Grid topology with a branching tree, a cycle, and an orphan node whose parent does not exist.
NETWORK = [
    (node, parent, "line", None)
    for node, parent in {1: None, 2: 1, 3: 2, 4: 2, 5: 6, 6: 5, 7: 99}.items()
]
CSV_LINE = "A,2025-08-30T00:00:00Z,230,5,1000,100,50,0.9,1"
SWAPPED_HEADER = HEADER.replace("voltage,current", "current,voltage")

ENERGY_EXAMPLES = {
    "daily_consumption": make_example(
        *kwh_series(
            {
                0: 10,
                60: 12,
                120: 11,
                120 + MINUTES_PER_DAY: 15,
                121 + 2 * MINUTES_PER_DAY: 20,
            }
        ),
        expect=[("A", D0, 2, 3, 1), ("A", D1, 4, 1, 0), ("A", D2, 0, 1, 0)],
    ),
    "top_consumers": make_example(
        *(row for i in range(11) for row in kwh_series({0: 0, 1: 1}, f"m{i:02}")),
        *kwh_series({0: 0, 1: 9}, "z"),
        *kwh_series({MINUTES_PER_DAY: 5, MINUTES_PER_DAY + 1: 5}, "idle"),
        expect=[
            (D0, 1, "z", 9, 0.45),
            *((D0, 2 + i, f"m{i:02}", 1, 0.05) for i in range(9)),
        ],
    ),
    "counter_regressions": make_example(
        *kwh_series({0: 10, 1: 10, 2: 5, 3: 2.4, 4: math.nan, 5: 3}),
        expect=[
            (2, "A", at_minute(2), 10, 5, "step_back"),
            (3, "A", at_minute(3), 5, 2.4, "reset"),
        ],
    ),
    "half_hour_energy": make_example(
        *kwh_series({0: 99}),
        *kwh_series({0: 0, 120: 4, 150: 3, 271: 9}),
        expect=[
            *(("A", at_minute(30 * step), step, step + 1, 1) for step in range(4)),
            ("A", at_minute(120), 4, 3, None),
        ],
    ),
    "counter_power_reconciliation": make_example(
        *kwh_series({0: 0, 90: 2, 151: 5, 160: 4}),
        *kwh_series({60: 2}, active_pow=-500.0),
        expect=[("A", 2, 2, 1, 2)],
    ),
    # In local time: 06:59 twice, 07:00 and 23:00 on 31 August, then 07:00, 08:00 and 20:00 on 1 September.
    "time_of_use_bill": make_example(
        *kwh_series(
            {1139: 0, 1139.5: 1, 1140: 3, 2100: 7, 2580: 15, 2640: 31, 3360: 63}
        ),
        *kwh_series({0: 0, 1: 2}, "unregistered"),
        meter_sites=register(A=1),
        tariff_rates=[
            (9, "day", date(2025, 1, 1), 7, 23, 0.3),
            (2, "day", date(2025, 9, 1), 7, 20, 0.4),
            (3, "day", date(2025, 9, 1), 7, 8, 0.5),
        ],
        expect=[
            ("A", date(2025, 8, 1), 7, 5, 0.6),
            ("A", date(2025, 9, 1), 56, 0, 8 * 0.5 + 16 * 0.4 + 32 * 0.3),
            ("unregistered", date(2025, 8, 1), 2, 2, 0),
        ],
    ),
    "daily_import_export": make_example(
        *power_series({0: 2000, 15: -1000, MINUTES_PER_DAY - 15: 4000}),
        expect=[
            ("A", D0, 1.5, 0.5, 60 / MINUTES_PER_DAY),
            ("A", D1, 1, 0, 15 / MINUTES_PER_DAY),
        ],
    ),
    "consumption_restatements": make_example(
        *kwh_series({0: 10, 120: 12, MINUTES_PER_DAY + 60: 15}),
        *kwh_series({60: 13}, landed_at=at_minute(MINUTES_PER_DAY)),
        *kwh_series(
            {MINUTES_PER_DAY - 40: 14}, landed_at=at_minute(2 * MINUTES_PER_DAY)
        ),
        *kwh_series({30: 11}, landed_at=at_minute(3 * MINUTES_PER_DAY)),
        expect=[
            ("A", D0, D0, 1, 2, 2),
            ("A", D0, D1, 2, 3, 1),
            ("A", D0, D2, 3, 5, 2),
            ("A", D1, D1, 1, 3, 3),
            ("A", D1, D2, 2, 1, -2),
        ],
    ),
}

DEMAND_EXAMPLES = {
    "daily_peak_demand": make_example(
        *power_series({0: 1000, 29: 3000, 30: -1000, 60: 2000}),
        *power_series({0: 0}, "B"),
        expect=[
            ("A", D0, 3, 2, at_minute(0), -1, 1, 0.5),
            ("B", D0, 1, 0, at_minute(0), 0, 0, None),
        ],
    ),
    "coincident_peak_shares": make_example(
        *power_series({0: 3000, 30: 2000}),
        *power_series({0: -1000}, "B"),
        expect=[
            (D0, "A", at_minute(0), 3, 2, 1.5),
            (D0, "B", at_minute(0), -1, 2, -0.5),
        ],
    ),
    "load_duration_curve": make_example(
        *power_series({0: 1000, 30: 2000, 60: 5000}),
        *power_series({0: 1000}, "B"),
        *power_series({0: 9000}, "C"),
        meter_sites=register(A=1, B=1, C=None),
        expect=[(1, 1, 5, 0.5, 1 / 3), (1, 2, 2, 1, 2 / 3), (1, 3, 2, 1.5, 1)],
    ),
    # Minute 2160 is local midnight between Sunday and Monday.
    "class_load_profiles": make_example(
        *power_series({2100: 100, 2159: 300, 2160: 50}),
        *power_series({2130: 400}, "B"),
        *power_series({2160: 70}, "unregistered"),
        meter_sites=register(A=1, B=1),
        expect=[
            ("home", True, 23, 2, 300, math.sqrt(20_000)),
            ("home", False, 0, 1, 50, None),
            (None, False, 0, 1, 70, None),
        ],
    ),
}

BASELINE_POWER = 1e8
BASELINE_HISTORY = {
    minute: BASELINE_POWER + deviation
    for minute, deviation in enumerate([-3, 3, -3, 3, 0, 0, 0, 0, 0, 0])
}
SCATTERED_READINGS = [
    {"voltage": 220.0},
    {"voltage": 240.0},
    *10 * [{"current_amp": 4.0}, {"current_amp": 6.0}],
]
SCATTERED_READINGS += [*10 * [{"power_fact": 0.85}, {"power_fact": 0.95}], *58 * [{}]]

POWER_QUALITY_EXAMPLES = {
    "voltage_excursions": make_example(
        *voltage_series(
            {
                0: 206.9,
                30: 0,
                60: 200,
                121: 205,
                122: 207,
                123: 253,
                124: 253.1,
                125: 400,
            }
        ),
        expect=[
            (0, "A", "sag", at_minute(0), at_minute(60), 2, 200),
            (3, "A", "sag", at_minute(121), at_minute(121), 1, 205),
            (6, "A", "swell", at_minute(124), at_minute(125), 2, 400),
        ],
    ),
    "voltage_compliance": make_example(
        *voltage_series(
            {
                10 * step: value
                for step, value in enumerate([206, 207, 253] + 17 * [230])
            }
        ),
        *voltage_series(
            {10 * step: value for step, value in enumerate([254] + 18 * [230])}, "B"
        ),
        expect=[("A", 20, 1, 0, 206, 230, True), ("B", 19, 0, 1, 230, 254, False)],
    ),
    "weighted_power_factor": make_example(
        reading(0, voltage=200.0, current_amp=5.0, active_pow=800.0, power_fact=0.8),
        reading(
            1, voltage=200.0, current_amp=15.0, active_pow=2600.0, power_fact=math.nan
        ),
        reading(2, current_amp=0.0),
        reading(3, active_pow=-1.0),
        reading(0, meter_id="B", voltage=100.0, current_amp=1.0, active_pow=84.0),
        reading(0, meter_id="C", active_pow=2000.0),
        expect=[
            ("A", D0, 2, 0.85, 0.8, False),
            ("B", D0, 1, 0.84, 0.9, True),
            ("C", D0, 1, 1, 0.9, False),
        ],
    ),
    "frequency_events": make_example(
        *make_series(
            "frequency",
            {0: 49.7, 0.5: 50, 1: 49.6, 2: 49.8, 3: 50.2, 4: 50.3, 6: 55, 7: 55.1},
        ),
        expect=[
            (at_minute(0), at_minute(2), "under", 3, 49.6),
            (at_minute(4), at_minute(5), "over", 1, 50.3),
            (at_minute(6), at_minute(7), "over", 1, 55),
        ],
    ),
    "supply_impedance_fit": make_example(
        *(reading(0, current_amp=amps, voltage=253 - amps / 2) for amps in range(30)),
        *(
            reading(0, meter_id="B", current_amp=amps, voltage=253.5 - amps / 2)
            for amps in range(30)
        ),
        expect=[("A", 30, 253, 0.5, 1)],
    ),
    "rolling_power_anomalies": make_example(
        *power_series(BASELINE_HISTORY | {360: BASELINE_POWER + 24}),
        *power_series({360: BASELINE_POWER + 7.99}),
        *power_series(BASELINE_HISTORY | {360.01: BASELINE_POWER + 24}, "B"),
        expect=[(10, "A", at_minute(360), BASELINE_POWER + 24, BASELINE_POWER, 2, 12)],
    ),
    "stuck_meter_runs": make_example(
        *(reading(minute) for minute in range(0, 61, 12)),
        *(reading(minute, meter_id="brief") for minute in (0, 1, 2, 3, 4, 59.9)),
        *(reading(minute, meter_id="sparse") for minute in range(0, 121, 30)),
        expect=[(0, "A", at_minute(0), at_minute(60), 6, 230, 1000)],
    ),
    "reading_outlier_scores": make_example(
        *(reading(0, **fields) for fields in SCATTERED_READINGS),
        *(
            reading(0, meter_id="too few", **fields)
            for fields in SCATTERED_READINGS[:99]
        ),
        expect=[(0, "A", 49.5), (1, "A", 49.5)],
    ),
}

FEED_EXAMPLES = {
    "watermark_delay_sweep": make_example(
        reading(10),
        reading(1, landed_at=at_minute(10)),
        reading(0, landed_at=at_minute(11)),
        reading(5, landed_at=at_minute(11)),
        expect=[
            (0, 4, 2, 2),
            (1, 4, 1, 1),
            (5, 4, 1, 1),
            *((delay, 4, 0, 0) for delay in (15, 60, 360, 1440)),
        ],
    ),
    "window_table_audit": make_example(
        reading(0),
        reading(15),
        *(
            reading(minute, landed_at=at_minute(MINUTES_PER_DAY))
            for minute in (1, 9, 10, 20)
        ),
        expect=[
            ("A", at_minute(0), 2, 1, "incomplete"),
            ("A", at_minute(5), 1, 0, "missing"),
            ("A", at_minute(15), 1, 0, "open"),
            ("A", at_minute(20), 1, 0, "open"),
        ],
    ),
    "resent_file_detection": make_example(
        *(
            reading(minute, file_id=file_id, landed_at=at_minute(arrival_minute))
            for file_id, arrival_minute, minutes in [
                (1, 5, [0, 1]),
                (2, 1, [1, 0]),
                (3, 1, [0, 1]),
                (4, 0, [0, 0, 1]),
            ]
            for minute in minutes
        ),
        expect=[(1, 2, 2), (3, 2, 2)],
    ),
    "gateway_delivery_lag": make_example(
        *(
            reading(10 - lag / 60, landed_at=at_minute(10))
            for lag in (-301, -300, 300, 301)
        ),
        expect=[(1, D0, 4, -301, -300, 301, 301, 1, 1)],
    ),
    "reading_quality_daily": make_example(
        reading(0, voltage=100.0, frequency=55.0, power_fact=1.0, current_amp=0.0),
        *(reading(0, meter_id=label) for label in ("", None, "a")),
        reading(0, ts="soon", voltage=math.nan),
        reading(0, voltage=400.001),
        meter_sites=register(A=1),
        expect=[(1, D0, 6, 2, 1, 1, 1, 1)],
    ),
    "meter_label_repair": make_example(
        *(
            reading(0, meter_id=label)
            for label in ("MTR-00007", " mtr7x", " mtr7x", "MTR\u2011123456", "MTR--7")
        ),
        meter_sites=register(**{"MTR-00007": 1}),
        expect=[
            (" mtr7x", 2, "MTR-00007", True),
            ("MTR\u2011123456", 1, "MTR-123456", False),
            ("MTR--7", 1, None, False),
        ],
    ),
    "reporting_completeness": make_example(
        *map(reading, (-1, 0, 29.99, 30, MINUTES_PER_DAY - 1, MINUTES_PER_DAY)),
        meter_sites=register(A=1),
        expect=[
            ("A", D0, 3, 3 / 48, 45),
            ("A", D1, 1, 1 / 48, 47),
            ("A", D2, 0, 0, 48),
            ("A", D3, 0, 0, 48),
        ],
    ),
    "approx_chatty_meters": make_example(
        *(reading(0, meter_id=meter_id) for meter_id in "A" * 197 + "BBC"),
        expect=[(D0, "A", 197, 200), (D0, "B", 2, 200)],
    ),
    "landing_header_faults": make_example(
        landing_files=uploads(
            ("a", [f"\ufeff{HEADER.upper()}", CSV_LINE]),
            ("b", [SWAPPED_HEADER, CSV_LINE]),
            ("c", ["", CSV_LINE, CSV_LINE, CSV_LINE]),
            ("d", [" "]),
            ("e", ["id;time"]),
        ),
        expect=[
            (2, "b", "reordered", SWAPPED_HEADER, 1),
            (3, "c", "missing", CSV_LINE, 2),
            (4, "d", "empty", "", 0),
            (5, "e", "unknown", "id;time", 0),
        ],
    ),
    "landing_overwrite_losses": make_example(
        landing_files=uploads(
            ("a", [HEADER, *"xy"]),
            ("a", [HEADER, *"yz"]),
            ("a", [HEADER, *"zwv"]),
            ("b", [HEADER]),
        ),
        expect=[("a", 3, 5, 3, 2)],
    ),
    "clean_reading_history": make_example(
        reading(0, meter_id=" mtr1", landed_at=at_minute(-5), voltage=400.5),
        reading(
            0,
            meter_id="MTR-00001",
            landed_at=at_minute(7 * MINUTES_PER_DAY),
            voltage=400.5,
        ),
        reading(
            0, meter_id="MTR-00001", voltage=401.0, current_amp=0.0, active_pow=math.inf
        ),
        reading(0, meter_id="MTR-00001", landed_at=at_minute(-5.01)),
        reading(
            0, meter_id="MTR-00001", landed_at=at_minute(7 * MINUTES_PER_DAY + 0.01)
        ),
        reading(0, meter_id="MTR-"),
        expect=[
            (0, "MTR-00001", at_minute(0), None, 5, 1000, 100, 50, 0.9, 1, 2),
            (2, "MTR-00001", at_minute(0), None, 0, None, 100, 50, 0.9, 1, 1),
        ],
    ),
    # Readings at uptimes of 1 to 5 minutes arrive with delays of 0 s, 5 s, 10 s, 1 day, and 1 day + 1 minute.
    "gateway_clock_repair": make_example(
        *(
            reading(uptime + delay, ts=f"2000-01-01T00:0{uptime}:00Z")
            for uptime, delay in enumerate(
                [0, 5 / 60, 10 / 60, MINUTES_PER_DAY, MINUTES_PER_DAY + 1], 1
            )
        ),
        reading(0),
        expect=[
            *(
                (
                    uptime - 1,
                    1,
                    "A",
                    f"2000-01-01T00:0{uptime}:00Z",
                    at_minute(0),
                    at_minute(uptime),
                    True,
                )
                for uptime in range(1, 5)
            ),
            (
                4,
                1,
                "A",
                "2000-01-01T00:05:00Z",
                at_minute(MINUTES_PER_DAY + 1),
                at_minute(MINUTES_PER_DAY + 6),
                False,
            ),
        ],
    ),
}

OUTAGE_READINGS = [reading(0), reading(90, meter_id="B"), reading(181)]

GRID_EXAMPLES = {
    "grid_load_rollup": make_example(
        *power_series({0: 1000, 30: 3000}),
        *power_series({0: 4000}, "B"),
        *power_series({0: 500}, "C"),
        *power_series({0: -200}, "D"),
        meter_sites=register(A=3, B=2, C=5, D=7),
        grid_nodes=NETWORK,
        expect=[
            *((node, D0, 2, 5, 4) for node in (1, 2)),
            (3, D0, 1, 3, 2),
            *((node, D0, 1, 0.5, 0.5) for node in (5, 6)),
            (7, D0, 1, -0.2, -0.2),
        ],
    ),
    "sag_source_location": make_example(
        *voltage_series({0: 206.9, 30: 200}),
        *voltage_series({0: 100, 30: 207}, "B"),
        *voltage_series({30: 200}, "C"),
        *voltage_series({30: 200}, "D"),
        meter_sites=register(A=3, B=4, C=3, D=5),
        grid_nodes=NETWORK,
        expect=[(1, at_minute(0), 2, 2, 2, 1), (1, at_minute(30), 2, 1, 3, 2)],
    ),
    "area_outages": make_example(
        *OUTAGE_READINGS,
        meter_sites=register(A=3, B=3),
        expect=[(3, at_minute(90), at_minute(181), 2, 182)],
    ),
    "supply_reliability": make_example(
        *OUTAGE_READINGS,
        meter_sites=register(A=3, B=3, C=4, D=4),
        grid_nodes=NETWORK,
        expect=[(1, 4, 1, 45.5, 0.5, 91)],
    ),
}
