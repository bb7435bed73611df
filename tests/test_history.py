"""Test persisted history tables across multiple runs. The uploads are synthetic."""

import re

from gridmetrics.maintenance.history import (
    load_uploads,
    publish_clean_history,
    publish_repaired_times,
)
from gridmetrics.maintenance.ledger import Ledger
from gridmetrics.plans import energy, feed_health
from gridmetrics.session import TASK_ROWS_SETTING
from gridmetrics.sources.tables import TABLE_SCHEMAS, reading_history_table
from tests.awkward import HEADER
from tests.builders import at_minute, make_df, reading, readings, sites
from tests.compare import collect_sorted

MINUTES_PER_DAY = 1440


def make_upload(file_id, file_name, *registers):
    """Build an upload row with one CSV line for meter A per (minute, register value) pair."""
    lines = [
        f"A,{'' if minute is None else at_minute(minute)},230,5,1000,100,50,0.9,{kwh}"
        for minute, kwh in registers
    ]
    return file_id, file_name, at_minute(file_id), "\n".join([HEADER, *lines])


def test_load_uploads_upserts_files_and_preserves_reading_ids(spark, tmp_path):
    def load(*uploads):
        history = reading_history_table(spark, str(tmp_path))
        count = load_uploads(
            make_df(spark, uploads, TABLE_SCHEMAS["landing_files"]), history
        )
        return count, collect_sorted(
            history.read(), "reading_id", "file_id", "gateway_id", "line_no"
        )

    first_batch = [
        make_upload(5, "gw07_a.csv", (0, 1), (MINUTES_PER_DAY, 2)),
        make_upload(6, "b.csv", (1, 1), (None, 1)),
    ]
    expected = [(2, 5, 7, 2), (3, 5, 7, 3), (5, 6, 0, 2), (6, 6, 0, 3)]
    assert load(*first_batch) == (2, expected)
    assert load(*first_batch) == (0, expected)
    second_batch = [
        make_upload(1, "c.csv", (MINUTES_PER_DAY, 3)),
        make_upload(8, "b.csv"),
    ]
    assert load(*first_batch, *second_batch) == (2, [*expected[:2], (8, 1, 0, 2)])
    assert load(*first_batch) == (0, [*expected[:2], (8, 1, 0, 2)])
    assert reading_history_table(spark, str(tmp_path)).manifest().days == {
        "2025-08-30": [1],
        "2025-08-31": [0, 1],
    }


def test_plans_read_loaded_history_with_partition_pruning(spark, tmp_path, capsys):
    uploads_df = make_df(
        spark,
        [make_upload(1, "a.csv", (0, 1), (60, 3), (MINUTES_PER_DAY, 7))],
        TABLE_SCHEMAS["landing_files"],
    )
    load_uploads(
        uploads_df, reading_history_table(spark, f"{tmp_path}/meter_readings.parquet")
    )
    sites(spark, A=1).write.parquet(f"{tmp_path}/meter_sites.parquet")

    assert collect_sorted(
        energy.daily_consumption(spark, str(tmp_path)), "used_kwh"
    ) == [(2.0,), (4.0,)]
    feed_health.reporting_completeness(
        spark, str(tmp_path), at_minute(0).date(), at_minute(0).date()
    ).explain("formatted")
    assert re.search(
        r"PartitionFilters: .*event_date#\d+ <= 2025-08-30", capsys.readouterr().out
    )


def test_invalid_readings_are_quarantined_unchanged(spark, tmp_path):
    base_fields = {"meter_id": "mtr1", "voltage": 0.0}
    overrides = [
        {"meter_id": "junk"},
        {"ts": "now"},
        {"landed_at": at_minute(-6)},
        {"landed_at": at_minute(8 * MINUTES_PER_DAY)},
        {},
    ]
    readings_df = readings(
        spark, [reading(0, **base_fields | override) for override in overrides]
    )
    result = publish_clean_history(
        readings_df, f"{tmp_path}/cleaned", f"{tmp_path}/quarantine"
    )
    assert collect_sorted(result.cleaned, "reading_id", "meter_id", "voltage") == [
        (4, "MTR-00001", None)
    ]
    assert collect_sorted(
        result.quarantined, "reading_id", "meter_id", "voltage", "reason"
    ) == [
        (0, "junk", 0.0, "no_meter"),
        (1, "mtr1", 0.0, "no_time"),
        (2, "mtr1", 0.0, "future"),
        (3, "mtr1", 0.0, "stale"),
    ]


def test_cleaning_scales_task_count_with_input_and_still_deduplicates(
    spark, tmp_path, configure
):
    configure(TASK_ROWS_SETTING, 50)
    duplicate_variants = [
        {"meter_id": "MTR-00001", "active_pow": -0.0},
        {"meter_id": "mtr1", "active_pow": 0.0},
    ]
    missing_fields = {"voltage": None, "frequency": float("nan")}
    rows = [
        reading(0, total_energy_kwh=float(kwh), **missing_fields, **variant)
        for variant in duplicate_variants
        for kwh in range(300)
    ]
    cleaned_df, _ = publish_clean_history(
        readings(spark, rows), f"{tmp_path}/cleaned", f"{tmp_path}/quarantine"
    )
    assert collect_sorted(cleaned_df, "reading_id", "copies") == [
        (reading_id, 2) for reading_id in range(300)
    ]
    assert len(cleaned_df.inputFiles()) == 12


def test_only_confirmed_clock_repairs_update_event_time(spark, tmp_path):
    clock_reset_rows = [
        reading(minute, ts=f"2000-01-01T00:0{minute}:00Z") for minute in (1, 2, 3)
    ]
    readings_df = readings(
        spark,
        [
            *clock_reset_rows,
            {**clock_reset_rows[0], "gateway_id": 2},
            reading(9),
            reading(9, ts=None),
        ],
    )
    published_rows = collect_sorted(
        publish_repaired_times(readings_df, f"{tmp_path}/retimed"),
        "reading_id",
        "event_time",
    )
    assert [time for _, time in published_rows] == [
        at_minute(1),
        at_minute(2),
        at_minute(3),
        at_minute(1).replace(2000, 1, 1),
        at_minute(9),
        None,
    ]


def test_ledger_is_append_only_across_runs(spark, tmp_path):
    late_reading = reading(
        60, total_energy_kwh=4.0, landed_at=at_minute(MINUTES_PER_DAY)
    )
    readings_df = readings(
        spark, [reading(0), reading(30, total_energy_kwh=2.0), late_reading]
    )
    assert Ledger(spark, str(tmp_path)).settle(
        readings_df, before=at_minute(MINUTES_PER_DAY).date()
    ) == [at_minute(0).date()]
    ledger = Ledger(spark, str(tmp_path))
    assert ledger.settle(readings_df) == [at_minute(MINUTES_PER_DAY).date()]
    assert ledger.settle(readings_df) == []
    assert collect_sorted(ledger.read(), "revision", "used_kwh", "adjustment_kwh") == [
        (1, 1.0, 1.0),
        (2, 3.0, 2.0),
    ]
