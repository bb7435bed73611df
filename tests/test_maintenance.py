"""Test the output and idempotency of table maintenance jobs."""

import pytest
from pyspark.sql import functions as F
from gridmetrics.analytics.windows import window_averages
from gridmetrics.maintenance import feed
from gridmetrics.maintenance.landing import Archive, validate_uploads
from gridmetrics.plans import samples
from gridmetrics.sources.landing import read_landing
from gridmetrics.sources.tables import TABLE_SCHEMAS
from tests.awkward import HEADER
from tests.builders import at_minute, make_df, write_landing_file, reading, readings
from tests.compare import collect_sorted

MINUTES_PER_DAY = 1440


def counters(spark, **kwh_by_meter):
    return make_df(spark, list(kwh_by_meter.items()), TABLE_SCHEMAS["energy_counters"])


def make_single_sample(spark):
    """Build a single one-second sample of 3,600 W (0.001 kWh) for meter 1."""
    return make_df(
        spark,
        [(1, 1, 0.0, 240.0, 15.0, 1.0, 0.1, 50.0)],
        TABLE_SCHEMAS["device_samples"],
    )


def test_export_resumes_from_saved_counters(spark, tmp_path):
    table = feed.counter_table(spark, str(tmp_path / "counters"))
    landing_dir = str(tmp_path / "landing")
    feed.export_samples(
        make_single_sample(spark),
        counters(spark, **{"MTR-00001": 1.5, "idle": 9.0}),
        landing_dir,
        table,
    )
    feed.export_samples(make_single_sample(spark), table.read(), landing_dir, table)
    assert collect_sorted(read_landing(spark, landing_dir), "total_energy_kwh") == [
        (1.501,),
        (1.502,),
    ]
    assert collect_sorted(table.read(), "meter_id", "total_energy_kwh") == [
        ("MTR-00001", 1.502),
        ("idle", 9.0),
    ]


def test_failed_export_does_not_commit_counters(spark, tmp_path):
    table = feed.counter_table(spark, str(tmp_path / "counters"))
    with pytest.raises(ValueError, match="rows_per_file"):
        feed.export_samples(
            make_single_sample(spark),
            counters(spark),
            str(tmp_path / "landing"),
            table,
            rows_per_file=0,
        )
    assert table.versions() == []


def test_repeated_upserts_keep_latest_register_rather_than_highest(spark, tmp_path):
    readings_df = readings(
        spark, [reading(5, total_energy_kwh=2.0), reading(0, total_energy_kwh=8.0)]
    )
    table = feed.counter_table(spark, str(tmp_path))
    feed.save_latest_registers(readings_df, counters(spark, idle=9.0), table)
    assert collect_sorted(table.read()) == [
        ("A", 2.0, at_minute(5), "inserted"),
        ("idle", 9.0, None, "kept"),
    ]
    feed.save_latest_registers(readings_df, table.read(), table)
    assert collect_sorted(table.read()) == [
        ("A", 2.0, at_minute(5), "updated"),
        ("idle", 9.0, None, "kept"),
    ]


def test_every_line_is_accepted_or_quarantined(spark, tmp_path):
    # The invalid lines are synthetic.
    valid_line = "A,2025-08-30T00:00:00Z,230,5,1000,100,50,0.9,1"
    invalid_lines = {
        "field_count": f"{valid_line},",
        "missing_value": valid_line.replace("A", ""),
        "bad_timestamp": valid_line.replace("08-30", "02-30"),
        "bad_number": valid_line.replace("230", "230d"),
        "out_of_range": valid_line.replace("0.9", "1.1"),
    }
    csv_text = "\r\n".join(["", HEADER, valid_line, " ", *invalid_lines.values()])
    uploads_df = make_df(
        spark, [(1, "a.csv", at_minute(0), csv_text)], TABLE_SCHEMAS["landing_files"]
    )

    result = validate_uploads(
        uploads_df, str(tmp_path / "accepted"), str(tmp_path / "quarantine")
    )

    assert collect_sorted(result.accepted, "line_no", "meter_id", "voltage") == [
        (3, "A", 230.0)
    ]
    assert collect_sorted(result.quarantined, "line_no", "reason") == list(
        enumerate(invalid_lines, 5)
    )


def test_archive_loads_each_file_once_and_keeps_null_date_rows(spark, tmp_path):
    archive = Archive(spark, str(tmp_path / "archive"))
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, "1.csv", reading(0), reading(0, ts="no time"))
    archive.load(str(landing_dir))
    write_landing_file(landing_dir, "2.csv", reading(MINUTES_PER_DAY))
    for _ in range(2):
        Archive(spark, str(tmp_path / "archive")).load(str(landing_dir))
    assert collect_sorted(archive.read(), "event_date", "source_file") == [
        (at_minute(0).date(), "1.csv"),
        (at_minute(MINUTES_PER_DAY).date(), "2.csv"),
        (None, "1.csv"),
    ]
    assert len(list(tmp_path.glob("archive/version=*/event_date=*"))) == 3


def test_export_defaults_to_max_120_rows_per_file(spark, medium_tables):
    exported_df = samples.samples_to_landing_files(spark, medium_tables)
    assert (
        exported_df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
        == 120
    )
