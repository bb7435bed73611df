"""Test the landing folder, the catalog and versioned tables. The malformed files are synthetic."""

import math
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from gridmetrics.plans.workspace import create_namespace
from gridmetrics.schemas import FIELDS
from gridmetrics.sources.landing import export_readings, read_landing
from gridmetrics.sources.tables import read_counters
from gridmetrics.sources.uploads import RestoredLanding
from gridmetrics.sources.versioned import (
    AppendTable,
    DailyTable,
    UpsertTable,
    SnapshotTable,
)
from tests.awkward import HEADER
from tests.builders import at_minute, make_df, write_landing_file, reading, readings
from tests.compare import assert_same_frames, collect_sorted


def test_fields_map_by_position_and_malformed_field_does_not_affect_others(
    spark, tmp_path
):
    lines = [
        "",
        "voltage,meter_id",
        "a,t,oops,2e-1",
        "",
        "b,t,1,2,3,4,5,6,7,extra",
        '"c,d",t,1,2',
        " e ,,,",
    ]
    (tmp_path / "odd.csv").write_bytes("\r\n".join(lines).encode())
    namespace = create_namespace(spark)
    common_rows = [
        (" e ", None, None, None),
        ("a", "t", None, 0.2),
        ("b", "t", 1.0, 2.0),
    ]

    csv_rows = collect_sorted(
        namespace.register_raw(str(tmp_path)),
        "meter_id",
        "timestamp",
        "voltage",
        "current",
    )
    text_rows = collect_sorted(
        namespace.register_raw_text(str(tmp_path)),
        "meter_id",
        "ts",
        "voltage",
        "current_amp",
    )

    assert set(csv_rows) == {*common_rows, ("c,d", "t", 1.0, 2.0)}
    assert set(text_rows) == {*common_rows, ('"c', 'd"', None, 1.0)}


def test_exported_files_respect_row_limit_include_header_and_round_trip(
    spark, tmp_path
):
    meter_ids = [
        None,
        " padded ",
        'a,"b"\\',
        "#7",
        "\U0001f50c",
        "NaN",
        "meter_id",
        "a\njunk",
        "b\r",
        "\ufdd0n",
    ]
    voltages = [None, math.nan, math.inf, -math.inf, 6.8e-05, 0.1 + 0.2, 1e300]
    readings_df = readings(
        spark,
        [
            reading(0, meter_id=meter, voltage=voltage)
            for meter in meter_ids
            for voltage in voltages
        ],
    )

    export_readings(readings_df, str(tmp_path), rows_per_file=5)

    lines_per_file = [
        file.read_text(encoding="utf-8").splitlines() for file in tmp_path.glob("*.csv")
    ]
    assert {lines[0] for lines in lines_per_file} == {HEADER}
    assert max(map(len, lines_per_file)) == 1 + 5
    assert_same_frames(read_landing(spark, str(tmp_path)), readings_df.select(*FIELDS))


def test_export_appends_to_existing_folder(spark, tmp_path):
    write_landing_file(tmp_path, "earlier.csv", reading(0))
    export_readings(readings(spark, [reading(1)]), str(tmp_path))
    assert read_landing(spark, str(tmp_path)).count() == 2


def test_read_landing_parses_only_decimal_numbers_and_splits_only_on_lf(
    spark, tmp_path
):
    lines = [HEADER, "a,t,230d,5f,0x1p3, 1e2 ,-Infinity", "b\rc,t,1", "short", "d,"]
    lines += ['e,t,1,2,3,4,5,6,"7"', "f,t,,,,,,,8", ""]
    (tmp_path / "odd.csv").write_bytes("\r\n".join(lines).encode())
    assert collect_sorted(read_landing(spark, str(tmp_path))) == [
        ("a", "t", None, None, None, 100.0, -math.inf, None, None),
        ("b\rc", "t", 1.0, *[None] * 6),
        ("d", *[None] * 8),
        ("e", "t", 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0),
        ("f", "t", *[None] * 6, 8.0),
        ("short", *[None] * 8),
    ]


def test_restoring_uploads_preserves_bytes_and_prevents_path_traversal(spark):
    uploads = [
        ("plain.csv", "\ufeffa\r\n"),
        ("../escape.csv", "b"),
        ("_hidden.csv", ""),
        ("c.csv.gz", "c\n"),
    ]
    landing = RestoredLanding(spark)
    landing.receive(make_df(spark, uploads, "file_name string, csv_text string"))
    files = list(Path(urlparse(landing.path).path).iterdir())
    assert sorted(file.read_bytes() for file in files) == sorted(
        text.encode() for _, text in uploads
    )
    assert all(file.name[0].isalnum() and file.suffix == ".csv" for file in files)


def test_unreadable_counters_raise_even_with_ignore_corrupt_files(
    spark, tmp_path, configure
):
    configure("spark.sql.files.ignoreCorruptFiles", "true")
    (tmp_path / "damaged.parquet").write_text("not Parquet")
    spark.range(1).write.parquet(str(tmp_path / "other_layout"))
    with pytest.raises(Exception, match="(?i)footer|parquet file"):
        read_counters(spark, str(tmp_path / "damaged.parquet")).collect()
    for name in ("missing", "other_layout"):
        with pytest.raises(AnalysisException):
            read_counters(spark, str(tmp_path / name)).collect()


def test_publish_is_idempotent_and_rejects_out_of_order_versions(spark, tmp_path):
    assert AppendTable(spark, str(tmp_path / "absent"), "id bigint").read().count() == 0
    assert AppendTable(spark, str(tmp_path), "id bigint").publish(spark.range(1), 3)
    reopened = AppendTable(spark, str(tmp_path), "id bigint")
    assert not reopened.publish(spark.range(9), 3)
    assert reopened.publish(spark.range(1, 2))
    with pytest.raises(ValueError, match="cannot go back"):
        reopened.publish(spark.range(9), 0)
    assert collect_sorted(reopened.read()) == [(0,), (1,)]
    assert collect_sorted(reopened.read(before=4)) == [(0,)]


def test_previous_snapshot_stays_visible_during_write_and_after_failed_validation(
    spark, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    table.publish(spark.range(1))

    def fail_validation(staged_df):
        raise RuntimeError(
            f"{staged_df.count()} written while {table.read().count()} visible"
        )

    with pytest.raises(RuntimeError, match="5 written while 1 visible"):
        table.publish(spark.range(5), check=fail_validation)
    assert table.versions() == [0]
    assert list((tmp_path / "_pending").iterdir()) == []


def test_writer_expires_only_its_own_old_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(SnapshotTable, "KEPT_VERSIONS", 2)
    SnapshotTable(spark, str(tmp_path), "id bigint").publish(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for _ in range(4):
        table.publish(spark.range(1))
    assert table.versions() == [0, 3, 4]


def test_daily_table_overwrites_only_published_days(spark, tmp_path):
    schema = "time timestamp, value int"
    table = DailyTable(spark, str(tmp_path), schema, "time")
    table.publish(
        make_df(
            spark,
            [(at_minute(0), 1), (at_minute(1440), 1), (at_minute(1441), 1)],
            schema,
        )
    )
    table.publish(make_df(spark, [(at_minute(1440), 2)], schema))
    assert collect_sorted(table.read()) == [(at_minute(0), 1), (at_minute(1440), 2)]
    assert collect_sorted(table.read([at_minute(0).date(), date(2000, 1, 1)])) == [
        (at_minute(0), 1)
    ]


def test_append_table_compacts_versions_without_duplicating_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(AppendTable, "FOLD_EVERY", 3)
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for row_id in range(7):
        table.publish(spark.range(row_id, row_id + 1))
    reopened = AppendTable(spark, str(tmp_path), "id bigint")
    assert collect_sorted(reopened.read()) == [(row_id,) for row_id in range(7)]
    assert collect_sorted(reopened.read(before=2)) == [(0,), (1,)]
    assert {Path(file).parent.name for file in reopened.read().inputFiles()} == {
        "folded=2",
        "folded=5",
        "version=6",
    }
    assert reopened.versions() == [3, 4, 5, 6]


def test_upsert_replaces_only_matching_keys_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "FOLD_EVERY", 2)
    schema = "key string, value int"
    table = UpsertTable(
        spark,
        str(tmp_path),
        schema,
        ["key"],
        retain=lambda df: df.filter("key != 'expired'"),
    )
    table.publish(
        make_df(spark, [("idle", 0), ("expired", 0), ("busy", 0), ("busy", -1)], schema)
    )
    for value in range(1, 7):
        table.publish(make_df(spark, [("busy", value)], schema))
    assert collect_sorted(table.read()) == [("busy", 6), ("idle", 0)]
    assert collect_sorted(table.read(before=5)) == [("busy", 4), ("idle", 0)]
    assert collect_sorted(
        table.read(among=make_df(spark, [("idle",), ("new",)], "key string"))
    ) == [("idle", 0)]
    assert sorted(folder.name for folder in tmp_path.glob("folded=*")) == [
        "folded=3",
        "folded=5",
    ]
