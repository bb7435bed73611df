"""Test CLI commands end to end, in the order an operator would run them."""

import pytest

from gridmetrics.cli import main
from gridmetrics.maintenance.landing import Archive
from gridmetrics.sources.landing import read_landing
from gridmetrics.sources.window_folder import maintained_window_table
from gridmetrics.streaming.alerts import read_overcurrent_alarms
from tests.builders import at_minute, reading, readings, sites
from tests.compare import collect_sorted


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` in the command line to ``tmp_path`` and returns stdout."""

    def run_command(command_line, *extra_args):
        main(
            [
                *(arg.replace("~", str(tmp_path)) for arg in command_line.split()),
                *extra_args,
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_device_samples_to_panel(spark, run, tmp_path, small_tables):
    export_args = [
        "export-samples",
        f"{small_tables}/device_samples.parquet",
        f"{tmp_path}/landing",
        f"{tmp_path}/counters",
    ]
    with pytest.raises(SystemExit, match="holds no counters"):
        run(*export_args)
    run(*export_args, "--from-zero")
    run("watch ~/landing ~/windows --checkpoint ~/checkpoint --trigger available-now")
    script = run("reset-tables ~/landing ~/windows --namespace from_the_shell")
    assert "meter_windows, raw_readings" in script
    assert "CREATE TABLE `from_the_shell`.`raw_readings`" in script
    run(
        "panel ~/windows avg_voltage --since 2025-08-30T00:30 --until 2025-08-30T12:40+12:00 --output ~/panel"
    )
    run("archive ~/landing ~/archive")
    run("compact-windows ~/windows --today 2025-08-31")

    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/panel").select("time").distinct()
    ) == [(at_minute(30),), (at_minute(35),)]
    assert (
        Archive(spark, f"{tmp_path}/archive").read().count()
        == read_landing(spark, f"{tmp_path}/landing").count()
    )
    compacted_df = maintained_window_table(spark, f"{tmp_path}/windows").read()
    assert compacted_df.count() == spark.read.parquet(f"{tmp_path}/windows").count()


def test_named_stream_processes_appended_readings(spark, run, tmp_path):
    sites(spark, A=1).write.parquet(f"{tmp_path}/meter_sites.parquet")
    for minute, amps in enumerate([11.0, 8.0]):
        batch_df = readings(spark, [reading(minute, current_amp=amps)], first_id=minute)
        batch_df.write.parquet(f"{tmp_path}/meter_readings.parquet", mode="append")
        run(
            "stream overcurrent_alarms ~ ~/out --checkpoint ~/checkpoint --trigger available-now --set clear_below=0.9"
        )
    assert collect_sorted(read_overcurrent_alarms(spark, f"{tmp_path}/out")) == [
        (0, "A", at_minute(0), at_minute(1), 11.0)
    ]


def test_repair_windows_merges_only_completed_days(run, tmp_path, small_tables):
    repair_args = ["repair-windows", small_tables, str(tmp_path), "--today"]
    assert run(*repair_args, "2025-08-31") == "merged 2025-08-30\n"
    assert run(*repair_args, "2025-08-31") == ""
    assert run(*repair_args, "2025-09-01") == "merged 2025-08-31\n"


def test_validate_reports_quarantine_reasons(spark, run, tmp_path, awkward_tables):
    assert "bad_timestamp" in run("validate", awkward_tables, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/accepted").count() > 0


def test_plan_accepts_setting_overrides(spark, run, tmp_path, small_tables):
    run(
        "run meter_window_averages --output ~/out",
        small_tables,
        "--set",
        "width=1 hour",
    )
    widths_df = spark.read.parquet(f"{tmp_path}/out").selectExpr(
        "timestampdiff(MINUTE, window_start, window_end)"
    )
    assert collect_sorted(widths_df.distinct().toDF("minutes")) == [(60,)]


@pytest.mark.parametrize("setting", ["depth=3", "width=wide"])
def test_invalid_setting_exits_with_error_message(run, setting):
    with pytest.raises(SystemExit, match="cannot set"):
        run("run meter_window_averages ~ --set", setting)


def test_list_shows_plans_streams_and_settings(run):
    output_lines = run("list").splitlines()
    assert "run load_forecast_day_ahead [day=...] [local_offset=...]" in output_lines
    assert "stream silence_alerts [silence=...] [delay=...]" in output_lines
