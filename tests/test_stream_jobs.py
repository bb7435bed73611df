"""Per-batch output tests for the remaining streaming jobs. Each batch is replayed once to simulate crash recovery."""

import math

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gridmetrics.sources.tables import TABLE_SCHEMAS
from gridmetrics.sources.versioned import UpsertTable
from gridmetrics.streaming import alerts, intake, live, loads
from gridmetrics.streaming.runner import AVAILABLE_NOW
from tests.builders import at_minute, reading, readings, sites
from tests.compare import collect_sorted


class StreamJobHarness:
    """Feeds batches of readings to a streaming job, restarting it from its checkpoint for each batch."""

    def __init__(self, spark, root, start_job, **job_kwargs):
        self.output = str(root / "output")
        self._spark = spark
        self._root = root
        self._delivered = 0
        self._start_job = start_job
        self._arguments = job_kwargs

    def deliver(self, *rows):
        """Process the rows as a micro-batch, then delete its commit log entry and restart to force a replay."""
        readings(self._spark, rows, self._delivered).write.parquet(
            str(self._root / "inbox"), mode="append"
        )
        self._delivered += len(rows)
        self.catch_up()
        commits_dir = self._root / "checkpoint" / "commits"
        last_batch_id = max(
            int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        self.catch_up()

    def catch_up(self):
        stream_df = self._spark.readStream.schema(
            TABLE_SCHEMAS["meter_readings"]
        ).parquet(str(self._root / "inbox"))
        checkpoint = str(self._root / "checkpoint")
        self._start_job(
            stream_df, self.output, checkpoint, AVAILABLE_NOW, **self._arguments
        ).awaitTermination()


def test_energy_counters_persist_across_idle_batches(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, live.start_energy_counters)
    harness.deliver(
        reading(0, active_pow=360.0), reading(0, meter_id="B", active_pow=3600.0)
    )
    harness.deliver(reading(1, active_pow=-720.0), reading(1, meter_id=None))
    harness.deliver(
        reading(2, active_pow=360.0, ts=None),
        reading(2, meter_id="B", active_pow=math.nan),
    )
    energy_df = live.running_energy_table(spark, harness.output).read()
    assert collect_sorted(energy_df) == [
        (0, "A", 0.0001),
        (1, "B", 0.001),
        (2, "A", 0.0),
        (4, "A", 0.0001),
        (5, "B", 0.001),
    ]


def test_output_is_exactly_once_after_crash_between_output_and_state_writes(
    spark, tmp_path, monkeypatch
):
    def raise_disk_full(*_):
        raise OSError("disk full")

    harness = StreamJobHarness(spark, tmp_path, live.start_energy_counters)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(UpsertTable, "publish", raise_disk_full)
        harness.deliver(reading(0, active_pow=3600.0))
    harness.deliver(reading(1, active_pow=3600.0))
    assert collect_sorted(live.running_energy_table(spark, harness.output).read()) == [
        (0, "A", 0.001),
        (1, "A", 0.002),
    ]


def test_job_fails_when_state_is_missing(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, live.start_latest_state)
    harness.deliver(reading(0))
    harness.output = str(tmp_path / "elsewhere")
    with pytest.raises(StreamingQueryException, match="state after batch 0 is missing"):
        harness.deliver(reading(1))


def test_out_of_order_reading_does_not_overwrite_latest(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, live.start_latest_state)
    harness.deliver(reading(10, voltage=231.0), reading(10, voltage=None))
    harness.deliver(reading(5, voltage=240.0))
    assert collect_sorted(
        live.latest_state_table(spark, harness.output).read(),
        "event_time",
        "voltage",
        "readings",
    ) == [(at_minute(10), None, 3)]


def test_fleet_load_updates_only_open_windows(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, live.start_fleet_load)

    def collect_fleet_load():
        return collect_sorted(
            live.read_fleet_load(spark, harness.output).drop("window_end")
        )

    harness.deliver(reading(0, active_pow=1000.0))
    assert collect_fleet_load() == [(at_minute(0), 1, 1, 1.0)]
    harness.deliver(
        reading(1, active_pow=3000.0), reading(2, meter_id="B"), reading(10)
    )
    assert collect_fleet_load() == [
        (at_minute(0), 3, 2, 3.0),
        (at_minute(10), 1, 1, 1.0),
    ]
    harness.deliver(reading(3, meter_id="too late"))
    assert collect_fleet_load() == [
        (at_minute(0), 3, 2, 3.0),
        (at_minute(10), 1, 1, 1.0),
    ]


def test_deduplicates_readings_across_batches(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, intake.start_drop_resent)
    null_and_nan_row = reading(1, meter_id=None, voltage=229.0, frequency=math.nan)
    harness.deliver(reading(0), reading(0), null_and_nan_row)
    harness.deliver(
        reading(0),
        null_and_nan_row,
        reading(0, voltage=231.0),
        reading(0, ts="no time"),
    )
    deduplicated_df = intake.distinct_readings_table(spark, harness.output).read()
    assert collect_sorted(deduplicated_df, "meter_id", "voltage") == [
        ("A", 230.0),
        ("A", 231.0),
        (None, 229.0),
    ]


def test_future_timestamp_is_dead_lettered_without_advancing_watermark(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, intake.start_dead_letters)
    harness.deliver(
        reading(20), reading(600, landed_at=at_minute(20)), reading(20, ts="")
    )
    harness.deliver(reading(15), reading(14.9))
    assert collect_sorted(
        intake.accepted_table(spark, harness.output).read(), "reading_id"
    ) == [(0,), (3,)]
    dead_letters_df = intake.dead_letter_table(spark, harness.output).read()
    assert collect_sorted(dead_letters_df, "reading_id", "reason") == [
        (1, "future"),
        (2, "no_time"),
        (4, "late"),
    ]


def test_overcurrent_alarm_stays_active_until_current_is_below_clear_threshold(
    spark, tmp_path
):
    harness = StreamJobHarness(
        spark, tmp_path, alerts.start_overcurrent_alarms, sites=sites(spark, A=1)
    )
    harness.deliver(reading(0, current_amp=10.0), reading(1, current_amp=11.0))
    harness.deliver(reading(2, current_amp=7.5), reading(3, current_amp=14.0))
    assert collect_sorted(alerts.read_overcurrent_alarms(spark, harness.output)) == [
        (1, "A", at_minute(1), None, 14.0)
    ]
    harness.deliver(reading(4, current_amp=7.4), reading(5, current_amp=12.0))
    assert collect_sorted(alerts.read_overcurrent_alarms(spark, harness.output)) == [
        (1, "A", at_minute(1), at_minute(4), 14.0),
        (5, "A", at_minute(5), None, 12.0),
    ]


def test_silence_alert_is_emitted_before_meter_resumes_reporting(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, alerts.start_silence_alerts)
    harness.deliver(reading(0), reading(95, meter_id="B"))
    assert collect_sorted(alerts.read_silence_alerts(spark, harness.output)) == []
    harness.deliver(reading(96, meter_id="B"))
    assert collect_sorted(alerts.read_silence_alerts(spark, harness.output)) == [
        ("A", at_minute(0), at_minute(90), None)
    ]
    harness.deliver(reading(120))
    assert collect_sorted(alerts.read_silence_alerts(spark, harness.output)) == [
        ("A", at_minute(0), at_minute(90), at_minute(120))
    ]


def test_sag_requires_neighbour_confirmation_and_expires_from_state(spark, tmp_path):
    harness = StreamJobHarness(
        spark,
        tmp_path,
        alerts.start_confirmed_sags,
        sites=sites(spark, A=1, B=1, elsewhere=2),
    )

    def collect_confirmed_ids():
        return collect_sorted(
            alerts.confirmed_sags_table(spark, harness.output).read(), "reading_id"
        )

    sag = {"voltage": 200.0}
    harness.deliver(
        reading(0, **sag), reading(1, **sag), reading(1, meter_id="elsewhere", **sag)
    )
    assert collect_confirmed_ids() == []
    harness.deliver(reading(6, meter_id="B", **sag))
    assert collect_confirmed_ids() == [(1,), (3,)]
    harness.deliver(reading(7, **sag), reading(60, **sag))
    assert collect_confirmed_ids() == [(1,), (3,), (4,)]
    assert collect_sorted(
        spark.read.parquet(f"{harness.output}/recent/version=2"), "reading_id"
    ) == [(5,)]


@pytest.mark.parametrize(("pause", "sizes"), [(20, [(2,)]), (20.001, [(1,), (1,)])])
def test_session_gap_limit_is_inclusive(spark, tmp_path, pause, sizes):
    harness = StreamJobHarness(spark, tmp_path, loads.start_high_load_sessions)
    harness.deliver(reading(0, active_pow=3000.0))
    harness.deliver(reading(pause, active_pow=5000.0), reading(100, active_pow=3000.0))
    assert (
        collect_sorted(loads.session_table(spark, harness.output).read(), "readings")
        == sizes
    )


def test_session_closes_with_microsecond_precision(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, loads.start_high_load_sessions)

    def make_high_load_reading(meter_id, time):
        return reading(
            0, meter_id=meter_id, ts=f"2025-08-30T{time}Z", active_pow=4000.0
        )

    harness.deliver(
        make_high_load_reading("A", "00:00:00.123456"),
        make_high_load_reading("open", "00:00:00.123457"),
    )
    harness.deliver(make_high_load_reading("B", "00:25:00.123456"))
    assert collect_sorted(
        loads.session_table(spark, harness.output).read(), "meter_id", "peak_power"
    ) == [("A", 4000.0)]


def test_deduplication_preserves_epoch_timestamp_and_negative_zero(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, intake.start_drop_resent)
    harness.deliver(reading(0, ts="1970-01-01T00:00:00Z", active_pow=-0.0))
    deduplicated_df = intake.distinct_readings_table(spark, harness.output).read()
    assert (
        str(collect_sorted(deduplicated_df, "ts", "active_pow"))
        == "[('1970-01-01T00:00:00Z', -0.0)]"
    )


@pytest.mark.parametrize(
    ("start_job", "state"),
    [
        (live.start_energy_counters, "counters"),
        (live.start_latest_state, "."),
        (live.start_fleet_load, "open_windows"),
        (alerts.start_silence_alerts, "last_heard"),
    ],
)
def test_single_meter_batch_writes_one_state_row_for_large_fleet(
    spark, tmp_path, start_job, state
):
    meter_id_col = F.explode(F.sequence(F.lit(1), F.lit(100_000)).cast("array<string>"))
    fleet_df = readings(spark, [reading(0)]).withColumn("meter_id", meter_id_col)
    fleet_df.withColumn("reading_id", -F.col("meter_id").cast("long")).write.parquet(
        str(tmp_path / "inbox")
    )
    harness = StreamJobHarness(spark, tmp_path, start_job)
    harness.catch_up()
    harness.deliver(reading(1, meter_id="7"))
    row_counts = [
        spark.read.parquet(f"{harness.output}/{state}/version={version}").count()
        for version in (0, 1)
    ]
    assert row_counts == [100_000, 1]
