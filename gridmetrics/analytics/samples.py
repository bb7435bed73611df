"""Transform raw device samples into meter readings. Non-finite sample values are treated as null."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmetrics.analytics.counters import with_running_counter
from gridmetrics.functions.electrical import power_factor
from gridmetrics.functions.labels import format_meter_label
from gridmetrics.functions.numeric import clamp, finite_or_null, round_half_up
from gridmetrics.functions.times import format_timestamp, from_epoch_seconds
from gridmetrics.session import stage_to_parquet

READING_DECIMALS = 3

_ROUNDED_MEASURES = (
    "voltage",
    "current_amp",
    "active_pow",
    "reactive_pow",
    "frequency",
    "power_fact",
)
# Duplicate messages are identical in every column, so ``copy`` is the tiebreaker.
_FEED_ORDER = ("epoch_seconds", "sample_id", "copy")


def derive_power(samples: DataFrame) -> DataFrame:
    """Add unrounded ``active_pow``, ``reactive_pow`` and ``power_fact``, and clamp negative current to 0.

    Negative current is sensor noise; power export is indicated by a negative ``load_factor`` instead.
    """
    cleaned_samples = samples.withColumns(
        {
            "voltage": finite_or_null("voltage"),
            "current_amp": clamp(finite_or_null("current_amp"), low=0.0),
            "frequency": finite_or_null("frequency"),
        }
    )
    apparent_power = F.col("voltage") * F.col("current_amp")
    active_power = apparent_power * finite_or_null("load_factor")
    return cleaned_samples.withColumns(
        {
            "active_pow": active_power,
            "reactive_pow": active_power * finite_or_null("reactive_ratio"),
            "power_fact": power_factor(active_power, apparent_power),
        }
    )


def normalize(samples: DataFrame) -> DataFrame:
    """Add all reading fields except the energy counter: meter ID, formatted timestamp and rounded measures."""
    return derive_power(samples).withColumns(
        {
            "meter_id": format_meter_label("meter_no"),
            "ts": format_timestamp(from_epoch_seconds("epoch_seconds")),
            **{
                measure: round_half_up(measure, READING_DECIMALS)
                for measure in _ROUNDED_MEASURES
            },
        }
    )


def to_readings(samples: DataFrame, saved_counters: DataFrame) -> DataFrame:
    """Convert samples with a meter number and valid timestamp to readings, resuming from ``saved_counters``."""
    is_valid = (
        F.col("meter_no").isNotNull() & from_epoch_seconds("epoch_seconds").isNotNull()
    )
    readings = normalize(_with_copy_numbers(samples).filter(is_valid)).select(
        "meter_id", "ts", *_ROUNDED_MEASURES, *_FEED_ORDER
    )
    return with_running_counter(
        readings, _FEED_ORDER, saved_counters
    ).withColumnRenamed("running_kwh", "total_energy_kwh")


def _with_copy_numbers(samples: DataFrame) -> DataFrame:
    """Add ``copy``, a hash of the Parquet file path and row index that is stable across reads."""
    try:
        metadata = samples.metadataColumn("_metadata")
        return samples.withColumn(
            "copy", F.xxhash64(metadata["file_path"], metadata["row_index"])
        )
    except AnalysisException:
        return _with_copy_numbers(stage_to_parquet(samples))


def get_closing_counters(readings: DataFrame) -> DataFrame:
    """Return each meter's final energy counter and its timestamp from the output of :func:`to_readings`."""
    return readings.groupBy("meter_id").agg(
        F.max_by("total_energy_kwh", F.struct(*_FEED_ORDER)).alias("total_energy_kwh"),
        from_epoch_seconds(F.max("epoch_seconds")).alias("as_of"),
    )
