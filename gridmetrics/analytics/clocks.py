"""Event time correction for readings from gateways whose clock reset to 2000-01-01.

A reset clock reports the uptime since the restart. A reading lands after it is taken, so its landing time minus the
uptime is an upper *bound* on the restart time. Promptly delivered files give bounds accurate to within seconds.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import with_event_time
from gridmetrics.functions.times import (
    DAY,
    bucket_start,
    micros_between,
    shift_timestamp,
)
from gridmetrics.operators.joins import lookup_join
from gridmetrics.session import materialize

CLOCK_ORIGIN = datetime(2000, 1, 1, tzinfo=timezone.utc)


def with_clock_repair(
    readings: DataFrame,
    tolerance: timedelta = timedelta(seconds=10),
    min_support: int = 3,
    max_delay: timedelta = DAY,
) -> DataFrame:
    """Add ``restarted_at``, ``repaired_time`` and ``confirmed``, which are null unless the event time is in 2000.

    A gateway's bound counts as a restart if no other bound falls within ``tolerance`` before it, and at least
    ``min_support`` distinct uptimes give bounds within ``tolerance`` after it. A reading uses the latest restart
    within ``max_delay`` before its own bound and is marked confirmed; otherwise it falls back to that bound.
    """
    timestamped = with_event_time(readings)
    has_clock_reset = F.coalesce(
        F.year("event_time") == CLOCK_ORIGIN.year, F.lit(False)
    )
    uptime_micros = micros_between(F.lit(CLOCK_ORIGIN), "event_time")
    reset_readings = materialize(
        timestamped.filter(has_clock_reset)
        .withColumn(
            "bound", F.timestamp_micros(F.unix_micros("landed_at") - uptime_micros)
        )
        .withColumn("bucket", bucket_start("bound", tolerance))
    )
    restarts = materialize(
        _find_latest_restarts(reset_readings, tolerance, min_support)
    )

    is_confirmed = F.coalesce(
        F.col("bound") <= shift_timestamp("restart", max_delay), F.lit(False)
    )
    restarted_at = F.when(is_confirmed, F.col("restart")).otherwise(F.col("bound"))
    repaired = lookup_join(
        reset_readings, restarts, ["gateway_id", "bucket"], spread_by="reading_id"
    ).select(
        *timestamped.columns,
        restarted_at.alias("restarted_at"),
        F.timestamp_micros(F.unix_micros(restarted_at) + uptime_micros).alias(
            "repaired_time"
        ),
        is_confirmed.alias("confirmed"),
    )
    return repaired.unionByName(
        timestamped.filter(~has_clock_reset), allowMissingColumns=True
    )


def _find_latest_restarts(
    reset_readings: DataFrame, tolerance: timedelta, min_support: int
) -> DataFrame:
    """Return, per gateway and ``bucket``, the latest ``restart`` at or before all bounds in the bucket.

    Buckets are ``tolerance`` wide, so only a bucket's first bound can be a restart, and its supporting bounds fall in
    that bucket or the next. Only the ``min_support`` uptimes with the earliest bounds are needed from each bucket.
    """
    bucket_window = Window.partitionBy("gateway_id", "bucket").orderBy(
        "bound", "event_time"
    )
    earliest_bounds = (
        reset_readings.groupBy("gateway_id", "bucket", "event_time")
        .agg(F.min("bound").alias("bound"))
        .withColumn("place", F.row_number().over(bucket_window))
        .filter(F.col("place") <= min_support)
        .groupBy("gateway_id", "bucket")
        .agg(F.collect_list(F.struct("bound", "event_time")).alias("leaders"))
    )
    gateway_window = Window.partitionBy("gateway_id").orderBy("bucket")
    candidate_bounds = F.concat("leaders", F.coalesce("next_leaders", "leaders"))
    supporting_bounds = F.filter(
        candidate_bounds,
        lambda row: row["bound"] <= shift_timestamp("first", tolerance),
    )
    starts_cluster = F.coalesce(
        shift_timestamp("previous", tolerance) < F.col("first"), F.lit(True)
    )
    restart = F.when(
        starts_cluster
        & (F.size(F.array_distinct(supporting_bounds["event_time"])) >= min_support),
        F.col("first"),
    )
    return (
        reset_readings.groupBy("gateway_id", "bucket")
        .agg(F.min("bound").alias("first"), F.max("bound").alias("last"))
        .join(earliest_bounds, ["gateway_id", "bucket"])
        .withColumns(
            {
                "previous": F.lag("last").over(gateway_window),
                "next_leaders": F.lead("leaders").over(gateway_window),
            }
        )
        .select(
            "gateway_id", "bucket", F.max(restart).over(gateway_window).alias("restart")
        )
    )
