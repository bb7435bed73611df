"""Replay stored readings through a streaming job for backfills or testing."""

import math
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridmetrics.analytics.readings import with_event_time
from gridmetrics.session import get_parallelism, new_work_folder, write_parquet
from gridmetrics.sources.folders import Folder

MIN_DELIVERIES_SETTING = "spark.gridmetrics.minDeliveries"

# Ordered replays use enough deliveries to keep each task's input rows, and its state, below this limit.
_ROWS_PER_TASK = 1_000_000
_MIN_DELIVERIES = 2
_SAMPLES_PER_DELIVERY = 1000
_IMMEDIATE_TRIGGER = "0 seconds"


class Replay:
    """Replay stored rows as numbered partitions (deliveries), moved into a stream's source directory one at a time.

    The job fully processes each delivery and advances its watermark before the next one arrives.
    Deliveries are copies of the input, so they include only ``columns``, if specified.
    """

    def __init__(
        self, df: DataFrame, delivery_number: Column, columns: Sequence[str] = ()
    ):
        spark = df.sparkSession
        work_folder = Folder(spark, new_work_folder(spark, "replay"))
        self.output = str(work_folder / "output")
        self._checkpoint = str(work_folder / "checkpoint")
        self._waiting = work_folder / "waiting"
        self._inbox = (work_folder / "inbox").create()
        staged_rows = df.select(
            *(columns or df.columns), delivery_number.cast("long").alias("delivery")
        )
        write_parquet(staged_rows, str(self._waiting), ["delivery"])
        reader = spark.readStream.schema(staged_rows.drop("delivery").schema)
        self._stream = reader.parquet(str(self._inbox), recursiveFileLookup=True)

    @classmethod
    def by_landing_day(cls, readings: DataFrame, *columns: str) -> "Replay":
        """Create one delivery per UTC date of ``landed_at``, reproducing the original late arrivals."""
        return cls(readings, F.unix_date(F.to_date("landed_at")), columns)

    @classmethod
    def by_arrival(cls, readings: DataFrame, *columns: str) -> "Replay":
        """Create similarly sized deliveries ordered by ``landed_at``."""
        return cls(readings, _balanced_delivery_number(readings, "landed_at"), columns)

    @classmethod
    def by_event_time(cls, readings: DataFrame, *columns: str) -> "Replay":
        """Create similarly sized deliveries ordered by event time, so no reading is late."""
        return cls(
            with_event_time(readings),
            _balanced_delivery_number(readings, "event_time"),
            columns,
        )

    @classmethod
    def split_at(
        cls, split_time: datetime, readings: DataFrame, *columns: str
    ) -> "Replay":
        """Create two deliveries: readings with an event time before ``split_time``, then all others."""
        return cls(
            with_event_time(readings),
            F.when(F.col("event_time") < split_time, 0).otherwise(1),
            columns,
        )

    def run(
        self,
        start_job: Callable[..., StreamingQuery],
        deliveries: int | None = None,
        after_each: Callable[[int], None] = lambda delivery_number: None,
        **job_kwargs: object,
    ) -> str:
        """Run a ``start_*`` job on the next ``deliveries`` (all by default), stop it, and return its output path.

        ``after_each`` is called with each delivery's number once it has been processed. Calling this method
        again restarts the job from its checkpoint.
        """
        query = start_job(
            self._stream,
            self.output,
            self._checkpoint,
            _IMMEDIATE_TRIGGER,
            **job_kwargs,
        )
        try:
            query.processAllAvailable()
            for delivery_number in sorted(
                map(int, self._waiting.partition_values("delivery"))
            )[:deliveries]:
                (self._waiting / f"delivery={delivery_number}").move_to(
                    self._inbox / str(delivery_number)
                )
                query.processAllAvailable()
                after_each(delivery_number)
        finally:
            query.stop()
        return self.output


def _balanced_delivery_number(readings: DataFrame, time_column: str) -> Column:
    """Return a delivery number that range-partitions the readings by ``time_column``.

    Any boundaries would be correct. Quantiles of ``landed_at`` are cheap to compute and balance the
    deliveries for both arrival time and event time.
    """
    spark = readings.sparkSession
    row_count = readings.count()
    min_deliveries = int(spark.conf.get(MIN_DELIVERIES_SETTING, str(_MIN_DELIVERIES)))
    num_deliveries = max(
        math.ceil(row_count / (_ROWS_PER_TASK * get_parallelism(spark))), min_deliveries
    )
    if num_deliveries == 1 or row_count == 0:
        return F.lit(0)

    sample = readings.sample(
        min(_SAMPLES_PER_DELIVERY * num_deliveries / row_count, 1.0), seed=0
    )
    probabilities = [index / num_deliveries for index in range(1, num_deliveries)]
    boundaries = sample.agg(
        F.percentile_approx(F.unix_micros("landed_at"), probabilities)
    ).first()[0]
    time_micros = F.unix_micros(time_column)
    delivery_number = F.when(time_micros.isNull(), 0)
    for index, boundary in enumerate(boundaries):
        delivery_number = delivery_number.when(time_micros < boundary, index)
    return delivery_number.otherwise(len(boundaries))
