"""The settlement ledger: each meter's daily consumption as first published, plus all later corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.analytics.consumption import daily_consumption
from gridmetrics.analytics.readings import (
    filter_valid_readings,
    filter_by_event_date,
    with_event_date,
)
from gridmetrics.functions.numeric import round_half_up
from gridmetrics.functions.times import DAY, start_of_day
from gridmetrics.operators.joins import lookup_join
from gridmetrics.session import stage_to_parquet
from gridmetrics.sources.versioned import AppendTable

_SCHEMA = "meter_id string, usage_date date, run_date date, revision int, used_kwh double, adjustment_kwh double"
_METER_DAY_KEYS = ["meter_id", "usage_date"]
_DECIMALS = 6


class Ledger:
    """An append-only ledger, versioned by each run's landing date, e.g. 20250830."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendTable(spark, path, _SCHEMA)

    def read(self) -> DataFrame:
        """Return all entries: ``used_kwh`` as of ``run_date``, with its 1-based ``revision`` and ``adjustment_kwh``."""
        return self._table.read()

    def settle(self, readings: DataFrame, before: date | None = None) -> list[date]:
        """Run settlement for each landing date after the last settled one, in order, and return those dates.

        A date is settled only once, so it must be complete; ``before`` is the first incomplete date. A run recomputes only
        the meter-days its readings can affect: their own day and the next, whose first delta may start from them.
        """
        valid_readings = with_event_date(
            filter_valid_readings(readings, "total_energy_kwh")
        ).withColumn("run_date", F.to_date("landed_at"))
        unsettled = (
            valid_readings
            if before is None
            else valid_readings.filter(F.col("landed_at") < start_of_day(before))
        )
        if settled_versions := self._table.versions():
            unsettled = unsettled.filter(
                F.col("landed_at")
                >= start_of_day(date.fromisoformat(str(settled_versions[-1])) + DAY)
            )

        # The previous day is also required, but only to compute the delta into the first affected day.
        offset = F.explode(F.lit([-1, 0, 1])).alias("offset")
        required_days = stage_to_parquet(
            unsettled.select("run_date", "meter_id", "event_date")
            .distinct()
            .select("*", offset)
            .groupBy(
                "run_date",
                "meter_id",
                F.date_add("event_date", "offset").alias("event_date"),
            )
            .agg((F.max("offset") >= 0).alias("may_change"))
        )
        dates_by_run = dict(
            required_days.groupBy("run_date")
            .agg(F.collect_set(F.unix_date("event_date")))
            .collect()
        )
        if dates_by_run:
            required_readings = filter_by_event_date(
                valid_readings,
                lambda day: F.unix_date(day).isin(set().union(*dates_by_run.values())),
            )
            columns = [
                "meter_id",
                "event_time",
                "reading_id",
                "total_energy_kwh",
                "run_date",
                "event_date",
            ]
            history = stage_to_parquet(
                required_readings.select(*columns), partition_by=["event_date"]
            )
            for run_date in sorted(dates_by_run):
                self._run(
                    run_date,
                    history,
                    required_days.filter(F.col("run_date") == run_date).drop(
                        "run_date"
                    ),
                    dates_by_run[run_date],
                )
        return sorted(dates_by_run)

    def _run(
        self,
        run_date: date,
        history: DataFrame,
        required_days: DataFrame,
        epoch_days: list[int],
    ) -> None:
        landed = history.filter(
            (F.col("run_date") <= run_date) & F.unix_date("event_date").isin(epoch_days)
        )
        readings = lookup_join(
            landed,
            required_days.drop("may_change"),
            ["meter_id", "event_date"],
            spread_by="reading_id",
        )
        affected_days = required_days.filter("may_change").withColumnRenamed(
            "event_date", "usage_date"
        )
        published = (
            self.read()
            .filter(F.unix_date("usage_date").isin(epoch_days))
            .groupBy(*_METER_DAY_KEYS)
            .agg(
                F.max("revision").alias("revisions"),
                F.max_by("used_kwh", "revision").alias("published_kwh"),
            )
        )
        entries = (
            daily_consumption(readings)
            .join(affected_days, _METER_DAY_KEYS, "semi")
            .withColumn("used_kwh", round_half_up("used_kwh", _DECIMALS))
            .join(published, _METER_DAY_KEYS, "left")
            .filter(~F.col("used_kwh").eqNullSafe(F.col("published_kwh")))
            .fillna(0, ["revisions", "published_kwh"])
            .withColumns(
                {
                    "run_date": F.lit(run_date),
                    "revision": F.col("revisions") + 1,
                    "adjustment_kwh": round_half_up(
                        F.col("used_kwh") - F.col("published_kwh"), _DECIMALS
                    ),
                }
            )
        )
        self._table.publish(entries, int(f"{run_date:%Y%m%d}"))
