"""Faults in the readings themselves: broken lines, unknown meters and impossible values."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import MAX_DELIVERY_DELAY, with_event_time
from gridmetrics.functions.electrical import PLAUSIBLE_RANGES, is_plausible
from gridmetrics.functions.labels import repair_label
from gridmetrics.functions.numeric import finite_or_null, parse_number
from gridmetrics.functions.times import parse_timestamp, shift_timestamp
from gridmetrics.operators.joins import lookup_join
from gridmetrics.schemas import CSV_DIALECT, FIELDS, MEASURES
from gridmetrics.session import repartition_by_row_count

# Measures whose plausible range is a law of physics, and not a matter of supply quality.
_HARD_LIMIT_MEASURES = ("current_amp", "power_fact", "total_energy_kwh")


def extract_data_lines(uploads: DataFrame, *columns: str) -> DataFrame:
    """``upload_id``, ``line_no``, ``line_text`` and ``columns`` of each non-blank line after an upload's header."""
    blank_lines_first = F.regexp_count(
        F.regexp_extract("csv_text", r"^\s*", 0), F.lit("\n")
    )
    lines = F.posexplode(F.split("csv_text", r"\r?\n")).alias("at", "line_text")
    return (
        uploads.withColumn("header_at", blank_lines_first)
        .select("upload_id", "header_at", lines, *columns)
        .filter((F.col("at") > F.col("header_at")) & F.col("line_text").rlike(r"\S"))
        .select("upload_id", (F.col("at") + 1).alias("line_no"), "line_text", *columns)
    )


def data_line_count() -> Column:
    """The number of an upload's non-blank lines after its header."""
    return F.greatest(F.regexp_count("csv_text", F.lit(r"\S[^\n]*")) - 1, F.lit(0))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the nine typed fields of ``line_text`` and ``reason``: its first fault, or null if it is sound."""
    # Every field is text here, so the parser fills the spare column only for a wrong field count.
    layout = ", ".join(f"{name} string" for name in (*FIELDS, "misshapen"))
    options = {**CSV_DIALECT, "columnNameOfCorruptRecord": "misshapen"}
    text = {name: F.col(f"text.{name}") for name in FIELDS}
    numbers = {name: parse_number(text[name]) for name in MEASURES}
    reason = (
        F.when(F.col("text.misshapen").isNotNull(), "field_count")
        .when(reduce(or_, map(F.isnull, text.values())), "missing_value")
        .when(parse_timestamp("ts").isNull(), "bad_timestamp")
        .when(
            reduce(or_, (finite_or_null(name).isNull() for name in MEASURES)),
            "bad_number",
        )
        .when(
            reduce(or_, (~is_plausible(name) for name in _HARD_LIMIT_MEASURES)),
            "out_of_range",
        )
    )
    return (
        lines.withColumn("text", F.from_csv("line_text", layout, options))
        .withColumns(text | numbers)
        .withColumn("reason", reason)
        .drop("text")
    )


def build_daily_scorecard(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """Per gateway and landing day, how many readings have each kind of fault."""
    unlabelled = F.coalesce("meter_id", F.lit("")) == ""
    faults = {
        "no_meter": unlabelled,
        "unknown_meter": ~unlabelled & F.col("registered").isNull(),
        "no_time": F.col("event_time").isNull(),
        "missing_measure": reduce(
            or_, (finite_or_null(name).isNull() for name in MEASURES)
        ),
        "out_of_range": reduce(or_, (~is_plausible(name) for name in PLAUSIBLE_RANGES)),
    }
    register = sites.select("meter_id", F.lit(True).alias("registered"))
    # Row faults become flags first, so a register too large to broadcast shuffles only narrow rows.
    flags = [
        fault.alias(name) for name, fault in faults.items() if name != "unknown_meter"
    ]
    flagged = with_event_time(readings).select(
        "reading_id",
        "meter_id",
        "gateway_id",
        F.to_date("landed_at").alias("landed_date"),
        *flags,
    )
    return (
        lookup_join(flagged, register, ["meter_id"], "left", spread_by="reading_id")
        .withColumn("unknown_meter", faults["unknown_meter"])
        .groupBy("gateway_id", "landed_date")
        .agg(
            F.count("*").alias("readings"),
            *(F.count_if(name).alias(name) for name in faults),
        )
    )


def find_unregistered_labels(readings: DataFrame, sites: DataFrame) -> DataFrame:
    """The labels that the register lacks, each with its repair and whether that one is registered."""
    known = sites.select(
        F.col("meter_id").alias("repaired_id"), F.lit(True).alias("registered")
    )
    return (
        readings.filter(F.col("meter_id").isNotNull())
        .groupBy("meter_id")
        .agg(F.count("*").alias("readings"))
        .join(sites, "meter_id", "left_anti")
        .withColumn("repair", repair_label("meter_id"))
        # Labels beyond repair look themselves up, in vain, so that they do not all meet at a null key.
        .withColumn("repaired_id", F.coalesce("repair", "meter_id"))
        .join(known, "repaired_id", "left")
        .select(
            "meter_id",
            "readings",
            F.col("repair").alias("repaired_id"),
            F.col("registered").isNotNull().alias("registered"),
        )
    )


def with_quarantine_reason(
    readings: DataFrame, clock_tolerance: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Add ``event_time`` and ``reason``: 'no_meter', 'no_time', 'future' or 'stale', or null for a usable reading."""
    time = F.col("event_time")
    return with_event_time(readings).withColumn(
        "reason",
        F.when(repair_label("meter_id").isNull(), "no_meter")
        .when(time.isNull(), "no_time")
        .when(time > shift_timestamp("landed_at", clock_tolerance), "future")
        .when(time < shift_timestamp("landed_at", -MAX_DELIVERY_DELAY), "stale"),
    )


def clean_readings(usable: DataFrame, count: int | None = None) -> DataFrame:
    """Each distinct reading once, with its mended label and number of ``copies``; impossible values are then null.

    A rough ``count`` of the rows spares counting them. It decides only how the work is divided.
    """
    # Measures are taken from the first copy because, as a key, -0.0 would become 0.0.
    kept = {name: finite_or_null(name) for name in MEASURES}
    kept |= {name: F.when(is_plausible(name), F.col(name)) for name in PLAUSIBLE_RANGES}
    originals = [F.col(name).alias(f"original_{name}") for name in MEASURES]
    labelled = usable.select(
        "reading_id",
        repair_label("meter_id").alias("meter_id"),
        "event_time",
        *MEASURES,
    )
    hashed = labelled.withColumn(
        "digest", F.xxhash64("meter_id", "event_time", *MEASURES)
    )
    # Nearly every row is a group, so combining rows before the shuffle would only hold a whole split in memory.
    return (
        repartition_by_row_count(
            hashed, usable.count() if count is None else count, ["digest"]
        )
        .groupBy("digest", "meter_id", "event_time", *originals)
        .agg(
            F.min("reading_id").alias("reading_id"),
            *(
                F.min_by(value, "reading_id").alias(name)
                for name, value in kept.items()
            ),
            F.count("*").alias("copies"),
        )
        .select("reading_id", "meter_id", "event_time", *MEASURES, "copies")
    )
