"""Machine learning plans for load modeling and tamper detection."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmetrics.functions.times import DAY, LOCAL_OFFSET
from gridmetrics.models import (
    appliances,
    change_points,
    classifiers,
    load_shapes,
    seasonal,
)
from gridmetrics.models.holdout import is_held_out
from gridmetrics.plans.period import FIRST_DAY, LAST_DAY
from gridmetrics.sources.tables import Tables


def similar_load_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's five nearest neighbors by daily load profile."""
    return load_shapes.find_similar_meters(
        load_shapes.build_load_profiles(Tables(spark, data_dir).readings)
    )


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster meters into five segments by daily load profile."""
    return load_shapes.cluster_load_profiles(
        load_shapes.build_load_profiles(Tables(spark, data_dir).readings)
    )


def load_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each meter's history at the change points in its consumption level."""
    return change_points.detect_level_segments(Tables(spark, data_dir).readings)


def load_forecast_day_ahead(
    spark: SparkSession,
    data_dir: str,
    day: date = LAST_DAY,
    local_offset: timedelta = LOCAL_OFFSET,
) -> DataFrame:
    """Forecast each meter's hourly load for ``day`` from the preceding days, and return it with the actuals."""
    return seasonal.forecast_day(
        Tables(spark, data_dir).readings, day, local_offset=local_offset
    )


def missing_load_estimation(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
    local_offset: timedelta = LOCAL_OFFSET,
) -> DataFrame:
    """Impute long gaps in hourly load, masking the second-to-last day of holdout meters to measure the error."""
    holdout_mask = is_held_out() & (F.to_date("hour_start") == last_day - DAY)
    return seasonal.impute_hourly_load(
        Tables(spark, data_dir).readings,
        first_day,
        last_day,
        holdout_mask,
        local_offset=local_offset,
    )


def tamper_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the likelihood of tampering per meter and day with a model trained on analyst labels."""
    tables = Tables(spark, data_dir)
    return classifiers.predict_tamper_scores(tables.readings, tables.verdicts)


def site_class_inference(
    spark: SparkSession, data_dir: str, local_offset: timedelta = LOCAL_OFFSET
) -> DataFrame:
    """Predict each site's class from its load, to backfill and audit the meter register."""
    tables = Tables(spark, data_dir)
    return classifiers.predict_site_classes(tables.readings, tables.sites, local_offset)


def appliance_disaggregation(
    spark: SparkSession, data_dir: str, local_offset: timedelta = LOCAL_OFFSET
) -> DataFrame:
    """Disaggregate each meter's daily energy into base load, EV charging, heating, cooling and other load."""
    return appliances.disaggregate(
        Tables(spark, data_dir).readings, local_offset=local_offset
    )
