"""Tampering and site class classifiers trained on labelled meters. Features are derived only from readings."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import compute_interval_means, filter_valid_readings
from gridmetrics.functions.electrical import WATT_SECONDS_PER_KWH, is_plausible
from gridmetrics.functions.numeric import clamp, finite_or_null, is_finite
from gridmetrics.functions.times import HOUR, LOCAL_OFFSET, to_local_time
from gridmetrics.models.holdout import is_held_out
from gridmetrics.session import materialize

# Below this mean power, in watts, the register delta is too small for a meaningful comparison.
_MIN_COMPARABLE_WATTS = 50.0
_MAX_CLASSES = 1000
_HOURS_PER_BAND = 2


def predict_tamper_scores(readings: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Predict, per meter and UTC day, the probability that an analyst would label it as tampered."""
    daily_features = materialize(
        _build_tamper_features(readings).withColumn("held_out", is_held_out())
    )
    label_counts = (
        verdicts.filter(F.col("tampered").isNotNull() & ~is_held_out())
        .groupBy(
            "meter_id",
            F.col("reviewed_day").alias("event_date"),
            F.col("tampered").cast("double").alias("label"),
        )
        .agg(F.count("*").alias("votes"))
    )
    training = materialize(
        daily_features.join(label_counts, ["meter_id", "event_date"])
    )
    if training.select("label").distinct().count() == 2:
        model = LogisticRegression(weightCol="votes", regParam=0.01).fit(training)
        scored = model.transform(daily_features).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        # Training requires both classes, so fall back to the largest feature value as the score.
        scored = daily_features.withColumn(
            "score", F.array_max(vector_to_array("features"))
        )
    return scored.select(
        "meter_id", "event_date", "held_out", F.round("score", 6).alias("score")
    )


def _build_tamper_features(readings: DataFrame) -> DataFrame:
    """Build tampering indicators per meter and day, each ranging from 0 (absent or unknown) to 1.

    A slowed register increases less than the power implies. A bypassed power circuit reports less active power
    than voltage and current imply, giving a low power factor in absolute terms and against the meter's best day.
    """
    is_importing = (
        is_plausible("voltage")
        & (finite_or_null("current_amp") > 0)
        & (finite_or_null("active_pow") > 0)
    )
    measures = {
        "drawn": clamp(finite_or_null("active_pow"), low=0.0),
        "active": F.when(is_importing, F.col("active_pow")),
        "apparent": F.when(is_importing, F.col("voltage") * F.col("current_amp")),
        "register": finite_or_null("total_energy_kwh"),
        "register_second": F.when(
            is_finite("total_energy_kwh"), F.unix_seconds("event_time")
        ),
    }
    meter_window = Window.partitionBy("meter_id").orderBy("interval_start")

    def delta(name: str) -> Column:
        return F.col(name) - F.lag(name).over(meter_window)

    import_watts = F.col("drawn") - delta("drawn") / 2
    register_watts = F.try_divide(
        delta("register") * WATT_SECONDS_PER_KWH, delta("register_second")
    )
    power_factor = F.col("factor")
    indicators = [
        1 - F.col("counted_share"),
        1 - power_factor,
        F.max(power_factor).over(Window.partitionBy("meter_id")) - power_factor,
    ]
    return (
        compute_interval_means(filter_valid_readings(readings), HOUR, measures)
        .withColumn(
            "counted_share",
            F.when(
                (import_watts >= _MIN_COMPARABLE_WATTS) & (register_watts >= 0),
                register_watts / import_watts,
            ),
        )
        .groupBy("meter_id", F.to_date("interval_start").alias("event_date"))
        .agg(
            F.median("counted_share").alias("counted_share"),
            F.try_divide(F.sum("active"), F.sum("apparent")).alias("factor"),
        )
        .select(
            "meter_id",
            "event_date",
            _features(
                [clamp(finite_or_null(indicator), 0.0, 1.0) for indicator in indicators]
            ),
        )
    )


def predict_site_classes(
    readings: DataFrame, sites: DataFrame, local_offset: timedelta = LOCAL_OFFSET
) -> DataFrame:
    """Predict the site class from the load shape for every registered meter that reports power."""
    meter_features = materialize(
        _build_shape_features(readings, local_offset)
        .join(sites.select("meter_id", "site_class"), "meter_id")
        .withColumn("held_out", is_held_out())
    )
    labelled = meter_features.filter(
        F.col("site_class").isNotNull() & ~F.col("held_out")
    )
    class_names = sorted(
        row.site_class
        for row in labelled.select("site_class")
        .distinct()
        .limit(_MAX_CLASSES + 1)
        .collect()
    )
    if len(class_names) > _MAX_CLASSES:
        raise ValueError(
            f"the register has over {_MAX_CLASSES} site classes, which is too many to tell apart by load"
        )
    classes = F.lit(class_names).cast("array<string>")
    if len(class_names) > 1:
        training = labelled.withColumn(
            "label", F.array_position(classes, F.col("site_class")) - 1
        )
        predictions = (
            LogisticRegression(family="multinomial", regParam=0.02, maxIter=30)
            .fit(training)
            .transform(meter_features)
        )
    else:
        predictions = meter_features.withColumn("prediction", F.lit(0))
    predicted_class = F.get(classes, F.col("prediction").cast("int"))
    return predictions.select(
        "meter_id", "site_class", "held_out", predicted_class.alias("predicted_class")
    )


def _build_shape_features(readings: DataFrame, local_offset: timedelta) -> DataFrame:
    """Build per-meter features: mean import, export frequency, and import per local time band relative to the mean."""
    import_watts = F.greatest("active_pow", F.lit(0.0))
    bands = range(24 // _HOURS_PER_BAND)
    # The square root stabilizes variance across high and low bands; a band without readings is treated as average.
    band_features = [
        F.sqrt(F.try_divide(F.try_element_at("bands", F.lit(band)), "size")) - 1
        for band in bands
    ]
    local_hour = F.hour(to_local_time("event_time", local_offset))
    return (
        filter_valid_readings(readings, "active_pow")
        .groupBy("meter_id", (local_hour / _HOURS_PER_BAND).cast("int").alias("band"))
        .agg(
            F.avg(import_watts).alias("drawn"),
            F.avg((F.col("active_pow") < 0).cast("int")).alias("exporting"),
        )
        .groupBy("meter_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "drawn"))).alias(
                "bands"
            ),
            F.avg("drawn").alias("size"),
            F.avg("exporting").alias("exporting"),
        )
        .select(
            "meter_id", _features([F.log1p("size"), F.col("exporting"), *band_features])
        )
    )


def _features(values: list[Column]) -> Column:
    """Assemble a feature vector, replacing null and non-finite values with 0."""
    return array_to_vector(
        F.array(*(F.coalesce(finite_or_null(value), F.lit(0.0)) for value in values))
    ).alias("features")
