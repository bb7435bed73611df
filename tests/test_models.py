"""Test models against brute-force references and on held-out meters, and check for holdout leakage."""

import itertools
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import with_event_time
from gridmetrics.models import change_points, classifiers, load_shapes, seasonal
from gridmetrics.models.holdout import is_held_out
from gridmetrics.plans import learning, sql
from gridmetrics.sources.tables import Tables
from tests.builders import at_minute, make_df, reading, readings
from tests.compare import assert_same_frames, run_sql, to_arrow, collect_sorted

TARGET_DAY = date(2025, 9, 2)


@pytest.fixture(params=["small_tables", "medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def compute_expected_profiles(tables):
    means_sql = f"SELECT meter_id, hour(event_time) AS hour, avg(active_pow) AS power FROM {sql.POWER_READINGS} GROUP BY ALL"
    powers = (
        run_sql(means_sql, tables)
        .to_pandas()
        .pivot(index="meter_id", columns="hour", values="power")
        .dropna()
    )
    return powers.div(np.linalg.norm(powers, axis=1), axis=0).dropna()


def make_profiles_df(spark, points):
    return make_df(
        spark,
        [(f"{n:04}", list(p)) for n, p in enumerate(points)],
        "meter_id string, profile array<double>",
    )


def test_peers_are_the_most_similar_meters(spark, tables):
    profiles = compute_expected_profiles(tables)
    similarities = profiles @ profiles.T
    peers = (
        learning.similar_load_profiles(spark, tables).toPandas().sort_values("place")
    )
    assert set(peers.meter_id) == set(profiles.index)
    for meter, meter_peers in peers.groupby("meter_id"):
        assert list(meter_peers.similarity) == pytest.approx(
            list(similarities[meter].drop(meter).nlargest(5))
        )
        assert list(meter_peers.similarity) == pytest.approx(
            list(similarities[meter][meter_peers.peer_id])
        )


def test_clustering_assigns_each_meter_to_nearest_centroid(spark, tables):
    profiles = compute_expected_profiles(tables)
    result = (
        learning.load_shape_clusters(spark, tables)
        .toPandas()
        .set_index("meter_id")
        .sort_index()
    )
    centroids = profiles.groupby(result.segment).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert list(result.index) == list(profiles.index)
    assert list(centroids.index) == list(range(5))
    assert list(result.distance) == pytest.approx(distances.min(axis=1), abs=1e-9)


@pytest.mark.parametrize("seed", range(4))
def test_clustering_inertia_is_near_optimal(spark, seed):
    points = np.random.default_rng(seed).normal(size=(7, 24)) * (
        [1.0] * 2 + [0.01] * 22
    )

    def compute_inertia(labels):
        clusters = [points[np.equal(labels, label)] for label in set(labels)]
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    min_inertia = min(
        map(
            compute_inertia,
            itertools.product(*(range(min(n + 1, 5)) for n in range(len(points)))),
        )
    )
    result_df = load_shapes.cluster_load_profiles(make_profiles_df(spark, points))
    assert (
        sum(distance**2 for (distance,) in collect_sorted(result_df, "distance"))
        <= 1.25 * min_inertia
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    result_df = load_shapes.cluster_load_profiles(
        make_profiles_df(spark, np.eye(24)[[0] * 50 + [1, 1, 2]])
    )
    assert [
        size
        for (size,) in collect_sorted(result_df.groupBy("segment").count(), "count")
    ] == [1, 2, 50]
    assert set(collect_sorted(result_df, "segment", "distance")) == {
        (0, 0.0),
        (1, 0.0),
        (2, 0.0),
    }


def brute_force_split(levels, min_gain):
    def sse(values):
        return ((values - values.mean()) ** 2).sum()

    gains = {
        split: sse(levels) - sse(levels[:split]) - sse(levels[split:])
        for split in range(12, len(levels) - 11)
    }
    split = max(gains, key=gains.get, default=None)
    if split is None or gains[split] <= min_gain:
        return [len(levels)]
    return brute_force_split(levels[:split], min_gain) + brute_force_split(
        levels[split:], min_gain
    )


def test_change_points_match_brute_force(spark, tables):
    hourly_sql = f"SELECT meter_id, {sql.time_bucket(60)} AS hour, avg(active_pow) AS power FROM {sql.POWER_READINGS} GROUP BY ALL"
    expected = []
    for meter, series in (
        run_sql(f"{hourly_sql} ORDER BY ALL", tables).to_pandas().groupby("meter_id")
    ):
        levels = (
            series.power - series.groupby(series.hour.dt.hour).power.transform("mean")
        ).to_numpy()
        lengths = brute_force_split(levels, max(1, 0.15 * levels.var() * len(levels)))
        for start, end in itertools.pairwise([0, *itertools.accumulate(lengths)]):
            segment = series[start:end]
            expected.append(
                (
                    meter,
                    segment.hour.min(),
                    segment.hour.max(),
                    len(segment),
                    pytest.approx(segment.power.mean()),
                )
            )
    assert collect_sorted(learning.load_change_points(spark, tables)) == expected


def test_detects_level_shift_and_ignores_daily_seasonality(spark):
    rows = [
        reading(
            60 * hour,
            meter_id=meter,
            active_pow=5000.0 * (hour % 24 > 11) + shift * (hour >= 48),
        )
        for meter, shift in [("shifted", 300), ("steady", 0)]
        for hour in range(96)
    ]
    segments = collect_sorted(
        change_points.detect_level_segments(readings(spark, rows)),
        "meter_id",
        "first_hour",
    )
    assert segments == [
        ("shifted", at_minute(0)),
        ("shifted", at_minute(60 * 48)),
        ("steady", at_minute(0)),
    ]


def test_forecasts_cover_target_day_for_meters_with_enough_history(spark, tables):
    expected_sql = f"""
        WITH hourly AS (SELECT meter_id, {sql.time_bucket(60)} AS hour, avg(active_pow) AS power
                        FROM {sql.POWER_READINGS} GROUP BY ALL)
        SELECT meter_id, hour, baseline, power
        FROM (SELECT meter_id, avg(power) AS baseline,
                     unnest(range(DATE '{TARGET_DAY}', DATE '{TARGET_DAY}' + 1, INTERVAL 1 HOUR)) AS hour
              FROM hourly WHERE hourly.hour < DATE '{TARGET_DAY}' GROUP BY meter_id HAVING count(*) >= 24)
        LEFT JOIN hourly USING (meter_id, hour) ORDER BY ALL"""
    result = to_arrow(
        learning.load_forecast_day_ahead(spark, tables).orderBy(
            "meter_id", "hour_start"
        )
    ).to_pandas()
    assert np.isfinite(result.pop("forecast_power")).all()
    pd.testing.assert_frame_equal(
        result,
        run_sql(expected_sql, tables).to_pandas().set_axis(result.columns, axis=1),
    )


def test_forecasts_beat_the_flat_baseline(spark, medium_tables):
    result = learning.load_forecast_day_ahead(spark, medium_tables).toPandas().dropna()
    mae = (
        result[["forecast_power", "baseline_power"]]
        .sub(result.actual_power, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_power <= 0.7 * mae.baseline_power


def triple_power_where(df, condition):
    """Return the readings with active power tripled where ``condition`` is true."""
    return with_event_time(df).withColumn(
        "active_pow", F.col("active_pow") * F.when(condition, 3).otherwise(1)
    )


def test_target_day_does_not_leak_into_forecasts(spark, awkward_tables):
    readings_df = Tables(spark, awkward_tables).readings
    perturbed_df = triple_power_where(
        readings_df, F.to_date("event_time") >= TARGET_DAY
    )
    assert_same_frames(
        *(
            seasonal.forecast_day(df, TARGET_DAY).drop("actual_power")
            for df in (readings_df, perturbed_df)
        )
    )


def test_imputation_beats_meter_mean_on_held_out_hours(spark, medium_tables):
    result = learning.missing_load_estimation(spark, medium_tables).toPandas()
    assert set(result.groupby("meter_id").size()) == {96}
    assert np.isfinite(result.filled_power).all()

    observed = result[~result.hidden].dropna()
    held_out = result[result.hidden].dropna()
    means = held_out.meter_id.map(observed.groupby("meter_id").measured_power.mean())
    mae = [
        (estimate - held_out.measured_power).abs().mean()
        for estimate in (held_out.filled_power, means)
    ]
    assert (observed.filled_power == observed.measured_power).all()
    assert mae[0] <= 0.75 * mae[1]


def test_held_out_hours_do_not_leak_into_imputation(spark, awkward_tables):
    def is_masked(time_col):
        return is_held_out() & (F.to_date(time_col) == TARGET_DAY)

    def impute(df):
        return seasonal.impute_hourly_load(
            df, at_minute(0).date(), TARGET_DAY, is_masked("hour_start")
        ).drop("measured_power")

    readings_df = Tables(spark, awkward_tables).readings
    assert_same_frames(
        impute(readings_df),
        impute(triple_power_where(readings_df, is_masked("event_time"))),
    )


def test_tamper_scores_meet_auc_threshold_on_held_out_meters(spark, large_tables):
    labelled_sql = """
        SELECT tampered, score FROM scores JOIN tamper_reviews USING (meter_id)
        WHERE reviewed_day = event_date AND held_out AND tampered IS NOT NULL"""
    days = run_sql(
        labelled_sql,
        large_tables,
        scores=to_arrow(learning.tamper_scores(spark, large_tables)),
    ).to_pandas()
    concordance = np.sign(
        np.subtract.outer(
            days.score[days.tampered].to_numpy(), days.score[~days.tampered].to_numpy()
        )
    )
    assert (concordance.mean() + 1) / 2 >= 0.8


def test_every_meter_day_gets_a_score(spark, tables):
    days = run_sql(
        f"SELECT DISTINCT meter_id, event_time::DATE FROM {sql.METERED_READINGS} ORDER BY ALL",
        tables,
    ).to_pylist()
    scores = collect_sorted(
        learning.tamper_scores(spark, tables), "meter_id", "event_date", "score"
    )
    assert [row[:2] for row in scores] == [tuple(day.values()) for day in days]
    assert all(0 <= score <= 1 for *_, score in scores)


def test_held_out_labels_do_not_leak_into_tamper_scores(spark, medium_tables):
    tables = Tables(spark, medium_tables)
    flipped_df = tables.verdicts.withColumn(
        "tampered", F.col("tampered") != is_held_out()
    )
    assert_same_frames(
        *(
            classifiers.predict_tamper_scores(tables.readings, df)
            for df in (tables.verdicts, flipped_df)
        )
    )


def test_site_classifier_meets_accuracy_threshold_on_held_out_meters(
    spark, large_tables
):
    result = (
        learning.site_class_inference(spark, large_tables)
        .where("held_out AND site_class IS NOT NULL")
        .toPandas()
    )
    assert (result.predicted_class == result.site_class).mean() >= 0.9


def test_held_out_labels_do_not_leak_into_site_classifier(spark, awkward_tables):
    tables = Tables(spark, awkward_tables)
    relabelled_df = tables.sites.withColumn(
        "site_class", F.when(is_held_out(), "castle").otherwise(F.col("site_class"))
    )
    results = [
        classifiers.predict_site_classes(tables.readings, df)
        for df in (tables.sites, relabelled_df)
    ]
    assert_same_frames(*(result_df.drop("site_class") for result_df in results))


@pytest.mark.parametrize("only_class", ["home", None])
def test_site_classifier_predicts_constant_for_single_class_or_null_labels(
    spark, awkward_tables, only_class
):
    readings_df = readings(
        spark,
        [
            reading(0, meter_id="MTR-00003"),
            reading(0, meter_id="MTR-00004", active_pow=math.nan),
        ],
    )
    sites_df = Tables(spark, awkward_tables).sites.withColumn(
        "site_class", F.lit(only_class).cast("string")
    )
    assert collect_sorted(
        classifiers.predict_site_classes(readings_df, sites_df), "predicted_class"
    ) == [(only_class,)]
