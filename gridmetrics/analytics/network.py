"""Analytics that combine meter readings with the supply network topology."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.analytics.availability import area_outages
from gridmetrics.analytics.readings import (
    compute_half_hour_demand,
    compute_interval_means,
    filter_valid_readings,
    get_meter_node_mapping,
)
from gridmetrics.functions.electrical import is_plausible, is_sag
from gridmetrics.functions.times import DAY, HALF_HOUR, bucket_start
from gridmetrics.operators.hierarchy import Hierarchy, find_roots
from gridmetrics.operators.joins import lookup_join
from gridmetrics.session import materialize, stage_to_parquet

# A voltage series with a smaller range is treated as constant, so its correlation is undefined.
_MIN_VOLTAGE_SPREAD = 0.001


def trace_sources(sites: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each meter's source and hop count, or a failure status: 'unplaced', 'orphan' or 'loop'."""
    meters = sites.select("meter_id", "node_id")
    return lookup_join(
        meters, find_roots(nodes), ["node_id"], "left", spread_by="meter_id"
    ).select(
        "meter_id",
        F.coalesce("status", F.lit("unplaced")).alias("status"),
        F.col("root_id").alias("source_id"),
        F.col("depth").alias("hops"),
    )


def compute_reliability_indices(
    readings: DataFrame, sites: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Compute the standard reliability indices for each source's supply area over the entire input.

    ``saidi`` is outage minutes per customer, ``saifi`` is interruptions per customer, and ``caidi`` is
    minutes per interruption. An interruption occurs when all meters on a node stop reporting.
    """
    outages = area_outages(readings, sites)
    outage_totals = outages.groupBy("node_id").agg(
        F.count("*").alias("outages"), F.sum("customer_minutes").alias("minutes")
    )
    customers = F.sum("count")
    customer_minutes = F.sum("minutes")
    interruptions = F.sum(F.col("count") * F.col("outages"))
    return (
        get_meter_node_mapping(sites)
        .groupBy("node_id")
        .count()
        .join(find_roots(nodes).filter(F.col("status") == "ok"), "node_id")
        .join(outage_totals, "node_id", "left")
        .fillna(0, ["outages", "minutes"])
        .groupBy(F.col("root_id").alias("source_id"))
        .agg(
            customers.alias("meters"),
            F.sum("outages").alias("outages"),
            (customer_minutes / customers).alias("saidi"),
            (interruptions / customers).alias("saifi"),
            F.try_divide(customer_minutes, interruptions).alias("caidi"),
        )
    )


def roll_up_load(readings: DataFrame, sites: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each node's daily peak and mean load from the meters on it and its descendants.

    Loads are pivoted to one row per node and day, with a column per half hour, before the rollup.
    """
    slot_cols = [f"kw_{slot}" for slot in range(DAY // HALF_HOUR)]
    demand_date = F.to_date("interval_start").alias("demand_date")
    slot = (F.hour("interval_start") * 2 + F.minute("interval_start") / 30).cast("int")
    # Each meter belongs to one node, so flagging one row per meter and day makes the distinct count additive.
    is_first_of_day = (
        F.row_number().over(
            Window.partitionBy("meter_id", demand_date).orderBy("interval_start")
        )
        == 1
    )
    direct_load = (
        compute_half_hour_demand(readings)
        .repartition("meter_id")
        .withColumns({"slot": slot, "first_of_day": is_first_of_day})
        .join(get_meter_node_mapping(sites), "meter_id")
        .groupBy("node_id", demand_date)
        .agg(
            F.count_if("first_of_day").alias("meters"),
            *(
                F.expr(f"sum(demand_kw) FILTER (WHERE slot = {index})").alias(name)
                for index, name in enumerate(slot_cols)
            ),
        )
    )
    loads = F.col("loads")
    mean_load = F.aggregate(
        loads, F.lit(0.0), lambda total, load: total + load
    ) / F.size(loads)
    return (
        Hierarchy(nodes)
        .add_up(direct_load, ["demand_date"])
        .withColumn("loads", F.array_compact(F.array(*slot_cols)))
        .select(
            "node_id",
            "demand_date",
            "meters",
            F.array_max(loads).alias("peak_kw"),
            mean_load.alias("mean_kw"),
        )
    )


def locate_sag_origins(
    readings: DataFrame, sites: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Find the lowest common ancestor of the meters with voltage sags, per source and half hour."""
    network = Hierarchy(nodes)
    group_keys = ["source_id", "interval_start"]
    sources = (
        network.roots()
        .filter(F.col("status") == "ok")
        .withColumnRenamed("root_id", "source_id")
    )
    node_sags = stage_to_parquet(
        filter_valid_readings(readings.filter(is_sag()))
        .select(
            "meter_id", bucket_start("event_time", HALF_HOUR).alias("interval_start")
        )
        .distinct()
        .join(get_meter_node_mapping(sites), "meter_id")
        .groupBy("node_id", "interval_start")
        .agg(F.count("*").alias("meters"))
        .join(sources, "node_id")
    )
    origins = network.meeting_points(node_sags, group_keys).toDF(
        *group_keys, "origin_id", "origin_depth"
    )
    return (
        node_sags.groupBy(*group_keys)
        .agg(F.sum("meters").alias("meters"), F.count("*").alias("nodes"))
        .join(origins, group_keys)
    )


def check_meter_mapping(
    readings: DataFrame,
    sites: DataFrame,
    min_half_hours: int = 24,
    min_correlation: float = 0.6,
) -> DataFrame:
    """Correlate each meter's voltage with the mean of the other meters registered on its node.

    The leave-one-out mean is derived from the node total minus the meter's voltage, avoiding a pairwise join.
    """
    valid_readings = filter_valid_readings(readings.filter(is_plausible("voltage")))
    meter_voltages = materialize(
        compute_interval_means(valid_readings, HALF_HOUR, {"own": "voltage"}).join(
            get_meter_node_mapping(sites), "meter_id"
        )
    )
    node_totals = materialize(
        meter_voltages.groupBy("node_id", "interval_start")
        .agg(F.sum("own").alias("total"), F.count("*").alias("meters"))
        .filter(F.col("meters") > 1)
    )

    def stddev_or_null(column: str) -> Column:
        return F.when(
            F.max(column) - F.min(column) >= _MIN_VOLTAGE_SPREAD, F.stddev_pop(column)
        )

    return (
        lookup_join(
            meter_voltages,
            node_totals,
            ["node_id", "interval_start"],
            spread_by="meter_id",
        )
        .withColumn("others", (F.col("total") - F.col("own")) / (F.col("meters") - 1))
        .groupBy("meter_id", "node_id")
        .agg(
            F.count("*").alias("half_hours"),
            F.try_divide(
                F.covar_pop("own", "others"),
                stddev_or_null("own") * stddev_or_null("others"),
            ).alias("correlation"),
        )
        .filter(F.col("half_hours") >= min_half_hours)
        .withColumn(
            "suspect", F.coalesce(F.col("correlation") < min_correlation, F.lit(False))
        )
    )
