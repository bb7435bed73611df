"""Infer meter connectivity from voltage correlation and flag mismatches with the site registry.

Meters on the same phase of a transformer see the same voltage fluctuations. Strongly correlated nearest
neighbours form the initial groups, and correlated groups are merged until convergence, so a phase may have
any number of meters. The registry is mostly correct, so each group's transformer is assigned by majority
vote. Its upstream feeder is then looked up in the network hierarchy.

Fixed-size sketches generate candidates for each meter or group. Exact correlations are then computed over the full history.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridmetrics.analytics.readings import compute_interval_means, filter_valid_readings
from gridmetrics.functions.electrical import SAG_VOLTAGE, SWELL_VOLTAGE, is_plausible
from gridmetrics.functions.numeric import l2_norm
from gridmetrics.functions.times import DAY, HALF_HOUR, to_micros
from gridmetrics.operators.hierarchy import connected_components, find_roots
from gridmetrics.operators.joins import lookup_join
from gridmetrics.operators.neighbours import nearest_neighbours
from gridmetrics.session import materialize, stage_to_parquet

_SKETCH_SIZE = 192
_NUM_CANDIDATES = 8
_NUM_NEIGHBOURS = 5


def recover_topology(
    readings: DataFrame,
    sites: DataFrame,
    nodes: DataFrame,
    min_correlation: float = 0.7,
    min_half_hours: int = 48,
) -> DataFrame:
    """Infer the transformer, phase and feeder, returning one row per meter with enough voltage history.

    ``group_id`` is the smallest meter ID in the voltage group and ``group_size`` is its meter count. ``node_id``
    is the registered transformer of more than half, and at least two, of the group's validly registered
    meters; ``support`` is their vote share. ``phase`` ranks a transformer's groups by descending size, and
    ``feeder_id`` is its upstream feeder. ``action`` compares ``node_id`` with ``registered_node_id``:
    'confirm', 'move', 'place' if the registry has no valid node, or 'inspect' if there is no majority.
    """
    residuals = materialize(compute_voltage_residuals(readings))
    sketches = materialize(build_voltage_sketches(residuals, min_half_hours))
    candidates = nearest_neighbours(
        sketches, _NUM_CANDIDATES, sure_above=min_correlation
    )
    links = _rank_candidates(candidates, residuals, sketches).filter(
        (F.col("half_hours") >= min_half_hours)
        & (F.col("correlation") >= min_correlation)
    )
    singleton_groups = sketches.select(F.col("item").alias("meter_id"), "item")
    groups = _merge_groups(
        singleton_groups,
        residuals,
        connected_components(_filter_trusted_links(links)),
        min_correlation,
        min_half_hours,
    )
    registered = lookup_join(
        sites.select("meter_id", "node_id"),
        nodes.select("node_id", F.col("node_id").alias("valid_node_id")),
        ["node_id"],
        "left",
        spread_by="meter_id",
    ).withColumnRenamed("node_id", "registered_node_id")
    meters = materialize(groups.join(registered, "meter_id", "left"))

    assignments = lookup_join(
        materialize(_assign_by_majority_vote(meters)),
        _find_nearest_feeders(nodes),
        ["node_id"],
        "left",
        spread_by="group_id",
    )
    action = (
        F.when(F.col("node_id").isNull(), "inspect")
        .when(F.col("valid_node_id").isNull(), "place")
        .when(F.col("valid_node_id") == F.col("node_id"), "confirm")
        .otherwise("move")
    )
    return lookup_join(meters, assignments, ["group_id"], spread_by="meter_id").select(
        "meter_id",
        "group_id",
        "group_size",
        "registered_node_id",
        "node_id",
        "phase",
        "feeder_id",
        "support",
        action.alias("action"),
    )


def compute_voltage_residuals(readings: DataFrame) -> DataFrame:
    """Regress each meter's voltage on its current and return the residuals per meter (``item``) and epoch ``day``.

    ``swings`` holds one residual per half hour of the day, or null where the meter did not report.
    """
    usable = readings.filter(
        F.col("voltage").between(SAG_VOLTAGE, SWELL_VOLTAGE)
        & is_plausible("current_amp")
    )
    meter_window = Window.partitionBy("meter_id")
    slots_per_day = DAY // HALF_HOUR
    centred_volts, centred_amps = (
        F.col(name) - F.avg(name).over(meter_window) for name in ("volts", "amps")
    )
    slope = F.try_divide(
        F.covar_pop("volts", "amps").over(meter_window),
        F.var_pop("amps").over(meter_window),
    )
    slot = F.pmod(
        F.unix_micros("interval_start") / to_micros(HALF_HOUR), F.lit(slots_per_day)
    ).cast("int")
    return (
        compute_interval_means(
            filter_valid_readings(usable),
            HALF_HOUR,
            {"volts": "voltage", "amps": "current_amp"},
        )
        .withColumn(
            "swing", centred_volts - F.coalesce(slope * centred_amps, F.lit(0.0))
        )
        .groupBy(
            F.col("meter_id").alias("item"),
            F.unix_date(F.to_date("interval_start")).alias("day"),
        )
        .agg(
            F.map_from_entries(F.collect_list(F.struct(slot, "swing"))).alias(
                "by_place"
            )
        )
        .select("item", "day", _map_to_dense_array(slots_per_day).alias("swings"))
    )


def build_voltage_sketches(residuals: DataFrame, min_half_hours: int) -> DataFrame:
    """Return each meter's residual L2 norm (``length``) and a unit ``vector`` for estimating cosine similarity.

    The vector is a count sketch: each half hour is added to one bucket with a sign hashed from its time.
    Patterns shared by different half hours, such as daily seasonality, therefore cancel out instead of accumulating.
    """
    half_hour = F.col("day").cast("long") * (DAY // HALF_HOUR) + F.col("slot")
    signed_residual = F.when(F.xxhash64(half_hour) < 0, -F.col("swing")).otherwise(
        F.col("swing")
    )
    vector = F.transform(
        _map_to_dense_array(_SKETCH_SIZE),
        lambda value: F.coalesce(value / F.col("scale"), F.lit(0.0)),
    )
    return (
        residuals.repartition("item")
        .select("item", "day", F.posexplode("swings").alias("slot", "swing"))
        .filter(F.col("swing").isNotNull())
        .groupBy(
            "item", F.pmod(half_hour, F.lit(_SKETCH_SIZE)).cast("int").alias("place")
        )
        .agg(
            F.sum(signed_residual).alias("sum"),
            F.sum(F.col("swing") ** 2).alias("squares"),
            F.count("*").alias("half_hours"),
        )
        .groupBy("item")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("place", "sum"))).alias(
                "by_place"
            ),
            F.sqrt(F.sum("squares")).alias("length"),
            F.sum("half_hours").alias("half_hours"),
        )
        .withColumn("scale", l2_norm(F.map_values("by_place")))
        .filter((F.col("half_hours") >= min_half_hours) & (F.col("scale") > 1e-6))
        .select("item", vector.alias("vector"), "length")
    )


def _map_to_dense_array(size: int) -> Column:
    """Convert the ``by_place`` map to a dense array. The map is bound first to avoid rebuilding it per element."""
    indices = F.sequence(F.lit(0), F.lit(size - 1))
    return F.transform(
        F.array("by_place"),
        lambda values: F.transform(indices, lambda index: values[index]),
    )[0]


def _rank_candidates(
    candidates: DataFrame, residuals: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Return each item's top candidates with their rank (``place``) and ``correlation`` over shared ``half_hours``.

    Full-history similarity underestimates correlation, because it penalizes gaps where only one meter has residuals.
    """

    def sum_over_overlap(term: Callable[[Column, Column], Column]) -> Column:
        terms = F.zip_with(
            "own", "theirs", lambda x, y: F.nvl2(x + y, term(x, y), F.lit(0.0))
        )
        return F.sum(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x))

    similarity_window = Window.partitionBy("item").orderBy(
        (F.col("products") / F.col("length")).desc(), "peer"
    )
    item_squares = sum_over_overlap(lambda x, _: x * x)
    peer_squares = sum_over_overlap(lambda _, y: y * y)
    dot_product = sum_over_overlap(lambda x, y: x * y)
    return (
        candidates.select("item", "peer")
        .join(sketches.select(F.col("item").alias("peer"), "length"), "peer")
        .join(residuals.toDF("peer", "day", "theirs"), "peer")
        .join(residuals.toDF("item", "day", "own"), ["item", "day"])
        .groupBy("item", "peer", "length")
        .agg(
            dot_product.alias("products"),
            F.try_divide(dot_product, F.sqrt(item_squares * peer_squares)).alias(
                "correlation"
            ),
            sum_over_overlap(lambda x, y: F.lit(1.0)).alias("half_hours"),
        )
        .withColumn("place", F.row_number().over(similarity_window))
        .filter(F.col("place") <= _NUM_NEIGHBOURS)
    )


def _filter_trusted_links(links: DataFrame) -> DataFrame:
    """Keep mutual nearest neighbours and each meter's top-ranked link.

    A spurious correlation is rarely either, as true neighbours rank higher. Top-ranked links connect
    meters on a large transformer that are not among any other meter's nearest neighbours.
    """
    return (
        links.groupBy(
            F.least("item", "peer").alias("node_id"),
            F.greatest("item", "peer").alias("other_id"),
        )
        .agg(((F.count("*") == 2) | (F.min("place") == 1)).alias("trusted"))
        .filter("trusted")
    )


def _merge_groups(
    meters: DataFrame,
    residuals: DataFrame,
    merges: DataFrame,
    min_correlation: float,
    min_half_hours: int,
) -> DataFrame:
    """Apply the initial ``merges``, keep merging until convergence, and return each ``meter_id`` with its ``group_id``.

    A phase with many meters starts as several groups whose members fill each other's top-k lists. Each group
    is then queried as a single ``item``, so every iteration finds neighbours beyond those already merged.
    """

    def to_partial_sums(residual: Column) -> Column:
        return F.struct(
            residual.alias("total"),
            (residual * residual).alias("squares"),
            F.lit(1).alias("meters"),
        )

    sums = residuals.join(meters, "item", "left_semi").select(
        "item", "day", F.transform("swings", to_partial_sums).alias("sums")
    )
    while True:
        merges = stage_to_parquet(merges)
        meters = stage_to_parquet(_relabel_merged_items(meters, merges, "meter_id"))
        sums = stage_to_parquet(
            _aggregate_daily_sums(_relabel_merged_items(sums, merges, "day"))
        )
        means = sums.withColumn(
            "swings", F.transform("sums", lambda slot: slot["total"] / slot["meters"])
        )
        sketches = build_voltage_sketches(means, min_half_hours)
        candidates = nearest_neighbours(
            sketches, _NUM_CANDIDATES, sure_above=min_correlation
        )
        links = stage_to_parquet(
            _find_correlated_groups(candidates, sums, min_correlation, min_half_hours)
        )
        if links.isEmpty():
            return meters.withColumnRenamed("item", "group_id")
        merges = connected_components(links)


def _relabel_merged_items(
    df: DataFrame, merges: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each merged ``item`` with its group ID."""
    joined = lookup_join(
        df,
        merges.withColumnRenamed("node_id", "item"),
        ["item"],
        "left",
        spread_by=spread_by,
    )
    return joined.withColumn("item", F.coalesce("group_id", "item")).drop("group_id")


def _aggregate_daily_sums(sums: DataFrame) -> DataFrame:
    """Aggregate ``sums`` by ``item`` and ``day``, summing each half hour's ``total``, ``squares`` and ``meters``."""
    return (
        sums.select("item", "day", F.posexplode("sums").alias("slot", "part"))
        .filter(F.col("part.total").isNotNull())
        .groupBy("item", "day", "slot")
        .agg(
            F.struct(
                *(
                    F.sum(f"part.{name}").alias(name)
                    for name in ("total", "squares", "meters")
                )
            ).alias("part")
        )
        .groupBy("item", "day")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "part"))).alias(
                "by_place"
            )
        )
        .select("item", "day", _map_to_dense_array(DAY // HALF_HOUR).alias("sums"))
    )


def _find_correlated_groups(
    candidates: DataFrame, sums: DataFrame, min_correlation: float, min_half_hours: int
) -> DataFrame:
    """Find group pairs (``node_id``, ``other_id``) with comparable between-group and within-group correlation.

    Correlations are pooled over all meter pairs and their shared half hours. Groups match if their difference is
    within meter-level noise: unexplained variance between groups is at most twice that within them.
    Only the less cohesive group links, and only to its best match, so a noisy group cannot bridge two phases.
    """

    def sum_elements(terms: Column) -> Column:
        return F.sum(
            F.aggregate(
                terms, F.lit(0.0), lambda acc, x: acc + F.coalesce(x, F.lit(0.0))
            )
        )

    def sum_cross_products(item_field: str, peer_field: str) -> Column:
        return sum_elements(
            F.zip_with("own", "theirs", lambda x, y: x[item_field] * y[peer_field])
        )

    products = sum_elements(
        F.transform(
            "sums", lambda slot: slot["total"] * slot["total"] - slot["squares"]
        )
    )
    squares = sum_elements(
        F.transform("sums", lambda slot: slot["squares"] * (slot["meters"] - 1))
    )
    within_correlations = stage_to_parquet(
        sums.groupBy("item").agg(
            F.greatest(F.try_divide(products, squares), F.lit(0.0)).alias("within")
        )
    )
    norm_product = F.sqrt(
        sum_cross_products("squares", "meters")
        * sum_cross_products("meters", "squares")
    )
    overlap_flags = F.zip_with(
        "own", "theirs", lambda x, y: (x.isNotNull() & y.isNotNull()).cast("double")
    )
    noise = 1 - F.sqrt(F.col("own_within") * F.col("their_within"))
    return (
        candidates.select("item", "peer")
        .union(candidates.select("peer", "item"))
        .distinct()
        .join(within_correlations.toDF("item", "own_within"), "item")
        .join(within_correlations.toDF("peer", "their_within"), "peer")
        .filter(F.expr("(own_within, item) < (their_within, peer)"))
        .join(sums.toDF("peer", "day", "theirs"), "peer")
        .join(sums.toDF("item", "day", "own"), ["item", "day"])
        .groupBy("item", "peer", noise.alias("noise"))
        .agg(
            F.try_divide(sum_cross_products("total", "total"), norm_product).alias(
                "correlation"
            ),
            sum_elements(overlap_flags).alias("half_hours"),
        )
        .filter(F.col("half_hours") >= min_half_hours)
        .filter(
            F.col("correlation")
            >= F.greatest(1 - 2 * F.col("noise"), F.lit(min_correlation))
        )
        .groupBy(F.col("item").alias("node_id"))
        .agg(F.max(F.struct("correlation", "peer"))["peer"].alias("other_id"))
    )


def _assign_by_majority_vote(meters: DataFrame) -> DataFrame:
    """Return each group's size and, if there is a majority, its ``node_id``, ``support`` and ``phase``."""
    votes = F.when(F.col("valid_node_id").isNotNull(), F.col("count"))
    has_majority = (F.max(votes) >= 2) & (F.max(votes) * 2 > F.sum(votes))
    # Give each unassigned group its own window partition to avoid skew on a null node_id.
    unassigned_key = F.when(F.col("node_id").isNull(), F.col("group_id"))
    size_window = Window.partitionBy("node_id", unassigned_key).orderBy(
        F.desc("group_size"), "group_id"
    )
    return (
        meters.groupBy("group_id", "valid_node_id")
        .count()
        .groupBy("group_id")
        .agg(
            F.sum("count").alias("group_size"),
            F.when(has_majority, F.max_by("valid_node_id", votes)).alias("node_id"),
            F.when(has_majority, F.max(votes) / F.sum(votes)).alias("support"),
        )
        .withColumn(
            "phase",
            F.when(F.col("node_id").isNotNull(), F.row_number().over(size_window)),
        )
    )


def _find_nearest_feeders(nodes: DataFrame) -> DataFrame:
    """Find each node's nearest upstream feeder by detaching feeders from their parents and resolving roots."""
    is_feeder = F.col("node_kind").eqNullSafe("feeder")
    roots = find_roots(
        nodes.withColumn("parent_id", F.when(~is_feeder, F.col("parent_id")))
    )
    feeders = nodes.filter(is_feeder).select(F.col("node_id").alias("feeder_id"))
    return roots.select("node_id", F.col("root_id").alias("feeder_id")).join(
        feeders, "feeder_id", "left_semi"
    )
