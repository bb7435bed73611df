"""Supply network plans: source tracing, load rollups, fault detection and topology validation."""

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.analytics import availability, network
from gridmetrics.models.topology import recover_topology
from gridmetrics.plans import sql
from gridmetrics.sources.tables import Tables

# Recursive CTE pairing each node with itself and its ancestors. Stops before revisiting a node, to handle cycles.
_WALKS = """
    RECURSIVE walks AS (
        SELECT node_id, node_id AS reached, parent_id, [node_id] AS path FROM grid_nodes
        UNION ALL
        SELECT walks.node_id, above.node_id, above.parent_id, list_append(path, above.node_id)
        FROM walks JOIN grid_nodes AS above ON above.node_id = walks.parent_id
        WHERE NOT list_contains(path, above.node_id))"""


def grid_trace_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each meter upstream to its source and report topology errors."""
    tables = Tables(spark, data_dir)
    return network.trace_sources(tables.sites, tables.nodes)


GRID_TRACE_SOURCES_SQL = f"""
    WITH {_WALKS}
    SELECT meter_id,
           CASE WHEN path IS NULL THEN 'unplaced' WHEN parent_id IS NULL THEN 'ok'
                WHEN list_contains(path, parent_id) THEN 'loop' ELSE 'orphan' END AS status,
           CASE WHEN status = 'ok' THEN reached END AS source_id,
           CASE WHEN status = 'ok' THEN len(path)::INT - 1 END AS hops
    FROM meter_sites
    LEFT JOIN (FROM walks QUALIFY len(path) = max(len(path)) OVER (PARTITION BY node_id)) USING (node_id)"""


def grid_load_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up meter demand to get the daily peak of every transformer, line, feeder and substation."""
    tables = Tables(spark, data_dir)
    return network.roll_up_load(tables.readings, tables.sites, tables.nodes)


GRID_LOAD_ROLLUP_SQL = f"""
    WITH {_WALKS},
    loading AS (
        SELECT reached AS node_id, meter_id, interval_start, interval_start::DATE AS demand_date, demand_kw
        FROM {sql.DEMANDS} JOIN meter_sites USING (meter_id) JOIN walks USING (node_id))
    SELECT node_id, demand_date, meters, max(load_kw) AS peak_kw, avg(load_kw) AS mean_kw
    FROM (SELECT node_id, demand_date, interval_start, sum(demand_kw) AS load_kw FROM loading GROUP BY ALL)
    JOIN (SELECT node_id, demand_date, count(DISTINCT meter_id) AS meters FROM loading GROUP BY ALL)
    USING (node_id, demand_date) GROUP BY ALL"""


def sag_source_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the likely origin of each half hour's sags as the lowest common ancestor of the affected meters."""
    tables = Tables(spark, data_dir)
    return network.locate_sag_origins(tables.readings, tables.sites, tables.nodes)


SAG_SOURCE_LOCATION_SQL = f"""
    WITH {_WALKS},
    affected AS (
        SELECT reached AS source_id, {sql.time_bucket(30)} AS interval_start, count(DISTINCT meter_id) AS meters,
               count(DISTINCT node_id) AS nodes, list(DISTINCT path) AS paths
        FROM {sql.METERED_READINGS} JOIN meter_sites USING (meter_id) JOIN walks USING (node_id)
        WHERE voltage >= 100 AND voltage < 207 AND parent_id IS NULL GROUP BY 1, 2)
    SELECT source_id, interval_start, meters, nodes, shared[1] AS origin_id, len(shared)::INT - 1 AS origin_depth
    FROM (SELECT *, [node FOR node IN paths[1]
                     IF list_bool_and([list_contains(path, node) FOR path IN paths])] AS shared
          FROM affected)"""


def area_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which all meters on a transformer stopped reporting, with the customer minutes lost."""
    tables = Tables(spark, data_dir)
    return availability.area_outages(tables.readings, tables.sites)


AREA_OUTAGES_SQL = f"""
    SELECT node_id, event_time AS last_heard,
           lead(event_time) OVER (PARTITION BY node_id ORDER BY event_time) AS heard_again,
           meters, meters * epoch(heard_again - last_heard) / 60 AS customer_minutes
    FROM (SELECT DISTINCT node_id, event_time FROM {sql.METERED_READINGS} JOIN meter_sites USING (meter_id)
          WHERE event_time >= landed_at - INTERVAL 7 DAY)
    JOIN (SELECT node_id, count(*) AS meters FROM meter_sites GROUP BY node_id) USING (node_id)
    QUALIFY heard_again > last_heard + INTERVAL 90 MINUTE"""


def supply_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regulatory reliability indices (SAIDI, SAIFI and CAIDI) for each substation."""
    tables = Tables(spark, data_dir)
    return network.compute_reliability_indices(
        tables.readings, tables.sites, tables.nodes
    )


SUPPLY_RELIABILITY_SQL = f"""
    WITH outages AS (SELECT *, epoch(heard_again - last_heard) / 60 AS length FROM ({AREA_OUTAGES_SQL}))
    SELECT source_id, count(DISTINCT meter_id) AS meters,
           count(DISTINCT (node_id, last_heard)) FILTER (length > 0) AS outages,
           coalesce(sum(length), 0) / count(DISTINCT meter_id) AS saidi,
           count(length) / count(DISTINCT meter_id) AS saifi, avg(length) AS caidi
    FROM ({GRID_TRACE_SOURCES_SQL}) JOIN meter_sites USING (meter_id) LEFT JOIN outages USING (node_id)
    WHERE status = 'ok' GROUP BY source_id"""


def transformer_mapping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possibly mismapped meters, whose voltage correlates poorly with that of their registered neighbors."""
    tables = Tables(spark, data_dir)
    return network.check_meter_mapping(tables.readings, tables.sites)


TRANSFORMER_MAPPING_CHECK_SQL = f"""
    WITH levels AS (
        SELECT meter_id, node_id, {sql.time_bucket(30)} AS half_hour, avg(voltage) AS own
        FROM {sql.METERED_READINGS} JOIN meter_sites USING (meter_id)
        WHERE voltage BETWEEN 100 AND 400 AND node_id IS NOT NULL GROUP BY ALL)
    SELECT meter_id, node_id, count(*) AS half_hours,
           CASE WHEN least(max(own) - min(own), max(around) - min(around)) >= 0.001 THEN corr(own, around)
           END AS correlation,
           coalesce(correlation < 0.6, false) AS suspect
    FROM (SELECT *, avg(own) OVER (PARTITION BY node_id, half_hour ROWS BETWEEN UNBOUNDED PRECEDING
                                   AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS around FROM levels)
    WHERE around IS NOT NULL GROUP BY 1, 2 HAVING half_hours >= 24"""


def network_topology_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer from voltages which meters share a phase, transformer and feeder, and suggest register corrections."""
    tables = Tables(spark, data_dir)
    return recover_topology(tables.readings, tables.sites, tables.nodes)
