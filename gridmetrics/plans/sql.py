"""Shared fragments for the plans' reference SQL. Each source table is exposed as a view of the same name."""

from gridmetrics.schemas import FIELDS, LONG_NAMES, MEASURES

ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?"
)
LONG_MEASURES = [LONG_NAMES[measure] for measure in MEASURES]
FIELD_LIST = ", ".join(FIELDS)


def parse_timestamp(expr: str) -> str:
    """Build an expression that parses an ISO-8601 string to a UTC timestamp, or null if it is invalid."""
    zoned_expr = rf"CASE WHEN regexp_matches({expr}, '(Z|[+-]\d\d:\d\d) *$') THEN trim({expr}) ELSE trim({expr}) || 'Z' END"
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *{ISO_TIMESTAMP_PATTERN} *') "
        f"THEN make_timestamp(epoch_us(try_cast({zoned_expr} AS TIMESTAMPTZ))) END"
    )


def time_bucket(minutes: int, time_col: str = "event_time") -> str:
    """Build an expression for the start of the epoch-aligned bucket containing ``time_col``."""
    return f"time_bucket(INTERVAL {minutes} MINUTE, {time_col}, TIMESTAMP '1970-01-01')"


def finite_or_null(expr: str) -> str:
    """Build an expression that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def nearest_rank_percentile(expr: str, percent: int) -> str:
    """Build an aggregate expression for the value at ascending rank ceil(percent * count / 100)."""
    return f"list({expr} ORDER BY {expr})[(count(*) * {percent} + 99) // 100]"


def window_averages(relation: str, extra_aggs: str = "") -> str:
    """Build a subquery for the main job's window averages plus ``extra_aggs``. Requires an ``event_time`` column."""
    return f"""(
        SELECT meter_id, {time_bucket(5)} AS window_start, {time_bucket(5)} + INTERVAL 5 MINUTE AS window_end, {extra_aggs}
               avg(voltage) AS avg_voltage, avg(current_amp) AS avg_current,
               avg(active_pow) AS avg_active_power, avg(power_fact) AS avg_power_factor
        FROM {relation} WHERE event_time IS NOT NULL GROUP BY 1, 2, 3)"""


def watermark(relation: str) -> str:
    """Build a scalar subquery for a stream's watermark after it has processed all of ``relation``."""
    return f"(SELECT max(event_time) - INTERVAL 5 MINUTE FROM {relation})"


def data_lines(uploads: str, quoted: bool = True) -> str:
    """Build a subquery that splits each upload's non-blank lines into ``fields``, skipping the header."""
    split_expr = "string_split(line_text, ',')"
    if quoted:
        split_expr = """[CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                    FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]"""
    return rf"""(
        SELECT upload_id, line_no::INT AS line_no, line_text, {split_expr} AS fields
        FROM (SELECT upload_id, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
              FROM (SELECT upload_id, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM {uploads}))
        WHERE regexp_matches(line_text, '\S')
        QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY line_no) > 1)"""


def landed_readings(upload: str = "max", quoted: bool = True) -> str:
    """Build a subquery of typed rows with long column names from each file's last (``max``) or first (``min``) upload."""
    uploads = f"(FROM landing_files QUALIFY upload_id = {upload}(upload_id) OVER (PARTITION BY file_name))"
    measures = ", ".join(
        f'try_cast(fields[{index}] AS DOUBLE) AS "{name}"'
        for index, name in enumerate(LONG_MEASURES, 3)
    )
    return f"""(
        SELECT nullif(fields[1], '') AS meter_id, nullif(fields[2], '') AS "timestamp", {measures}
        FROM {data_lines(uploads, quoted)})"""


LANDED_READINGS = f"(SELECT *, {parse_timestamp('ts')} AS event_time FROM {landed_readings()} AS short_names({FIELD_LIST}))"
READINGS = f"(SELECT *, {parse_timestamp('ts')} AS event_time FROM meter_readings)"
TIMESTAMPED_READINGS = f"(FROM {READINGS} WHERE event_time IS NOT NULL)"
METERED_READINGS = f"(FROM {TIMESTAMPED_READINGS} WHERE meter_id IS NOT NULL)"
POWER_READINGS = f"(FROM {METERED_READINGS} WHERE isfinite(active_pow))"
WINDOWS = window_averages(READINGS)

METER_WINDOW_SPEC = "(PARTITION BY meter_id ORDER BY event_time, reading_id)"

DEMANDS = f"""(
    SELECT meter_id, {time_bucket(30)} AS interval_start, avg(active_pow) / 1000 AS demand_kw
    FROM {POWER_READINGS} GROUP BY ALL)"""

# Seconds of each hour covered by each power value, forward-filled for up to 30 minutes.
HOURLY_HOLDS = f"""(
    WITH holds AS (
        SELECT meter_id, event_time AS since, arg_max(active_pow, reading_id) AS power,
               least(lead(event_time) OVER (PARTITION BY meter_id ORDER BY event_time),
                     event_time + INTERVAL 30 MINUTE) AS until
        FROM {POWER_READINGS} GROUP BY meter_id, event_time)
    SELECT *, (epoch_us(least(until, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(since, hour_start)))
              / 1e6 AS seconds
    FROM (SELECT *, unnest(range({time_bucket(60, "since")}, until, INTERVAL 1 HOUR)) AS hour_start FROM holds))"""

# Timestamped readings, flagged as late if their window has already closed in a stream with one batch per landing day.
DELIVERED_READINGS = f"""(
    WITH rows AS (SELECT *, landed_at::DATE AS delivery FROM {TIMESTAMPED_READINGS}),
    deliveries AS (
        SELECT delivery, max(max(event_time)) OVER (
                   ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
        FROM rows GROUP BY delivery)
    SELECT *, coalesce({time_bucket(5)} + INTERVAL 10 MINUTE <= seen, false) AS late
    FROM rows JOIN deliveries USING (delivery))"""
