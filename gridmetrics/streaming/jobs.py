"""Registry of streaming jobs that can be started by name against the readings table."""

import inspect
from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from gridmetrics.sources.tables import Tables
from gridmetrics.streaming import alerts, intake, live, loads, windows
from gridmetrics.streaming.runner import DEFAULT_TRIGGER

STREAM_JOBS: dict[str, Callable[..., StreamingQuery]] = {
    "window_averages": windows.start_window_averages,
    "sliding_demand": windows.start_sliding_demand,
    "high_load_sessions": loads.start_high_load_sessions,
    "transformer_load": loads.start_transformer_load,
    "drop_resent": intake.start_drop_resent,
    "dead_letters": intake.start_dead_letters,
    "energy_counters": live.start_energy_counters,
    "latest_state": live.start_latest_state,
    "fleet_load": live.start_fleet_load,
    "overcurrent_alarms": alerts.start_overcurrent_alarms,
    "silence_alerts": alerts.start_silence_alerts,
    "confirmed_sags": alerts.start_confirmed_sags,
}


def start_job(
    name: str,
    tables: Tables,
    output: str,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    **job_kwargs: object
) -> StreamingQuery:
    """Start the named job on the readings file stream, passing ``sites`` and ``nodes`` if it accepts them."""
    start_fn = STREAM_JOBS[name]
    lookup_tables = {
        table_name: getattr(tables, table_name)
        for table_name in {"sites", "nodes"}
        & set(inspect.signature(start_fn).parameters)
    }
    return start_fn(
        tables.stream_readings(),
        output,
        checkpoint,
        trigger,
        **lookup_tables,
        **job_kwargs
    )
