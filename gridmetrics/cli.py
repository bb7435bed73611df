"""The command line: ``python -m gridmetrics``, or ``spark-submit gridmetrics/__main__.py``."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from gridmetrics.analytics.panels import panel
from gridmetrics.analytics.windows import WATERMARK_DELAY, WINDOW_WIDTH
from gridmetrics.maintenance import window_table
from gridmetrics.maintenance.feed import counter_table, export_samples
from gridmetrics.maintenance.history import load_uploads
from gridmetrics.maintenance.landing import Archive, validate_uploads
from gridmetrics.maintenance.ledger import Ledger
from gridmetrics.plans.registry import discover_plans
from gridmetrics.schemas import PANEL_METRICS, WINDOW_METRICS
from gridmetrics.session import build_session, write_parquet
from gridmetrics.sources.catalog import Namespace
from gridmetrics.sources.landing import ROWS_PER_FILE
from gridmetrics.sources.tables import Tables, read_counters, reading_history_table
from gridmetrics.sources.window_folder import read_windows
from gridmetrics.streaming.jobs import STREAM_JOBS, start_job
from gridmetrics.streaming.runner import AVAILABLE_NOW, DEFAULT_TRIGGER
from gridmetrics.streaming.windows import watch_landing

_FOLDER_HELP = {
    "tables": "the folder of source tables",
    "landing": "the folder of CSV readings",
    "windows": "the Parquet folder of window averages",
    "samples": "the Parquet file or folder of device samples",
    "counters": "the folder in which energy counters are saved",
    "output": "the folder that the job keeps its result in",
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command in ``arguments``, by default those of the process."""
    options = _build_parser().parse_args(arguments)
    options.handler(options)


def _watch(options: argparse.Namespace) -> None:
    """Watch a folder of CSV readings and append finished five-minute averages to a Parquet folder."""
    watch_landing(
        _create_session(options),
        options.landing,
        options.windows,
        options.checkpoint,
        options.trigger,
        files_per_batch=options.files_per_batch,
        width=options.width,
        delay=options.delay,
        metrics=WINDOW_METRICS if options.reactive else PANEL_METRICS,
    ).awaitTermination()


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the files that join the table of readings."""
    settings = _parse_settings(STREAM_JOBS[options.name], options.settings)
    tables = Tables(_create_session(options), options.tables)
    start_job(
        options.name,
        tables,
        options.output,
        options.checkpoint,
        options.trigger,
        **settings,
    ).awaitTermination()


def _reset_tables(options: argparse.Namespace) -> None:
    """Declare the tables over the landing and window folders anew, and print that as a script for other sessions."""
    namespace = Namespace(_create_session(options), options.namespace)
    namespace.reset(options.landing, options.windows)
    for kind, names in namespace.listing().items():
        print(f"-- {kind}: {', '.join(names)}")
    print(namespace.script(), end="")


def _panel(options: argparse.Namespace) -> None:
    """Show or store one dashboard series from a window folder."""
    windows = read_windows(_create_session(options), options.windows)
    _write_or_show(
        panel(windows, options.metric, options.since, options.until, options.zone),
        options.output,
    )


def _export_samples(options: argparse.Namespace) -> None:
    """Turn device samples into landing files, continuing and then saving each meter's energy counter."""
    spark = _create_session(options)
    counters = counter_table(spark, options.counters)
    if not (counters.versions() or options.opening or options.from_zero):
        raise SystemExit(
            f"{options.counters} holds no counters; pass --opening or --from-zero for a first run"
        )
    saved = (
        read_counters(spark, options.opening) if options.opening else counters.read()
    )
    export_samples(
        spark.read.parquet(options.samples),
        saved,
        options.landing,
        counters,
        options.rows_per_file,
    )


def _validate(options: argparse.Namespace) -> None:
    """Load the sound lines of all uploads, and put the others in quarantine with their fault."""
    uploads = Tables(_create_session(options), options.tables).uploads
    result = validate_uploads(
        uploads, f"{options.output}/accepted", f"{options.output}/quarantine"
    )
    result.quarantined.groupBy("reason").count().orderBy("reason").show()


def _archive(options: argparse.Namespace) -> None:
    """Add the landing files that are not yet archived to the daily Parquet archive."""
    Archive(_create_session(options), options.output).load(options.landing)


def _load_readings(options: argparse.Namespace) -> None:
    """Load new uploads into a table of readings. Named meter_readings.parquet, it serves all batch plans."""
    spark = _create_session(options)
    print(
        f"loaded {load_uploads(Tables(spark, options.tables).uploads, reading_history_table(spark, options.output))} files"
    )


def _settle(options: argparse.Namespace) -> None:
    """Append the consumption, and the corrections, of the complete landing days that the ledger still lacks."""
    spark = _create_session(options)
    for day in Ledger(spark, options.output).settle(
        Tables(spark, options.tables).readings, before=options.today
    ):
        print(f"settled {day}")


def _compact_windows(options: argparse.Namespace) -> None:
    """Put the windows of a window folder in few files per day, and let the old ones expire."""
    window_table.WindowTable(_create_session(options), options.windows).compact(
        options.today, options.retention
    )


def _backfill_reactive(options: argparse.Namespace) -> None:
    """Fill in the average reactive power of a window folder."""
    spark = _create_session(options)
    window_table.WindowTable(spark, options.windows).backfill_reactive_power(
        Tables(spark, options.tables).readings
    )


def _restore_late(options: argparse.Namespace) -> None:
    """Restore to the main job's window folder what it dropped as late on the complete landing days."""
    spark = _create_session(options)
    table = window_table.WindowTable(spark, options.windows)
    for day in table.repair(
        Tables(spark, options.tables).readings, before=options.today
    ):
        print(f"repaired {day}")


def _repair_windows(options: argparse.Namespace) -> None:
    """Merge the complete landing days that are still missing into a window folder that no stream writes to."""
    spark = _create_session(options)
    table = window_table.RepairableWindows(spark, options.windows)
    for day in table.merge_deliveries(
        Tables(spark, options.tables).readings, before=options.today
    ):
        print(f"merged {day}")


def _run(options: argparse.Namespace) -> None:
    """Run a plan over a folder of source tables."""
    plan = discover_plans()[options.name]
    settings = _parse_settings(plan, options.settings)
    _write_or_show(
        plan(_create_session(options), options.tables, **settings), options.output
    )


def _list(_: argparse.Namespace) -> None:
    """List the plans and streaming jobs, with what can be set for each."""
    for command, functions in [("run", discover_plans()), ("stream", STREAM_JOBS)]:
        for name, function in functions.items():
            settings = "".join(
                f" [{setting}=...]" for setting in _get_parameter_parsers(function)
            )
            print(
                f"{command} {name}{settings}\n    {inspect.getdoc(function).splitlines()[0]}"
            )


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(f"gridmetrics {options.command}")


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        write_parquet(rows, output)
    else:
        rows.show(truncate=False)


def duration(text: str) -> timedelta:
    """Read text such as '90 seconds', '1 hour' or '3 days'."""
    match = re.fullmatch(r"(-?\d+) ?(second|minute|hour|day)s?", text.strip())
    if not match:
        raise ValueError(f"{text!r} is no duration")
    return timedelta(**{f"{match[2]}s": int(match[1])})


def instant(text: str) -> datetime:
    """Read an ISO-8601 date or time, UTC unless it has an offset."""
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)


def _get_parameter_parsers(function: Callable) -> dict[str, Callable[[str], object]]:
    """The parameters of a function that can be given as text, each with the way to read it."""
    readers = {
        str: str,
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: instant,
        timedelta: duration,
    }
    optional = (
        each
        for each in inspect.signature(function).parameters.values()
        if each.default is not each.empty
    )
    parameters = (each for each in optional if each.name != "trigger")
    return {
        each.name: readers[each.annotation]
        for each in parameters
        if each.annotation in readers
    }


def _parse_settings(
    function: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Keyword arguments for ``function`` from ``name=value`` texts."""
    settable = _get_parameter_parsers(function)
    settings = {}
    for assignment in assignments:
        name, _, text = assignment.partition("=")
        if name not in settable:
            raise SystemExit(
                f"cannot set {name}; the choices are: {', '.join(settable) or 'none'}"
            )
        try:
            settings[name] = settable[name](text)
        except ValueError as error:
            raise SystemExit(f"cannot set {name}: {error}") from error
    return settings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridmetrics", description="Spark jobs for electricity-meter telemetry."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        handler: Callable, *folders: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        title = handler.__name__.strip("_").replace("_", "-")
        subparser = commands.add_parser(
            title, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        if names:
            subparser.add_argument(
                "name",
                choices=names,
                metavar="name",
                help="a name from 'gridmetrics list'",
            )
            subparser.add_argument(
                "--set",
                dest="settings",
                action="append",
                default=[],
                metavar="NAME=VALUE",
            )
        for folder in folders:
            subparser.add_argument(folder, help=_FOLDER_HELP[folder])
        return subparser

    watch = command(_watch, "landing", "windows")
    watch.add_argument(
        "--width", type=duration, default=WINDOW_WIDTH, help="length of a window"
    )
    watch.add_argument(
        "--delay",
        type=duration,
        default=WATERMARK_DELAY,
        help="how long to wait for late readings",
    )
    watch.add_argument(
        "--reactive", action="store_true", help="also write the average reactive power"
    )
    watch.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in steps of this many files; rows that a single batch would keep can be lost as late",
    )
    stream = command(_stream, "tables", "output", names=list(STREAM_JOBS))
    for subparser in (watch, stream):
        subparser.add_argument(
            "--checkpoint",
            required=True,
            help="shared folder from which a restart continues",
        )
        subparser.add_argument(
            "--trigger",
            default=DEFAULT_TRIGGER,
            help=f"time between batches, or {AVAILABLE_NOW}",
        )

    command(_reset_tables, "landing", "windows").add_argument(
        "--namespace", default="metering"
    )
    series = command(_panel, "windows")
    series.add_argument("metric", choices=WINDOW_METRICS)
    series.add_argument(
        "--zone",
        help="also show the time in this zone, such as +12:00 or Pacific/Auckland",
    )
    series.add_argument("--since", type=instant, help="first time to show")
    series.add_argument("--until", type=instant, help="first time not to show")

    export = command(_export_samples, "samples", "landing", "counters")
    export.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    first_run = export.add_mutually_exclusive_group()
    first_run.add_argument(
        "--opening", help="Parquet counters to start from, in place of the saved ones"
    )
    first_run.add_argument(
        "--from-zero",
        action="store_true",
        help="start at 0 if no counters are saved yet",
    )

    command(_validate, "tables", "output")
    command(_archive, "landing", "output")
    command(_load_readings, "tables", "output")
    command(_backfill_reactive, "tables", "windows")
    compact = command(_compact_windows, "windows")
    compact.add_argument(
        "--retention",
        type=duration,
        default=window_table.RETENTION,
        help="how long windows stay",
    )
    daily = [
        command(handler, "tables", "windows")
        for handler in (_restore_late, _repair_windows)
    ]
    for subparser in (compact, *daily, command(_settle, "tables", "output")):
        subparser.add_argument(
            "--today",
            type=date.fromisoformat,
            default=datetime.now(timezone.utc).date(),
        )

    for subparser in (series, command(_run, "tables", names=list(discover_plans()))):
        subparser.add_argument(
            "--output",
            help="new Parquet folder for the result; without it, first rows are shown",
        )
    command(_list)
    return parser
