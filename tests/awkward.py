"""Small source tables covering edge cases. All data, including the malformed text, is synthetic.

Timestamps use coarse intervals and values are drawn from short lists, so that readings often fall
exactly on a window boundary or threshold, or tie with each other.
"""

import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridmetrics.schemas import LONG_NAMES
from gridmetrics.sources.tables import TABLE_SCHEMAS

START = datetime(2025, 8, 30)
HEADER = ",".join(LONG_NAMES.values())

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us"),
}
_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
_VOLTAGES = [
    0.0,
    100.0,
    206.999,
    206.0,
    207.0,
    229.5,
    230.0,
    231.25,
    253.0,
    253.001,
    400.0,
    6553.5,
]
_METERS = [f"MTR-{number:05}" for number in range(1, 15)]
_MALFORMED_METER_IDS = ["mtr-00002", " MTR00003 ", "MTR\u20114#x", "MTR-"]
_EDGE_CASE_METER_IDS = [
    None,
    "",
    " ",
    *_MALFORMED_METER_IDS,
    'a,"b"\\',
    "#7",
    "\U0001f50c",
    "\uff2d",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2025",
    "2025-08-30",
    "12:00:00",
    "2025-08-30T12:00",
    "2025-02-30T00:00:00Z",
    "2025-08-30T24:00:00Z",
    "2025-08-30T23:59:60Z",
    "2025-08-30T00:00:00.1234567Z",
    "2025-08-30T00:00:00 UTC",
]
_EDGE_CASE_LINES = [
    "",
    "  \t ",
    HEADER,
    ",,,,,,,,",
    "MTR-00001",
    "MTR-00002,{ts},230",
    "MTR-00002,{ts},230,1,2,3,50,0.5,7,extra",
    "MTR-00002,{ts},230,1,2,3,50,0.5,7,",
    "MTR-00002,{ts},230,1,2,3,50,0.5,",
    '"MTR-00003,B",{ts},230,1,2,3,50,0.5,7',
    '"MTR-""3""","{ts}","231.5",1,2,3,50,0.5,7',
    '"",{ts},230,1,2,3,50,0.5,7',
    "#MTR-00003,{ts},230,1,2,3,50,0.5,7",
    "MTR\\-00003,{ts},230,1,2,3,50,0.5,7",
    " mtr-00004 , {ts} ,2.3e2,1E-3,-0.0,+3,50.,.5,7",
    "MTR-00004,{ts},NaN,ERR,12.5.1,--,n/a,0.5,7",
    "MTR-00004,{ts},1e999,1,2,3,50,0.5,7",
    "MTR-00004,{ts},230,-1,2,3,50,0.5,7",
    "MTR-00004,{ts},230,0,2,3,50,1.001,7",
    "MTR-00004,2025-13-45T10:00:00+00:00,230,1,2,3,50,0.5,7",
]


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every source table to a directory as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, ddl.split(","))
        )
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    """Write a full set of edge-case tables in which one meter accounts for a third of the readings."""
    rng = random.Random(seed)
    return write_tables(
        output_dir,
        meter_readings=_generate_readings(rng),
        landing_files=_generate_uploads(rng),
        device_samples=_generate_samples(rng),
        energy_counters=[
            *zip(_METERS[:4], [0.0002, 1.5, math.nan, -1.0], strict=True),
            ("idle", 9.0),
        ],
        meter_sites=_generate_sites(),
        grid_nodes=_generate_nodes(),
        tamper_reviews=[
            (
                review_id,
                *map(
                    rng.choice,
                    [[*_METERS, None], [START.date(), None], [True, False, None]],
                ),
            )
            for review_id in range(60)
        ],
        tariff_rates=[
            (1, "day", date(2025, 1, 1), 7, 23, 0.3),
            (2, "day", date(2025, 9, 1), 7, 20, 0.4),
            (3, "day", date(2025, 9, 1), 18, 30, 0.5),
            (4, "day", date(2025, 1, 1), 23, 2, 0.9),
            (5, "late", date(2025, 9, 2), 0, 24, 0.2),
        ],
    )


def write_skewed_tables(output_dir: Path) -> str:
    """Write readings skewed toward one minute, gateway and transformer. A third are duplicates of one row."""
    rng = random.Random(2)
    meters = [f"MTR-{number:05}" for number in range(1, 600)]
    rows = [(_METERS[1], f"{START}", 200.0, 12.0, 3000.0, 1.0, 50.3, 0.9, 5.0)] * 1500
    for _ in range(3000):
        event_time = START + timedelta(
            seconds=rng.choice([0, 0, 0, 60, 7200]) + rng.randrange(60_000) / 1000
        )
        power = round(rng.lognormvariate(7, 1), 3)
        measures = (
            rng.uniform(195, 215),
            rng.uniform(0, 15),
            power,
            1.0,
            rng.uniform(50, 51),
            0.9,
        )
        rows.append(
            (
                rng.choice([meters[0], rng.choice(meters)]),
                f"{event_time}",
                *measures,
                rng.randint(0, 9),
            )
        )
    return write_tables(
        output_dir,
        meter_readings=[(i, i // 3, 1, START, *row) for i, row in enumerate(rows)],
        meter_sites=[(meter, 1, "home", "day", 10.0) for meter in meters],
    )


def _random_measure(rng: random.Random, *values: float) -> float | None:
    return rng.choice(_NON_FINITE_VALUES if rng.random() < 0.04 else values)


def _random_timestamp_text(rng: random.Random, event_time: datetime) -> str | None:
    if rng.random() < 0.03:
        return rng.choice(_INVALID_TIMESTAMPS)
    tz = timezone(timedelta(minutes=rng.choice([0, 0, 720, -210])))
    local_iso = event_time.replace(tzinfo=timezone.utc).astimezone(tz).isoformat()
    return rng.choice(
        [
            local_iso,
            local_iso,
            f" {local_iso} ",
            f"{event_time.isoformat()}Z",
            event_time.isoformat(" "),
        ]
    )


def _generate_readings(rng: random.Random) -> list[tuple]:
    files, counters = [], {}
    for step in range(4 * 288):
        if step % 100 > 81 or 400 < step < 420:
            continue
        event_time = START + timedelta(
            minutes=5 * step, microseconds=rng.choice([0, 0, 0, 0, 1, -1])
        )
        landed_at = event_time + timedelta(
            minutes=rng.choice([0] * 20 + [-6, -5, 5, 10, 60, 1440, 2000])
        )
        if rng.random() < 0.005:
            event_time = rng.choice(
                [datetime(2000, 1, 1), landed_at - timedelta(days=7)]
            )
        timestamp_text, lines = _random_timestamp_text(rng, event_time), []
        for meter in [_METERS[0]] * 2 + rng.choices(
            _METERS[: 14 - step // 400] * 6 + _EDGE_CASE_METER_IDS, k=4
        ):
            delta = rng.choice([0.0, 0.25, 0.5, 1.000001] * 8 + [-0.125, -1e6])
            counters[meter] = round(max(counters.get(meter, 10.0) + delta, 0.0), 6)
            electrical_measures = (
                _random_measure(rng, *_VOLTAGES),
                _random_measure(
                    rng,
                    *[-1.0, 0.0, 3.5, 7.499, 7.5, 10.0, 10.001, 12.0, 40.0] * 9,
                    300.0,
                ),
                _random_measure(
                    rng,
                    *[-7200.0, -1.8, -0.0, 1.0, 1.8, 360.0, 2999.999, 3000.0, 3600.5]
                    * 9,
                    250_000.0,
                ),
            )
            if meter in _METERS[:2] and 50 <= step % 300 <= 62:
                electrical_measures = (230.0, 1.0, 200.0)
            other_measures = (
                _random_measure(rng, -5.0, 0.0, 40.0),
                _random_measure(rng, 0.0, 45.0, 49.799, 49.8, 50.0, 50.2, 50.201, 55.0),
                _random_measure(rng, 0.0, 0.5, 0.9, 1.0, 9.999),
                _random_measure(rng, counters[meter]),
            )
            lines.append((meter, timestamp_text, *electrical_measures, *other_measures))
        files.append((landed_at, lines))
        if rng.random() < 0.05:
            resent_lines = rng.choice(
                [lines[::-1], lines[::-1], lines[1:], lines + lines[:1], lines * 2]
            )
            files.append(
                (landed_at + timedelta(minutes=rng.choice([-1, 0, 30])), resent_lines)
            )

    rows = [
        (i, i % 3, landed_at, *line)
        for i, (landed_at, lines) in enumerate(files)
        for line in lines
    ]
    rows = [(reading_id, *row) for reading_id, row in enumerate(rows, -100)]
    rng.shuffle(rows)
    return rows


def _generate_uploads(rng: random.Random) -> list[tuple]:
    file_names = [f"gw{i}.csv" for i in range(16)] + [
        "_hidden.csv",
        "../up.csv",
        "a b:c*.csv.gz",
        "",
        "k=v",
    ]
    contents = [
        "",
        HEADER,
        "\n\n",
        f"\r\n \r\n{HEADER}\r\n",
        ",".join(sorted(LONG_NAMES.values())),
        "id;time",
    ]
    for minute in range(0, 150, 5):
        ts = (START + timedelta(days=4, minutes=minute)).isoformat()
        valid_lines = [
            f"{meter},{ts}+00:00,{rng.randint(220, 240)},1.5,300,30,50,0.9,12.5"
            for meter in _METERS[:3]
        ]
        lines = [
            line.format(ts=ts) for line in rng.sample(_EDGE_CASE_LINES, 7)
        ] + valid_lines
        header_lines = rng.choice(
            [[HEADER], [f"\ufeff{HEADER}"], ["", " ", HEADER.upper()], []]
        )
        line_ending = rng.choice(["\n", "\r\n"])
        contents.append(
            line_ending.join(header_lines + lines) + rng.choice([line_ending, ""])
        )
    upload_ids = rng.sample(range(1000), len(contents))
    return [
        (upload_ids[i], file_names[i % len(file_names)], START, content)
        for i, content in enumerate(contents)
    ]


def _generate_samples(rng: random.Random) -> list[tuple]:
    rows = [
        (
            sample_id,
            rng.choice([1, 1, 1, 2, 3, 4, 0, 1234567, None]),
            _random_measure(
                rng,
                1756512000
                + rng.randint(0, 20)
                + rng.choice([0, 0.25, 0.000001, 0.9999999]),
            ),
            _random_measure(rng, 0.0, 230.0625, rng.uniform(220, 240)),
            _random_measure(rng, -0.3, 0.0, rng.uniform(0, 20)),
            _random_measure(rng, rng.uniform(-1, 0), rng.uniform(0.8, 1.3)),
            _random_measure(rng, rng.uniform(0.05, 0.2)),
            _random_measure(rng, 50.0625, 49.9996),
        )
        for sample_id in range(600)
    ]
    return rows + rows[:20] + [(600, 1, 1756512010.0, 230.0, 5.0, 0.9, 0.1, 50.0)] * 300


def _generate_sites() -> list[tuple]:
    nodes = [40, 40, 40, 41, 41, 20, 1, 50, 52, 60, 71, 999, None]
    classes = ["home", "shop", None, "Home", ""]
    tariffs = ["day", "day", "late", "unknown", None]
    fuse_ratings = [10.0, 10.0, 10.0, 0.0, math.nan, None, 3.0]
    meters = [*_METERS[:-1], "", "never heard"]
    return [
        (
            meter,
            *(
                values[i % len(values)]
                for values in (nodes, classes, tariffs, fuse_ratings)
            ),
        )
        for i, meter in enumerate(meters)
    ]


def _generate_nodes() -> list[tuple]:
    chain = {node: node - 1 for node in range(2, 41)}
    cycles_and_orphans = {50: 51, 51: 52, 52: 53, 53: 51, 60: 60, 70: 888, 71: 70}
    ratings = {40: 5.0, 41: 0.0, 20: math.nan, 50: 1.0}
    parents = {1: None, **chain, 41: 33, **cycles_and_orphans}
    return [
        (node, parent, "feeder" if node == 2 else "line", ratings.get(node))
        for node, parent in parents.items()
    ]
