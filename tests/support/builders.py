"""Test data builders with defaults, so tests set only relevant fields. All people are fictional."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tumbleturn import Season
from tumbleturn.functions.outcomes import NOT_COMPLETED, PLACES
from tumbleturn.sources.tables import SCHEMAS

STROKES = ("freestyle", "backstroke", "breaststroke", "butterfly", "medley")
WEEKS = (1, 2, 3, 4)
POINTS = dict(zip(PLACES, range(8, 0, -1), strict=True)) | dict.fromkeys(
    NOT_COMPLETED, 0
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}

_RESULTS_SCHEMA = (
    "source_row bigint, swimmer_id string, swimmer_name string, swimmer_age int, "
    "swimmer_gender string, division_id string, division_label string, coach_id string, "
    "coach_name string, race_id string, pool_location string, race_start_time string, "
    "event_type_id string, stroke_type string, event_description string, week int, meet_date date, "
    "time_seconds double, position_result string, points int, completed_flag int"
)


def arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    columns = {
        name: _ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(", "))
    }
    records = [
        r if isinstance(r, dict) else dict(zip(columns, r, strict=True)) for r in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def create_df(spark, schema, rows):
    """Create a DataFrame, where ``schema`` is a DDL string or the name of a known table."""
    return spark.createDataFrame(arrow_table(SCHEMAS.get(schema, schema), rows))


def write_file(path, table_name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(SCHEMAS[table_name], rows), path)


def write_tables(tables_dir, tables):
    for name, rows in tables.items():
        write_file(tables_dir / f"{name}.parquet", name, rows)
    return str(tables_dir)


def get_meet_date(week):
    return date(2025, 6, 7) + timedelta(weeks=week - 1)


def register():
    """Return reference data for two divisions that each race every stroke every week.

    Race IDs have the format DIVISION/STROKE/WEEK.
    """
    events = [(stroke, week) for stroke in STROKES for week in WEEKS]
    birth_date = date(2012, 1, 1)
    hire_date = date(2020, 1, 1)
    return {
        "coaches": [
            ("co1", "Kit", "Marsh", hire_date),
            ("co2", "Lou", "Reed-Bed", hire_date),
        ],
        "divisions": [("boys", 13, "M", "co1"), ("girls", 13, "F", "co2")],
        "swimmers": [
            ("swmr01", "Al", "Brook", birth_date, 13, "M", "boys"),
            ("swmr02", "Bo", "Creek", birth_date, 13, "M", "boys"),
            ("swmr03", "Cy", "Lake", birth_date, 13, "F", "girls"),
        ],
        "meets": [
            (f"mt{week}", week, get_meet_date(week), "17:00:00") for week in WEEKS
        ],
        "event_types": [(s, f"50 m {s}", s, 50, 1, "individual") for s in STROKES],
        "result_types": [
            (outcome, outcome, points) for outcome, points in POINTS.items()
        ],
        "meet_events": [
            (f"{s}/{week}", "5:30 PM", f"mt{week}", s) for s, week in events
        ],
        "races": [
            (
                f"{division}/{stroke}/{week}",
                "5:30 PM",
                "Town Baths",
                division,
                f"{stroke}/{week}",
            )
            for division in ("boys", "girls")
            for stroke, week in events
        ],
        "race_lanes": [],
        "nominations": [],
    }


def make_season(spark, **overrides):
    """Build a Season from the default reference data, overriding the given tables."""
    tables = register() | overrides
    return Season(lambda name: create_df(spark, name, tables[name]))


def lane(
    row_number, swimmer, result=None, time=None, race="boys/freestyle/1", **overrides
):
    return {
        "source_row": row_number,
        "race_lane_id": f"ln{row_number}",
        "time_taken": time,
        "race_id": race,
        "lane_number": (row_number - 1) % 8 + 1,
        "swimmer_id": swimmer,
        "result_type_id": result,
        "recorded_at": datetime(2025, 6, 7, 18, 10, tzinfo=UTC),
    } | overrides


def make_nomination(row_number, swimmer, event="freestyle/1", **overrides):
    return {
        "source_row": row_number,
        "nomination_id": f"nm{row_number}",
        "date_nominated": date(2025, 6, 1),
        "meet_event_id": event,
        "swimmer_id": swimmer,
    } | overrides


def make_entry(
    swimmer, week=1, time=30.0, result="1st", stroke="freestyle", **overrides
):
    """Build one race results row."""
    return {
        "swimmer_id": swimmer,
        "swimmer_name": f"Swimmer {swimmer}",
        "swimmer_age": 13,
        "swimmer_gender": "M",
        "division_id": "boys",
        "division_label": "13M",
        "coach_id": "co1",
        "coach_name": "Kit Marsh",
        "race_id": f"{stroke}/{week}",
        "pool_location": "Town Baths",
        "race_start_time": "5:30 PM",
        "event_type_id": stroke,
        "stroke_type": stroke,
        "event_description": f"50 m {stroke}",
        "week": week,
        "meet_date": get_meet_date(week),
        "time_seconds": time,
        "position_result": result,
        "points": POINTS.get(result),
        "completed_flag": int(result not in NOT_COMPLETED),
    } | overrides


def create_results_df(spark, entries):
    """Create a race results DataFrame, numbering ``source_row`` from 1 in input order."""
    rows = [
        {"source_row": row_number} | entry
        for row_number, entry in enumerate(entries, start=1)
    ]
    return create_df(spark, _RESULTS_SCHEMA, rows)
