"""Synthetic league data with far more invalid values, ties and skewed keys than real data."""

import math
from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.support.builders import POINTS, STROKES, WEEKS, get_meet_date
from tests.support.workbooks import workbooks_to_sheet_rows, make_valid_workbook
from tumbleturn.entities import ENTITIES, FieldKind

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

_FIRST_NAMES = (
    "Ann",
    "ann ",
    "Anne",
    "Änn",
    "An",
    "Nan",
    "\tZoë",
    "Zo😀",
    "Ｚo",
    'O"Neil, Jr',
    "",
)
_START_TIMES = (
    *(
        "17:45:00",
        "7:05",
        "5:45 PM",
        " 12:00:09 am ",
        "12:30 pm",
        "1900-01-01 17:45:00",
    ),
    *(
        "24:00",
        "0:30 AM",
        "13:00 PM",
        "5.30pm",
        "2025-02-30 10:00:00",
        "17:45:60",
        "",
        "9:5",
    ),
)
_REMARKS = (
    None,
    "",
    "NULL",
    " ≥ ",
    'a, "b"',
    "two\nlines",
    "dos\r\nline",
    "back\\",
    "#1",
)
_EDGE_CASE_TIMES = (
    None,
    0.0,
    -3.125,
    3.2,
    320.0,
    32.495,
    32.4949,
    math.nan,
    math.inf,
    -math.inf,
)
_EDGE_CASE_NUMBERS = (
    *("13.0", " 7 ", "20.9", "21", "-3.5", "0", "+.5", "5.", "1e1", "2147483647.5"),
    *("2147483648", "1e400", "NaN", "41,7", "1:02.40", ".", "1d", "٣"),
)
_EDGE_CASE_CELLS = {
    FieldKind.TEXT: (
        "m",
        "M ",
        "nobody",
        "a|b",
        "of1",
        "rc1",
        "l1",
        "swmr01",
        "INACTIVE",
    ),
    FieldKind.DATE: (
        "2025",
        "3/6/2025",
        "2025-02-30",
        " 2024-02-29T23:59:59 ",
        "2025-06-01 24:00:00",
    ),
    FieldKind.TIME: _START_TIMES,
    FieldKind.INTEGER: _EDGE_CASE_NUMBERS,
    FieldKind.FLOAT: _EDGE_CASE_NUMBERS,
    FieldKind.TYPED_ID: (
        "swmr0",
        f"swmr2{NO_BREAK_SPACE}",
        "SWMR1",
        "swmr",
        "swmr" + "9" * 25,
    ),
}


def generate_edge_case_league(seed=7):
    """Generate rows for every table except ``workbooks``, keyed by table name."""
    rng = Random(seed)
    tables = _generate_register(rng)
    tables["race_lanes"] = _with_duplicates(rng, _generate_lanes(rng, tables))
    tables["nominations"] = _with_duplicates(rng, _generate_nominations(rng, tables))
    tables["sheet_rows"] = _generate_sheet_rows(rng)
    return tables


def _maybe_replace(rng, default, *replacements):
    return rng.choice(replacements) if rng.random() < 0.06 else default


def _random_key(rng, rows):
    return rng.choice(rows)[0]


def _generate_register(rng):
    coaches = [(f"co{n}", "Kit", f"Marsh{n // 2}", date(2020, 1, 1)) for n in range(5)]
    divisions = [
        *(("dv0", 13, "M", "co0"), ("dv1", 13, "M", "co1"), ("dv2", 14, "F", "co1")),
        *(("dv3", 21, "m", "co2"), ("dv4", 12, "F", "gone"), ("empty", 9, "F", "co3")),
    ]
    swimmers = [
        (
            f"swmr{number:02d}",
            rng.choice(_FIRST_NAMES),
            rng.choice(("Brook", "Brook", "Broook", f"Brook{NO_BREAK_SPACE}")),
            date(2012, 1, rng.randint(1, 2)),
            _maybe_replace(rng, 13, 4, 14),
            rng.choice("MMMF"),
            rng.choice(("dv0", "dv0", "dv0", "dv1", "dv2", "dv3", "dv4", "gone")),
        )
        for number in (*range(30), *range(98, 112))
    ]
    meets = [
        (
            f"mt{week}{day_offset}",
            week,
            get_meet_date(week) + timedelta(day_offset),
            rng.choice(_START_TIMES),
        )
        for week in WEEKS
        for day_offset in range(2)
    ]
    event_types = [(s, f"50 m {s}", s, 50, 1, "individual") for s in STROKES]
    event_types.append(("far", "50 m freestyle", "freestyle", 2**30, 8, "relay"))
    events = [
        (
            f"{meet_id}{type_id}",
            "5:45 PM",
            _maybe_replace(rng, meet_id, "gone"),
            _maybe_replace(rng, type_id, "gone"),
        )
        for meet_id, *_ in meets
        for type_id, *_ in event_types
    ]
    races = [
        (
            f"rc{number}",
            rng.choice(_START_TIMES),
            rng.choice(("Town Baths", "town baths", "Lido, outdoor", "Lido ")),
            rng.choice(("dv0", "dv0", "dv0", "dv1", "dv2", "dv3", "dv4", "gone")),
            _maybe_replace(rng, _random_key(rng, events), "gone"),
        )
        for number in range(160)
    ]
    outcomes = POINTS | {"DSQ": -1, "9th": 0}
    return {
        "coaches": coaches,
        "divisions": divisions,
        "swimmers": swimmers,
        "meets": meets,
        "event_types": event_types,
        "meet_events": events,
        "races": races,
        "result_types": [
            (f"rt-{name}", name, points) for name, points in outcomes.items()
        ],
    }


def _generate_lanes(rng, tables):
    active_swimmers = tables["swimmers"][:-3]
    rows = []
    for source_row in rng.sample(range(-5, 10**12), 1500):
        swimmer_id = rng.choice(
            ("swmr00", None, *(_random_key(rng, active_swimmers) for _ in range(3)))
        )
        recorded_at = datetime(2025, 6, 7, tzinfo=UTC) + timedelta(
            seconds=rng.uniform(0, 20_000)
        )
        rows.append(
            (
                source_row,
                _maybe_replace(rng, f"ln{source_row}", "reused", ""),
                _maybe_replace(rng, rng.randrange(3000, 3060) / 100, *_EDGE_CASE_TIMES),
                _maybe_replace(
                    rng, _random_key(rng, tables["races"]), None, "gone", "rc1", "rc2"
                ),
                _maybe_replace(rng, rng.randint(1, 8), 0, 9, None),
                _maybe_replace(rng, swimmer_id, "swmr1", "gone", ""),
                _maybe_replace(
                    rng, _random_key(rng, tables["result_types"]), None, "gone"
                ),
                _maybe_replace(
                    rng, recorded_at, None, datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
                ),
                rng.choice(_REMARKS),
            )
        )
    return rows


def _generate_nominations(rng, tables):
    id_formats = (
        "swmr{}",
        "swmr{:02d}",
        "swmr{:05d}",
        f"\tswmr{{}}{NO_BREAK_SPACE}",
        "swmr{}\n",
    )
    rows = []
    for source_row in rng.sample(range(10**6), 500):
        swimmer_id = rng.choice(id_formats).format(rng.choice((*range(25), 100, 110)))
        rows.append(
            (
                source_row,
                _maybe_replace(rng, f"nm{source_row}", "reused"),
                _maybe_replace(rng, date(2025, 6, rng.randint(1, 30)), None),
                _maybe_replace(
                    rng, _random_key(rng, tables["meet_events"]), None, "gone"
                ),
                _maybe_replace(
                    rng,
                    swimmer_id,
                    None,
                    None,
                    " ",
                    "swmr 1",
                    *_EDGE_CASE_CELLS[FieldKind.TYPED_ID],
                ),
            )
        )
    return rows


def _with_duplicates(rng, rows):
    all_rows = rows + rng.choices(rows, k=len(rows) // 20)
    return rng.sample(all_rows, len(all_rows))


def _generate_sheet_rows(rng):
    workbooks = {
        (club_id, revision): _generate_corrupted_workbook(
            rng, faults=rng.choice((0, 0, 1, 1, 2, 40))
        )
        for club_id in range(1, 21)
        for revision in rng.sample(range(1, 9), rng.randint(1, 4))
    }
    extra_rows = [
        (3, 99, "Desk notes", 1, ["only a stray sheet"]),
        (4, 1, "swimmer_done", 2, []),
    ]
    return workbooks_to_sheet_rows(workbooks) + extra_rows


def _generate_corrupted_workbook(rng, faults):
    """Build a valid workbook, then apply ``faults`` random corruptions to it."""
    workbook = make_valid_workbook()
    for _ in range(faults):
        name = rng.choice([name for name, records in workbook.items() if records])
        records, fault_selector = workbook[name], rng.random()
        record = rng.choice(records)
        if fault_selector < 0.02:
            del workbook[name]
        elif fault_selector < 0.1:
            records.remove(record)
        elif fault_selector < 0.25:
            records.append(list(record))
        elif fault_selector < 0.3:
            del record[rng.randrange(len(record) + 1) :]
        elif record:
            field_index = rng.randrange(min(len(record), len(ENTITIES[name].fields)))
            kind = ENTITIES[name].fields[field_index].kind
            record[field_index] = rng.choice((None, "", " ", *_EDGE_CASE_CELLS[kind]))
    return workbook
