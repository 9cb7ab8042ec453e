"""Tests for quality checks, dashboard data and common queries against hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from tests.support.builders import (
    lane,
    get_meet_date,
    make_nomination,
    register,
    write_tables,
)
from tests.support.comparing import collect_sorted_rows
from tests.support.workbooks import workbooks_to_sheet_rows, make_valid_workbook
from tumbleturn.cli import discover_commands
from tumbleturn.views.nominations import HONOURED, NO_SHOW, UNANNOUNCED

QUERIES = discover_commands()

AL, BO, CY, DI, ED = (f"swmr0{number}" for number in range(1, 6))
FIRST = "boys/freestyle/1"
SECOND = "boys/freestyle/2"
MEDLEY = "girls/medley/1"
BORN = date(2012, 1, 1)
LEAGUE = register() | {
    "coaches": [*register()["coaches"], ("co3", "Max", "Pool", BORN)],
    "swimmers": [
        *register()["swimmers"],
        (DI, "Di", "Weir", BORN, 15, "F", "boys"),
        (ED, "Ed", "Ford", BORN, 13, "M", "gone"),
    ],
    "races": [
        (FIRST, "5:30 PM", "Baths", "boys", "freestyle/1"),
        (SECOND, "5:30 PM", "Baths", "boys", "freestyle/2"),
        (MEDLEY, "5:30 PM", "Lido", "girls", "medley/1"),
    ],
    "race_lanes": [
        lane(1, AL, "1st", 25.0),
        lane(2, BO, "2nd", 40.0),
        lane(3, None),
        lane(4, AL, "3rd", 41.0),
        lane(5, BO, "1st", 20.0, SECOND),
        lane(6, AL, "DSQ", 0.0, SECOND),
        lane(7, CY, race=MEDLEY),
        lane(8, AL, "1st", 50.0, MEDLEY),
        lane(9, BO, "DNS", race=MEDLEY, lane_number=None),
        *(lane(row, None, race="unknown") for row in range(17, 26)),
    ],
    "nominations": [
        make_nomination(1, "swmr1"),
        make_nomination(2, AL),
        make_nomination(3, DI, "freestyle/2", date_nominated=date(2025, 6, 20)),
        make_nomination(4, "swmr99", "butterfly/1", date_nominated=date(2025, 5, 30)),
    ],
    "sheet_rows": workbooks_to_sheet_rows({(1, 1): make_valid_workbook()}),
}


class ExpectedResult(NamedTuple):
    """Expected sorted rows of a query after filtering by ``where`` and selecting ``columns``."""

    columns: str
    rows: list
    where: str = "true"
    limit: int | None = None


EXPECTED_RESULTS = {
    "sheet_to_table": ExpectedResult(
        "source_row time_taken", [(4, "31.5"), (5, " 32.25"), (6, "41.2")]
    ),
    "drop_blank_keys": ExpectedResult(
        "source_row", [2, 3, 4], "entity = 'nominations'"
    ),
    "row_count_reconcile": ExpectedResult(
        "*", [(1, 1, "nominations", 5, 1, 1, 1, 2)], "entity = 'nominations'"
    ),
    "meet_staffing_gaps": ExpectedResult(
        "number_required assigned active shortfall", [(2, 1, 1, 1)]
    ),
    "orphan_swimmers": ExpectedResult("*", [1]),
    "orphan_nominations": ExpectedResult("*", [1]),
    "empty_lanes": ExpectedResult("*", [11]),
    "raced_without_nominating": ExpectedResult("swimmer_id races", [(BO, 3), (CY, 1)]),
    "swimmer_division_mismatches": ExpectedResult(
        "swimmer_id mismatch", [(DI, "both")]
    ),
    "division_roster": ExpectedResult(
        "coach swimmers", [("Kit Marsh", 3), ("Lou Reed-Bed", 1)]
    ),
    "v_weekly_trends": ExpectedResult("source_row", [1, 2, 5, 8]),
    "season_overview": ExpectedResult(
        "*", [("boys", "13M", 3, 5, 31, "Al Brook"), ("girls", "13F", 1, 1, 0, None)]
    ),
    "nomination_status_counts": ExpectedResult(
        "*", [(HONOURED, 1), (NO_SHOW, 1), (UNANNOUNCED, 6)]
    ),
    "unnominated_entries": ExpectedResult("swimmer_id", [AL, AL, BO, BO, BO, CY]),
    "age_group_rankings": ExpectedResult(
        "best_time league_rank", [(20, 1), (25, 2), (50, 1)]
    ),
    "participation_rollup": ExpectedResult(
        "week entries swimmers total_points dnf_dsq",
        [("1", 4, 3, 23, 0), ("2", 2, 2, 8, 1), ("ALL", 6, 3, 31, 1)],
        "totalled_over IN (3, 7)",
    ),
    "dnf_rate_heatmap": ExpectedResult(
        "coach_id dnf_dsq_rate_pct", [("co1", 25), ("co2", 0)]
    ),
    "dashboard_refresh": ExpectedResult("*", [(4, 2, 6, 31, 16.67, 4, 6)]),
    "swimmer_cards": ExpectedResult(
        "printed_name birth_year", [("Di Weir", 2012)], "age = 15"
    ),
    "swimmers_aged": ExpectedResult("swimmer_id", [AL, BO, CY, ED]),
    "people_directory": ExpectedResult("role", ["coach"] * 3 + ["swimmer"] * 5),
    "swimmer_placements": ExpectedResult(
        "division_label", [None, "13F", "13M", "13M", "13M"]
    ),
    "idle_coaches": ExpectedResult("coach_id", ["co3"]),
    "large_divisions": ExpectedResult("*", [("boys", 3, 5 / 3)]),
    "race_programme": ExpectedResult(
        "race_id meet_date",
        [
            (FIRST, get_meet_date(1)),
            (SECOND, get_meet_date(2)),
            (MEDLEY, get_meet_date(1)),
        ],
    ),
    "division_pools": ExpectedResult("*", [("boys", "Baths"), ("girls", "Lido")]),
    "busiest_pools": ExpectedResult("*", [("Baths", 2, 1), ("Lido", 1, 2)]),
    "impossible_lanes": ExpectedResult("source_row", [6, 9]),
    "lanes_awaiting_result": ExpectedResult("source_row", [7]),
    "lane_states": ExpectedResult(
        "*",
        [(3, "empty", "other"), (6, "untimed", "other"), (8, "timed", "outside")],
        "source_row IN (3, 6, 8)",
    ),
    "lane_labels": ExpectedResult(
        "label", [None, f"{MEDLEY}/8"], "source_row IN (8, 9)"
    ),
    "race_occupancy": ExpectedResult(
        "*", [(FIRST, 4, 2), (SECOND, 2, 2), (MEDLEY, 3, 3), ("unknown", 9, 0)]
    ),
    "overfull_races": ExpectedResult("race_id", ["unknown"]),
    "swimmers_without_lanes": ExpectedResult("swimmer_id", [DI, ED]),
    "honoured_nominations": ExpectedResult("source_row", [1]),
    "late_nominations": ExpectedResult("source_row", [3]),
    "earliest_sign_ups": ExpectedResult("source_row", [1, 4], limit=2),
    "event_demand": ExpectedResult(
        "nominations heats", [(None, 1), (1, None), (1, 1), (2, 1)]
    ),
    "uncompleted_entries": ExpectedResult("source_row", [6]),
    "entry_outcomes": ExpectedResult(
        "*", [(6, "DSQ", 0), (7, "pending", 0), (8, "1st", 8)], "source_row > 5"
    ),
    "swim_speeds": ExpectedResult(
        "*", [(1, 2, 50), (2, 1.25, 80), (5, 2.5, 40), (8, 1, 100)]
    ),
    "league_totals": ExpectedResult("*", [(6, 31, 250, 6.2)]),
    "average_times": ExpectedResult(
        "mean_hundredths mean_tenths", [(28.33, 28.3), (50, 50)]
    ),
    "pool_visitors": ExpectedResult("*", [("Baths", 2), ("Lido", 2)]),
    "medal_table": ExpectedResult("*", [(AL, 2, 0, 0), (BO, 1, 1, 0), (CY, 0, 0, 0)]),
    "swimmer_strokes": ExpectedResult(
        "*", [(AL, "freestyle, medley"), (BO, "freestyle"), (CY, "medley")]
    ),
    "strongest_strokes": ExpectedResult(
        "points stroke_rank", [(None, 1), (8, 1), (8, 1), (15, 1)]
    ),
    "race_days": ExpectedResult(
        "swimmer_id day_number", [(AL, 1), (AL, 2), (BO, 1), (BO, 2), (CY, 1)]
    ),
    "workload_to_date": ExpectedResult(
        "entries_to_date", [2, 2, 3], f"swimmer_id = '{AL}'"
    ),
    "weekly_points": ExpectedResult(
        "*", [("boys", 1, 15), ("boys", 2, 8), ("girls", 1, 8)]
    ),
    "weekly_points_change": ExpectedResult(
        "week change", [(1, None), (1, None), (2, -7)]
    ),
    "running_weekly_points": ExpectedResult(
        "weeks mean_points", [(1, 8), (1, 15), (2, 11.5)]
    ),
    "best_weeks": ExpectedResult("*", [(1, 2)]),
    "top_scorers": ExpectedResult(
        "swimmer_id total_points", [(AL, 16), (BO, 15)], limit=2
    ),
    "points_per_race": ExpectedResult(
        "*", [(AL, 16 / 3), (BO, 7.5), (CY, 0), (DI, None)]
    ),
    "fastest_per_age_group": ExpectedResult(
        "source_row place", [(1, 2), (5, 1), (8, 1)], limit=2
    ),
}


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), LEAGUE)


@pytest.fixture(scope="module")
def results(spark, tables_dir):
    """Run the queries concurrently, since planning dominates their runtime at this data size."""

    def run_query(name, expected):
        options = {"limit": expected.limit} if expected.limit else {}
        result = QUERIES[name](spark, tables_dir, **options).filter(expected.where)
        rows = collect_sorted_rows(result.select(expected.columns.split()))
        return [row if len(row) > 1 else row[0] for row in rows]

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, expected)
            for name, expected in EXPECTED_RESULTS.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == EXPECTED_RESULTS[name].rows


def test_swimmer_directory_is_sorted_for_printing(spark, tables_dir):
    rows = QUERIES["swimmer_directory"](spark, tables_dir).collect()
    assert [row.swimmer_id for row in rows] == [DI, AL, BO, CY, ED]


def test_reports_handle_extremely_large_times(spark, tmp_path):
    lanes = [
        lane(1, AL, "1st", 1e300),
        lane(2, AL, "1st", 1e16, SECOND),
        lane(3, CY, "1st", 30.0, MEDLEY),
    ]
    tables_dir = write_tables(tmp_path, LEAGUE | {"race_lanes": lanes})
    assert collect_sorted_rows(
        QUERIES["average_times"](spark, tables_dir), "mean_tenths"
    ) == [(30,), (5e299,)]
    counts = dict(collect_sorted_rows(QUERIES["season_report_run"](spark, tables_dir)))
    assert (counts["running_average"], counts["weekly_improvement"]) == (2, 1)
