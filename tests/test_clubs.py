"""Tests for the multi-club warehouse jobs: import, reports, export, reconciliation and consolidation."""

import csv
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.builders import create_df
from tests.support.comparing import (
    assert_same_result,
    run_sql_definition,
    collect_sorted_rows,
)
from tests.support.workbooks import workbooks_to_sheet_rows, make_valid_workbook
from tumbleturn.entities import ENTITIES, WORKBOOK_KEY
from tumbleturn.plans import consolidation
from tumbleturn.plans.imports import import_deliveries
from tumbleturn.plans.publishing import export_warehouse
from tumbleturn.plans.reconciliation import reconcile_counts
from tumbleturn.plans.reports import warehouse_reports
from tumbleturn.plans.warehouse import BrokenReferenceError, Warehouse, add_sheet_rows
from tumbleturn.sources.club_csv import file_name, heading
from tumbleturn.sources.deliveries import ParsedDeliveries, list_deliveries
from tumbleturn.sources.releases import get_current_release
from tumbleturn.sources.tables import SEASON_SCHEMAS, read_table
from tumbleturn.views.totals import v_season_points

CLEAN = make_valid_workbook(
    race_lanes=[
        ["ln1", "31.5", "rc1", "l1", "swmr01", "r1"],
        ["0", "", "rc1", "l2", "", ""],
    ],
    nominations=[],
)


@pytest.fixture(scope="module")
def warehouse(spark, data_dir):
    """Load the sample clubs, whose IDs overlap, plus two small clubs, the second with no results."""
    no_results = make_valid_workbook(
        race_lanes=[], nominations=[], result_types=[["best", "1st", "8"]]
    )
    small_clubs_df = create_df(
        spark,
        "sheet_rows",
        workbooks_to_sheet_rows({(1, 1): make_valid_workbook(), (2, 1): no_results}),
    )
    return add_sheet_rows(
        read_table(spark, str(data_dir / "sf0.01"), "sheet_rows").union(small_clubs_df)
    )


@pytest.fixture(scope="module")
def club_dirs(warehouse, tmp_path_factory):
    """Write the first four clubs as standalone league datasets and return their directories by club ID."""
    season = warehouse.season()
    club_ids = [
        club_id for (club_id,) in collect_sorted_rows(season["workbooks"], "club_id")
    ][:4]
    dirs_by_club = {club_id: tmp_path_factory.mktemp("club") for club_id in club_ids}
    for name in SEASON_SCHEMAS:
        table = season[name].toArrow()
        for club_id, club_dir in dirs_by_club.items():
            pq.write_table(filter_by_club(table, club_id), club_dir / f"{name}.parquet")
    return dirs_by_club


def filter_by_club(table, club_id):
    return table.filter(pc.field("club_id") == club_id).drop_columns(list(WORKBOOK_KEY))


def deliver(delivery_dir, workbook, reverse=False):
    delivery_dir.mkdir(parents=True)
    for name, records in workbook.items():
        header = [heading(field) for field in ENTITIES[name].field_names]
        rows = ([*row[: len(header)], "note"] for row in [header, *records])
        with (delivery_dir / file_name(ENTITIES[name])).open(
            "w", newline="", encoding="utf-8"
        ) as csv_file:
            csv.writer(csv_file).writerows(
                row[::-1] if reverse else row for row in rows
            )


@pytest.mark.parametrize(
    ("job", "data_sets"), [(warehouse_reports, 12), (export_warehouse, 6)]
)
def test_per_club_output_matches_sql_run_in_isolation(
    spark, warehouse, club_dirs, tmp_path, job, data_sets
):
    summary_df = job(spark, warehouse.release.root, str(tmp_path))
    table_names = get_current_release(spark, str(tmp_path)).data_sets
    tables = {name: pq.read_table(tmp_path / name) for name in table_names}
    assert len(tables) == data_sets
    for name, table in tables.items():
        for club_id, club_dir in club_dirs.items():
            assert_same_result(
                filter_by_club(table, club_id), run_sql_definition(str(club_dir), name)
            )

    if job is warehouse_reports:
        metrics = {row[:-1]: row[-1] for row in collect_sorted_rows(summary_df)}
        assert len(metrics) == sum(map(len, tables.values()))
        assert metrics[1, 1, "season_best_times", "freestyle|dv1"] == 31.5
        assert metrics[2, 1, "nomination_reliability", ""] is None


def test_consolidation_preserves_swimmer_points(spark, warehouse, tmp_path):
    id_map_df = consolidation.consolidate(spark, warehouse.release.root, str(tmp_path))
    league_ids = {row[:3]: row[3] for row in collect_sorted_rows(id_map_df)}
    columns = "swimmer_id", "races_entered", "total_points"
    club_totals = collect_sorted_rows(
        warehouse.register_views()["v_season_points"], "club_id", *columns
    )
    assert collect_sorted_rows(
        v_season_points(spark, str(tmp_path)), *columns
    ) == sorted(
        (league_ids[club_id, "swimmers", swimmer_id], *totals)
        for club_id, swimmer_id, *totals in club_totals
    )
    assert league_ids[1, "result_types", "r1"] == league_ids[2, "result_types", "best"]

    league_lanes = collect_sorted_rows(
        read_table(spark, str(tmp_path), "race_lanes"), "source_row", "race_lane_id"
    )
    club_lanes = collect_sorted_rows(
        warehouse.table("race_lanes"), "club_id", "source_row", "race_lane_id"
    )
    assert list(dict(league_lanes).values()) == [
        league_ids[club, "race_lanes", lane] for club, _, lane in club_lanes
    ]


def test_league_tables_with_id_collisions_are_not_published(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(consolidation, "_league_id", lambda entity, name: F.col(name))
    with pytest.raises(BrokenReferenceError):
        consolidation.consolidate(spark, warehouse.release.root, str(tmp_path))
    assert not (tmp_path / "swimmers.parquet").exists()


def test_counts_are_reconciled_against_custom_expected_counts(
    spark, warehouse, tmp_path
):
    csv_lines = [
        "2,rows:swimmers,1",
        "0,empty_lanes,1",
        "5,rows:divers,1",
        "3,rows:meets,9",
    ]
    (tmp_path / "list.csv").write_text(
        "\n".join(["expected,check_name,club_id", *csv_lines])
    )
    report_df = reconcile_counts(
        spark, warehouse.release.root, f"{tmp_path}/list.csv", str(tmp_path)
    )

    assert collect_sorted_rows(report_df.filter("passed IS NOT NULL")) == [
        (1, "empty_lanes", 1, 1, 0, 1, False),
        (1, "rows:divers", None, None, 5, None, False),
        (1, "rows:swimmers", 1, 2, 2, 0, True),
        (9, "rows:meets", None, 0, 3, -3, False),
    ]
    assert report_df.filter("club_id = 2 AND expected IS NULL").count() == 16
    assert Warehouse.open(spark, warehouse.release.root).release == warehouse.release


def test_only_valid_newer_deliveries_replace_club_data(spark, tmp_path):
    first_dir = tmp_path / "first lot"
    second_dir = tmp_path / "second"
    warehouse_dir = f"{tmp_path}/store"
    for name in ("1_1", "2_2", "3_1"):
        deliver(first_dir / name, CLEAN)
    import_deliveries(spark, str(first_dir), warehouse_dir)

    deliver(
        second_dir / "1_2",
        CLEAN | {"coaches": [["co1", " Kim ", "NULL", "?"]]},
        reverse=True,
    )
    deliver(second_dir / "2_1", CLEAN)
    deliver(second_dir / "2_3", make_valid_workbook())
    deliver(second_dir / "4_1", CLEAN | {"divisions": [["dv1", "n/a", "X", "co1"]]})
    deliver(second_dir / "5_1", {})
    deliver(second_dir / "6_1", CLEAN)
    deliver(second_dir / "final", CLEAN)
    # Write invalid UTF-8 to simulate a corrupt file.
    (second_dir / "6_1" / "nomination_instances.csv").write_bytes(b"\xff\xfe")
    report = collect_sorted_rows(
        import_deliveries(spark, str(second_dir), warehouse_dir)
    )

    assert len(report) == 7 * 14
    assert [(row[0], *row[3:]) for row in report if row[2] == "race_lanes"] == [
        (None, "misnamed", None, 0),
        (1, "published", 2, 2),
        (2, "superseded", 2, 0),
        (2, "broken_rule", 3, 0),
        (4, "junk_number", 2, 0),
        (5, "missing_file", None, 0),
        (6, "damaged", 2, 0),
    ]
    loaded_warehouse = Warehouse.open(spark, warehouse_dir)
    assert collect_sorted_rows(
        loaded_warehouse.table("coaches"), *WORKBOOK_KEY, "first_name", "last_name"
    ) == [
        (1, 2, " Kim ", "NULL"),
        (2, 2, "Kit", "Marsh"),
        (3, 1, "Kit", "Marsh"),
    ]
    descriptions = collect_sorted_rows(
        loaded_warehouse.table("role_types"), "role_description"
    )
    assert descriptions == [('Says "go",\r\nloudly',)] * 3

    files_before_rerun = set(Path(warehouse_dir).rglob("*"))
    assert (
        collect_sorted_rows(import_deliveries(spark, str(second_dir), warehouse_dir))
        == report
    )
    assert set(Path(warehouse_dir).rglob("*")) == files_before_rerun


def test_new_deliveries_are_read_without_listing_every_file(
    spark, tmp_path, monkeypatch
):
    for dir_name in ("1_1", "1_2"):
        deliver(tmp_path / dir_name, CLEAN)
    (tmp_path / "1_2" / "coaches.csv").write_text("")
    (tmp_path / "2_2").write_text("no folder")
    new_deliveries_df = list_deliveries(spark, str(tmp_path)).filter("revision = 2")
    monkeypatch.delattr(type(spark.read), "load")
    assert collect_sorted_rows(
        ParsedDeliveries(str(tmp_path), new_deliveries_df).files
    ) == sorted(
        (1, 2, name, len(records), None)
        for name, records in CLEAN.items()
        if name != "coaches"
    )
