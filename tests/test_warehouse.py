"""End-to-end tests for extracting workbooks to CSV and loading the warehouse."""

import csv
import shutil
from datetime import date
from pathlib import Path

import pytest

from tests.support.builders import create_df, write_tables
from tests.support.comparing import assert_same_result, collect_sorted_rows
from tests.support.failures import Stopped
from tests.support.workbooks import (
    workbooks_to_sheet_rows,
    make_valid_workbook,
    workbook_to_xlsx,
)
from tumbleturn import cli
from tumbleturn.entities import ENTITIES, WORKBOOK_KEY
from tumbleturn.plans import warehouse as plan
from tumbleturn.plans.extract import extract_sheet_rows
from tumbleturn.plans.publishing import adhoc_view_sql
from tumbleturn.plans.reports import club_report_run
from tumbleturn.plans.warehouse import (
    BrokenReferenceError,
    Warehouse,
    rebuild,
    count_table_rows,
)
from tumbleturn.sources import releases
from tumbleturn.sources.club_csv import heading
from tumbleturn.sources.releases import get_current_release
from tumbleturn.streaming.intake import take_in

INCREASED_POINTS = [["r1", "1st", "20"], ["r2", "2nd", "20"]]


def stop_after(table_name):
    def on_table_finished(table):
        if table == table_name:
            raise Stopped

    return on_table_finished


@pytest.fixture(scope="module")
def uploaded(spark, tmp_path_factory):
    """Process valid and invalid uploads and return the output directory and leaderboards."""
    workbooks = {
        (1, 1): make_valid_workbook(),
        (1, 2): make_valid_workbook(result_types=INCREASED_POINTS),
        (1, 3): make_valid_workbook(divisions=[["dv1", "99", "M", "co1"]]),
        (2, 1): make_valid_workbook(),
        (2, 2): make_valid_workbook(officials=None),
        (3, 1): make_valid_workbook(divisions=[["dv1", "n/a", "M", "co1"]]),
    }
    files = [(*key, workbook_to_xlsx(workbook)) for key, workbook in workbooks.items()]
    # This upload is deliberately unreadable.
    files.append((3, 2, b"cut short"))
    source_dir = write_tables(tmp_path_factory.mktemp("uploads"), {"workbooks": files})
    out_dir = str(tmp_path_factory.mktemp("out"))
    return out_dir, plan.workbooks_to_leaderboard(spark, source_dir, out_dir)


@pytest.fixture(scope="module")
def later_csv_dir(spark, tmp_path_factory):
    """Copy a second extract into plain subdirectories, as an external system would deliver it."""
    workbooks = {
        (5, 1): make_valid_workbook(nominations=[]),
        (6, 1): make_valid_workbook(meets=None),
    }
    release = extract_sheet_rows(
        create_df(spark, "sheet_rows", workbooks_to_sheet_rows(workbooks))
    )
    csv_dir = tmp_path_factory.mktemp("csv")
    for name in release.data_sets:
        shutil.copytree(release.folders(name)[0].removeprefix("file:"), csv_dir / name)
    unlisted_csv = "club_id,revision,source_row,lane_type_id,lane_number\n7,1,2,l1,1\n"
    (csv_dir / "lane_types" / "stray.csv").write_text(unlisted_csv)
    return str(csv_dir)


def test_leaderboards_use_highest_valid_revision_per_club(uploaded):
    _, leaderboards = uploaded
    assert collect_sorted_rows(leaderboards) == [
        (1, 2, "dv1", "swmr01", "Al Brook", 20, 1, 1),
        (1, 2, "dv1", "swmr02", "Bo Creek", 20, 0, 2),
        (2, 1, "dv1", "swmr01", "Al Brook", 8, 1, 1),
        (2, 1, "dv1", "swmr02", "Bo Creek", 7, 0, 2),
    ]


def test_rejected_workbooks_are_reported_with_reason(spark, uploaded):
    out_dir, _ = uploaded
    rejected = get_current_release(spark, f"{out_dir}/reports").read(
        "refused_workbooks"
    )
    assert collect_sorted_rows(rejected, *WORKBOOK_KEY, "reason") == [
        (1, 3, "broken_rules"),
        (2, 2, "missing_sheet"),
        (3, 1, "junk_number"),
        (3, 2, "damaged"),
    ]
    violations = Warehouse.open(spark, f"{out_dir}/warehouse").violations()
    assert collect_sorted_rows(violations) == [
        (1, 3, "divisions", 2, "range", "age", "99")
    ]


def test_extraction_audit_matches_csv_row_counts(spark, uploaded):
    extract = get_current_release(spark, f"{uploaded[0]}/csv")
    audit = {row[:3]: row[3:] for row in collect_sorted_rows(extract.read("audit"))}
    written_counts = dict.fromkeys(audit, 0)
    for entity in ENTITIES:
        for path in Path(extract.folders(entity)[0]).glob("*.csv"):
            with path.open(newline="", encoding="utf-8") as csv_file:
                for record in csv.DictReader(csv_file):
                    written_counts[
                        int(record["club_id"]), int(record["revision"]), entity
                    ] += 1

    assert len(audit) == 7 * 14
    assert written_counts == {key: counts[1] for key, counts in audit.items()}
    assert audit[1, 3, "race_lanes"] == ("ok", 3, 1, 0)
    assert audit[1, 3, "nominations"] == ("ok", 2, 0, 1)
    assert audit[3, 1, "race_lanes"] == ("junk_number", 0, 0, 0)


def test_tables_are_typed_and_preserve_unparseable_dates(spark, uploaded):
    season = Warehouse.open(spark, f"{uploaded[0]}/warehouse").season(club_id=2)
    assert collect_sorted_rows(season["swimmers"], "dob", "age")[1] == (
        date(2012, 2, 2),
        13,
    )
    assert collect_sorted_rows(season["coaches"])[0][-2:] == (None, "ask the desk")
    assert collect_sorted_rows(season["role_types"], "role_description") == [
        ('Says "go",\r\nloudly',)
    ]


def test_reports_and_adhoc_sql_run_on_warehouse(spark, uploaded, tmp_path):
    warehouse_dir = f"{uploaded[0]}/warehouse"
    assert club_report_run(spark, warehouse_dir, 2, str(tmp_path)).count() == 12
    read_report = get_current_release(spark, str(tmp_path)).read
    assert collect_sorted_rows(
        read_report("season_best_times"), "swimmer_id", "fastest_time"
    ) == [("swmr01", 31.5)]
    assert collect_sorted_rows(read_report("division_leaderboard"), "total_points") == [
        (7,),
        (8,),
    ]
    assert collect_sorted_rows(read_report("lane_utilisation"), "utilisation_pct") == [
        (66.7,)
    ]

    statement = "SELECT club_id, count(*) AS pairs FROM v_nomination_audit GROUP BY ALL"
    assert collect_sorted_rows(
        adhoc_view_sql(spark, warehouse_dir, statement=statement)
    ) == [(1, 2), (2, 2)]


def test_club_csv_import_matches_workbook_import(spark, uploaded, tmp_path):
    assert [heading("result_type_id"), heading("race_id")] == [
        "resultTypeID",
        "raceInstanceID",
    ]
    for index, (name, records) in enumerate(make_valid_workbook().items()):
        header = [heading(field) for field in ENTITIES[name].field_names]
        with (tmp_path / f"{index}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as csv_file:
            csv.writer(csv_file).writerows(
                row[: len(header)][::-1] for row in [header, *records]
            )

    summary = plan.import_club_csv(spark, str(tmp_path), f"{tmp_path}/out", club_id=2)
    assert collect_sorted_rows(summary) == [(2, 1, "published", 0, 21, 2)]
    from_csv = Warehouse.open(spark, f"{tmp_path}/out/warehouse")
    from_workbook = Warehouse.open(spark, f"{uploaded[0]}/warehouse")
    for name in ENTITIES:
        assert_same_result(
            from_csv.table(name), from_workbook.table(name).filter("club_id = 2")
        )


def test_interrupted_rebuild_is_unpublished_and_resumable(
    spark, uploaded, later_csv_dir, tmp_path
):
    warehouse_dir = str(
        shutil.copytree(f"{uploaded[0]}/warehouse", tmp_path / "warehouse")
    )
    previous_release = Warehouse.open(spark, warehouse_dir).release
    for table in ("coaches", "swimmers"):
        with pytest.raises(Stopped):
            rebuild(spark, later_csv_dir, warehouse_dir, stop_after(table))
        assert Warehouse.open(spark, warehouse_dir).release == previous_release

    (completed_swimmers_dir,) = Path(warehouse_dir).glob("0000000002-*/swimmers")
    assert not list(Path(warehouse_dir).glob("0000000002-*/race_lanes"))
    # Simulate a partial file left by an interrupted write.
    (completed_swimmers_dir.parent / "race_lanes").mkdir()
    (completed_swimmers_dir.parent / "race_lanes" / "part-0.parquet").write_bytes(
        b"PAR1 half"
    )

    warehouse = rebuild(spark, later_csv_dir, warehouse_dir)
    table_counts = {
        entity: counts
        for entity, *counts in collect_sorted_rows(count_table_rows(warehouse))
    }
    assert warehouse.release.folders("swimmers") == [str(completed_swimmers_dir)]
    assert table_counts == {
        entity: [len(records), int(bool(records))]
        for entity, records in make_valid_workbook(nominations=[]).items()
    }

    assert collect_sorted_rows(warehouse.workbooks(), "reason") == [
        (None,),
        ("missing_sheet",),
        ("unlisted",),
    ]

    files_before = set(Path(warehouse_dir).rglob("*"))
    assert rebuild(spark, later_csv_dir, warehouse_dir).release == warehouse.release
    assert set(Path(warehouse_dir).rglob("*")) == files_before


def test_broken_reference_blocks_publishing_until_full_rebuild(
    spark, later_csv_dir, tmp_path, monkeypatch
):
    original_typed_table = plan.typed_table

    def typed_table_without_coaches(text_table, entity, verdicts):
        table = original_typed_table(text_table, entity, verdicts)
        return table.limit(0) if entity.name == "coaches" else table

    monkeypatch.setattr(plan, "typed_table", typed_table_without_coaches)
    with pytest.raises(BrokenReferenceError, match="1 broken references.*coach_id"):
        rebuild(spark, later_csv_dir, str(tmp_path))
    assert get_current_release(spark, str(tmp_path)).number == 0

    monkeypatch.undo()
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["rebuild_from_csv", later_csv_dir, str(tmp_path), "--from-scratch"])
    assert Warehouse.open(spark, str(tmp_path)).table("coaches").count() == 1


def test_uploads_extend_rebuilt_warehouse_and_compaction_drops_superseded_records(
    spark, uploaded, tmp_path, monkeypatch
):
    monkeypatch.setattr(releases, "MAX_PARTS", 1)
    warehouse_dir = str(
        shutil.copytree(f"{uploaded[0]}/warehouse", tmp_path / "warehouse")
    )
    draft = releases.create_update_draft(get_current_release(spark, warehouse_dir))
    take_in(
        draft,
        create_df(
            spark, "workbooks", [(2, 5, workbook_to_xlsx(make_valid_workbook()))]
        ),
    )
    release = draft.publish()

    assert collect_sorted_rows(release.read("coaches"), *WORKBOOK_KEY) == [
        (1, 2),
        (2, 5),
    ]
    assert collect_sorted_rows(Warehouse(release).violations(), *WORKBOOK_KEY) == [
        (1, 3)
    ]
