"""Tests for data cleaning and validation, using hand-computed expected values."""

from tests.support.builders import create_df, lane, make_nomination
from tests.support.comparing import collect_sorted_rows
from tests.support.workbooks import workbooks_to_sheet_rows, make_valid_workbook
from tumbleturn.cleaning.poolside import audit_trail, clean_lanes, clean_nominations
from tumbleturn.cleaning.sheets import clean_records
from tumbleturn.quality.workbook_checks import find_violations, build_inventory
from tumbleturn.scratch import materialise

LANES = [
    *[lane(6, "swmr01", "2nd", 41.2)] * 2,
    lane(1, "swmr01", "1st", 31.0),
    lane(7, None, "DNS"),
    lane(8, None),
]
NOMINATIONS = [
    make_nomination(3, "swmr01", nomination_id="nm1"),
    make_nomination(2, "swmr1"),
]


def test_duplicate_swimmer_is_nulled_and_lane_time_is_preserved(spark, many_partitions):
    cleaned_df = clean_lanes(create_df(spark, "race_lanes", LANES))
    columns = ["source_row", "swimmer_id", "result_type_id", "time_taken", "nulled"]
    assert collect_sorted_rows(cleaned_df, *columns) == [
        (1, "swmr01", "1st", 31.0, False),
        (6, None, None, 41.2, True),
        (7, None, "DNS", None, False),
        (8, None, None, None, False),
    ]


def test_nomination_deduplication_keeps_earliest_row_per_normalised_swimmer_id(spark):
    cleaned_df = clean_nominations(create_df(spark, "nominations", NOMINATIONS))
    assert collect_sorted_rows(cleaned_df, "nomination_id", "swimmer_id") == [
        ("nm2", "swmr01")
    ]
    assert collect_sorted_rows(clean_nominations(cleaned_df)) == collect_sorted_rows(
        cleaned_df
    )


def test_audit_trail_records_every_fix(spark):
    audit_df = audit_trail(
        create_df(spark, "race_lanes", LANES),
        create_df(spark, "nominations", NOMINATIONS),
    )
    assert collect_sorted_rows(audit_df) == [
        ("nominations", 2, "id_normalised", "swmr1", None),
        ("nominations", 3, "nomination_dropped", "swmr01", 2),
        ("race_lanes", 6, "copies_removed", "swmr01", None),
        ("race_lanes", 6, "swimmer_nulled", "swmr01", 1),
    ]


def test_sheet_rows_are_converted_to_clean_records(spark):
    sheet_rows_df = create_df(
        spark, "sheet_rows", workbooks_to_sheet_rows({(1, 1): make_valid_workbook()})
    )
    cleaned_rows = collect_sorted_rows(
        clean_records(sheet_rows_df), "entity", "source_row", "fields"
    )
    records = {
        (entity, source_row): fields for entity, source_row, fields in cleaned_rows
    }

    assert len(records) == 21
    assert records["officials", 3] == ["of1", "Ira", "Wells", "2021-03-01", "ACTIVE"]
    assert records["coaches", 2][3] == "ask the desk"
    assert records["meets", 2] == ["mt1", "1", "2025-06-07", "17:00:00"]
    assert records["swimmers", 2][-1] == "dv1"
    assert records["swimmers", 3][4] == "13"
    assert records["race_lanes", 5] == ["ln2", "32.25", "rc1", "l2", "swmr02", "r2"]
    assert records["race_lanes", 6] == ["ln3", "41.2", "rc1", "l3", None, None]
    assert records["nominations", 2] == ["nm9", "2025-06-01", "me1", "swmr01"]
    assert ("nominations", 3) not in records


def test_each_constraint_type_is_validated_per_workbook(spark):
    invalid_workbook = make_valid_workbook(
        coaches=[
            ["co2", "Kit", "", "2020-01-01"],
            ["co2", "Lou", "Reed", "2020-01-01"],
        ],
        divisions=[["dv1", "21", "m", "co1"]],
        lane_types=[["l1", "7"], ["l2", "7.0"], ["l3", "n/a"]],
    )
    sheet_rows = workbooks_to_sheet_rows(
        {(1, 1): make_valid_workbook(), (1, 2): invalid_workbook}
    )
    records_df = materialise(clean_records(create_df(spark, "sheet_rows", sheet_rows)))
    assert collect_sorted_rows(find_violations(records_df)) == [
        (1, 2, "coaches", 2, "not_null", "last_name", None),
        (1, 2, "coaches", 2, "primary_key", "key", "co2"),
        (1, 2, "divisions", 2, "enum", "gender", "m"),
        (1, 2, "divisions", 2, "foreign_key", "coach_id", "co1"),
        (1, 2, "divisions", 2, "range", "age", "21"),
        (1, 2, "lane_types", 2, "unique", "lane_number", "7"),
        (1, 2, "lane_types", 4, "number", "lane_number", "n/a"),
    ]


def test_header_only_sheet_is_not_reported_missing(spark):
    workbooks = {
        (1, 1): make_valid_workbook(nominations=[]),
        (2, 1): make_valid_workbook(nominations=None, lane_types=[["l1", "one"]]),
        (3, 1): make_valid_workbook(lane_types=[["l1", "one"]]),
    }
    assert collect_sorted_rows(
        build_inventory(
            create_df(spark, "sheet_rows", workbooks_to_sheet_rows(workbooks))
        )
    ) == [
        (1, 1, "ok", None),
        (2, 1, "missing_sheet", "NominationInstance"),
        (3, 1, "junk_number", "lane_types row 2: lane_number"),
    ]
