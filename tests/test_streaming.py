"""Tests for the streaming jobs. Each call restarts its job, so the tests also cover recovery."""

import os
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.builders import (
    lane,
    get_meet_date,
    make_nomination,
    register,
    write_file,
    write_tables,
)
from tests.support.comparing import collect_sorted_rows
from tests.support.failures import stopping_at_release
from tests.support.workbooks import make_valid_workbook, workbook_to_xlsx
from tumbleturn import Season
from tumbleturn.plans.warehouse import Warehouse
from tumbleturn.sources.releases import get_current_release
from tumbleturn.streaming import commands, results
from tumbleturn.streaming.feeds import read_table_stream
from tumbleturn.streaming.intake import UPLOADED_FILES
from tumbleturn.streaming.nominations import (
    NOMINATIONS,
    QUARANTINED_NOMINATIONS,
    start_nominations_stream,
)

WEEK_2 = "boys/freestyle/2"


class Desk:
    """Test harness that manages a streaming job's directories and writes its input files."""

    def __init__(self, folder):
        self.folder = folder
        self.register = write_tables(folder / "register", register())
        self.store = str(folder / "store")
        self.deliveries = 0

    def inbox(self, table):
        (self.folder / table).mkdir(exist_ok=True)
        return str(self.folder / table)

    def deliver(self, table, *rows):
        self.deliveries += 1
        # Write, then rename atomically, so a running job never sees a partial file.
        write_file(self.folder / "pending", table, rows)
        (self.folder / "pending").rename(
            f"{self.inbox(table)}/{self.deliveries}.parquet"
        )


@pytest.fixture
def desk(tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return Desk(tmp_path)


def backdate(path):
    month_ago = (datetime.now(UTC) - timedelta(days=30)).timestamp()
    os.utime(path, (month_ago, month_ago))


def simulate_crash(run_job, release, published):
    """Fail the micro-batch that creates the given release, so Spark replays it on restart."""
    with pytest.raises(StreamingQueryException, match="Stopped"):
        with stopping_at_release(release, published):
            run_job()


@pytest.mark.parametrize("published", [False, True])
def test_late_lane_with_lower_source_row_replaces_existing_entry(
    spark, desk, published
):
    def run_job():
        input_dir = desk.inbox("race_lanes")
        return commands.live_season_points(spark, input_dir, desk.register, desk.store)

    desk.deliver("race_lanes", lane(5, "swmr01", "1st"), lane(6, "swmr02", "2nd"))
    assert collect_sorted_rows(run_job()) == [
        ("swmr01", 1, 8, 1, 0),
        ("swmr02", 1, 7, 0, 0),
    ]

    desk.deliver(
        "race_lanes",
        lane(1, "swmr01", "DSQ"),
        lane(5, "swmr01", "1st"),
        lane(2, "swmr02", "1st", lane_number=9),
        *[lane(9, "swmr01", "3rd", race=WEEK_2)] * 2,
    )
    simulate_crash(run_job, release=2, published=published)
    assert collect_sorted_rows(run_job()) == [("swmr01", 2, 6, 0, 1)]


def test_retracted_personal_best_falls_back_to_next_best(spark, desk):
    def run_job():
        input_dir = desk.inbox("race_lanes")
        return commands.live_personal_bests(spark, input_dir, desk.register, desk.store)

    desk.deliver(
        "race_lanes",
        lane(5, "swmr01", "1st", 29.0),
        lane(9, "swmr01", "1st", 31.0, race=WEEK_2),
        lane(6, "swmr02", "2nd", 30.0),
        lane(10, "swmr03", "2nd", 35.0, race=WEEK_2),
    )
    assert collect_sorted_rows(run_job(), "best_time") == [(29.0,), (30.0,), (35.0,)]

    desk.deliver(
        "race_lanes",
        lane(1, "swmr01", "3rd", 33.0),
        lane(2, "swmr02", "DSQ", 28.0),
        lane(11, "swmr03", "4th", 35.0),
    )
    simulate_crash(run_job, release=2, published=True)
    assert collect_sorted_rows(run_job()) == [
        ("swmr01", "freestyle", 31.0, get_meet_date(2), 9),
        ("swmr03", "freestyle", 35.0, get_meet_date(1), 11),
    ]


def test_row_arriving_weeks_late_updates_its_event_time_window(spark, desk):
    def run_job():
        input_dir = desk.inbox("race_lanes")
        return commands.live_pool_utilisation(
            spark, input_dir, desk.register, desk.store
        )

    weeks_later = datetime(2025, 6, 29, 9, tzinfo=UTC)
    desk.deliver(
        "race_lanes", lane(1, "swmr01"), lane(9, None, recorded_at=weeks_later)
    )
    assert collect_sorted_rows(run_job(), "utilisation_pct") == [(0.0,), (100.0,)]

    invalid_rows = [lane(4, None, recorded_at=None), lane(5, None, race="unknown")]
    desk.deliver(
        "race_lanes", lane(1, "swmr01"), lane(2, "swmr01"), lane(3, None), *invalid_rows
    )
    simulate_crash(run_job, release=2, published=True)
    assert collect_sorted_rows(run_job()) == [
        ("Town Baths", datetime(2025, 6, 7, 18), 3, 2, 66.7),
        ("Town Baths", datetime(2025, 6, 29, 9), 1, 0, 0.0),
    ]


def test_nomination_deduplication_keeps_lowest_source_row_even_if_late(spark, desk):
    def run_job():
        return commands.live_nominations(spark, desk.inbox("nominations"), desk.store)

    desk.deliver(
        "nominations",
        make_nomination(5, "swmr01"),
        make_nomination(6, None),
        make_nomination(7, None),
    )
    assert collect_sorted_rows(run_job(), "source_row", "times_sent") == [(5, 1)]

    extra_rows = [
        make_nomination(5, "swmr01"),
        make_nomination(6, None),
        make_nomination(8, "swmr02", event=None),
    ]
    desk.deliver(
        "nominations", make_nomination(2, "swmr1", date_nominated=None), *extra_rows
    )
    simulate_crash(run_job, release=2, published=True)
    assert collect_sorted_rows(run_job()) == [
        ("swmr01", "freestyle/1", 2, "nm2", None, 2)
    ]
    quarantined = QUARANTINED_NOMINATIONS.read(get_current_release(spark, desk.store))
    assert collect_sorted_rows(quarantined, "source_row") == [(6,), (7,), (8,)]


def test_running_query_processes_each_new_file(spark, desk):
    stream = read_table_stream(spark, desk.inbox("nominations"), "nominations")
    query = start_nominations_stream(stream, desk.store, every="100 milliseconds")
    try:
        for source_row in (1, 2):
            desk.deliver("nominations", make_nomination(source_row, "swmr01"))
            # Wait twice: the first call can return on a file listing started before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            stored = NOMINATIONS.read(get_current_release(spark, desk.store))
            assert collect_sorted_rows(stored, "times_sent") == [(source_row,)]
    finally:
        query.stop()


def test_audit_status_updates_regardless_of_arrival_order(spark, desk):
    def run_job():
        input_dirs = desk.inbox("nominations"), desk.inbox("race_lanes")
        return commands.live_nomination_audit(
            spark, *input_dirs, desk.register, desk.store
        )

    assert collect_sorted_rows(run_job()) == []
    desk.deliver(
        "nominations", make_nomination(1, "swmr1"), make_nomination(2, "swmr03")
    )
    desk.deliver("race_lanes", lane(1, "swmr02"), lane(2, "stranger"))
    assert collect_sorted_rows(run_job()) == [("freestyle/1", 0, 2, 1)]

    desk.deliver("nominations", make_nomination(3, "swmr02"))
    desk.deliver("race_lanes", lane(3, "swmr01", "DNS"))
    simulate_crash(run_job, release=2, published=False)
    assert collect_sorted_rows(run_job()) == [("freestyle/1", 2, 1, 0)]


def test_only_higher_valid_revision_replaces_club_records(spark, desk):
    def run_job():
        return commands.live_workbook_intake(spark, desk.inbox("uploads"), desk.store)

    def upload(files):
        desk.inbox("uploads")
        for name, content in files.items():
            (desk.folder / "uploads" / f"{name}.xlsx").write_bytes(content)

    full_xlsx = workbook_to_xlsx(make_valid_workbook())
    shorter_xlsx = workbook_to_xlsx(make_valid_workbook(nominations=[]))
    # The third upload is deliberately truncated to make it unreadable.
    upload({"1_2": full_xlsx, "2_2": full_xlsx, "3_1": full_xlsx[:200]})
    assert collect_sorted_rows(run_job()) == [
        (1, 1, 0, 2, 21),
        (2, 1, 0, 2, 21),
        (3, 1, 1, None, 0),
    ]

    upload(
        {
            "1_3": shorter_xlsx,
            "2_1": shorter_xlsx,
            "2_3": workbook_to_xlsx(make_valid_workbook(coaches=[])),
        }
    )
    simulate_crash(run_job, release=2, published=True)
    assert collect_sorted_rows(run_job()) == [
        (1, 2, 0, 3, 19),
        (2, 3, 1, 2, 21),
        (3, 1, 1, None, 0),
    ]

    warehouse = Warehouse.open(spark, desk.store)
    assert (
        collect_sorted_rows(warehouse.table("nominations"), "club_id", "revision")
        == [(2, 2)] * 2
    )
    assert collect_sorted_rows(warehouse.violations(), "club_id", "rule") == [
        (2, "foreign_key")
    ]
    rejected = warehouse.workbooks().filter("status = 'refused'")
    assert collect_sorted_rows(rejected, "reason") == [("broken_rules",), ("damaged",)]


def test_loads_month_old_file(spark, desk):
    def run_job():
        return commands.live_nominations(spark, desk.inbox("nominations"), desk.store)

    desk.deliver("nominations", make_nomination(1, "swmr01"))
    run_job()
    desk.deliver("nominations", make_nomination(2, "swmr02"))
    backdate(desk.folder / "nominations" / "2.parquet")
    assert collect_sorted_rows(run_job(), "swimmer_id") == [("swmr01",), ("swmr02",)]


def test_every_upload_is_ingested_or_reported_regardless_of_age(spark, desk):
    def run_job():
        return collect_sorted_rows(
            commands.live_workbook_intake(spark, desk.inbox("uploads"), desk.store)
        )

    valid_xlsx = workbook_to_xlsx(make_valid_workbook())
    input_dir = desk.folder / "uploads"
    (input_dir / "late").mkdir(parents=True)
    # The first and last of these uploads are deliberately unreadable.
    (input_dir / "1_1.xlsx").write_bytes(valid_xlsx[:200])
    (input_dir / "2_1.xlsx").write_bytes(valid_xlsx)
    assert run_job() == [(1, 1, 1, None, 0), (2, 1, 0, 1, 21)]
    for name, content in {"1_1": valid_xlsx, "2_1": valid_xlsx, "3_1": b""}.items():
        (input_dir / "late" / f"{name}.xlsx").write_bytes(content)
        backdate(input_dir / "late" / f"{name}.xlsx")

    assert run_job() == [(1, 1, 0, 1, 21), (2, 1, 0, 1, 21), (3, 1, 1, None, 0)]
    uploaded_files = collect_sorted_rows(
        UPLOADED_FILES.read(get_current_release(spark, desk.store)), "path", "error"
    )
    ingested_paths = [
        path.rpartition("uploads/")[2]
        for path, error in uploaded_files
        if error is None
    ]
    assert (len(uploaded_files), ingested_paths) == (5, ["2_1.xlsx", "late/1_1.xlsx"])


def test_reference_tables_are_joined_once_instead_of_per_batch(spark, desk):
    stream = read_table_stream(spark, desk.inbox("race_lanes"), "race_lanes")
    season = Season.from_folder(spark, desk.register)
    query = results.start_season_points_stream(
        stream, season, desk.store, every="100 milliseconds"
    )
    try:
        (desk.folder / "register").rename(desk.folder / "out of reach")
        desk.deliver("race_lanes", lane(1, "swmr01", "1st"))
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    totals = results.LIVE_TOTALS.read(get_current_release(spark, desk.store))
    assert collect_sorted_rows(totals) == [("swmr01", 1, 8, 1, 0)]
