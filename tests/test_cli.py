"""Tests for the command-line interface."""

import pytest

from tests.support.builders import lane, register, write_tables
from tests.support.comparing import collect_sorted_rows
from tumbleturn import cli
from tumbleturn.sources.csv_files import read_csv
from tumbleturn.sources.releases import get_current_release


@pytest.fixture
def tables_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    lanes = [lane(1, "swmr01", "1st", 30.0), lane(2, "swmr02", "2nd", 31.0)]
    return write_tables(tmp_path / "tables", register() | {"race_lanes": lanes})


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_commands()) <= set(capsys.readouterr().out.split())


def test_result_is_printed_to_stdout(tables_dir, capsys):
    cli.main(["division_top_n", tables_dir, "--n", "1"])
    stdout = capsys.readouterr().out
    assert "Al Brook" in stdout
    assert "Bo Creek" not in stdout


def test_order_by_option_sorts_result(tables_dir, capsys):
    cli.main(["division_top_n", tables_dir, "--order-by", "total_points"])
    stdout = capsys.readouterr().out
    assert stdout.index("Bo Creek") < stdout.index("Al Brook")


def test_report_options_are_applied_and_result_is_saved_as_csv(
    spark, tables_dir, tmp_path
):
    reports_dir = str(tmp_path / "reports")
    summary_path = str(tmp_path / "summary")
    report_args = [
        "--season-weeks",
        "1",
        "--tracked-week",
        "1",
        "--tracked-strokes",
        "freestyle",
    ]
    output_args = ["--out-dir", reports_dir, "--save-csv", summary_path]
    cli.main(["season_report_run", tables_dir, *report_args, *output_args])

    row_counts = dict(
        collect_sorted_rows(
            read_csv(spark, [summary_path], "report string, row_count int")
        )
    )
    assert (row_counts["full_attendance"], row_counts["multi_stroke_tracker"]) == (1, 2)
    assert row_counts["dnf_anomalies"] == 0
    assert set(row_counts) == set(get_current_release(spark, reports_dir).data_sets)
