"""Test CSV I/O, release publishing, keyed tables and scratch storage."""

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support.builders import create_df
from tests.support.comparing import collect_sorted_rows
from tumbleturn import files
from tumbleturn.scratch import (
    IterationCheckpointer,
    materialise,
    scratch_scope,
    get_checkpoint_dir,
)
from tumbleturn.sources import releases
from tumbleturn.sources.csv_files import read_csv, write_csv
from tumbleturn.sources.keyed_tables import KeyedTable
from tumbleturn.sources.releases import (
    get_current_release,
    create_overwrite_draft,
    create_update_draft,
    publish,
)

EDGE_CASE_TEXTS = (
    *(
        "a,b",
        '"',
        '""',
        'a "b"',
        "back\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        " x ",
        " ",
        "\t",
    ),
    *(
        "NULL",
        "\\N",
        "#x",
        "é😀",
        "\N{ZERO WIDTH NO-BREAK SPACE}x",
        "x" * 70_000,
        "",
        None,
    ),
)


def test_csv_round_trips_through_spark_and_stdlib_readers(spark, tmp_path):
    schema = "number int, text string"
    out_dir = tmp_path / "out"
    write_csv(create_df(spark, schema, enumerate(EDGE_CASE_TEXTS)), str(out_dir))

    assert collect_sorted_rows(read_csv(spark, [str(out_dir)], schema)) == [
        (number, text or None) for number, text in enumerate(EDGE_CASE_TEXTS)
    ]
    stdlib_values = {}
    for path in out_dir.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            stdlib_values |= {
                int(row["number"]): row["text"] for row in csv.DictReader(csv_file)
            }
    assert stdlib_values == {
        number: text or "" for number, text in enumerate(EDGE_CASE_TEXTS)
    }


def test_read_csv_resolves_columns_by_name_per_input_path(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,born\n007,2012-01-31\n")
    (tmp_path / "b.csv").write_bytes(
        'born,note,name\r\n,x,"A\r\nB"\r\n'.encode("utf-8-sig")
    )
    (tmp_path / "nothing").mkdir()
    input_paths = [str(tmp_path / name) for name in ("a.csv", "b.csv", "nothing")]
    df = read_csv(spark, input_paths, "name string, born date")
    assert collect_sorted_rows(df) == [("007", date(2012, 1, 31)), ("A\r\nB", None)]


def test_read_csv_reads_directories_recursively(spark, tmp_path):
    for name in ("day=1/a.csv", "late/again/b.csv", "_temporary/c.csv"):
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text(f"name\n{name}\n")
    df = read_csv(spark, [str(tmp_path)], "name string")
    assert collect_sorted_rows(df) == [("day=1/a.csv",), ("late/again/b.csv",)]


def test_read_csv_handles_long_multiline_header(spark, tmp_path):
    extra_columns = [f"{'long heading ' * 10}{number}" for number in range(1000)]
    with (tmp_path / "a.csv").open("w", newline="") as csv_file:
        csv.writer(csv_file).writerows(
            [["two\nlines", *extra_columns, "name"], ["", *extra_columns, "Al"]]
        )
    assert collect_sorted_rows(read_csv(spark, [str(tmp_path)], "name string")) == [
        ("Al",)
    ]


def test_read_csv_error_names_missing_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name\nAl\n")
    with pytest.raises(ValueError, match="lacks the column age"):
        read_csv(spark, [str(tmp_path)], "name string, age int")


@pytest.mark.parametrize(
    "second_file", ["age,name\n13,14\n", "name,age\nBo,thirteen\n"]
)
def test_read_csv_fails_on_header_mismatch_or_malformed_value(
    spark, tmp_path, second_file
):
    (tmp_path / "a.csv").write_text("name,age\n12,13\n")
    (tmp_path / "b.csv").write_text(second_file)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, [str(tmp_path)], "name string, age int").collect()


def test_draft_replaces_current_release_only_when_published(spark, tmp_path):
    root = str(tmp_path)
    first_release = publish(spark, root, {"a": spark.range(1), "b": spark.range(2)})
    draft = create_overwrite_draft(spark, root)
    draft.write("a", spark.range(5))
    assert get_current_release(spark, root) == first_release

    draft.publish()
    assert get_current_release(spark, root).read("a").count() == 5
    assert first_release.read("a").count() == 1
    with pytest.raises(LookupError):
        get_current_release(spark, root).read("b")


def test_concurrent_publish_rejects_second_writer(spark, tmp_path):
    first_draft, second_draft = (
        create_overwrite_draft(spark, str(tmp_path)) for _ in range(2)
    )
    first_draft.publish(by="faster")
    with pytest.raises(FileExistsError):
        second_draft.publish(by="slower")
    assert get_current_release(spark, str(tmp_path)).notes == {"by": "faster"}


def test_publish_preserves_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for _ in range(2):
        publish(spark, str(tmp_path), {"a": spark.range(1)})
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_latest_release_lookup_uses_few_existence_checks(spark, tmp_path, monkeypatch):
    for number in range(1, 71):
        assert create_overwrite_draft(spark, str(tmp_path)).publish().number == number
    monkeypatch.setattr(files, "exists", Mock(wraps=files.exists))
    monkeypatch.delattr(files, "matches")
    assert get_current_release(spark, str(tmp_path)).number == 70
    assert files.exists.call_count < 16


def test_export_uses_stable_path_and_overwrites_only_its_own_files(spark, tmp_path):
    def export(name, row_count):
        draft = create_overwrite_draft(spark, str(tmp_path))
        draft.write(name, spark.range(row_count))
        return draft.export().read(name)

    export("a", 5)
    (tmp_path / "a" / "notes.txt").write_text("kept")
    assert export("a", 2).count() == 2
    assert spark.read.parquet(f"{tmp_path}/a/*.parquet").count() == 2
    assert (tmp_path / "a" / "notes.txt").read_text() == "kept"

    (tmp_path / "theirs").mkdir()
    with pytest.raises(FileExistsError, match="theirs"):
        export("theirs", 1)


def test_small_upserts_avoid_full_rewrite_and_key_lookups_prune_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(releases, "MAX_PARTS", 2)
    monkeypatch.setattr(releases, "RANGE_BYTES", 20_000)
    table = KeyedTable(
        "lanes", key=("race", "lane"), schema="race string, lane int, time bigint"
    )
    lanes_df = spark.range(40_000).selectExpr(
        "id div 8 race", "id % 8 lane", "xxhash64(id) time"
    )
    release = get_current_release(spark, str(tmp_path))
    parts_per_release = []
    for changes in ([], [("7", 0, 0)], [("7", 1, 31)], [("7", 2, 32)]):
        draft = create_update_draft(release)
        updates_df = create_df(spark, table.schema, changes) if changes else lanes_df
        table.upsert(draft, updates_df, delete_when=F.col("time") == 0)
        release = draft.publish()
        parts_per_release.append(release.folders("lanes"))
    assert len({first_part for first_part, *_ in parts_per_release}) == 1

    race_df = table.read(release, among=create_df(spark, "race string", [("7",)]))
    assert collect_sorted_rows(race_df)[:2] == [("7", 1, 31), ("7", 2, 32)]
    assert (race_df.count(), table.read(release).count()) == (7, 39_999)
    assert len(race_df.inputFiles()) <= len(table.read(release).inputFiles()) / 8
    assert table.read(release, among=create_df(spark, "race string", [])).isEmpty()


def test_keyed_table_preserves_upserts_and_deletes_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(releases, "MAX_PARTS", 2)
    table = KeyedTable("table", key=("key",), schema="key string, value int")
    release, expected = get_current_release(spark, str(tmp_path)), {}
    assert table.read(release).collect() == []

    for changes in (
        {"a": 1, "b": 1, "c": 0},
        {"a": 2, "b": 0},
        {"c": 3},
        {"b": 4, "a": 0},
        {},
    ):
        draft = create_update_draft(release)
        table.upsert(
            draft, create_df(spark, table.schema, changes.items()), F.col("value") == 0
        )
        release = draft.publish()
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert collect_sorted_rows(table.read(release)) == sorted(expected.items())
        assert len(release.folders("table")) <= 2

    keys_df = create_df(spark, "key string", [("a",), ("b",), ("b",)])
    assert collect_sorted_rows(table.read(release, among=keys_df)) == [("b", 4)]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialise(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialise(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    first_file = Path(urlparse(first_df.inputFiles()[0]).path)
    second_df = checkpointer.store(first_df.selectExpr("id + 1"))
    assert not first_file.exists()
    assert collect_sorted_rows(second_df) == [(1,), (2,), (3,)]


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_range_splitting_is_deferred_until_small_batch(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(releases, "RANGE_BYTES", 20_000)
    table = KeyedTable("lanes", key=("race",), schema="race bigint, time bigint")
    release = get_current_release(spark, str(tmp_path))
    range_counts = []
    for race_bounds in ((0, 8000), (7000, 15_000), (14_000, 22_000), (7000, 7001)):
        draft = create_update_draft(release)
        updates_df = spark.range(*race_bounds).selectExpr(
            "id race", "xxhash64(id) time"
        )
        table.upsert(draft, updates_df, delete_when=F.col("race") == race_bounds[0] + 1)
        release = draft.publish()
        range_counts.append(len(release.data_sets["lanes"].ranges))
    assert range_counts == [1, 1, 1, 3]
    expected = [(race,) for race in range(22_000) if race not in (1, 7001, 14_001)]
    assert collect_sorted_rows(table.read(release), "race") == expected
