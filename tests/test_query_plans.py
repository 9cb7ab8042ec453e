"""Test the physical plan properties that queries need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support.builders import (
    lane,
    make_nomination,
    register,
    write_file,
    write_tables,
)
from tests.support.comparing import collect_sorted_rows
from tumbleturn import Season
from tumbleturn.cli import discover_commands
from tumbleturn.functions.text import WHITE_SPACE
from tumbleturn.operators.joins import lookup, without_match
from tumbleturn.sources.releases import Draft
from tumbleturn.streaming import commands as live
from tumbleturn.views.results import (
    filter_by_stroke,
    filter_by_swimmers,
    build_race_results,
)

QUERIES = discover_commands()


def get_downstream_operators(plan, scan_pattern):
    """Return the operators downstream of each plan line matching ``scan_pattern``, nearest first."""
    ancestors, paths = [], []
    for line in plan.splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        ancestors = [
            (ancestor_depth, text)
            for ancestor_depth, text in ancestors
            if ancestor_depth < depth
        ]
        if re.search(scan_pattern, operator):
            paths.append([text for _, text in reversed(ancestors)])
        ancestors.append((depth, operator))
    return paths


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(query):
        capsys.readouterr()
        query.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(configure):
    """Simulate large tables by disabling auto-broadcast and lowering AQE partition size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if name.startswith("v_")])
def test_views_avoid_broadcast_cartesian_python_and_single_partition_operators(
    spark, odd_dir, plan_of, nothing_is_small, name
):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


@pytest.mark.parametrize("join", [lookup, without_match])
def test_skew_join_applies_between_aggregations_on_join_key(
    spark, plan_of, nothing_is_small, join
):
    skewed_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS payload"
    )
    key_counts_df = skewed_df.groupBy("key").count().filter("count > 12")
    query = join(skewed_df, key_counts_df, ["key"]).groupBy("key").agg(F.max("payload"))
    query.collect()
    assert "skew=true" in plan_of(query)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    plan = plan_of(QUERIES["personal_best_weeks"](spark, odd_dir))
    (lane_scan,) = [line for line in plan.splitlines() if "race_lanes.parquet" in line]
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(swimmer_id\)", lane_scan)
    assert not re.search(
        "remark|recorded_at|race_lane_id|pool_location|first_name", plan
    )
    assert "EqualTo(stroke_type,freestyle)" in plan


@pytest.mark.parametrize(
    "name", ["dedupe_keep_first", "division_top_n", "season_best_times"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_extract_entities_shuffles_only_lanes_and_nominations(
    spark, odd_dir, plan_of, nothing_is_small
):
    plan = plan_of(QUERIES["extract_entities"](spark, odd_dir))
    (other_sheet_operators,) = get_downstream_operators(plan, "FileScan.*Coach_done")
    assert not any("Exchange hashpartitioning" in op for op in other_sheet_operators)
    assert "Python" not in plan


def test_lane_cleaning_prunes_columns_and_avoids_window_for_skewed_race(
    spark, tmp_path, plan_of
):
    lanes = [lane(row, "swmr01", remark="a long remark") for row in range(5000)]
    tables_dir = write_tables(tmp_path, register() | {"race_lanes": lanes})
    query = QUERIES["lane_utilisation"](spark, tables_dir)
    assert not re.search("remark|recorded_at|time_taken|Window", plan_of(query))
    assert query.first()[2:4] == (5000, 1)


@pytest.mark.parametrize(
    "name", ["v_race_results", "null_out_duplicates", "extract_entities"]
)
def test_building_query_triggers_no_spark_jobs(spark, odd_dir, name):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", name)
    QUERIES[name](spark, odd_dir)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(name) == []


@pytest.mark.parametrize(
    "narrowed",
    [
        lambda season: filter_by_stroke(season, "medley"),
        lambda season: filter_by_swimmers(season, F.col("age") == 9),
    ],
)
def test_lanes_are_filtered_before_first_shuffle(spark, odd_dir, plan_of, narrowed):
    plan = plan_of(build_race_results(narrowed(Season.from_folder(spark, odd_dir))))
    (operators,) = get_downstream_operators(plan, "race_lanes.parquet")
    assert "LeftSemi" in next(op for op in operators if re.search("Join|Exchange", op))


def test_season_points_are_partially_aggregated_before_shuffle_by_swimmer(
    spark, odd_dir, plan_of, nothing_is_small
):
    plan = plan_of(QUERIES["v_season_points"](spark, odd_dir))
    (operators,) = get_downstream_operators(plan, "race_lanes.parquet")
    sum_or_shuffle_pattern = r"partial_sum|hashpartitioning\((coalesce\()?swimmer_id"
    assert "partial_sum" in next(
        op for op in operators if re.search(sum_or_shuffle_pattern, op)
    )


def test_race_details_are_joined_after_last_lane_shuffle(spark, odd_dir, plan_of):
    (operators,) = get_downstream_operators(
        plan_of(QUERIES["v_race_results"](spark, odd_dir)), "race_lanes.parquet"
    )
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((?:coalesce\()?(\w+)", "\n".join(operators)
    )
    assert shuffle_keys == ["race_id", "swimmer_id", "race_id"]


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame passed to ``Draft.write`` for each dataset name."""
    datasets, original_write = {}, Draft.write

    def capture_write(draft, name, rows, **options):
        datasets[name] = rows
        return original_write(draft, name, rows, **options)

    monkeypatch.setattr(Draft, "write", capture_write)
    return datasets


def count_downstream_shuffles(plan, scan_pattern):
    """Count the shuffles downstream of each plan line matching ``scan_pattern``."""
    paths = get_downstream_operators(plan.replace(WHITE_SPACE, ""), scan_pattern)
    return [sum(op.startswith("Exchange") for op in operators) for operators in paths]


def test_exported_entries_are_shuffled_twice_before_enrichment(
    spark, odd_dir, plan_of, written
):
    QUERIES["publish_views"](spark, odd_dir)
    written["v_race_results"].collect()
    plan = plan_of(written["v_race_results"]).partition("Initial Plan")[0]
    assert len(get_downstream_operators(plan, "race_lanes.parquet")) == 1
    assert len(re.findall(r"ReusedExchange \[[^\]]*source_row", plan)) == 1
    assert (
        min(
            count_downstream_shuffles(
                plan_of(written["v_race_results"].select("*")), "race_lanes"
            )
        )
        == 2
    )


def test_nomination_audit_joins_events_without_extra_shuffle(
    spark, odd_dir, plan_of, nothing_is_small
):
    plan = plan_of(QUERIES["v_nomination_audit"](spark, odd_dir))
    assert count_downstream_shuffles(plan, "nominations.parquet") == [2]


def test_season_report_cleans_lanes_in_one_shuffle(spark, odd_dir, plan_of, written):
    QUERIES["season_report_run"](spark, odd_dir)
    plan = plan_of(written["lane_utilisation"])
    assert "race_lanes.parquet" in plan
    assert not re.search(r"Exchange hashpartitioning.*swimmer_id", plan)


@pytest.fixture
def large_batches(configure, monkeypatch):
    """Treat every micro-batch as too large to broadcast."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    monkeypatch.setattr("tumbleturn.sources.keyed_tables.FEW_ROWS", 0)


def test_stored_statuses_are_shuffled_once_per_batch(
    spark, tmp_path, plan_of, written, large_batches
):
    dirs = [str(tmp_path / name) for name in ("sign-ups", "lanes", "register", "store")]
    write_tables(tmp_path / "register", register())
    for row, (nominated_id, raced_id) in enumerate(
        [("swmr01", "swmr02"), ("swmr03", "swmr01")]
    ):
        write_file(
            f"{dirs[0]}/{row}.parquet",
            "nominations",
            [make_nomination(row, nominated_id)],
        )
        write_file(f"{dirs[1]}/{row}.parquet", "race_lanes", [lane(row, raced_id)])
        turnout_df = live.live_nomination_audit(spark, *dirs)
    for query in (written["pair_statuses"], turnout_df):
        assert count_downstream_shuffles(plan_of(query), "/pair_statuses") == [1]
    assert collect_sorted_rows(turnout_df) == [("freestyle/1", 1, 1, 1)]


def test_scorecard_sorts_lanes_only_after_fixed_count_repartition(
    spark, odd_dir, plan_of
):
    plan = plan_of(QUERIES["v_coach_scorecard"](spark, odd_dir))
    operators = min(get_downstream_operators(plan, "race_lanes.parquet"), key=len)
    source, sort_sources = "FileScan", []
    for operator in operators:
        if operator.startswith("Exchange"):
            source = operator
        elif operator.startswith("Sort "):
            sort_sources.append(source)
    assert sort_sources
    assert all("REPARTITION_BY_NUM" in source for source in sort_sources)


def test_received_nominations_are_shuffled_once_per_batch(
    spark, tmp_path, plan_of, written, large_batches
):
    input_dir = str(tmp_path / "inbox")
    store_dir = str(tmp_path / "store")
    first_batch = [make_nomination(5, "swmr01"), make_nomination(6, "swmr02")]
    for batch_id, rows in enumerate(
        [first_batch, [first_batch[0], *[make_nomination(2, "swmr1")] * 2]]
    ):
        write_file(f"{input_dir}/{batch_id}.parquet", "nominations", rows)
        deduplicated_df = live.live_nominations(spark, input_dir, store_dir)
    assert collect_sorted_rows(deduplicated_df, "source_row", "times_sent") == [
        (2, 2),
        (6, 1),
    ]
    assert count_downstream_shuffles(plan_of(written["nominations"]), "/received") == [
        1
    ]


def test_stored_lane_tallies_are_shuffled_once_per_batch(
    spark, tmp_path, plan_of, written, large_batches
):
    dirs = [str(tmp_path / name) for name in ("inbox", "register", "store")]
    write_tables(tmp_path / "register", register())
    first_batch = [lane(1, "swmr01"), lane(100, "swmr02")]
    for batch_id, rows in enumerate([first_batch, [first_batch[0], lane(2, None)]]):
        write_file(f"{dirs[0]}/{batch_id}.parquet", "race_lanes", rows)
        utilisation_df = live.live_pool_utilisation(spark, *dirs)
    assert collect_sorted_rows(utilisation_df, "lane_slots", "lanes_used") == [(3, 2)]
    assert count_downstream_shuffles(
        plan_of(written["pool_hours"]), "/lane_tallies"
    ) == [1]
