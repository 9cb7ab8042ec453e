"""Best times: records, personal bests and league-wide rankings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumbleturn.operators.dedupe import keep_first
from tumbleturn.operators.joins import lookup
from tumbleturn.operators.ranking import value_positions
from tumbleturn.scratch import materialise
from tumbleturn.sources.tables import Season
from tumbleturn.views.results import (
    filter_by_stroke,
    build_race_results,
    timed_swims,
    v_race_results,
    filter_valid_swims,
)


def get_fastest_swims(results: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Return the fastest swim per stroke and race division, keeping the earliest on ties."""
    group_cols = [*scope_cols, "division_id", "stroke_type"]
    order_cols = ["time_seconds", "week", "source_row"]
    return keep_first(timed_swims(results), group_cols, order_cols).selectExpr(
        *scope_cols,
        "stroke_type",
        "division_id",
        "division_label",
        "swimmer_id",
        "swimmer_name",
        "time_seconds AS fastest_time",
        "week AS set_in_week",
    )


def count_personal_bests_by_week(
    results: DataFrame, stroke: str = "freestyle", scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Count swimmers by the week they first set their best time in the given stroke."""
    return (
        timed_swims(results)
        .filter(F.col("stroke_type") == stroke)
        .groupBy(*scope_cols, "swimmer_id")
        .agg(F.min(F.struct("time_seconds", "week"))["week"].alias("pb_week"))
        .groupBy(*scope_cols, "pb_week")
        .agg(F.count("*").alias("swimmers_with_pb_this_week"))
    )


def rank_best_times(results: DataFrame) -> DataFrame:
    """Rank each swimmer's best time per event type within their age and gender group."""
    group_cols = ["event_type_id", "swimmer_age", "swimmer_gender"]
    grouped_swims = filter_valid_swims(results).groupBy("swimmer_id", *group_cols)
    best_times = materialise(
        grouped_swims.agg(F.min("time_seconds").alias("best_time"))
    )
    group_stats = best_times.groupBy(group_cols).agg(
        F.count("*").alias("field_size"), F.min("best_time").alias("leader_time")
    )
    time_ranks = lookup(
        value_positions(best_times, group_cols, "best_time"), group_stats, group_cols
    )
    return lookup(best_times, time_ranks, [*group_cols, "best_time"]).selectExpr(
        *best_times.columns,
        "first_position AS league_rank",
        "field_size",
        "leader_time",
    )


def build_record_history(results: DataFrame) -> DataFrame:
    """Return each division's record times per event type, with the dates set and broken."""
    group_cols = ["division_id", "event_type_id"]
    order_cols = ["time_seconds", "source_row"]
    daily_bests = keep_first(
        filter_valid_swims(results), [*group_cols, "meet_date"], order_cols
    )
    # After deduplication, each window partition has at most one row per day of the season.
    date_window = Window.partitionBy(group_cols).orderBy("meet_date")
    previous_record = F.min("time_seconds").over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_bests.withColumn("previous_record", previous_record)
        .filter("previous_record IS NULL OR time_seconds < previous_record")
        .select(
            *group_cols,
            "meet_date",
            "swimmer_id",
            F.col("time_seconds").alias("record_time"),
            "previous_record",
            F.lead("meet_date").over(date_window).alias("broken_on"),
        )
    )


def season_best_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the season's fastest swim for each stroke in each division."""
    return get_fastest_swims(v_race_results(spark, tables_dir))


def personal_best_weeks(
    spark: SparkSession, tables_dir: str, stroke: str = "freestyle"
) -> DataFrame:
    """Count the swimmers who set their best time in each week, to show when they peaked."""
    season = filter_by_stroke(Season.from_folder(spark, tables_dir), stroke)
    return count_personal_bests_by_week(build_race_results(season), stroke)


def age_group_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return league-wide rankings per event type, age and gender."""
    return rank_best_times(v_race_results(spark, tables_dir))


def record_progression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the meet-by-meet progression of each division's season record per event type."""
    return build_record_history(v_race_results(spark, tables_dir))
