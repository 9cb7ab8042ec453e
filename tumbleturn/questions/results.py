"""Queries on race results.

Windows over totals per week, day or stroke process only a few rows per partition.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumbleturn.functions.numbers import mean_time, rounded_ratio, split_time_for_sum
from tumbleturn.functions.outcomes import NOT_COMPLETED, place_number
from tumbleturn.functions.text import collect_sorted_names
from tumbleturn.operators.grouping import sum_by_swimmer
from tumbleturn.operators.ranking import filter_top_ranks
from tumbleturn.views.results import v_race_results, filter_valid_swims
from tumbleturn.views.totals import v_season_points


def uncompleted_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return entries with a DNS, DNF or DSQ result."""
    entries = v_race_results(spark, tables_dir).filter(
        F.col("position_result").isin(*NOT_COMPLETED)
    )
    return entries.select("source_row", "race_id", "swimmer_id", "position_result")


def entry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each entry's result and points, filling nulls with ``pending`` and 0 respectively."""
    return v_race_results(spark, tables_dir).selectExpr(
        "source_row",
        "coalesce(position_result, 'pending') AS outcome",
        "coalesce(points, 0) AS points",
    )


def swim_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each valid swim's speed and its pace per 100 metres."""
    return filter_valid_swims(v_race_results(spark, tables_dir)).selectExpr(
        "source_row",
        "total_distance_m / time_seconds AS metres_per_second",
        "try_divide(time_seconds * 100, total_distance_m) AS seconds_per_100m",
    )


def league_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row with the season's entries, points, metres swum and points per finish."""
    return v_race_results(spark, tables_dir).agg(
        F.count("*").alias("entries"),
        F.sum("points").alias("total_points"),
        F.expr("sum(total_distance_m * completed_flag) AS metres_swum"),
        rounded_ratio(F.sum("points"), F.sum("completed_flag")).alias(
            "points_per_finish"
        ),
    )


def average_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean time per event type and age group, rounded to hundredths and to tenths."""
    group_cols = ["event_type_id", "division_label"]
    sums = (
        F.sum(part).alias(name)
        for name, part in split_time_for_sum("time_seconds").items()
    )
    return (
        filter_valid_swims(v_race_results(spark, tables_dir))
        .groupBy(group_cols)
        .agg(F.count("*").alias("swims"), *sums)
        .select(
            *group_cols,
            mean_time("swims", places=2).alias("mean_hundredths"),
            mean_time("swims", places=1).alias("mean_tenths"),
        )
    )


def pool_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the distinct swimmers entered at each pool."""
    entries = v_race_results(spark, tables_dir)
    return entries.groupBy("pool_location").agg(
        F.count_distinct("swimmer_id").alias("swimmers")
    )


def medal_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count first, second and third places for each swimmer with an entry."""
    medals = enumerate(("gold", "silver", "bronze"), start=1)
    counts = (
        F.count_if(place_number() == place).alias(medal) for place, medal in medals
    )
    return v_race_results(spark, tables_dir).groupBy("swimmer_id").agg(*counts)


def swimmer_strokes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect the distinct strokes each swimmer was entered in, sorted alphabetically."""
    strokes = (
        v_race_results(spark, tables_dir).select("swimmer_id", "stroke_type").distinct()
    )
    return strokes.groupBy("swimmer_id").agg(
        collect_sorted_names("stroke_type").alias("strokes")
    )


def strongest_strokes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense-rank each swimmer's strokes by total points, highest first."""
    rank_window = Window.partitionBy("swimmer_id").orderBy(F.desc_nulls_last("points"))
    entries = v_race_results(spark, tables_dir)
    stroke_points = sum_by_swimmer(
        entries, ["stroke_type"], {"points": F.col("points")}
    )
    return stroke_points.withColumn(
        "stroke_rank", F.dense_rank().over(rank_window).cast("long")
    )


def race_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number each swimmer's distinct meet dates in chronological order."""
    days = (
        v_race_results(spark, tables_dir).select("swimmer_id", "meet_date").distinct()
    )
    date_window = Window.partitionBy("swimmer_id").orderBy("meet_date")
    return days.withColumn("day_number", F.row_number().over(date_window).cast("long"))


def workload_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count entries per swimmer, week and stroke, with a weekly running total across strokes."""
    week_window = Window.partitionBy("swimmer_id").orderBy("week")
    running_window = week_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    entries = v_race_results(spark, tables_dir)
    counts = sum_by_swimmer(entries, ["week", "stroke_type"], {"entries": F.lit(1)})
    return counts.withColumn("entries_to_date", F.sum("entries").over(running_window))


def weekly_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum the points awarded in each division's races per week; null if no race has a result."""
    entries = v_race_results(spark, tables_dir)
    return entries.groupBy("division_id", "week").agg(F.sum("points").alias("points"))


def weekly_points_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each division's weekly points and the change since the last week it raced."""
    previous_points = F.lag("points").over(
        Window.partitionBy("division_id").orderBy("week")
    )
    return weekly_points(spark, tables_dir).withColumn(
        "change", F.col("points") - previous_points
    )


def running_weekly_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each division's weekly points with a running week count and running mean."""
    week_window = Window.partitionBy("division_id").orderBy("week")
    window = week_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_cols = {
        "weeks": F.count("*").over(window),
        "mean_points": F.avg("points").over(window),
    }
    return weekly_points(spark, tables_dir).withColumns(running_cols)


def best_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the divisions whose points peaked in each week; tied weeks all count."""
    peaks = filter_top_ranks(
        weekly_points(spark, tables_dir), ["division_id"], ["points"], 1, "rank"
    )
    return peaks.groupBy("week").agg(F.count("*").alias("divisions"))


def top_scorers(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Return the league's top swimmers by points, breaking ties by most wins, then lowest id."""
    swimmers = v_season_points(spark, tables_dir)
    swimmers = swimmers.select("swimmer_id", "swimmer_name", "total_points", "wins")
    return swimmers.orderBy(F.desc("total_points"), F.desc("wins"), "swimmer_id").limit(
        limit
    )


def points_per_race(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each swimmer's points per entry; null for swimmers with no entries."""
    return v_season_points(spark, tables_dir).selectExpr(
        "swimmer_id", "total_points / nullif(races_entered, 0) AS points_per_race"
    )


def fastest_per_age_group(
    spark: SparkSession, tables_dir: str, limit: int = 3
) -> DataFrame:
    """Return the fastest swims per event type and age group; ties go to the earliest source row."""
    group_cols = ["event_type_id", "division_label"]
    rank_window = Window.partitionBy(group_cols).orderBy("time_seconds", "source_row")
    return (
        filter_valid_swims(v_race_results(spark, tables_dir))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= limit)
        .select(*group_cols, "place", "swimmer_id", "time_seconds", "source_row")
    )
