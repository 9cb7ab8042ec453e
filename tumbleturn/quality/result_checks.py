"""Detect time outliers and conflicts between places and times in race results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.functions.outcomes import PLACES, place_number
from tumbleturn.operators.joins import lookup
from tumbleturn.operators.ordered import with_running_totals
from tumbleturn.operators.ranking import lower_medians
from tumbleturn.scratch import materialise
from tumbleturn.views.results import timed_swims, v_race_results

# All places except the last, since no swimmer can be placed behind it.
_LEADING_PLACES = range(1, len(PLACES))


def find_time_outliers(results: DataFrame, factor: float = 2.0) -> DataFrame:
    """Return swims over ``factor`` times faster or slower than their event and age group median."""
    group_keys = ["event_type_id", "division_label"]
    columns = ["source_row", "swimmer_id", *group_keys, "time_seconds"]
    swims = materialise(timed_swims(results).select(columns))
    medians = materialise(lower_medians(swims, group_keys, "time_seconds"))
    time = F.col("time_seconds")
    median = F.col("median")
    outlier_type = F.when(time < median / factor, "too_fast").when(
        time > median * factor, "too_slow"
    )
    return (
        lookup(swims, medians, group_keys)
        .withColumn("verdict", outlier_type)
        .filter("verdict IS NOT NULL")
        .selectExpr(*columns, "median AS median_time", "size AS group_swims", "verdict")
    )


def find_place_conflicts(results: DataFrame) -> DataFrame:
    """Return swims that were placed ahead of a faster swim in the same race.

    To avoid pairwise comparison, a per-race aggregate identifies the races with a conflict, and
    only those races are then scanned in time order.
    """
    placed_swims = (
        timed_swims(results)
        .withColumn("place", place_number())
        .filter("place IS NOT NULL")
    )
    columns = ["source_row", "race_id", "swimmer_id", "place", "time_seconds"]
    swims = materialise(placed_swims.select(columns))
    place = F.col("place")
    time = F.col("time_seconds")

    race_stats = swims.groupBy("race_id").agg(
        F.array([F.min(F.when(place > p, time)) for p in _LEADING_PLACES]).alias(
            "best_behind"
        ),
        F.array([F.max(F.when(place == p, time)) for p in _LEADING_PLACES]).alias(
            "worst_at"
        ),
    )
    conflict_flags = F.zip_with(
        "best_behind", "worst_at", lambda best, worst: best < worst
    )
    conflict_races = materialise(
        race_stats.filter(F.array_contains(conflict_flags, True)).drop("worst_at")
    )

    # Ties on time are broken by place, so earlier rows with a higher place number are all faster.
    sort_keys = ["time_seconds", "place", "source_row"]
    candidates = materialise(lookup(swims, conflict_races, ["race_id"]))
    behind_flags = {f"behind_{p}": (place > p).cast("int") for p in _LEADING_PLACES}
    running_counts = with_running_totals(
        candidates, ["race_id"], sort_keys, behind_flags
    )
    return running_counts.select(
        *columns,
        _element_at_place(F.array(*behind_flags)).alias("faster_behind"),
        _element_at_place(F.col("best_behind")).alias("fastest_behind"),
    ).filter("faster_behind > 0")


def time_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return likely mistyped times: below half or above twice the event and age group median."""
    return find_time_outliers(v_race_results(spark, tables_dir))


def place_time_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return swims whose place contradicts the recorded times. Places are never corrected."""
    return find_place_conflicts(v_race_results(spark, tables_dir))


def _element_at_place(values_by_place: Column) -> Column:
    return F.try_element_at(values_by_place, "place")
