"""Participation, attendance and lane utilisation metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.cleaning.poolside import clean_lanes
from tumbleturn.functions.numbers import percentage
from tumbleturn.functions.outcomes import entry_metrics, sum_entry_metrics
from tumbleturn.operators.grouping import (
    PARTITION_COLUMN,
    repartition_by_id,
    sum_by_swimmer,
    task_count,
    partition_id_for,
)
from tumbleturn.functions.text import collect_sorted_names
from tumbleturn.operators.joins import lookup, semi_join, with_group_aggregate
from tumbleturn.scratch import materialise
from tumbleturn.sources.tables import Season
from tumbleturn.views.nominations import build_status_count_exprs, v_nomination_audit
from tumbleturn.views.results import (
    filter_by_swimmers,
    build_race_results,
    v_race_results,
)

TRACKED_STROKES = ("freestyle", "butterfly", "medley")

# The dashboard's filter columns, each mapped to its bit in the grouping ID.
_GROUPING_ID_BITS = {"week": 4, "stroke_type": 2, "division_label": 1}


def compute_nomination_reliability(
    audit: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Count audit rows per status and compute the nomination no-show rate."""
    no_show_rate = percentage(
        "nominated_no_show", F.expr("nominated_and_raced + nominated_no_show")
    )
    status_counts = audit.groupBy(*scope).agg(*build_status_count_exprs())
    return status_counts.withColumn("nomination_no_show_rate_pct", no_show_rate)


def find_full_attendees(
    results: DataFrame, weeks: int = 4, scope: Sequence[str] = ()
) -> DataFrame:
    """Find swimmers entered in a race division in exactly ``weeks`` weeks, including DNS entries."""
    return (
        results.groupBy(
            *scope, "division_id", "division_label", "swimmer_id", "swimmer_name"
        )
        .agg(F.size(F.collect_set("week")).cast("long").alias("weeks"))
        .filter(F.col("weeks") == weeks)
    )


def build_attendance_lists(
    results: DataFrame, weeks: int = 4, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate :func:`find_full_attendees` into a count and a list of names per division.

    Each list is a single value and must fit in one task's memory. For divisions with tens of
    millions of full attendees, use :func:`find_full_attendees` instead.
    """
    return (
        find_full_attendees(results, weeks, scope)
        .groupBy(*scope, "division_id", "division_label")
        .agg(
            F.count("*").alias("fully_committed_swimmers"),
            collect_sorted_names("swimmer_name").alias("swimmer_names"),
        )
    )


def find_high_failure_swimmers(
    results: DataFrame, min_races: int = 3, scope: Sequence[str] = ()
) -> DataFrame:
    """Find swimmers whose DNF/DSQ rate in an age group they raced in exceeds the season rate.

    Only swimmers with at least ``min_races`` entries in the age group are included, and the season
    rate is pooled over their entries.
    """
    swimmer_counts = materialise(
        results.groupBy(*scope, "swimmer_id", "swimmer_name", "division_label")
        .agg(F.count("*").alias("races"), *sum_entry_metrics("dnf_dsq"))
        .filter(F.col("races") >= min_races)
    )
    season_totals = F.struct(
        F.sum("races").alias("races"), F.sum("dnf_dsq").alias("dnf_dsq")
    )
    # Cross-multiply to compare rates, since division could round unequal rates to the same value.
    exceeds_season_rate = (
        "cast(dnf_dsq AS decimal(19, 0)) * season.races"
        " > cast(season.dnf_dsq AS decimal(19, 0)) * races"
    )
    return (
        with_group_aggregate(swimmer_counts, scope, "season", season_totals)
        .filter(exceeds_season_rate)
        .withColumn("swimmer_dnf_rate_pct", percentage("dnf_dsq", "races"))
        .withColumn("season_avg_pct", percentage("season.dnf_dsq", "season.races"))
        .drop("season")
    )


def compute_lane_fill_rates(season: Season, by_race: bool = False) -> DataFrame:
    """Compute the percentage of cleaned lanes occupied by a swimmer, per event type.

    Reads ``race_lanes`` directly because the race results exclude empty lanes. ``by_race`` cleans
    the lanes in one shuffle instead of two, but sends all lanes of a race to the same task.
    """
    lanes = season["race_lanes"]
    scope = season.key()
    race_key = season.key("race_id")
    if not season.checked:
        if by_race:
            num_partitions = task_count(lanes)
            scope = season.key(PARTITION_COLUMN)
            lanes = lanes.filter("race_id IS NOT NULL").withColumn(
                PARTITION_COLUMN, partition_id_for(num_partitions, *race_key)
            )
            lanes = repartition_by_id(lanes, num_partitions)
        lanes = clean_lanes(lanes, scope)
    lane_counts = lanes.groupBy(race_key).agg(
        F.count("*").alias("slots"), F.count("swimmer_id").alias("used")
    )
    lane_counts = lane_counts.join(
        season["races"].select(*race_key, "meet_event_id"), race_key
    )
    lane_counts = lookup(
        lane_counts, season["meet_events"], season.key("meet_event_id")
    )
    return (
        lookup(lane_counts, season["event_types"], season.key("event_type_id"))
        .groupBy(*season.scope, "event_description", "stroke_type")
        .agg(
            F.sum("slots").alias("total_lane_slots"), F.sum("used").alias("lanes_used")
        )
        .withColumn(
            "utilisation_pct", percentage("lanes_used", "total_lane_slots", places=1)
        )
    )


def get_all_rounder_results(
    results: DataFrame,
    week: int = 2,
    age: int = 13,
    gender: str = "M",
    strokes: Sequence[str] = TRACKED_STROKES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return all of a week's entries for swimmers of an age and gender who entered all ``strokes``."""
    swimmer_filter = (F.col("swimmer_age") == age) & (F.col("swimmer_gender") == gender)
    entries = materialise(
        results.filter(swimmer_filter & (F.col("week") == week)).selectExpr(
            *scope,
            "source_row",
            "swimmer_id",
            "swimmer_name AS competitor",
            "event_description",
            "race_start_time",
            "position_result AS result",
            "time_seconds",
            "points",
            "stroke_type",
        )
    )
    all_rounders = (
        entries.filter(F.col("stroke_type").isin(*strokes))
        .groupBy(*scope, "swimmer_id")
        .agg(F.count_distinct("stroke_type").alias("strokes"))
        .filter(F.col("strokes") == len(set(strokes)))
    )
    return semi_join(entries, all_rounders, [*scope, "swimmer_id"]).drop("stroke_type")


def build_participation_cube(results: DataFrame) -> DataFrame:
    """Aggregate all grouping sets of week, stroke and age group; rolled-up columns show ``ALL``.

    ``totalled_over`` is the grouping ID bitmask: 4 for week, 2 for stroke and 1 for age group. The
    built-in ``cube`` would shuffle eight copies of every entry to count distinct swimmers, so this
    pre-aggregates by swimmer and explodes the grouping sets after the shuffle.
    """
    metrics = entry_metrics()
    measures = {
        "entries": F.lit(1),
        **{name: metrics[name] for name in ("total_points", "dnf_dsq")},
    }
    swimmer_totals = sum_by_swimmer(results, list(_GROUPING_ID_BITS), measures)
    grouping_ids = F.sequence(F.lit(0), F.lit(sum(_GROUPING_ID_BITS.values())))
    masked_dimensions = {
        name: F.expr(f"if(totalled_over & {bit} = 0, {name}, NULL)")
        for name, bit in _GROUPING_ID_BITS.items()
    }
    sum_exprs = [
        F.sum(name).alias(name) for name in ("entries", "total_points", "dnf_dsq")
    ]
    label_exprs = (
        f"coalesce(string({name}), 'ALL') AS {name}" for name in _GROUPING_ID_BITS
    )
    return (
        swimmer_totals.withColumn("totalled_over", F.explode(grouping_ids))
        .withColumns(masked_dimensions)
        .groupBy("swimmer_id", "totalled_over", *_GROUPING_ID_BITS)
        .agg(*sum_exprs)
        .groupBy("totalled_over", *_GROUPING_ID_BITS)
        .agg(F.count("*").alias("swimmers"), *sum_exprs)
        .selectExpr(
            "totalled_over",
            *label_exprs,
            "entries",
            "swimmers",
            "total_points",
            "dnf_dsq",
        )
    )


def nomination_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise how well nominations match actual race participation."""
    return compute_nomination_reliability(v_nomination_audit(spark, tables_dir))


def full_attendance(spark: SparkSession, tables_dir: str, weeks: int = 4) -> DataFrame:
    """Return the count and names of swimmers entered in every week, per division."""
    return build_attendance_lists(v_race_results(spark, tables_dir), weeks)


def dnf_anomalies(
    spark: SparkSession, tables_dir: str, min_races: int = 3
) -> DataFrame:
    """Return swimmers who fail to finish or are disqualified more often than the season average."""
    return find_high_failure_swimmers(v_race_results(spark, tables_dir), min_races)


def lane_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the percentage of lanes used per event type."""
    return compute_lane_fill_rates(Season.from_folder(spark, tables_dir))


def multi_stroke_tracker(
    spark: SparkSession,
    tables_dir: str,
    week: int = 2,
    age: int = 13,
    gender: str = "M",
    strokes: Sequence[str] = TRACKED_STROKES,
) -> DataFrame:
    """Return a week's results for swimmers of an age and gender who entered all ``strokes``."""
    swimmer_filter = (F.col("age") == age) & (F.col("gender") == gender)
    season = filter_by_swimmers(Season.from_folder(spark, tables_dir), swimmer_filter)
    return get_all_rounder_results(
        build_race_results(season), week, age, gender, strokes
    )


def participation_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate entries, swimmers and points by week, stroke and age group, with all subtotals."""
    return build_participation_cube(v_race_results(spark, tables_dir))
