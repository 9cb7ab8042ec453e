"""Queries on the lane and nomination data entered at the pools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.cleaning.poolside import clean_lanes, clean_nominations
from tumbleturn.entities import LANES_PER_RACE
from tumbleturn.operators.joins import lookup, semi_join, without_match
from tumbleturn.sources.tables import Season, read_table
from tumbleturn.views.dimensions import build_event_dim, select_swimmer_details
from tumbleturn.views.nominations import get_events_raced

_LANE_COLUMNS = ("source_row", "race_id", "lane_number", "swimmer_id", "time_taken")


def impossible_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return lane rows with an invalid lane number, or with a swimmer and a non-positive time."""
    lane = F.col("lane_number")
    is_invalid_lane = lane.isNull() | (lane <= 0) | (lane > LANES_PER_RACE)
    is_invalid_time = (F.col("time_taken") <= 0) & (F.col("swimmer_id") != "")
    lanes = read_table(spark, tables_dir, "race_lanes")
    return lanes.filter(is_invalid_lane | is_invalid_time).select(*_LANE_COLUMNS)


def lanes_awaiting_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return lane rows that have a swimmer but no result yet."""
    lanes = read_table(spark, tables_dir, "race_lanes")
    return lanes.filter("swimmer_id IS NOT NULL AND result_type_id IS NULL").select(
        *_LANE_COLUMNS
    )


def lane_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each lane row by its data entry state and whether it is an outside lane."""
    state = (
        F.when(F.isnull("swimmer_id"), "empty")
        .when(F.isnull("result_type_id"), "awaiting result")
        .when(F.col("time_taken") > 0, "timed")
        .otherwise("untimed")
    )
    side = F.when(F.col("lane_number").isin(1, LANES_PER_RACE), "outside").otherwise(
        "other"
    )
    lanes = read_table(spark, tables_dir, "race_lanes")
    return lanes.select("source_row", state.alias("state"), side.alias("side"))


def lane_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each lane row's timing slip label, e.g. ``rc12/4``; null if race or lane is null."""
    lanes = read_table(spark, tables_dir, "race_lanes")
    return lanes.selectExpr("source_row", "concat(race_id, '/', lane_number) AS label")


def race_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count total and occupied lanes per race id, after cleaning."""
    return (
        clean_lanes(read_table(spark, tables_dir, "race_lanes"))
        .groupBy("race_id")
        .agg(F.count("*").alias("lanes"), F.count("swimmer_id").alias("swimmers"))
    )


def overfull_races(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return races with more than ``LANES_PER_RACE`` lanes."""
    return race_occupancy(spark, tables_dir).filter(F.col("lanes") > LANES_PER_RACE)


def swimmers_without_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return registered swimmers with no lane entries."""
    season = Season.from_folder(spark, tables_dir)
    entered_swimmer_ids = season["race_lanes"].select("swimmer_id").distinct()
    return without_match(
        select_swimmer_details(season), entered_swimmer_ids, ["swimmer_id"]
    )


def honoured_nominations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return cleaned nominations whose swimmer has a lane entry in the event."""
    season = Season.from_folder(spark, tables_dir)
    events_raced = get_events_raced(season["race_lanes"], season).distinct()
    return semi_join(
        clean_nominations(season["nominations"]), events_raced, events_raced.columns
    )


def late_nominations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return nominations dated after their event's meet."""
    season = Season.from_folder(spark, tables_dir)
    meet_dates = build_event_dim(season).select("meet_event_id", "meet_date")
    nominations = lookup(season["nominations"], meet_dates, ["meet_event_id"])
    return nominations.filter("date_nominated > meet_date")


def earliest_sign_ups(
    spark: SparkSession, tables_dir: str, limit: int = 20
) -> DataFrame:
    """Return the season's earliest cleaned nominations, ordered by date and then source row."""
    nominations = clean_nominations(read_table(spark, tables_dir, "nominations"))
    return nominations.orderBy(F.asc_nulls_last("date_nominated"), "source_row").limit(
        limit
    )


def event_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count nominations and heats for each event id that has either; missing counts are null."""
    season = Season.from_folder(spark, tables_dir)
    nominations = season["nominations"].filter("meet_event_id IS NOT NULL")
    nomination_counts = nominations.groupBy("meet_event_id").agg(
        F.count("*").alias("nominations")
    )
    heat_counts = (
        season["races"].groupBy("meet_event_id").agg(F.count("*").alias("heats"))
    )
    return nomination_counts.join(heat_counts, "meet_event_id", "full_outer")
