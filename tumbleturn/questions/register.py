"""Queries on the register: people, divisions, pools and the race programme."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.functions.text import full_name
from tumbleturn.operators.joins import lookup, without_match
from tumbleturn.operators.ranking import value_positions
from tumbleturn.sources.tables import Season, read_table
from tumbleturn.views.dimensions import build_division_dim, build_race_dim


def swimmer_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each swimmer's record with the printed name, birth year and role for their ID card."""
    return read_table(spark, tables_dir, "swimmers").select(
        "*",
        full_name().alias("printed_name"),
        F.year("dob").alias("birth_year"),
        F.lit("swimmer").alias("role"),
    )


def swimmers_aged(
    spark: SparkSession, tables_dir: str, min_age: int = 12, max_age: int = 14
) -> DataFrame:
    """Return swimmers aged between ``min_age`` and ``max_age``, inclusive."""
    return read_table(spark, tables_dir, "swimmers").filter(
        F.col("age").between(min_age, max_age)
    )


def swimmer_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all swimmers sorted by division, descending age and name."""
    sort_cols = [
        "division_id",
        F.desc_nulls_last("age"),
        "last_name",
        "first_name",
        "swimmer_id",
    ]
    swimmers = read_table(spark, tables_dir, "swimmers").orderBy(sort_cols)
    return swimmers.select(
        "division_id", "age", full_name().alias("swimmer_name"), "swimmer_id"
    )


def people_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the name and role of every swimmer and coach, without deduplicating names."""
    season = Season.from_folder(spark, tables_dir)
    swimmers = season["swimmers"].select(
        full_name().alias("name"), F.lit("swimmer").alias("role")
    )
    return swimmers.union(season["coaches"].select(full_name(), F.lit("coach")))


def swimmer_placements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every swimmer with their age group and coach, which are null if either is unknown."""
    season = Season.from_folder(spark, tables_dir)
    placements = lookup(
        season["swimmers"], build_division_dim(season), ["division_id"], "left"
    )
    return placements.select(
        "swimmer_id", "division_id", "division_label", "coach_name"
    )


def idle_coaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return coaches who are not assigned to a division.

    Uses an anti join because ``NOT IN`` would make Spark broadcast all divisions.
    """
    season = Season.from_folder(spark, tables_dir)
    assigned_coach_ids = season["divisions"].select("coach_id").distinct()
    return without_match(season["coaches"], assigned_coach_ids, ["coach_id"])


def large_divisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return divisions with more swimmers than the mean across non-empty divisions."""
    swimmers = read_table(spark, tables_dir, "swimmers")
    division_sizes = swimmers.groupBy("division_id").agg(F.count("*").alias("swimmers"))
    mean_size = division_sizes.agg(F.avg("swimmers")).scalar()
    return division_sizes.withColumn("mean_swimmers", mean_size).filter(
        "swimmers > mean_swimmers"
    )


def race_programme(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each race's date, start time, pool, event, division and coach."""
    return build_race_dim(Season.from_folder(spark, tables_dir)).select(
        "race_id",
        "meet_date",
        "race_start_time",
        "pool_location",
        "event_description",
        "division_label",
        "coach_name",
    )


def division_pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct pools in which each division races."""
    return (
        read_table(spark, tables_dir, "races")
        .select("division_id", "pool_location")
        .distinct()
    )


def busiest_pools(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank pools by descending race count; ties share a rank and leave a gap."""
    races = read_table(spark, tables_dir, "races")
    pools = races.groupBy("pool_location").agg((-F.count("*")).alias("sort_value"))
    return lookup(
        pools, value_positions(pools, [], "sort_value"), ["sort_value"]
    ).selectExpr("pool_location", "-sort_value AS races", "first_position AS pool_rank")
