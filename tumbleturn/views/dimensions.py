"""Denormalised division, swimmer, event and race dimensions built from the reference tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.functions.text import division_label, full_name
from tumbleturn.operators.joins import lookup
from tumbleturn.sources.tables import Season


def build_division_dim(season: Season) -> DataFrame:
    """Return divisions that have a matching coach, with the division label and coach name."""
    divisions = season["divisions"].select(
        *season.key("division_id"), division_label().alias("division_label"), "coach_id"
    )
    coaches = season["coaches"].select(
        *season.key("coach_id"), full_name().alias("coach_name")
    )
    return lookup(divisions, coaches, season.key("coach_id"))


def build_event_dim(season: Season) -> DataFrame:
    """Inner join events to meets and event types, adding week, date, stroke and distance."""
    meets = season["meets"].selectExpr(
        *season.key("meet_id"), "week_of_competition AS week", "meet_date"
    )
    event_types = season["event_types"].selectExpr(
        *season.key("event_type_id"),
        "stroke_type",
        "event_description",
        "bigint(distance_per_leg) * number_of_legs AS total_distance_m",
    )
    events = lookup(
        season["meet_events"].drop("start_time"), meets, season.key("meet_id")
    )
    return lookup(events, event_types, season.key("event_type_id"))


def build_race_dim(season: Season) -> DataFrame:
    """Inner join races to the event and division dimensions."""
    races = season["races"].withColumnRenamed("start_time", "race_start_time")
    races = lookup(races, build_event_dim(season), season.key("meet_event_id"))
    return lookup(races, build_division_dim(season), season.key("division_id"))


def build_swimmer_dim(season: Season) -> DataFrame:
    """Return swimmers with a matching home division and coach, whether or not they raced."""
    swimmers = lookup(
        season["swimmers"], build_division_dim(season), season.key("division_id")
    )
    return swimmers.select(
        *season.key("swimmer_id"),
        "first_name",
        "last_name",
        full_name().alias("swimmer_name"),
        "dob",
        "age",
        "gender",
        "division_id",
        "division_label",
        "coach_id",
        "coach_name",
    )


def select_swimmer_details(season: Season) -> DataFrame:
    """Select each swimmer's name, age and gender, prefixed to distinguish them from race data."""
    return season["swimmers"].select(
        *season.key("swimmer_id"),
        full_name().alias("swimmer_name"),
        F.col("age").alias("swimmer_age"),
        F.col("gender").alias("swimmer_gender"),
    )


def v_swimmer_dim(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the swimmer dimension: each swimmer with their home division and its coach."""
    return build_swimmer_dim(Season.from_folder(spark, tables_dir))
