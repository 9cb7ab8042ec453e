"""Referential integrity and consistency checks for a loaded season."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.cleaning.poolside import (
    clean_lanes,
    clean_nominations,
    with_normalised_ids,
)
from tumbleturn.functions.text import full_name
from tumbleturn.operators.frames import row_counts
from tumbleturn.operators.joins import lookup, without_match
from tumbleturn.sources.releases import publish
from tumbleturn.sources.tables import SEASON_SCHEMAS, Season
from tumbleturn.views.dimensions import select_swimmer_details

# Checks that pass only with a count of zero. The other counts are informational.
ZERO_COUNT_CHECKS = (
    "orphan_swimmers",
    "orphan_nominations",
    "swimmer_division_mismatches",
)


def find_orphan_swimmers(season: Season) -> DataFrame:
    """Return swimmers with no matching division."""
    return without_match(season["swimmers"], season["divisions"], ["division_id"])


def find_division_mismatches(season: Season) -> DataFrame:
    """Return swimmers whose stored age or gender differs from their division's, if it exists."""
    swimmers = season["swimmers"].selectExpr(
        "swimmer_id", "division_id", "age AS swimmer_age", "gender AS swimmer_gender"
    )
    divisions = season["divisions"].selectExpr(
        "division_id", "age AS division_age", "gender AS division_gender"
    )
    age_mismatch = F.expr("swimmer_age <> division_age")
    gender_mismatch = F.expr("swimmer_gender <> division_gender")
    mismatch_type = (
        F.when(age_mismatch & gender_mismatch, "both")
        .when(age_mismatch, "age")
        .otherwise("gender")
    )
    mismatches = lookup(swimmers, divisions, ["division_id"]).filter(
        age_mismatch | gender_mismatch
    )
    return mismatches.withColumn("mismatch", mismatch_type)


def build_roster(season: Season) -> DataFrame:
    """Return each division that has a known coach, with its count of registered swimmers."""
    coaches = season["coaches"].select("coach_id", full_name().alias("coach"))
    swimmer_counts = season["swimmers"].groupBy("division_id").count()
    return (
        lookup(season["divisions"], coaches, ["coach_id"])
        .join(swimmer_counts, "division_id", "left")
        .select(
            "division_id",
            "age",
            "gender",
            "coach",
            F.zeroifnull("count").alias("swimmers"),
        )
    )


def validation_counts(season: Season) -> DataFrame:
    """Return the 15 load validation counts, with ``passed`` set for those that must be zero."""
    reference_tables = [
        name for name in SEASON_SCHEMAS if name not in ("race_lanes", "nominations")
    ]
    rows_by_check = {
        **{f"rows:{name}": season[name] for name in reference_tables},
        "orphan_swimmers": find_orphan_swimmers(season),
        "swimmer_division_mismatches": find_division_mismatches(season),
    }
    counts = row_counts(rows_by_check, "check_name", "n").unionByName(
        _lane_and_nomination_counts(season)
    )
    passed = F.when(F.col("check_name").isin(*ZERO_COUNT_CHECKS), F.col("n") == 0)
    return counts.withColumn("passed", passed)


def orphan_swimmers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the swimmers with no matching division."""
    orphans = find_orphan_swimmers(Season.from_folder(spark, tables_dir))
    return orphans.agg(F.count("*").alias("orphan_swimmers"))


def orphan_nominations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the cleaned nominations with no matching swimmer."""
    season = Season.from_folder(spark, tables_dir)
    nominations = clean_nominations(season["nominations"])
    orphans = without_match(nominations, season["swimmers"], ["swimmer_id"])
    return orphans.agg(F.count("*").alias("orphan_nominations"))


def empty_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the cleaned lanes with no swimmer."""
    lanes = clean_lanes(Season.from_folder(spark, tables_dir)["race_lanes"])
    return lanes.agg(F.count_if(F.isnull("swimmer_id")).alias("empty_lanes"))


def raced_without_nominating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return swimmers, registered or not, who appear in a lane but have no nominations."""
    season = Season.from_folder(spark, tables_dir)
    nominated_ids = (
        with_normalised_ids(season["nominations"]).select("swimmer_id").distinct()
    )
    lanes = season["race_lanes"].filter("swimmer_id IS NOT NULL")
    return (
        without_match(lanes, nominated_ids, ["swimmer_id"])
        .groupBy("swimmer_id")
        .agg(F.count_distinct("race_id").alias("races"))
        .join(select_swimmer_details(season), "swimmer_id", "left")
        .select("swimmer_id", "swimmer_name", "races")
    )


def swimmer_division_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return swimmers whose age or gender differs from their division's."""
    return find_division_mismatches(Season.from_folder(spark, tables_dir))


def division_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each division with its coach and swimmer count."""
    return build_roster(Season.from_folder(spark, tables_dir))


def load_validation_report(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the ``validation_report`` and the ``division_roster``, and return the report.

    Failed checks appear as rows in the report and never raise an exception.
    """
    season = Season.from_folder(spark, tables_dir)
    outputs = {
        "validation_report": validation_counts(season),
        "division_roster": build_roster(season),
    }
    return publish(spark, out_dir, outputs).read("validation_report")


def _lane_and_nomination_counts(season: Season) -> DataFrame:
    """Compute the five lane and nomination counts, cleaning each table only once."""
    lanes = clean_lanes(season["race_lanes"]).selectExpr(
        "swimmer_id", "true AS is_lane"
    )
    nominations = clean_nominations(season["nominations"]).selectExpr(
        "swimmer_id", "false AS is_lane"
    )
    counts_by_swimmer = (
        lanes.unionByName(nominations)
        .groupBy("swimmer_id")
        .agg(
            F.expr("count_if(is_lane) AS lanes"),
            F.expr("count_if(NOT is_lane) AS sign_ups"),
        )
        .join(
            season["swimmers"].selectExpr("swimmer_id", "true AS known"),
            "swimmer_id",
            "left",
        )
    )
    count_exprs = {
        "rows:race_lanes": "lanes",
        "rows:nominations": "sign_ups",
        "empty_lanes": "if(swimmer_id IS NULL, lanes, 0)",
        "orphan_nominations": "if(known, 0, sign_ups)",
        "raced_without_nominating": "if(swimmer_id IS NOT NULL AND sign_ups = 0, 1, 0)",
    }
    totals = [
        F.zeroifnull(F.sum(F.expr(expr))).alias(name)
        for name, expr in count_exprs.items()
    ]
    return counts_by_swimmer.agg(*totals).unpivot(
        [], list(count_exprs), "check_name", "n"
    )
