"""Head-to-head records and connected components of swimmers who share races."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.entities import GUEST_ID
from tumbleturn.operators.components import connected_components
from tumbleturn.operators.grouping import repartition_by_size
from tumbleturn.operators.joins import lookup, tiled_join
from tumbleturn.scratch import materialise
from tumbleturn.views.results import v_race_results, filter_valid_swims


def compute_head_to_head_records(results: DataFrame) -> DataFrame:
    """Compute the head-to-head record, by time, for each pair of swimmers who shared a race.

    ``swimmer_a`` is the lower ID. An eight-lane race yields 28 pairs. A race with far more
    swimmers due to a data error is distributed across many tasks rather than truncated.
    """
    columns = [
        "race_id",
        "swimmer_id AS swimmer_a",
        "time_seconds AS time_a",
        "meet_date",
    ]
    swims = materialise(filter_valid_swims(results).selectExpr(columns))
    opponents = swims.selectExpr(
        "race_id", "swimmer_a AS swimmer_b", "time_a AS time_b"
    )
    pairs = tiled_join(swims, opponents, ["race_id"], left_id="swimmer_a")
    matchups = pairs.filter("swimmer_a < swimmer_b").selectExpr(
        "swimmer_a",
        "swimmer_b",
        "meet_date",
        "int(time_a < time_b) - int(time_b < time_a) AS lead",
    )
    return (
        repartition_by_size(matchups, "swimmer_a", "swimmer_b")
        .groupBy("swimmer_a", "swimmer_b")
        .agg(
            F.count("*").alias("meetings"),
            F.expr("count_if(lead > 0) AS wins_a"),
            F.expr("count_if(lead < 0) AS wins_b"),
            F.expr("count_if(lead = 0) AS dead_heats"),
            F.max("meet_date").alias("last_met"),
        )
    )


def find_swimmer_components(results: DataFrame, guest_id: str = GUEST_ID) -> DataFrame:
    """Assign each entered swimmer to a connected component of the shared-race graph.

    ``group_id`` is the component's lowest swimmer ID. The guest ID represents many people, so it
    contributes no edges.
    """
    entries = materialise(results.select("race_id", "swimmer_id"))
    non_guest_entries = entries.filter(F.col("swimmer_id") != guest_id)
    # Linking each swimmer to one representative per race gives the same components as all pairs.
    representatives = non_guest_entries.groupBy("race_id").agg(
        F.min("swimmer_id").alias("b")
    )
    edges = lookup(non_guest_entries, representatives, ["race_id"]).selectExpr(
        "swimmer_id AS a", "b"
    )
    components = connected_components(edges).toDF("swimmer_id", "component")

    swimmers = (
        entries.select("swimmer_id").distinct().join(components, "swimmer_id", "left")
    )
    swimmers = materialise(
        swimmers.withColumn("component", F.coalesce("component", "swimmer_id"))
    )
    groups = swimmers.groupBy("component").agg(
        F.min("swimmer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup(swimmers, groups, ["component"]).drop("component")


def head_to_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the season's head-to-head record for each pair of swimmers who shared a race."""
    return compute_head_to_head_records(v_race_results(spark, tables_dir))


def competition_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return groups of swimmers whose placings are comparable because shared races connect them."""
    return find_swimmer_components(v_race_results(spark, tables_dir))
