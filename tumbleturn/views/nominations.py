"""Reconciliation of nominations against actual race participation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.cleaning.poolside import filter_complete_nominations
from tumbleturn.operators.grouping import repartition_by_size
from tumbleturn.operators.joins import lookup
from tumbleturn.sources.tables import Season
from tumbleturn.views.dimensions import build_event_dim, build_swimmer_dim
from tumbleturn.views.results import filter_occupied_lanes

# The three statuses of a swimmer-event pair, as displayed in dashboards.
HONOURED = "Nominated and raced"
NO_SHOW = "Nominated but did not race"
UNANNOUNCED = "Raced but did not nominate"


def get_events_raced(lanes: DataFrame, season: Season) -> DataFrame:
    """Return the swimmer and event of each occupied lane in a known race, regardless of result."""
    race_key = season.key("race_id")
    race_events = season["races"].select(*race_key, "meet_event_id").hint("merge")
    raced = (
        filter_occupied_lanes(lanes)
        .select(*race_key, "swimmer_id")
        .join(race_events, race_key)
    )
    return raced.select(season.key("swimmer_id", "meet_event_id"))


def pair_statuses(
    nominations: DataFrame, lanes: DataFrame, season: Season
) -> DataFrame:
    """Return the ``status`` of each swimmer-event pair found in the nominations or lanes.

    DNS counts as racing. A union and aggregation is used instead of a join, as it needs only one
    shuffle and also deduplicates the rows. That shuffle partitions by event.
    """
    pair_key = season.key("swimmer_id", "meet_event_id")
    nominated = filter_complete_nominations(nominations).select(
        *pair_key, F.lit(NO_SHOW).alias("status")
    )
    raced = get_events_raced(lanes, season).withColumn("status", F.lit(UNANNOUNCED))
    combined = repartition_by_size(
        nominated.unionByName(raced), *season.key("meet_event_id")
    )
    return merge_pair_statuses(combined, pair_key)


def merge_pair_statuses(statuses: DataFrame, pair_key: Sequence[str]) -> DataFrame:
    """Merge partial statuses into one ``status`` per swimmer-event pair."""
    is_nominated = F.col("status") != UNANNOUNCED
    has_raced = F.col("status") != NO_SHOW
    status = (
        F.when(~F.bool_or(is_nominated), UNANNOUNCED)
        .when(~F.bool_or(has_raced), NO_SHOW)
        .otherwise(HONOURED)
    )
    return statuses.groupBy(*pair_key).agg(status.alias("status"))


def enrich_pairs(pairs: DataFrame, season: Season) -> DataFrame:
    """Inner join swimmer-event pairs to the event and swimmer dimensions.

    Pairs already partitioned by event are not reshuffled for the event join.
    """
    pairs = pairs.join(build_event_dim(season), season.key("meet_event_id"))
    return lookup(
        pairs, build_swimmer_dim(season).hint("merge"), season.key("swimmer_id")
    )


def sign_ups(season: Season) -> DataFrame:
    """Return distinct nominated pairs with event and swimmer details, without scanning lanes."""
    pair_key = season.key("swimmer_id", "meet_event_id")
    nominated = (
        filter_complete_nominations(season["nominations"]).select(pair_key).distinct()
    )
    return enrich_pairs(nominated, season)


def build_audit_pairs(season: Season) -> DataFrame:
    """Build the nomination audit rows with all event and swimmer details."""
    statuses = pair_statuses(season["nominations"], season["race_lanes"], season)
    return enrich_pairs(statuses, season)


def build_nomination_audit(season: Season) -> DataFrame:
    """Return one row per nominated or raced swimmer-event pair, with the home division."""
    return build_audit_pairs(season).select(
        *season.key("swimmer_id"),
        "swimmer_name",
        "division_label",
        "meet_event_id",
        "event_description",
        "week",
        "status",
    )


def build_status_count_exprs() -> list[Column]:
    """Build aggregate expressions that count audit rows per status (null for empty input)."""
    aliases = {
        HONOURED: "nominated_and_raced",
        NO_SHOW: "nominated_no_show",
        UNANNOUNCED: "raced_without_nominating",
    }
    return [
        F.sum((F.col("status") == status).cast("int")).alias(name)
        for status, name in aliases.items()
    ]


def v_nomination_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the audit of whether each swimmer nominated for an event, raced in it, or both."""
    return build_nomination_audit(Season.from_folder(spark, tables_dir))
