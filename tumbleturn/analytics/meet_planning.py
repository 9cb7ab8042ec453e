"""Meet planning: start lists and staffing of officials."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.cleaning.sheets import clean_records
from tumbleturn.entities import ENTITIES, LANES_PER_RACE, WORKBOOK_KEY
from tumbleturn.functions.numbers import parsed_integer
from tumbleturn.operators.dedupe import keep_first
from tumbleturn.operators.joins import lookup, tiled_join, join_counts, semi_join
from tumbleturn.operators.ordered import with_running_totals
from tumbleturn.operators.records import as_table
from tumbleturn.scratch import materialise
from tumbleturn.sources.tables import Season, read_table
from tumbleturn.views.nominations import sign_ups
from tumbleturn.views.results import build_race_results, filter_valid_swims

# Standard heat seeding: the fastest swimmer gets a centre lane, the slowest an outside lane.
SEEDED_LANES = (4, 5, 3, 6, 2, 7, 1, 8)


def build_start_lists(nominations: DataFrame, results: DataFrame) -> DataFrame:
    """Assign each nomination a heat and lane within its event and the swimmer's own division.

    The fastest entry times go in the first heat; swimmers with no entry time are seeded last.
    """
    partition_cols = ["meet_event_id", "division_id"]
    order_cols = [F.asc_nulls_last("entry_time"), "swimmer_id"]
    entrants = materialise(_with_entry_times(nominations, results))
    seeded_entrants = with_running_totals(
        entrants, partition_cols, order_cols, {"seed": F.lit(1)}
    )
    index_in_heat = F.expr(f"int((seed - 1) % {LANES_PER_RACE})")
    return seeded_entrants.select(
        "meet_event_id",
        "swimmer_id",
        "division_id",
        "entry_time",
        F.expr(f"(seed - 1) div {LANES_PER_RACE} + 1").alias("heat"),
        F.get(F.lit(list(SEEDED_LANES)), index_in_heat).alias("lane_number"),
    )


def find_staffing_gaps(sheet_rows: DataFrame) -> DataFrame:
    """Return the meets and roles with too few active officials in each club's latest workbook.

    Records are deduplicated by key, keeping the first row, so an official has one role per meet.
    """
    entities = [
        ENTITIES[name]
        for name in ("meets", "role_types", "officials", "official_roles")
    ]
    latest_revisions = sheet_rows.groupBy("club_id").agg(
        F.max("revision").alias("revision")
    )
    records = materialise(
        clean_records(semi_join(sheet_rows, latest_revisions, WORKBOOK_KEY), entities)
    )
    meets, roles, officials, assignments = (
        keep_first(
            as_table(records, entity, ["club_id", "source_row"]),
            ["club_id", *entity.key],
            ["source_row"],
        ).drop("source_row")
        for entity in entities
    )

    meet_role_key = ["club_id", "meet_id", "role_type_id"]
    roles = roles.withColumn("number_required", parsed_integer("number_required"))
    required_roles = tiled_join(meets, roles, ["club_id"], left_id="meet_id")
    staff_counts = (
        lookup(assignments, officials, ["club_id", "official_id"], "left")
        .groupBy(meet_role_key)
        .agg(
            F.count("*").alias("assigned"),
            F.expr("count_if(active_status = 'ACTIVE') AS active"),
        )
    )
    return (
        join_counts(
            required_roles.select(*meet_role_key, "number_required"),
            staff_counts,
            meet_role_key,
        )
        .withColumn("shortfall", F.expr("number_required - active"))
        .filter("shortfall > 0")
    )


def heat_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build start lists of nominated swimmers in heats of eight, seeded by their earlier times."""
    season = Season.from_folder(spark, tables_dir)
    return build_start_lists(sign_ups(season), build_race_results(season))


def meet_staffing_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the meets that lack the required number of active officials in a role."""
    return find_staffing_gaps(read_table(spark, tables_dir, "sheet_rows"))


def _with_entry_times(nominations: DataFrame, results: DataFrame) -> DataFrame:
    """Add to each nomination the swimmer's best time in that event type before the meet date."""
    join_keys = ["swimmer_id", "event_type_id"]
    # Aggregate by day first, so each history array holds at most one time per day of the season.
    histories = (
        filter_valid_swims(results)
        .groupBy(*join_keys, "meet_date")
        .agg(F.min("time_seconds").alias("best"))
        .groupBy(join_keys)
        .agg(F.collect_list(F.struct("meet_date", "best")).alias("history"))
    )
    prior_bests = F.filter(
        "history", lambda daily_best: daily_best["meet_date"] < F.col("meet_date")
    )
    return lookup(nominations, histories, join_keys, "left").select(
        "meet_event_id",
        "swimmer_id",
        "division_id",
        F.array_min(prior_bests["best"]).alias("entry_time"),
    )
