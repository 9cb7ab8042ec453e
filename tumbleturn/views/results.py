"""The denormalised fact table of race entries, and the swims derived from it.

An *entry* is a swimmer's first lane in a race. A *swim* is an entry that was completed and timed.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.entities import LANES_PER_RACE
from tumbleturn.functions.outcomes import is_completed
from tumbleturn.operators.dedupe import keep_first
from tumbleturn.operators.grouping import (
    PARTITION_COLUMN,
    repartition_by_id,
    task_count,
    partition_id_for,
)
from tumbleturn.operators.joins import lookup, semi_join
from tumbleturn.scratch import materialise
from tumbleturn.sources.tables import Season
from tumbleturn.views.dimensions import build_race_dim, select_swimmer_details

# Maximum number of lane rows whose join keys are broadcast.
SMALL_BATCH_THRESHOLD = 100_000

# Divisions with more races than this are salted across several partitions to limit skew.
DIVISION_RACES = 4096

RESULT_COLUMNS = (
    "source_row",
    "race_lane_id",
    "time_seconds",
    "lane_number",
    "swimmer_id",
    "swimmer_name",
    "swimmer_age",
    "swimmer_gender",
    "division_id",
    "division_label",
    "coach_id",
    "coach_name",
    "race_id",
    "pool_location",
    "race_start_time",
    "event_type_id",
    "stroke_type",
    "event_description",
    "total_distance_m",
    "meet_id",
    "week",
    "meet_date",
    "result_type_id",
    "position_result",
    "points",
    "completed_flag",
)


def filter_occupied_lanes(lanes: DataFrame) -> DataFrame:
    """Return lane rows with a non-null ``swimmer_id`` and ``race_id``."""
    return lanes.filter("swimmer_id IS NOT NULL AND race_id IS NOT NULL")


@dataclass(frozen=True)
class Dimensions:
    """Dimension tables for enriching lanes. Six tables are pre-joined per race, so lanes
    shuffle only once.

    Races and swimmers grow with the league and take many times their file size in memory, so they
    are never broadcast. If ``by_division`` is set, they are co-partitioned with the lanes.
    """

    scope: tuple[str, ...]
    outcomes: DataFrame
    races: DataFrame
    swimmers: DataFrame
    by_division: bool = False

    @classmethod
    def of(cls, season: Season) -> Self:
        """Build the dimensions from a season's reference tables."""
        tables = (
            season["result_types"],
            build_race_dim(season),
            select_swimmer_details(season),
        )
        return cls(season.scope, *tables)

    def stored(self) -> Self:
        """Return a materialised copy of the dimensions for reuse across batches."""
        tables = map(materialise, (self.outcomes, self.races, self.swimmers))
        return type(self)(self.scope, *tables)

    def near(self, lanes: DataFrame) -> Self:
        """Prune races and swimmers to those in the materialised ``lanes`` to reduce shuffle size.

        Pruning is skipped for large batches, where it would itself shuffle both tables in full.
        """
        if lanes.count() > SMALL_BATCH_THRESHOLD:
            return self

        def prune(dimension: DataFrame, id_column: str) -> DataFrame:
            join_key = [*self.scope, id_column]
            return semi_join(
                dimension, F.broadcast(lanes.select(join_key).distinct()), join_key
            )

        races = prune(self.races, "race_id")
        swimmers = prune(self.swimmers, "swimmer_id")
        return replace(self, races=races, swimmers=swimmers)

    def with_races(self, lanes: DataFrame) -> DataFrame:
        """Join result and race details, keeping rows with a valid lane number and a known race.

        Division and coach come from the race. An unmatched result type is set to null.
        """
        valid_lanes = lanes.filter(f"lane_number BETWEEN 1 AND {LANES_PER_RACE}")
        outcomes = self.outcomes.withColumn("_known_result", F.col("result_type_id"))
        races = self.races.hint("merge")
        race_key = self._key("race_id")
        result_key = [*self.scope, "result_type_id"]
        # Multi-club outcomes need a shuffle, so join them first. One league's are small: join last.
        if self.scope:
            entries = lookup(
                lookup(valid_lanes, outcomes, result_key, "left"), races, race_key
            )
        else:
            entries = lookup(
                lookup(valid_lanes, races, race_key), outcomes, result_key, "left"
            )
        derived_columns = {
            "result_type_id": F.col("_known_result"),
            "time_seconds": F.expr(
                "if(abs(time_taken) < double('Infinity'), time_taken, NULL)"
            ),
            "completed_flag": is_completed().cast("int"),
        }
        return entries.withColumns(derived_columns).drop("_known_result")

    def describe(self, lanes: DataFrame) -> DataFrame:
        """Inner join swimmer details to the lanes, then apply :meth:`with_races`.

        Race details make up most of the row size, so they are added after the last shuffle.
        """
        swimmers = self.swimmers.hint("merge")
        return self.with_races(lookup(lanes, swimmers, self._key("swimmer_id")))

    def _key(self, id_column: str) -> list[str]:
        return (
            ["division_id", id_column, PARTITION_COLUMN]
            if self.by_division
            else [*self.scope, id_column]
        )


def deduplicate_lanes(season: Season) -> DataFrame:
    """Return the first lane row per swimmer and race, by ``source_row``."""
    lanes = filter_occupied_lanes(season["race_lanes"])
    if season.checked:
        return lanes
    entry_key, order_by = season.key("race_id", "swimmer_id"), ["source_row"]
    if PARTITION_COLUMN in lanes.columns:
        entry_key += ["division_id", PARTITION_COLUMN]
        # Order by all columns so that every consumer of these lanes reuses the same shuffle.
        order_by += [name for name in lanes.columns if name not in entry_key + order_by]
    return keep_first(lanes, entry_key, order_by)


def build_race_results(
    season: Season, columns: Sequence[str] = RESULT_COLUMNS, by_division: bool = False
) -> DataFrame:
    """Build the fact table with one row per entry, joined to all dimensions.

    ``by_division`` partitions a single league's entries by division. The output then compresses
    better, and totals per swimmer or division are mostly aggregated before the shuffle.
    """
    if by_division and not season.scope:
        unused = {"race_lane_id", "recorded_at", "remark"}.difference(columns)
        dimensions, lanes = _copartition_by_division(
            season, season["race_lanes"].drop(*unused)
        )
    else:
        dimensions = Dimensions.of(season)
        lanes = deduplicate_lanes(season)
    return dimensions.describe(lanes).selectExpr(*season.scope, *columns)


def build_results_without_swimmer_details(season: Season) -> DataFrame:
    """Build race results without the swimmer join, so unknown swimmers are included.

    Prefer this for per-swimmer totals: aggregate first, then join the swimmer details.
    """
    return Dimensions.of(season).with_races(deduplicate_lanes(season))


def filter_by_stroke(season: Season, stroke: str) -> Season:
    """Filter the season to one stroke, dropping other lanes before the first shuffle."""
    event_types = season["event_types"].filter(F.col("stroke_type") == stroke)
    events = semi_join(season["meet_events"], event_types, season.key("event_type_id"))
    races = semi_join(season["races"], events, season.key("meet_event_id"))
    lanes = semi_join(season["race_lanes"], races, season.key("race_id"))
    return season.replacing(event_types=event_types, race_lanes=lanes)


def filter_by_swimmers(season: Season, condition: Column) -> Season:
    """Filter the season to matching swimmers, dropping other lanes before the first shuffle."""
    swimmers = season["swimmers"].filter(condition)
    lanes = semi_join(season["race_lanes"], swimmers, season.key("swimmer_id"))
    return season.replacing(swimmers=swimmers, race_lanes=lanes)


def timed_swims(results: DataFrame) -> DataFrame:
    """Return completed entries with a non-null time, including implausible times."""
    return results.filter("completed_flag = 1 AND time_seconds IS NOT NULL")


def filter_valid_swims(results: DataFrame) -> DataFrame:
    """Return swims with a positive time. Only these count for records, rankings and models."""
    return results.filter("completed_flag = 1 AND time_seconds > 0")


def build_weekly_trends(results: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return all timed swims with the columns needed to chart performance over time."""
    return timed_swims(results).select(
        *scope,
        "source_row",
        "swimmer_id",
        "swimmer_name",
        "division_id",
        "division_label",
        "stroke_type",
        "event_description",
        "week",
        "meet_date",
        "time_seconds",
        "position_result",
        "points",
    )


def v_race_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the denormalised fact table used by reports, with one row per swimmer and race."""
    return build_race_results(Season.from_folder(spark, tables_dir))


def v_weekly_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every completed, timed swim with its swimmer, stroke and week."""
    return build_weekly_trends(v_race_results(spark, tables_dir))


def _copartition_by_division(
    season: Season, lanes: DataFrame
) -> tuple[Dimensions, DataFrame]:
    """Co-partition the dimensions and deduplicated lanes by race division, salting large ones.

    Swimmer details are replicated once per division raced in, so they are not shuffled with each
    lane row, and visiting swimmers' lanes are distributed as evenly as the rest.
    """
    num_partitions = task_count(lanes)
    dims = Dimensions.of(season)
    races = season["races"]
    salt_counts = races.groupBy("division_id").agg(
        F.ceil(F.count("*") / DIVISION_RACES).alias("_tiles")
    )
    skewed_divisions = materialise(salt_counts.filter("_tiles > 1"))
    salt = F.pmod(F.xxhash64("race_id"), F.coalesce("_tiles", F.lit(1)))

    def add_partition_id(df: DataFrame) -> DataFrame:
        joined = lookup(df, skewed_divisions, ["division_id"], "left")
        return joined.withColumn(
            PARTITION_COLUMN, partition_id_for(num_partitions, "division_id", salt)
        ).drop("_tiles")

    lanes, race_partitions = (
        df.repartition(num_partitions, "race_id")
        for df in (lanes, add_partition_id(races.select("race_id", "division_id")))
    )
    lanes = repartition_by_id(
        lanes.join(race_partitions.distinct().hint("merge"), "race_id"), num_partitions
    )
    lanes = deduplicate_lanes(season.replacing(race_lanes=lanes))
    entrants = lanes.select("division_id", "swimmer_id", PARTITION_COLUMN).distinct()
    swimmers = repartition_by_id(
        lookup(entrants, dims.swimmers.hint("merge"), ["swimmer_id"]), num_partitions
    )
    race_dim = repartition_by_id(add_partition_id(dims.races), num_partitions)
    return replace(dims, races=race_dim, swimmers=swimmers, by_division=True), lanes
