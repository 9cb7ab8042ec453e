"""Schemas and readers for the league's Parquet tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

SEASON_SCHEMAS = {
    "coaches": "coach_id string, first_name string, last_name string, employee_start_date date",
    "meets": "meet_id string, week_of_competition int, meet_date date, start_time string",
    "event_types": (
        "event_type_id string, event_description string, stroke_type string, "
        "distance_per_leg int, number_of_legs int, individual_or_medley string"
    ),
    "result_types": "result_type_id string, position_result string, points int",
    "divisions": "division_id string, age int, gender string, coach_id string",
    "swimmers": (
        "swimmer_id string, first_name string, last_name string, dob date, age int, "
        "gender string, division_id string"
    ),
    "meet_events": "meet_event_id string, start_time string, meet_id string, event_type_id string",
    "races": (
        "race_id string, start_time string, pool_location string, division_id string, "
        "meet_event_id string"
    ),
    "race_lanes": (
        "source_row bigint, race_lane_id string, time_taken double, race_id string, "
        "lane_number int, swimmer_id string, result_type_id string, recorded_at timestamp, "
        "remark string"
    ),
    "nominations": (
        "source_row bigint, nomination_id string, date_nominated date, meet_event_id string, "
        "swimmer_id string"
    ),
}

SCHEMAS = {
    **SEASON_SCHEMAS,
    "workbooks": "club_id bigint, revision bigint, file_bytes binary",
    "sheet_rows": (
        "club_id bigint, revision bigint, sheet string, source_row bigint, cells array<string>"
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    """Return a table's path under ``tables_dir``; it may be a single file or a folder."""
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table from ``tables_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Season:
    """The tables of one season, accessed by name, such as ``season["races"]``.

    Each table is opened lazily and only once, so all queries on one ``Season`` see the same
    files. ``scope`` lists the columns within which ids are unique: none for the league's own
    tables, and club and revision for tables loaded from workbooks. ``checked`` indicates that the
    tables passed all validation rules, so no swimmer appears twice in a race.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        scope: Sequence[str] = (),
        checked: bool = False,
    ) -> None:
        self._open_table = cache(open_table)
        self.scope = tuple(scope)
        self.checked = checked

    @classmethod
    def from_folder(cls, spark: SparkSession, tables_dir: str) -> Self:
        """Create a season from the ``NAME.parquet`` tables in ``tables_dir``."""
        return cls(partial(read_table, spark, tables_dir))

    @classmethod
    def from_frames(
        cls, tables: Mapping[str, DataFrame], scope: Sequence[str] = ()
    ) -> Self:
        """Create a season from a mapping of table names to DataFrames."""
        return cls(tables.__getitem__, scope)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replacing(self, **tables: DataFrame) -> Self:
        """Return a copy with the given tables replaced, for example by filtered subsets."""
        return type(self)(
            lambda name: tables[name] if name in tables else self[name],
            self.scope,
            self.checked,
        )

    def key(self, *id_columns: str) -> list[str]:
        """Return an unambiguous join or grouping key: the scope columns plus ``id_columns``."""
        return [*self.scope, *id_columns]
