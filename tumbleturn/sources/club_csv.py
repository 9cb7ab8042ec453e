"""Read a club's season data stored as one CSV file per entity instead of a workbook."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn import files
from tumbleturn.entities import ALL_ENTITIES, Entity
from tumbleturn.operators.frames import literal_table, union_all
from tumbleturn.sources.csv_files import read_csv, read_header
from tumbleturn.sources.tables import SCHEMAS

# CSV headers are the field names in camel case (e.g. "swimmerID"), except for these fields.
_HEADER_OVERRIDES = {
    "meet_id": "racemeetInstanceID",
    "meet_date": "racemeetDate",
    "meet_event_id": "racemeetEventInstanceID",
    "race_id": "raceInstanceID",
    "race_lane_id": "raceLaneInstanceID",
    "time_taken": "timeTakenToCompleteRace",
    "nomination_id": "nominationInstanceID",
}

# Files are named after their entity (e.g. "coaches.csv"), except for these entities.
_FILE_NAME_OVERRIDES = {
    "meets": "racemeet_instances",
    "meet_events": "racemeet_event_instances",
    "races": "race_instances",
    "race_lanes": "race_lane_instances",
    "official_roles": "official_racemeet_roles",
    "nominations": "nomination_instances",
}


def file_name(entity: Entity) -> str:
    """Return the CSV file name that clubs use for an entity."""
    return f"{_FILE_NAME_OVERRIDES.get(entity.name, entity.name)}.csv"


def heading(field_name: str) -> str:
    """Return the CSV column name that clubs use for a field."""
    first, *rest = field_name.split("_")
    camel_case = first + "".join(
        "ID" if word == "id" else word.title() for word in rest
    )
    return _HEADER_OVERRIDES.get(field_name, camel_case)


def read_club_csv(
    spark: SparkSession, csv_dir: str, club_id: int, revision: int
) -> DataFrame:
    """Read a club's CSV files as one workbook's sheet rows, for standard cleaning and validation.

    Files are matched to entities by header, not by file name. An entity with no file is treated
    as a missing sheet. Raises ``ValueError`` if multiple files match the same entity.
    """
    csv_paths = files.matches(spark, f"{csv_dir}/*.csv")
    headers = {path: read_header(spark, path)[0] for path in csv_paths}
    header_rows, record_dfs = [], []
    for entity in ALL_ENTITIES:
        columns = [heading(name) for name in entity.field_names]
        paths = [
            path for path, header in headers.items() if set(columns) <= set(header)
        ]
        if len(paths) > 1:
            raise ValueError(f"Several files hold {entity.name}: {', '.join(paths)}")
        if paths:
            header_rows.append(
                (club_id, revision, entity.sheet, entity.first_row - 1, columns)
            )
            df = read_csv(spark, paths, ", ".join(f"{name} string" for name in columns))
            record_dfs.append(_to_sheet_rows(df, entity, club_id, revision))
    return union_all(
        [literal_table(spark, header_rows, SCHEMAS["sheet_rows"]), *record_dfs]
    )


def _to_sheet_rows(
    df: DataFrame, entity: Entity, club_id: int, revision: int
) -> DataFrame:
    # A single task reads the file sequentially, so this id is the record's position in the file.
    source_row = F.monotonically_increasing_id() + entity.first_row
    return df.select(
        F.lit(club_id).alias("club_id"),
        F.lit(revision).alias("revision"),
        F.lit(entity.sheet).alias("sheet"),
        source_row.alias("source_row"),
        F.array(*df.columns).alias("cells"),
    )
