"""Diff and merge consecutive revisions of each club's workbook, whether valid or not."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tumbleturn.cleaning.sheets import clean_records
from tumbleturn.entities import ENTITIES, WORKBOOK_KEY
from tumbleturn.functions.numbers import parsed_number
from tumbleturn.operators.dedupe import keep_first
from tumbleturn.operators.joins import lookup, semi_join
from tumbleturn.operators.records import as_table, record_key
from tumbleturn.scratch import materialise, scratch_folder
from tumbleturn.sources.keyed_tables import KeyedTable
from tumbleturn.sources.releases import (
    Release,
    get_current_release,
    create_update_draft,
)
from tumbleturn.sources.tables import read_table

CLUB_LANES = KeyedTable(
    "race_lanes",
    key=("club_id", "race_lane_id"),
    schema=(
        "club_id bigint, race_lane_id string, time_taken double, race_id string, "
        "lane_type_id string, swimmer_id string, result_type_id string, inserted_in bigint, "
        "changed_in bigint"
    ),
)
APPLIED_REVISIONS = KeyedTable(
    "applied_revisions", key=("club_id",), schema="club_id bigint, revision bigint"
)

_LANE_VALUE_COLUMNS = ENTITIES["race_lanes"].field_names[1:]


def diff_revisions(sheet_rows: DataFrame) -> DataFrame:
    """Return the records each workbook adds, changes or removes since the club's previous revision.

    Records are matched by key, so reordering rows is not a change. For duplicate keys, the first
    record is used.
    """
    # This window runs over one row per workbook, not one per record.
    revision_window = Window.partitionBy("club_id").orderBy("revision")
    current_revision = F.when(
        F.lag("revision").over(revision_window).isNotNull(), F.col("revision")
    )
    comparisons = F.array(current_revision, F.lead("revision").over(revision_window))
    workbooks = (
        sheet_rows.select(*WORKBOOK_KEY)
        .distinct()
        .withColumn("comparisons", comparisons)
    )
    # A record is the new side of its own revision's diff and the old side of the next revision's.
    diff_inputs = (
        lookup(clean_records(sheet_rows), workbooks, WORKBOOK_KEY)
        .withColumn("record_key", record_key())
        .withColumn("compared_in", F.explode("comparisons"))
        .filter("compared_in IS NOT NULL")
    )
    record_pairs = diff_inputs.groupBy(
        "club_id", "compared_in", "entity", "record_key"
    ).agg(
        F.expr(
            "min_by(fields, source_row) FILTER (WHERE revision < compared_in) AS old_fields"
        ),
        F.expr(
            "min_by(fields, source_row) FILTER (WHERE revision = compared_in) AS new_fields"
        ),
    )
    return record_pairs.filter("old_fields IS DISTINCT FROM new_fields").selectExpr(
        "club_id",
        "compared_in AS revision",
        "entity",
        "record_key",
        """CASE WHEN old_fields IS NULL THEN 'added'
                WHEN new_fields IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type""",
        "old_fields",
        "new_fields",
    )


def merge_revisions(
    sheet_rows: DataFrame, store_dir: str, max_commits: int = 8
) -> Release:
    """Apply each club's new revisions, in ascending order, to the stored lane table.

    Each commit advances all clubs by one revision, or by several where more than ``max_commits``
    are pending. It checkpoints each club's last applied revision together with the lanes, so an
    interrupted run can resume and already applied revisions are skipped before cleaning.
    """
    release = get_current_release(sheet_rows.sparkSession, store_dir)
    pending = materialise(_get_pending_revisions(sheet_rows, release, max_commits))
    num_commits = pending.agg(F.max("commit")).first()[0]
    if num_commits is None:
        return release
    lanes = lookup(
        _extract_lanes(semi_join(sheet_rows, pending, WORKBOOK_KEY)),
        pending,
        WORKBOOK_KEY,
    )
    lanes = materialise(lanes, partition_by=["commit"])

    for commit in range(1, num_commits + 1):
        in_commit = F.col("commit") == commit
        club_revisions = pending.filter(in_commit).filter("step = last_step")
        draft = create_update_draft(release)
        existing_lanes = lookup(
            CLUB_LANES.read(release, among=club_revisions.select("club_id")),
            club_revisions,
            ["club_id"],
        )
        changes = _replay_revisions(existing_lanes, lanes.filter(in_commit))
        CLUB_LANES.upsert(draft, changes, delete_when=F.col("removed"))
        APPLIED_REVISIONS.upsert(draft, club_revisions)
        release = draft.publish()
    return release


def workbook_revision_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the records each club added, changed or removed between consecutive revisions."""
    return diff_revisions(read_table(spark, tables_dir, "sheet_rows"))


def workbook_revision_merge(
    spark: SparkSession, tables_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the stored lane table to each club's latest revision and return it."""
    sheet_rows = read_table(spark, tables_dir, "sheet_rows")
    return CLUB_LANES.read(
        merge_revisions(sheet_rows, store_dir or scratch_folder(spark))
    )


def _get_pending_revisions(
    sheet_rows: DataFrame, release: Release, max_commits: int
) -> DataFrame:
    """Return unapplied revisions, each assigned a ``commit`` and a ``step`` within that commit."""
    applied = APPLIED_REVISIONS.read(release).withColumnRenamed("revision", "applied")
    revision_window = Window.partitionBy("club_id").orderBy("revision")
    commit_window = Window.partitionBy("club_id", "commit")
    return (
        lookup(
            sheet_rows.select(*WORKBOOK_KEY).distinct(), applied, ["club_id"], "left"
        )
        .filter("applied IS NULL OR revision > applied")
        .withColumn("commit", F.ntile(max_commits).over(revision_window))
        .withColumn("step", F.row_number().over(commit_window.orderBy("revision")))
        .withColumn("last_step", F.max("step").over(commit_window))
        .drop("applied")
    )


def _extract_lanes(sheet_rows: DataFrame) -> DataFrame:
    entity = ENTITIES["race_lanes"]
    lanes = as_table(
        clean_records(sheet_rows, [entity]), entity, [*WORKBOOK_KEY, "source_row"]
    )
    lanes = keep_first(lanes, [*WORKBOOK_KEY, "race_lane_id"], ["source_row"])
    return lanes.withColumn("time_taken", parsed_number("time_taken")).drop(
        "source_row"
    )


def _replay_revisions(
    existing_lanes: DataFrame, incoming_lanes: DataFrame
) -> DataFrame:
    """Return the final state of each lane that the incoming revisions insert, update or delete.

    The existing row is step 0 of a lane's history. A step with no immediate predecessor is an
    insert, and a history that ends before the club's last step is a delete.
    """
    versions = incoming_lanes.unionByName(
        existing_lanes.withColumn("step", F.lit(0)), allowMissingColumns=True
    )
    history_window = Window.partitionBy(*CLUB_LANES.key).orderBy("step")
    step = F.col("step")
    revision = F.col("revision")
    lane_values = F.struct(*_LANE_VALUE_COLUMNS)
    is_inserted = (step > 0) & ~F.lag(step).over(history_window).eqNullSafe(step - 1)
    is_changed = is_inserted | (F.lag(lane_values).over(history_window) != lane_values)
    tracking_columns = {
        "inserted_in": F.when(is_inserted, revision).otherwise(F.col("inserted_in")),
        "changed_in": F.when(is_changed, revision),
        "is_last": F.lead(step).over(history_window).isNull(),
    }
    return (
        versions.withColumns(tracking_columns)
        .withColumns(
            {
                name: F.max(name).over(history_window)
                for name in ("inserted_in", "changed_in")
            }
        )
        .withColumn("removed", step < F.col("last_step"))
        .filter("is_last AND (removed OR changed_in IS NOT NULL)")
    )
