"""Streaming ingestion of club workbook uploads into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tumbleturn.cleaning.sheets import clean_records
from tumbleturn.operators.frames import literal_table
from tumbleturn.operators.joins import join_counts, without_match
from tumbleturn.plans.warehouse import WORKBOOK_VALIDATIONS, Warehouse, add_workbooks
from tumbleturn.quality.workbook_checks import build_inventory
from tumbleturn.sources.keyed_tables import KeyedTable
from tumbleturn.sources.releases import Draft
from tumbleturn.sources.workbooks import (
    DUPLICATE_FILE_ERROR,
    DecodedWorkbooks,
    find_empty_files,
    scan_xlsx_folder,
)
from tumbleturn.streaming.feeds import start_release_stream, read_xlsx_stream

# Log of every file received through an inbox, with an ``error`` if it was skipped.
UPLOADED_FILES = KeyedTable(
    "files",
    key=("path", "n_bytes"),
    schema="path string, n_bytes int, club_id bigint, revision bigint, error string",
)

_SUMMARY_SCHEMA = "club_id bigint, received bigint, refused bigint, published_revision bigint, rows_loaded bigint"


def start_upload_stream(
    uploads: DataFrame, warehouse_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that publishes each club's highest valid revision to a warehouse.

    The warehouse may be new or come from an earlier rebuild. Each batch writes records only for the
    clubs it changes. Rejected workbooks are recorded with a reason, as in a rebuild. A workbook is
    validated only once, unless none of its files was readable.
    """
    return start_release_stream(uploads, warehouse_dir, take_in, every)


def start_inbox_stream(
    spark: SparkSession, inbox: str, warehouse_dir: str, every: str | None = None
) -> StreamingQuery:
    """Ingest a folder like :func:`start_upload_stream`, logging each file in ``UPLOADED_FILES``."""

    def ingest_and_log_files(draft: Draft, batch_df: DataFrame) -> None:
        incoming_df = batch_df.union(find_empty_files(scan_xlsx_folder(spark, inbox)))
        incoming_df = incoming_df.withColumn("n_bytes", F.length("file_bytes"))
        logged_df = UPLOADED_FILES.read(
            draft, among=incoming_df.select(*UPLOADED_FILES.key)
        )
        new_df = without_match(incoming_df, logged_df, UPLOADED_FILES.key)
        resubmitted_df = without_match(
            new_df, Warehouse(draft).unassessed(new_df), ["path"]
        )

        workbooks = take_in(draft, new_df)
        skipped_df = workbooks.unreadable.union(workbooks.repeated).select(
            "path", "error"
        )
        skipped_df = skipped_df.union(
            resubmitted_df.select("path", F.lit(DUPLICATE_FILE_ERROR))
        )
        UPLOADED_FILES.upsert(draft, new_df.join(skipped_df, "path", "left"))

    return start_release_stream(
        read_xlsx_stream(spark, inbox), warehouse_dir, ingest_and_log_files, every
    )


def take_in(draft: Draft, uploads: DataFrame) -> DecodedWorkbooks:
    """Decode, clean and validate uploaded workbooks, and add the publishable ones to the draft."""
    workbooks = DecodedWorkbooks(Warehouse(draft).unassessed(uploads))
    inventory = build_inventory(workbooks.sheet_rows, workbooks.outcomes)
    add_workbooks(draft, clean_records(workbooks.sheet_rows), inventory)
    return workbooks


def summarise_intake(warehouse: Warehouse) -> DataFrame:
    """Return each club's received and rejected counts, published revision and rows loaded."""
    if WORKBOOK_VALIDATIONS.name not in warehouse.release:
        return literal_table(warehouse.release.spark, [], _SUMMARY_SCHEMA)
    workbooks_df = warehouse.workbooks()
    counts_df = warehouse.record_counts()
    clubs_df = workbooks_df.groupBy("club_id").agg(
        F.count("*").alias("received"),
        F.count("reason").alias("refused"),
        F.expr(
            "max(revision) FILTER (WHERE status = 'published') AS published_revision"
        ),
    )
    rows_loaded_df = counts_df.groupBy("club_id").agg(
        F.sum("records").alias("rows_loaded")
    )
    return join_counts(clubs_df, rows_loaded_df, ["club_id"])
