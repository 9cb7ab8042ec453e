"""Shared streaming helpers: file sources, and a sink that publishes a release per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tumbleturn.scratch import materialise, scratch_scope
from tumbleturn.sources.releases import Draft, get_current_release, create_update_draft
from tumbleturn.sources.tables import SCHEMAS
from tumbleturn.sources.workbooks import XLSX_FOLDER_OPTIONS, parse_file_names

FILES_PER_BATCH = 1000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default Spark skips files a week older than the newest, and moving a file preserves its mtime.
_MAX_FILE_AGE = "1000000d"


def read_table_stream(
    spark: SparkSession, inbox: str, table: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream a table's rows from Parquet files arriving in ``inbox``."""
    return _create_stream_reader(spark, SCHEMAS[table], files_per_batch).parquet(
        inbox, recursiveFileLookup=True
    )


def read_xlsx_stream(
    spark: SparkSession, inbox: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Workbooks as a stream, from files named ``CLUB_REVISION.xlsx`` that arrive in ``inbox``."""
    reader = _create_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
    return parse_file_names(reader.load(inbox, "binaryFile", **XLSX_FOLDER_OPTIONS))


def start_release_stream(
    stream_df: DataFrame,
    store_dir: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes each micro-batch of ``stream_df`` as a release in ``store_dir``.

    If ``every`` sets a trigger interval, such as ``"1 minute"``, the query runs until stopped;
    otherwise it ends after processing all available data. On restart it resumes from the checkpoint
    in ``store_dir``. Spark replays the interrupted batch, so ``apply_batch`` must be idempotent.
    """
    spark = stream_df.sparkSession

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = create_update_draft(get_current_release(spark, store_dir))
        with scratch_scope(spark):
            # Materialise the batch so its stateful operators run exactly once. This also detaches
            # it from the stream's session, in which Spark does not split skewed joins.
            apply_batch(draft, materialise(batch_df, reader=spark))
        draft.publish(batch=batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{store_dir}/_checkpoint")
    )


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _MAX_FILE_AGE}
    return spark.readStream.schema(schema).options(**options)
