"""Ingest CSV deliveries from multiple clubs, each in a directory named ``CLUB_REVISION``.

Column order varies between files, but Spark's CSV reader assumes one order per scan. The files are
therefore parsed individually on the executors, like workbooks.
"""

import csv
import io
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tumbleturn import files
from tumbleturn.entities import ALL_ENTITIES, WORKBOOK_KEY
from tumbleturn.operators.frames import literal_table
from tumbleturn.operators.joins import semi_join
from tumbleturn.scratch import materialise
from tumbleturn.sources.club_csv import file_name, heading

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark assumes an open cost of several MB per file, which would yield one task per two deliveries.
DELIVERIES_PER_TASK = 500

_FILES_PER_BATCH = 100
_ROWS_PER_BATCH = 10_000
_PARSED_SCHEMA = pa.schema(
    {
        "club_id": pa.int64(),
        "revision": pa.int64(),
        "entity": pa.string(),
        "source_row": pa.int64(),
        "fields": pa.list_(pa.string()),
        "rows_read": pa.int64(),
        "error": pa.string(),
    }
)


class ParsedDeliveries:
    """The files of the selected deliveries, parsed once and materialised.

    ``records`` holds the rows as raw text, with empty fields as null. ``files`` holds each file's
    ``rows_read``, and an ``error`` if the file could not be fully parsed.
    """

    def __init__(self, deliveries_dir: str, deliveries: DataFrame) -> None:
        spark = deliveries.sparkSession
        layouts = literal_table(
            spark,
            [
                (
                    file_name(entity),
                    entity.name,
                    entity.first_row,
                    list(map(heading, entity.field_names)),
                )
                for entity in ALL_ENTITIES
            ],
            "file string, entity string, first_row int, headings array<string>",
        )
        contents = _read_file_contents(deliveries_dir, deliveries, F.broadcast(layouts))
        parsed = materialise(
            contents.mapInArrow(_parse_files, from_arrow_schema(_PARSED_SCHEMA))
        )
        self.records = parsed.where("source_row IS NOT NULL").drop("rows_read", "error")
        self.files = parsed.where("source_row IS NULL").drop("source_row", "fields")


def list_deliveries(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """List the ``folder``, club id and revision of every delivery, including empty ones.

    Entries not named ``CLUB_REVISION`` get a null club id and a hash of the name as their revision.
    """
    paths = files.matches(spark, f"{deliveries_dir}/[!_.]*")
    dir_names = [(path.rpartition("/")[2],) for path in paths]
    return _with_workbook_keys(literal_table(spark, dir_names, "folder string"))


def _read_file_contents(
    deliveries_dir: str, deliveries: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Return the ``content`` and layout of each file in ``deliveries``, skipping empty files.

    Spark's reader builds one central listing of every file ever delivered. On a mounted file
    system, tasks avoid this by opening only the selected files by name.
    """
    spark = deliveries.sparkSession
    num_tasks = max(
        deliveries.count() // DELIVERIES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    filesystem, hadoop_path = files.resolve_hadoop_path(spark, deliveries_dir)
    root = filesystem.makeQualified(hadoop_path)
    if root.toUri().getScheme() == "file":
        files_df = (
            deliveries.select(*WORKBOOK_KEY)
            .repartitionByRange(num_tasks, *WORKBOOK_KEY)
            .crossJoin(layouts)
        )
        schema = files_df.withColumn("content", F.lit(None).cast("binary")).schema
        return files_df.mapInArrow(
            partial(_read_mounted_files, root.toUri().getPath()), schema
        )

    path_parts = F.split(
        F.substr("path", F.lit(len(root.toString().rstrip("/")) + 2)), "/", 2
    )
    scan = spark.read.load(
        deliveries_dir, "binaryFile", recursiveFileLookup=True
    ).coalesce(num_tasks)
    files_df = scan.select(
        path_parts[0].alias("folder"), F.get(path_parts, 1).alias("file"), "content"
    )
    return semi_join(_with_workbook_keys(files_df), deliveries, WORKBOOK_KEY).join(
        layouts, "file"
    )


def _read_mounted_files(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem = fs.LocalFileSystem()

    def read_content(file: dict) -> bytes | None:
        info = filesystem.get_file_info(
            f"{root}/{file['club_id']}_{file['revision']}/{file['file']}"
        )
        if not (info.is_file and info.size):
            return None
        with filesystem.open_input_file(info.path) as stream:
            return stream.read()

    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            chunk = batch.slice(start, _FILES_PER_BATCH)
            contents = pa.array(list(map(read_content, chunk.to_pylist())), pa.binary())
            yield chunk.append_column("content", contents).filter(contents.is_valid())


def _with_workbook_keys(df: DataFrame) -> DataFrame:
    """Parse the workbook key from ``folder``, accepting only canonical integers to keep it unique."""
    club_id, revision = (
        F.get(F.split("folder", "_"), index).try_cast("long") for index in (0, 1)
    )
    is_valid_name = F.concat(club_id, F.lit("_"), revision) == F.col("folder")
    return df.withColumns(
        {
            "club_id": F.when(is_valid_name, club_id),
            "revision": F.when(is_valid_name, revision).otherwise(F.xxhash64("folder")),
        }
    )


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    csv.field_size_limit(sys.maxsize)
    rows = (
        row
        for batch in batches
        for file in batch.to_pylist()
        for row in _iter_file_rows(file)
    )
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=_PARSED_SCHEMA)


def _iter_file_rows(file: dict) -> Iterator[tuple]:
    """Yield a file's records, then a status row (row count and error) with null ``source_row``."""
    file_key = (file["club_id"], file["revision"], file["entity"])
    rows_read = 0
    error = None
    stream = io.TextIOWrapper(io.BytesIO(file["content"]), "utf-8-sig", newline="")
    try:
        reader = csv.DictReader(stream, strict=True)
        if missing := [
            name for name in file["headings"] if name not in (reader.fieldnames or ())
        ]:
            raise csv.Error(f"no column {', '.join(missing)}")
        for record in reader:
            fields = [record[name] or None for name in file["headings"]]
            yield *file_key, file["first_row"] + rows_read, fields, None, None
            rows_read += 1
    except (csv.Error, UnicodeDecodeError) as exc:
        error = f"{file['file']}: {exc}"
    yield *file_key, None, None, rows_read, error
