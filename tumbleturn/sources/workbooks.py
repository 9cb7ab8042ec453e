"""Distributed decoding of XLSX workbooks into rows of cell text."""

import re
import sys
from collections.abc import Iterable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tumbleturn import files
from tumbleturn.entities import WORKBOOK_KEY
from tumbleturn.operators.dedupe import keep_first
from tumbleturn.operators.frames import literal_table
from tumbleturn.operators.joins import without_match
from tumbleturn.operators.parallel import spread
from tumbleturn.scratch import materialise
from tumbleturn.sources import xlsx
from tumbleturn.sources.releases import publish
from tumbleturn.sources.tables import read_table, table_path

# Pickle the decoding code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

XLSX_FOLDER_OPTIONS = {
    "pathGlobFilter": "*.[xX][lL][sS][xX]",
    "recursiveFileLookup": "true",
}

DUPLICATE_FILE_ERROR = "another file was taken for this club and revision"

_CLUB_REVISION_PATTERN = r"/([0-9]{1,18})[-_]([0-9]{1,18})\.[^./]+\z"
_ROWS_PER_BATCH = 10_000
_DECODED_SCHEMA = pa.schema(
    {
        "club_id": pa.int64(),
        "revision": pa.int64(),
        "path": pa.string(),
        "sheet": pa.string(),
        "source_row": pa.int64(),
        "cells": pa.list_(pa.string()),
        "error": pa.string(),
    }
)


class DecodedWorkbooks:
    """Workbook contents, decoded once and materialised for reuse.

    Files are deduplicated per workbook, keeping the first readable one in ``path`` order. Inputs
    without that column, such as the ``workbooks`` table, already have one row per workbook.

    ``sheet_rows`` has one row per non-empty sheet row, with ``cells`` starting at column A.
    ``outcomes`` has one row per workbook, with an ``error`` if it has no readable file. Skipped
    files are listed with their ``error`` in ``unreadable`` and ``repeated``.
    """

    def __init__(self, files_df: DataFrame) -> None:
        decoded_df = materialise(
            files_df.mapInArrow(_decode_batches, from_arrow_schema(_DECODED_SCHEMA))
        )
        rows_df = decoded_df.where("sheet IS NOT NULL")
        selected_df = status_df = decoded_df.where("sheet IS NULL").select(
            *WORKBOOK_KEY, "path", "error"
        )
        duplicates_df = status_df.limit(0)
        if "path" in files_df.columns:
            selected_df = keep_first(
                status_df, WORKBOOK_KEY, [F.isnotnull("error"), "path"]
            )
            duplicates_df = materialise(
                without_match(status_df.where("error IS NULL"), selected_df, ["path"])
            )
            rows_df = without_match(rows_df, duplicates_df, ["path"])

        self.sheet_rows = rows_df.drop("path", "error")
        self.outcomes = selected_df.drop("path")
        self.unreadable = status_df.where("error IS NOT NULL")
        self.repeated = duplicates_df.withColumn("error", F.lit(DUPLICATE_FILE_ERROR))


def read_workbook_files(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``workbooks`` table in ``source``, falling back to the XLSX files under it."""
    if files.exists(spark, table_path(source, "workbooks")):
        return spread(read_table(spark, source, "workbooks"))
    scan_df = scan_xlsx_folder(spark, source)
    return parse_file_names(scan_df).union(find_empty_files(scan_df))


def scan_xlsx_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``path`` and ``content`` of the XLSX files in a folder."""
    return spark.read.load(folder, "binaryFile", **XLSX_FOLDER_OPTIONS)


def find_empty_files(scan_df: DataFrame) -> DataFrame:
    """Return the zero-byte files that a scan lists but skips, with club and revision parsed."""
    paths = [
        (re.sub(r"\A(\w+:)///", r"\1/", unquote(uri)),) for uri in scan_df.inputFiles()
    ]
    paths_df = literal_table(scan_df.sparkSession, paths, "path string")
    return parse_file_names(
        without_match(paths_df, scan_df, ["path"]).withColumn("content", F.lit(b""))
    )


def parse_file_names(files_df: DataFrame) -> DataFrame:
    """Parse the club and revision from file names such as ``1042_3.xlsx``.

    Guessing from other name formats could publish a file under the wrong club. Such files get a
    null club and a hash of their path as the revision, and are treated as unreadable.
    """
    club_id, revision = (
        F.regexp_extract("path", _CLUB_REVISION_PATTERN, group).try_cast("long")
        for group in (1, 2)
    )
    return files_df.select(
        club_id.alias("club_id"),
        F.coalesce(revision, F.xxhash64("path")).alias("revision"),
        F.col("content").alias("file_bytes"),
        "path",
    )


def workbook_scan(
    spark: SparkSession, source: str, out_dir: str | None = None
) -> DataFrame:
    """Return the sheet rows of every workbook, using cached values for formulas.

    Files that cannot be read as XLSX produce no rows and are listed in ``unreadable_files``.
    Readable duplicates of the same workbook are listed in ``repeated_files``.
    """
    workbooks = DecodedWorkbooks(read_workbook_files(spark, source))
    skipped = {
        "unreadable_files": workbooks.unreadable,
        "repeated_files": workbooks.repeated,
    }
    publish(spark, out_dir, skipped)
    return workbooks.sheet_rows


def _decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file's sheet rows, plus a status row with a null sheet and any decoding error."""
    buffer: list[tuple] = []
    for batch in batches:
        for upload in batch.to_pylist():
            file_key = (upload["club_id"], upload["revision"], upload.get("path"))
            rows, error = _try_decode_workbook(upload)
            buffer.extend((*file_key, *row, None) for row in rows)
            buffer.append((*file_key, None, None, None, error))
            if len(buffer) >= _ROWS_PER_BATCH:
                yield from _to_batches(buffer)
                buffer = []
    yield from _to_batches(buffer)


def _try_decode_workbook(upload: dict) -> tuple[list[xlsx.SheetRow], str | None]:
    if upload["club_id"] is None:
        return [], f"{upload.get('path')} is not named CLUB_REVISION.xlsx"
    try:
        return xlsx.decode_workbook(upload["file_bytes"]), None
    except xlsx.DECODING_ERRORS as exc:
        return [], f"{type(exc).__name__}: {exc}"


def _to_batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(rows), _ROWS_PER_BATCH):
        columns = zip(*rows[start : start + _ROWS_PER_BATCH], strict=True)
        yield pa.record_batch(list(columns), schema=_DECODED_SCHEMA)
