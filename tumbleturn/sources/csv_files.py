"""Read and write standard CSV: UTF-8, a header row, doubled quotes and empty fields for null."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tumbleturn.files import find_data_file, read_bytes
from tumbleturn.operators.frames import literal_table, union_all

# By default, Spark escapes quotes with a backslash, trims values and drops microseconds.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable across tasks, so limit the rows per file.
_ROWS_PER_FILE = 2_000_000
_HEADER_READ_BYTES = 16_384


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header."""
    options = {
        **_CSV_OPTIONS,
        "emptyValue": "",
        "lineSep": "\n",
        "maxRecordsPerFile": _ROWS_PER_FILE,
    }
    df.write.options(**options).csv(output_dir)


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType | str,
    file_glob: str = "*",
) -> DataFrame:
    """Read CSV files into one DataFrame with the given ``schema``.

    Each path is a file, or a recursively read directory whose files share a header. Only file names
    matching ``file_glob`` are read. Columns are matched by name, extra columns are ignored and
    empty fields are null. A missing column raises ``ValueError`` immediately; a value that does not
    fit its type, or a header mismatch within a directory, fails when the data is read.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return union_all(
        _read_delivery(spark, path, target_schema, file_glob) for path in paths
    )


def read_header(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """Return a file's column names and its line separator, which Spark needs to keep quoted CRLF."""
    read_size = _HEADER_READ_BYTES
    while True:
        content = read_bytes(spark, path, read_size)
        stream = io.StringIO(content.decode("utf-8-sig", errors="replace"), newline="")
        header = next(csv.reader(stream), [])
        raw_header = stream.getvalue()[: stream.tell()]
        if stream.read(1) or len(content) < read_size:
            return header, "\r\n" if raw_header.endswith("\r\n") else "\n"
        read_size *= 4


def _read_delivery(
    spark: SparkSession, path: str, schema: StructType, file_glob: str
) -> DataFrame:
    sample_path = find_data_file(spark, path, file_glob)
    if sample_path is None:
        return literal_table(spark, [], schema)
    header, line_sep = read_header(spark, sample_path)
    missing_cols = [name for name in schema.names if name not in header]
    if missing_cols:
        raise ValueError(f"{path} lacks the column {', '.join(missing_cols)}")
    # Spark applies a CSV schema by position, so reorder the fields to match the header.
    types = {field.name: field.dataType for field in schema}
    file_schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in header]
    )
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "lineSep": line_sep,
        "enforceSchema": False,
    }
    reader = spark.read.schema(file_schema).options(**options, pathGlobFilter=file_glob)
    return reader.csv(path, mode="FAILFAST", recursiveFileLookup=True).select(
        schema.names
    )
