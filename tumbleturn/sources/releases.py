"""Atomic, versioned publishing of data sets to an output folder.

A job writes its data sets to new subfolders, then commits a small manifest that lists them::

    OUT/_releases/0000000002.json            the highest number is the current release
    OUT/0000000002-1f0c9a7e/NAME/part-...    plain Parquet or CSV files

Readers use the latest manifest, so they never see partial output, and a failed run leaves the
previous release intact. Exports for external tools are moved to stable paths instead::

    OUT/NAME/part-...                        the current files only
    OUT/_earlier/0000000002-1f0c9a7e/NAME/   the files that release 2 replaced

This module never deletes files. Operators may expire old data, but must keep the manifests.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from fnmatch import fnmatchcase
from functools import partial
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tumbleturn import files
from tumbleturn.operators.parallel import run_concurrently
from tumbleturn.scratch import scratch_folder
from tumbleturn.sources.csv_files import read_csv, write_csv

log = logging.getLogger(__name__)

# Write options for large data sets read by external tools.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# When a data set exceeds this many parts, the newest ones are compacted.
MAX_PARTS = 16

# Target size of a hash bucket in a clustered part, so that a lookup reads only a few buckets.
RANGE_BYTES = 64 << 20
_MAX_RANGES = 1 << 16
# An older part is bucketed once it is more than this many times the size of the newest part.
_COMPACTION_SIZE_RATIO = 8

# Marks a folder as created by an export, and therefore safe for a later export to replace.
_EXPORT_MARKER = "_EXPORTED"

# Matches Spark's output files. Other files in the folder do not belong to the data set.
_PART_FILE_GLOB = "part-*"


@dataclass(frozen=True)
class DataSet:
    """Manifest entry for one data set; ``parts`` are folders relative to the output folder.

    Appended data sets also track the byte ``sizes`` of their parts. For parts hash-bucketed by the
    ``cluster_by`` column, ``ranges`` holds the bucket count, which is a power of two.
    """

    file_format: str
    schema: dict[str, Any]
    parts: list[str]
    sizes: dict[str, int] = field(default_factory=dict)
    ranges: dict[str, int] = field(default_factory=dict)
    cluster_by: str | None = None


@dataclass
class Release:
    """The data sets published by one run. Release 0 means nothing has been published yet."""

    spark: SparkSession
    root: str
    number: int = 0
    data_sets: dict[str, DataSet] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.data_sets

    def folders(self, name: str) -> list[str]:
        """Return the folders containing a data set's files, for tools that read them directly."""
        if name not in self:
            raise LookupError(f"No data set {name!r} is published in {self.root}")
        return [f"{self.root}/{part}" for part in self.data_sets[name].parts]

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a data set using the schema it was written with.

        If ``near`` contains the data set's clustering column, buckets that cannot contain any of
        its values are pruned.
        """
        folders = self.folders(name)
        data_set = self.data_sets[name]
        schema = StructType.fromJson(data_set.schema)
        if data_set.file_format == "csv":
            return read_csv(self.spark, folders, schema, _PART_FILE_GLOB)
        if near is not None and data_set.ranges and data_set.cluster_by in near.columns:
            cluster_field = schema[data_set.cluster_by]
            keys_df = near.select(near[cluster_field.name].cast(cluster_field.dataType))
            folders = self._folders_near(data_set, keys_df)
        reader = self.spark.read.schema(schema)
        return reader.parquet(
            *folders, recursiveFileLookup=True, pathGlobFilter=_PART_FILE_GLOB
        )

    def _folders_near(self, data_set: DataSet, values: DataFrame) -> list[str]:
        bucket_expr = _hash_bucket(values.columns[0], max(data_set.ranges.values()))
        bucket_ids = values.agg(F.collect_set(bucket_expr)).first()[0]
        folders = [
            f"{self.root}/{part}"
            for part in data_set.parts
            if part not in data_set.ranges
        ]
        for part, num_buckets in data_set.ranges.items():
            bucket_list = ",".join(
                {str(bucket_id % num_buckets) for bucket_id in bucket_ids}
            )
            folders += files.matches(
                self.spark, f"{self.root}/{part}/range={{{bucket_list}}}"
            )
        return folders


@dataclass
class Draft(Release):
    """An uncommitted release that can read its own writes."""

    attempt: str = field(default_factory=lambda: uuid4().hex[:8])

    def write(self, name: str, df: DataFrame, **options: Any) -> DataFrame:
        """Write a Parquet data set and return a DataFrame over the written files."""
        df.write.options(**options).parquet(f"{self.root}/{self._part(name)}")
        self.data_sets[name] = DataSet(
            "parquet", df.schema.jsonValue(), [self._part(name)]
        )
        return self.read(name)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a CSV data set."""
        write_csv(df, f"{self.root}/{self._part(name)}")
        self.data_sets[name] = DataSet("csv", df.schema.jsonValue(), [self._part(name)])

    def write_all(
        self, data_sets: Mapping[str, DataFrame], **options: Any
    ) -> dict[str, DataFrame]:
        """Write Parquet data sets concurrently and return DataFrames over the written files."""
        write = partial(self.write, **options)
        write_tasks = {name: partial(write, name, df) for name, df in data_sets.items()}
        return run_concurrently(self.spark, write_tasks)

    def write_once(
        self, name: str, build: Callable[[], DataFrame], run_key: str
    ) -> DataFrame:
        """Write a data set, or reuse one finished by a prior attempt with the same ``run_key``."""
        marker_path = f"{self.root}/_progress/{self.number:010d}-{run_key}/{name}.json"
        if files.exists(self.spark, marker_path):
            self.data_sets[name] = DataSet(
                **json.loads(files.read_bytes(self.spark, marker_path))
            )
            return self.read(name)
        written_df = self.write(name, build())
        files.create_file(
            self.spark, marker_path, json.dumps(asdict(self.data_sets[name]))
        )
        return written_df

    def append(
        self,
        name: str,
        df: DataFrame,
        live: Callable[[DataFrame], DataFrame] | None = None,
        tombstone: Column | None = None,
        cluster_by: str | None = None,
        **options: Any,
    ) -> None:
        """Append rows to a data set, at a cost that scales with the batch, not the data set.

        When there are too many parts, the newest are compacted. An older part is included only if
        it is no larger than the newer ones combined. ``live`` selects the rows to retain in a
        rewrite. Rows matching ``tombstone`` are dropped only when no older parts remain.

        Bucketing a part requires a shuffle and a rewrite, and only benefits small batches. Except
        for the first part, it is therefore deferred until a much smaller part is appended.
        """
        existing = self.data_sets.get(name, DataSet("parquet", {}, []))
        self.write(name, df, **options)
        schema = self.data_sets[name].schema
        parts = [*existing.parts, self._part(name)]
        sizes = [existing.sizes.get(part) or self._size(part) for part in parts]
        bucket_counts, num_retained = dict(existing.ranges), _count_parts_to_keep(sizes)

        def get_bucket_count(span: slice) -> int:
            return (
                1 << (sum(sizes[span]) // RANGE_BYTES).bit_length() if cluster_by else 1
            )

        def rewrite_parts(span: slice, suffix: str) -> None:
            self.data_sets[name] = DataSet("parquet", schema, parts[span])
            merged_df = self.read(name)
            part = f"{self._part(name)}-{suffix}"
            merged_df = live(merged_df) if live else merged_df
            if tombstone is not None and not span.start:
                merged_df = merged_df.filter(~tombstone)
            writer = merged_df.write
            if get_bucket_count(span) > 1:
                bucket_counts[part] = min(get_bucket_count(span), _MAX_RANGES)
                merged_df = merged_df.withColumn(
                    "range", _hash_bucket(cluster_by, bucket_counts[part])
                )
                writer = merged_df.hint("rebalance", "range").write.partitionBy("range")
            writer.options(**options).parquet(f"{self.root}/{part}")
            parts[span], sizes[span] = [part], [self._size(part)]

        for i in range(num_retained):
            older_span = slice(i, i + 1)
            is_large = sizes[i] > _COMPACTION_SIZE_RATIO * sizes[-1]
            if (
                is_large
                and parts[i] not in bucket_counts
                and get_bucket_count(older_span) > 1
            ):
                rewrite_parts(older_span, f"cut-{i}")
        newest_span = slice(num_retained, None)
        if num_retained < len(parts) - 1 or (
            not num_retained and get_bucket_count(newest_span) > 1
        ):
            rewrite_parts(newest_span, "merged")

        bucket_counts = {
            part: bucket_counts[part] for part in parts if part in bucket_counts
        }
        part_sizes = dict(zip(parts, sizes, strict=True))
        self.data_sets[name] = DataSet(
            "parquet", schema, parts, part_sizes, bucket_counts, cluster_by
        )

    def export(self) -> Release:
        """Publish each data set at ``ROOT/NAME``, for tools that do not read manifests.

        All data is already staged, so only the brief rename step is non-atomic. Unrelated files at
        a target path are preserved. Fails if a target folder was not created by an export.
        """
        target_paths = {name: f"{self.root}/{name}" for name in self.data_sets}
        existing_paths = [
            path for path in target_paths.values() if files.exists(self.spark, path)
        ]
        for target_path in existing_paths:
            if not files.exists(self.spark, f"{target_path}/{_EXPORT_MARKER}"):
                raise FileExistsError(f"{target_path} was not written by an export")

        for name, target_path in target_paths.items():
            (staging_path,) = self.folders(name)
            files.create_file(self.spark, f"{staging_path}/{_EXPORT_MARKER}", "")
            if target_path in existing_paths:
                for path in files.matches(self.spark, f"{target_path}/[!_.]*"):
                    if not fnmatchcase(
                        file_name := path.rpartition("/")[2], _PART_FILE_GLOB
                    ):
                        files.rename_path(
                            self.spark, path, f"{staging_path}/{file_name}"
                        )
                files.rename_path(
                    self.spark, target_path, f"{self.root}/_earlier/{self._part(name)}"
                )
            files.rename_path(self.spark, staging_path, target_path)
            self.data_sets[name] = replace(self.data_sets[name], parts=[name])
        return self.publish()

    def publish(self, **notes: Any) -> Release:
        """Commit the draft as the current release. Fails if another job published first."""
        entries = {
            name: asdict(data_set) for name, data_set in sorted(self.data_sets.items())
        }
        manifest = json.dumps({"data_sets": entries, "notes": notes})
        files.create_file(self.spark, _manifest_path(self.root, self.number), manifest)
        log.info(
            "Published release %d of %s: %s", self.number, self.root, ", ".join(entries)
        )
        return Release(self.spark, self.root, self.number, dict(self.data_sets), notes)

    def _part(self, name: str) -> str:
        return f"{self.number:010d}-{self.attempt}/{name}"

    def _size(self, part: str) -> int:
        return files.size(self.spark, f"{self.root}/{part}")


def get_current_release(spark: SparkSession, root: str) -> Release:
    """Return the latest published release of an output folder.

    Release numbers are consecutive, so a binary search finds it without listing the folder.
    """

    def is_missing(number: int) -> bool:
        return not files.exists(spark, _manifest_path(root, number))

    upper_bound = next(1 << power for power in count() if is_missing(1 << power))
    if upper_bound == 1:
        return Release(spark, root)
    number = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    manifest = json.loads(files.read_bytes(spark, _manifest_path(root, number)))
    data_sets = {
        name: DataSet(**entry) for name, entry in manifest["data_sets"].items()
    }
    return Release(spark, root, number, data_sets, manifest["notes"])


def create_overwrite_draft(spark: SparkSession, root: str | None) -> Draft:
    """Create a draft that replaces all data sets in ``root``; ``None`` uses a scratch folder."""
    root = root or scratch_folder(spark)
    return Draft(spark, root, get_current_release(spark, root).number + 1)


def create_update_draft(release: Release) -> Draft:
    """Create a draft that carries over every data set in ``release`` that it does not overwrite."""
    return Draft(
        release.spark, release.root, release.number + 1, dict(release.data_sets)
    )


def publish(
    spark: SparkSession, root: str | None, data_sets: Mapping[str, DataFrame]
) -> Release:
    """Publish the given Parquet data sets, replacing the current release in ``root``."""
    draft = create_overwrite_draft(spark, root)
    draft.write_all(data_sets)
    return draft.publish()


def _manifest_path(root: str, number: int) -> str:
    return f"{root}/_releases/{number:010d}.json"


def _hash_bucket(column: str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), num_buckets)


def _count_parts_to_keep(sizes: list[int]) -> int:
    """Return how many of the oldest parts to retain; the rest are compacted into one."""
    if len(sizes) <= MAX_PARTS:
        return len(sizes) - 1
    num_retained = MAX_PARTS - 1
    while num_retained and sizes[num_retained - 1] <= sum(sizes[num_retained:]):
        num_retained -= 1
    return num_retained
