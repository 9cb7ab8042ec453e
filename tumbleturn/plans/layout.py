"""Write the large tables clustered by the join and filter keys that reports use.

Parquet has no indexes. Sorting by a leading key lets a lookup skip nearly all row groups using
min/max statistics, and Bloom filters do the same for the other keys.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.operators.frames import literal_table, union_all
from tumbleturn.operators.joins import join_counts
from tumbleturn.operators.parallel import run_concurrently
from tumbleturn.sources.releases import Draft, create_overwrite_draft
from tumbleturn.sources.tables import read_table

# Clustering keys for each table, with the leading sort key first.
LAYOUT_KEYS = {
    "race_lanes": ("swimmer_id", "race_id", "result_type_id"),
    "nominations": ("swimmer_id", "meet_event_id"),
    "races": ("meet_event_id", "division_id"),
    "meet_events": ("meet_id", "event_type_id"),
    "swimmers": ("division_id",),
}

ROWS_PER_FILE = 5_000_000

# Split even small tables into this many files, so that lookups benefit from data skipping.
_MIN_FILES = 8


def write_clustered(
    draft: Draft, name: str, table: DataFrame, keys: Sequence[str], rows_per_file: int
) -> DataFrame:
    """Write a table as similarly sized files, range-partitioned and sorted by ``keys``."""
    num_files = max(_MIN_FILES, math.ceil(table.count() / rows_per_file))
    # Tie-breakers let a hot or null key span several partitions, even if its rows are identical.
    tie_breakers = {
        "_row_hash": F.xxhash64(*table.columns),
        "_split": F.spark_partition_id(),
    }
    partitioned_df = table.withColumns(tie_breakers).repartitionByRange(
        num_files, *keys, *tie_breakers
    )
    options = {f"parquet.bloom.filter.enabled#{key}": True for key in keys[1:]}
    options["parquet.bloom.filter.adaptive.enabled"] = True
    sorted_df = partitioned_df.select(table.columns).sortWithinPartitions(*keys)
    return draft.write(name, sorted_df, maxRecordsPerFile=2 * rows_per_file, **options)


def profile_key_distribution(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count total rows, null keys, distinct keys and the hottest key's rows for each key column."""
    frequencies_df = (
        table.unpivot([], list(keys), "key_column", "key")
        .groupBy("key_column", "key")
        .count()
    )
    stats_df = frequencies_df.groupBy("key_column").agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(count) FILTER (WHERE key IS NULL) AS null_rows"),
        F.count("key").alias("distinct_keys"),
        F.expr("max(count) FILTER (WHERE key IS NOT NULL) AS largest_key_rows"),
    )
    key_columns_df = literal_table(
        table.sparkSession, [(key,) for key in keys], "key_column string"
    )
    return join_counts(key_columns_df, stats_df, ["key_column"])


def layout_write(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write the five large tables clustered by their keys, and profile the key distributions."""
    draft = create_overwrite_draft(spark, store_dir)
    tables = {name: read_table(spark, tables_dir, name) for name in LAYOUT_KEYS}
    writers = {
        name: partial(write_clustered, draft, name, tables[name], keys, rows_per_file)
        for name, keys in LAYOUT_KEYS.items()
    }
    written_tables = run_concurrently(spark, writers)
    draft.publish()
    return union_all(
        profile_key_distribution(written_tables[name], keys).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, keys in LAYOUT_KEYS.items()
    )
