"""High-cardinality aggregations that keep partition sizes stable as the data grows.

Spark sizes tasks by compressed input size, which is a poor estimate of hash table memory usage.
"""

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbleturn import files

# Target number of source file bytes per task.
TASK_BYTES = 4 << 20

# Column holding each row's partition ID. It is never null.
PARTITION_COLUMN = "_task"

_MOST_TASKS = 1 << 15
_FILE_SAMPLE_SIZE = 32


def task_count(df: DataFrame, weight: int = 1) -> int:
    """Estimate the number of tasks for ``df`` from its input file sizes, without running a job.

    ``weight`` is a multiplier for rows that use more memory than usual per byte on disk.
    """
    spark = df.sparkSession
    paths = sorted(df.inputFiles())
    sampled_paths = paths[:: 1 + len(paths) // _FILE_SAMPLE_SIZE]
    estimated_bytes = (
        sum(files.size(spark, unquote(path)) for path in sampled_paths)
        * len(paths)
        // (len(sampled_paths) or 1)
    )
    return max(
        min(estimated_bytes * weight // TASK_BYTES, _MOST_TASKS),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_size(
    df: DataFrame, *keys: Column | str, weight: int = 1
) -> DataFrame:
    """Repartition by ``keys`` to the target partition size. The keys must not be skewed."""
    return df.repartition(task_count(df, weight), *keys)


def partition_id_for(num_partitions: int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a ``PARTITION_COLUMN`` value in ``[0, num_partitions)``."""
    return F.coalesce(F.pmod(F.xxhash64(*keys), num_partitions), F.lit(0)).cast("int")


def repartition_by_id(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition rows by the partition ID in ``PARTITION_COLUMN``.

    DataFrames with the same partition count are co-partitioned, so joins and aggregations whose
    keys include that column need no further shuffle.
    """
    return df.repartitionById(num_partitions, PARTITION_COLUMN)


def stretch() -> Column:
    """Bucket ``source_row`` into ranges of about a million rows, for salting hot keys."""
    return F.shiftright("source_row", 20)


def sum_by_swimmer(
    results: DataFrame, keys: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Sum each measure by swimmer and ``keys``, with the output partitioned by swimmer.

    Uses salted two-stage aggregation so the ID shared by all guests does not overload one task.
    """
    group_keys = ["swimmer_id", *keys]
    num_partitions = task_count(results)
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    measure_cols = (measure.alias(name) for name, measure in measures.items())
    return (
        results.select(*group_keys, stretch().alias("_stretch"), *measure_cols)
        .repartition(num_partitions, *group_keys, "_stretch")
        .groupBy(*group_keys, "_stretch")
        .agg(*sum_exprs)
        .repartition(num_partitions, "swimmer_id")
        .groupBy(group_keys)
        .agg(*sum_exprs)
    )
