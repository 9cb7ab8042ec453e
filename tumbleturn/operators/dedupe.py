"""Deduplicate rows by key. Null keys are treated as equal."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tumbleturn.operators.joins import lookup


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked by ``order_by``.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles
    at most ``limit`` rows per partition.
    """
    if not keys:
        return df.orderBy(*order_by).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(f"_position <= {limit}")
        .drop("_position")
    )


def mark_duplicates(
    df: DataFrame, keys: Sequence[str], order_col: str, only: Column | None = None
) -> DataFrame:
    """Add ``repeat_of``: the key's minimum ``order_col`` value, or null for the key's first row.

    Rows with the same key and ``order_col`` value are collapsed into one row flagged ``copied``.
    Keys that do not satisfy the ``only`` predicate always have a null ``repeat_of``.

    Duplicate keys are counted using only the key columns and joined back, and only their rows are
    deduplicated. This avoids sending all rows of a key to one task and lets Spark prune columns
    that are unused downstream.
    """
    # Exempt rows include their order value in the key, so they match only their own copies.
    is_exempt = F.lit(False) if only is None else ~only.eqNullSafe(True)
    keyed_df = df.withColumn("_alone", F.when(is_exempt, F.col(order_col)))
    dedupe_keys = [*keys, "_alone"]
    key_stats = keyed_df.groupBy(dedupe_keys).agg(
        F.min(order_col).alias("_first"), F.count("*").alias("_rows")
    )
    marked_df = lookup(
        keyed_df, key_stats.filter("_rows > 1").drop("_rows"), dedupe_keys, "left"
    )

    value_aggs = [
        F.first(name).alias(name)
        for name in df.columns
        if name not in (*keys, order_col)
    ]
    duplicates_df = (
        marked_df.filter("_first IS NOT NULL")
        .groupBy(*keys, order_col, "_first")
        .agg((F.count("*") > 1).alias("copied"), *value_aggs)
    )
    unique_df = (
        marked_df.filter("_first IS NULL")
        .withColumn("copied", F.lit(False))
        .drop("_alone")
    )
    repeat_of = F.nullif("_first", order_col).alias("repeat_of")
    return unique_df.unionByName(duplicates_df).select(*df.columns, "copied", repeat_of)
