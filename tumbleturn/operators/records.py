"""A common record format for all entities: an ``entity`` name and a string array of ``fields``.

This lets all entities share one scan and one shuffle, instead of one job per entity and rule.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumbleturn.entities import ALL_ENTITIES, Entity
from tumbleturn.scratch import materialise


def as_records(
    df: DataFrame, entity: Entity, keep_cols: Sequence[Column | str]
) -> DataFrame:
    """Convert an entity's table to the common record format, retaining ``keep_cols``."""
    fields_sql = ", ".join(f"cast({name} AS string)" for name in entity.field_names)
    return df.select(
        *keep_cols,
        F.lit(entity.name).alias("entity"),
        F.expr(f"array({fields_sql})").alias("fields"),
    )


def as_table(
    records_df: DataFrame, entity: Entity, keep_cols: Sequence[str]
) -> DataFrame:
    """Convert one entity's records to a table of ``keep_cols`` and one string column per field."""
    field_exprs = (
        f"fields[{position}] AS {name}"
        for position, name in enumerate(entity.field_names)
    )
    return records_df.filter(F.col("entity") == entity.name).selectExpr(
        *keep_cols, *field_exprs
    )


def store_by_entity(records_df: DataFrame) -> DataFrame:
    """Materialise records partitioned by entity to enable partition pruning."""
    return materialise(records_df, partition_by=["entity"])


def record_key() -> Column:
    """Concatenate a record's key fields with ``|``, treating nulls as empty strings."""
    key_width = F.lit(1)
    for entity in ALL_ENTITIES:
        if entity.key_width > 1:
            key_width = F.when(
                F.col("entity") == entity.name, entity.key_width
            ).otherwise(key_width)
    return F.array_join(F.slice("fields", 1, key_width), "|", "")
