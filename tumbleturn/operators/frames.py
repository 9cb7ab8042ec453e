"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from rows defined in code, such as a rule list.

    Using Arrow embeds the rows in the query plan, so the optimiser knows their size and no Python
    worker is started to read them.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame], pad: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name; ``pad`` fills missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=pad), dfs
    )


def row_counts(
    dfs: Mapping[str, DataFrame], name_col: str, count_col: str
) -> DataFrame:
    """Return one (``name_col``, ``count_col``) row per DataFrame, including empty ones."""
    return union_all(
        df.agg(F.lit(name).alias(name_col), F.count("*").alias(count_col))
        for name, df in dfs.items()
    )
