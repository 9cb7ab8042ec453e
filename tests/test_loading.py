"""Tests for the files written by the load jobs."""

import csv
from pathlib import Path

import pyarrow.parquet as pq

from tests.support.builders import register
from tests.support.comparing import assert_same_result
from tumbleturn.plans.layout import write_clustered
from tumbleturn.sources.releases import create_overwrite_draft


def test_clustering_splits_hot_and_null_keys_and_colocates_other_keys(spark, tmp_path):
    skewed_df = spark.range(0, 48_000, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'guest' ELSE string(id % 1000) END AS swimmer_id",
        "'the same for all' AS race_id",
    )
    draft = create_overwrite_draft(spark, str(tmp_path))
    clustered_df = write_clustered(
        draft, "lanes", skewed_df, ["swimmer_id", "race_id"], rows_per_file=3000
    )
    paths = Path(draft.folders("lanes")[0]).glob("*.parquet")
    swimmer_ids_per_file = [
        pq.read_table(path)["swimmer_id"].to_pylist() for path in paths
    ]

    assert_same_result(clustered_df, skewed_df)
    assert max(map(len, swimmer_ids_per_file)) < 6000
    assert sum("500" in swimmer_ids for swimmer_ids in swimmer_ids_per_file) == 1
