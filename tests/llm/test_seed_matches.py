"""Tests for packed seed matching, checked against a brute-force pairwise comparison."""

from itertools import product

import numpy as np
import pyarrow as pa

from tests.support.comparing import collect_sorted_rows
from tumbleturn.llm.arrays import pack
from tumbleturn.llm.seed_matches import map_matches
from tumbleturn.llm.tasks import prepare_workers


def test_rare_seeds_match_all_earlier_occurrences_and_frequent_seeds_only_first(spark):
    rng = np.random.default_rng(0)
    seeds = [
        (int(rng.integers(-40, 8)), *location)
        for location in product(range(-3, 9), range(20))
    ]

    def pack_seeds(bundle, is_rare):
        bundle_rows = [
            (*row, 0, 0)
            for row in seeds
            if row[1] % 5 == bundle and (row[0] < 0) == is_rare
        ]
        return list(map(pack, rng.permutation(bundle_rows).T))

    def matches_to_table(matches):
        return pa.table(
            {name: matches[name].copy() for name in ("doc_id", "x", "source_id", "y")}
        )

    expected = []
    for seed, *location in seeds:
        earlier = [
            source
            for other_seed, *source in seeds
            if other_seed == seed and source < location
        ]
        expected += [
            (*location, *source) for source in (earlier if seed < 0 else earlier[:1])
        ]

    prepare_workers(spark)
    rows = [
        (bundle, pack_seeds(bundle, True), pack_seeds(bundle, False))
        for bundle in range(5)
    ]
    bundles_df = spark.createDataFrame(
        rows, "bundle long, rare array<binary>, frequent array<binary>"
    )
    result_df = map_matches(
        bundles_df,
        len(expected),
        matches_to_table,
        "doc_id long, x int, source_id long, y int",
    )
    assert collect_sorted_rows(result_df) == sorted(expected)
