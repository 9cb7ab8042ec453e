"""Exact similarity self-join of documents on the Jaccard index of their word n-grams.

Overlaps come from the blocked product of the incidence matrix with its transpose, in
:mod:`tumbleturn.llm.overlap`. Nearly all blocks of that product contain no similar pair, and prefix
filtering determines which to skip. With shingles in a single global order, two sets with enough
overlap share one of their first ``size - minimum overlap + 1`` shingles (Bayardo, Ma and Srikant,
WWW 2007). Shingles are ordered rarest first, so boilerplate does not generate candidate pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tumbleturn.llm.arrays import to_list_array, lengths_to_offsets, ranges
from tumbleturn.llm.corpus import (
    ExactDuplicateGroups,
    deduplicate_by_doc_id,
    select_texts,
    anti_join_ids,
)
from tumbleturn.llm.counting import Block, CountedBlocks, KeyCounts, KeyOccurrences
from tumbleturn.llm.overlap import SimilarityConfig, group_similar_documents
from tumbleturn.llm.tasks import stored_result
from tumbleturn.llm.words import HashedWords, incidence_pairs


@stored_result
def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = True,
) -> DataFrame:
    """Return each document's ``n_shingles``, ``n_links`` and its connected component's minimum id.

    Words are split on whitespace, with A to Z lowercased. A document shorter than a shingle forms
    a single shingle, and a document with no words has no links. Disabling ``count_links`` gives
    the same components and finds large, sparsely connected ones with less work.
    """
    duplicate_groups = ExactDuplicateGroups(deduplicate_by_doc_id(select_texts(docs)))
    prefixes = _extract_prefix_shingles(duplicate_groups.originals, similarity)
    return group_similar_documents(duplicate_groups, prefixes, similarity, count_links)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with the lowest id, per group of near-duplicates, preserving all columns."""
    duplicates = jaccard_join(docs, similarity, count_links=False).filter(
        "doc_id <> component_id"
    )
    return deduplicate_by_doc_id(anti_join_ids(docs, duplicates))


@stored_result
def _extract_prefix_shingles(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    blocks = CountedBlocks(
        docs,
        lambda batch: HashedWords.of(batch["text"]).to_block(),
        lambda block: [
            KeyOccurrences(
                HashedWords.from_block(block).shingles(similarity.shingle_words).hashes
            )
        ],
    )
    schema = "doc_id long, n_shingles long, buckets array<long>"
    return blocks.map(partial(_prefixes, similarity), schema)


def _prefixes(
    similarity: SimilarityConfig, block: Block, counts: list[KeyCounts]
) -> pa.Table:
    """Return each document's rarest shingles, excluding singletons since they cannot match."""
    shingles = HashedWords.from_block(block).shingles(similarity.shingle_words)
    totals, index = counts[0]
    hashes = np.empty(len(totals), np.int64)
    hashes[index] = shingles.hashes.view(np.int64)

    frequency_order = np.argsort(totals, kind="stable")
    rank = np.empty_like(frequency_order)
    rank[frequency_order] = np.arange(len(rank))
    rows, ranks = incidence_pairs(shingles.lengths, rank[index])

    sizes = np.bincount(rows, minlength=len(shingles.lengths))
    prefix_indices = ranges(
        lengths_to_offsets(sizes)[:-1],
        sizes - similarity.least_overlap(sizes) + (sizes > 0),
    )
    shingle_ids = frequency_order[ranks[prefix_indices]]
    is_repeated = totals[shingle_ids] > 1
    buckets = to_list_array(
        hashes[shingle_ids[is_repeated]],
        np.bincount(rows[prefix_indices][is_repeated], minlength=len(sizes)),
    )
    return pa.table(
        {"doc_id": block["doc_id"], "n_shingles": sizes, "buckets": buckets}
    )
