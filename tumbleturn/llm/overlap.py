"""Exact Jaccard similarity between candidate documents using blocked sparse matrix multiplication.

Candidates are documents that share a bucket. Candidate pairs are never materialised as rows.
Instead, similar documents are partitioned into blocks, and two blocks that share a bucket form a
tile. Multiplying their document-by-shingle incidence matrices gives the intersection size of every
pair at once. Each tile returns one row per linked document, with its link count and a
representative of its component. A skewed bucket is split into many normal-sized tiles without
losing any links.

Large groups of near-duplicates skip most of the tile computation. Their members are first compared
with a pivot document, and those similar enough form a cluster whose internal links are known
without matrix multiplication.
"""

from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleturn.llm.arrays import distinct, lengths_to_offsets, ranges
from tumbleturn.llm.corpus import ExactDuplicateGroups, semi_join_ids
from tumbleturn.llm.tasks import map_texts
from tumbleturn.llm.words import HashedWords, incidence_pairs
from tumbleturn.operators.components import connected_components
from tumbleturn.operators.joins import lookup
from tumbleturn.scratch import materialise

BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 200_000

# Dense multiplication is cheaper for shingles that affect more than this fraction of tile cells.
_DENSITY_THRESHOLD = 1 / 256
_PANEL_COLUMNS = 8192


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose shingle sets have Jaccard index >= ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold lies above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction without floating-point error, so 0.9 is exactly 9/10."""
        return Fraction(self.threshold).limit_denominator(10**7)

    def least_overlap(self, union_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum intersection size to meet the threshold, using exact arithmetic."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return -(-union_sizes * numerator // denominator)


class IncidenceMatrix(NamedTuple):
    """A sparse binary matrix with ``height`` rows, stored in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    def only(self, col_mask: np.ndarray) -> Self:
        """Return the submatrix of columns selected by ``col_mask``, reindexed from zero."""
        mask = col_mask[self.columns]
        return type(self)(
            self.rows[mask], np.cumsum(col_mask)[self.columns[mask]] - 1, self.height
        )

    def panel(self, start: int, end: int) -> np.ndarray:
        """Return the columns in ``[start, end)`` as a dense matrix."""
        in_range = (self.columns >= start) & (self.columns < end)
        dense = np.zeros((self.height, end - start), np.float32)
        dense[self.rows[in_range], self.columns[in_range] - start] = 1
        return dense


def group_similar_documents(
    duplicates: ExactDuplicateGroups,
    entries: DataFrame,
    config: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Group documents into connected components by Jaccard similarity.

    Returns each document's ``n_shingles``, its ``component_id`` (the minimum document ID in the
    component) and, if ``count_links`` is set, its ``n_links``.

    ``entries`` is a materialised table with one row per original document: ``doc_id``,
    ``n_shingles`` and ``buckets``. Documents without words are never linked, even to their exact
    duplicates.
    """

    def compute_tile_links(tile: pa.Table) -> pa.Table:
        return _tile_links(config, tile)

    candidates = materialise(_find_candidates(entries))
    candidate_texts = semi_join_ids(duplicates.originals, candidates).join(
        duplicates.members, "doc_id"
    )
    candidate_texts = candidate_texts.select("doc_id", "text", "copies")

    # Documents linked to the same pivot share a component. Counting links needs a stricter cutoff:
    # documents within half the maximum Jaccard distance of the pivot all link to each other.
    pivot_threshold = (1 + config.ratio) / 2 if count_links else config.ratio
    clusters = _cluster_by_pivot(
        candidates, duplicates, replace(config, threshold=pivot_threshold)
    )
    cluster_sizes = clusters.groupBy("pivot").agg(F.sum("copies").alias("weight"))
    cluster_links = lookup(clusters, cluster_sizes, ["pivot"]).selectExpr(
        "doc_id", "pivot", "weight - copies"
    )

    tile_assignments = materialise(_assign_tiles(candidates, clusters))
    tiles = lookup(tile_assignments, candidate_texts, ["doc_id"]).groupBy(
        "left", "right"
    )
    tile_links = tiles.applyInArrow(
        compute_tile_links, "doc_id long, leader long, n_links long"
    )
    all_links = materialise(tile_links.union(cluster_links))

    labels = materialise(
        connected_components(all_links.selectExpr("doc_id AS a", "leader AS b"))
    )
    min_ids = labels.groupBy("component").agg(F.min("node").alias("least"))
    components = lookup(labels, min_ids, ["component"]).selectExpr(
        "node AS doc_id", "least"
    )
    link_counts = all_links.groupBy("doc_id").agg(F.sum("n_links").alias("links"))
    originals = entries.drop("buckets").join(
        components.join(link_counts, "doc_id"), "doc_id", "left"
    )
    by_original = originals.withColumnRenamed("doc_id", "original_id")
    grouped = lookup(duplicates.members, by_original, ["original_id"]).selectExpr(
        "doc_id",
        "n_shingles",
        "if(n_shingles = 0, doc_id, coalesce(least, original_id)) AS component_id",
        "if(n_shingles = 0, 0, coalesce(links, 0) + copies - 1) AS n_links",
    )
    return grouped if count_links else grouped.drop("n_links")


def count_intersections(
    left: IncidenceMatrix, right: IncidenceMatrix, width: int
) -> np.ndarray:
    """Return pairwise intersection sizes, ``left @ right.T``, for matrices of ``width`` columns."""
    counts = np.zeros((left.height, right.height), np.int64)
    right_col_counts = np.bincount(right.columns, minlength=width)
    pairs_per_col = np.bincount(left.columns, minlength=width) * right_col_counts
    is_dense = pairs_per_col > counts.size * _DENSITY_THRESHOLD

    a = left.only(is_dense)
    b = right.only(is_dense)
    n_dense = np.count_nonzero(is_dense)
    for start in range(0, n_dense, _PANEL_COLUMNS):
        end = min(start + _PANEL_COLUMNS, n_dense)
        counts += (a.panel(start, end) @ b.panel(start, end).T).astype(np.int64)

    is_sparse = (pairs_per_col > 0) & ~is_dense
    if is_sparse.any():
        a = left.only(is_sparse)
        b = right.only(is_sparse)
        right_col_counts = right_col_counts[is_sparse]
        match_counts = right_col_counts[a.columns]
        rows_by_col = b.rows[np.argsort(b.columns)]
        matched_rows = rows_by_col[
            ranges(lengths_to_offsets(right_col_counts)[a.columns], match_counts)
        ]
        flat_indices = np.repeat(a.rows * right.height, match_counts) + matched_rows
        counts += np.bincount(flat_indices, minlength=counts.size).reshape(counts.shape)
    return counts


def _find_candidates(entries: DataFrame) -> DataFrame:
    """Return documents with shared ``buckets``, each with a ``home`` and a nullable ``pivot``.

    ``home`` is the document's largest bucket. ``pivot`` is the minimum document ID across its
    buckets that exceed ``BLOCK_DOCUMENTS``. Near-duplicates usually share both values.
    """
    postings = entries.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    bucket_stats = postings.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first")
    )
    return (
        lookup(postings, bucket_stats.filter("n > 1"), ["bucket"])
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.max(F.struct("n", "bucket"))["bucket"].alias("home"),
            F.min(F.when(F.col("n") > BLOCK_DOCUMENTS, F.col("first"))).alias("pivot"),
            F.collect_set("bucket").alias("buckets"),
        )
    )


def _cluster_by_pivot(
    candidates: DataFrame, duplicates: ExactDuplicateGroups, closeness: SimilarityConfig
) -> DataFrame:
    """Return candidates whose ``pivot`` similarity meets the threshold, with their ``copies``."""
    pairs = candidates.filter("pivot IS NOT NULL").select("doc_id", "pivot")
    texts = semi_join_ids(duplicates.originals, pairs)
    text_pairs = pairs.join(duplicates.members, "doc_id").join(texts, "doc_id")
    text_pairs = lookup(text_pairs, texts.toDF("pivot", "pivot_text"), ["pivot"])
    schema = "doc_id long, pivot long, copies long"
    return materialise(
        map_texts(text_pairs, partial(_filter_by_pivot_similarity, closeness), schema)
    )


def _filter_by_pivot_similarity(
    closeness: SimilarityConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    pivots = batch["pivot_text"].dictionary_encode()
    words = HashedWords.of(pa.concat_arrays([batch["text"], pivots.dictionary]))
    matrix, _ = _build_shingle_matrix(words.shingles(closeness.shingle_words))
    pivot_rows = len(batch) + pivots.indices.to_numpy().astype(np.int64)

    is_candidate = matrix.rows < len(batch)
    lookup_keys = (
        pivot_rows[matrix.rows[is_candidate]] << 32 | matrix.columns[is_candidate]
    )
    in_pivot = np.isin(
        lookup_keys, matrix.rows[~is_candidate] << 32 | matrix.columns[~is_candidate]
    )
    overlaps = np.bincount(matrix.rows[is_candidate][in_pivot], minlength=len(batch))
    sizes = np.bincount(matrix.rows, minlength=matrix.height)
    is_similar = overlaps >= closeness.least_overlap(
        sizes[: len(batch)] + sizes[pivot_rows] - overlaps
    )
    return batch.select(["doc_id", "pivot", "copies"]).filter(is_similar)


def _assign_tiles(candidates: DataFrame, clusters: DataFrame) -> DataFrame:
    """Assign candidates to tiles, each identified by a ``left`` and a ``right`` block.

    Candidates are partitioned by ``home``, with a separate partition for each pivot cluster, and
    each partition is split into blocks. A document is compared with the blocks of every partition
    it shares a bucket with, except its own cluster.
    """
    cluster_ids = clusters.select("doc_id", F.xxhash64("pivot").alias("cluster"))
    candidates = candidates.join(cluster_ids, "doc_id", "left")
    candidates = candidates.withColumn("home", F.coalesce("cluster", "home"))
    required_blocks = F.greatest(
        F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES
    )
    block_counts = candidates.groupBy("home").agg(
        F.least(F.ceil(required_blocks), F.count("*")).alias("blocks")
    )
    postings = materialise(lookup(candidates, block_counts, ["home"])).selectExpr(
        "doc_id",
        "cluster",
        "home",
        "blocks",
        "xxhash64(home, pmod(xxhash64(doc_id), blocks)) AS own",
        "explode(buckets) AS bucket",
    )
    bucket_partitions = postings.select("bucket", "home", "blocks").distinct()
    return (
        lookup(
            postings.select("doc_id", "cluster", "own", "bucket"),
            bucket_partitions,
            ["bucket"],
        )
        .filter("cluster IS DISTINCT FROM home")
        .drop("bucket", "cluster")
        .distinct()
        .withColumn("number", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumn("other", F.xxhash64("home", "number"))
        .selectExpr(
            "doc_id",
            "least(own, other) AS left",
            "greatest(own, other) AS right",
            "own <= other AS on_left",
            "own >= other AS on_right",
        )
    )


def _tile_links(config: SimilarityConfig, tile: pa.Table) -> pa.Table:
    doc_ids, copy_counts, *side_masks = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "on_left", "on_right")
    )
    a = b = np.zeros(0, np.int64)
    if len(tile) > 1 and all(mask.any() for mask in side_masks):
        shingles = HashedWords.of(tile["text"].combine_chunks()).shingles(
            config.shingle_words
        )
        a, b = _find_similar_pairs(config, shingles, *side_masks)

    n_links = np.bincount(
        np.concatenate([a, b]), copy_counts[np.concatenate([b, a])], len(tile)
    )
    linked_rows = np.flatnonzero(n_links)
    return pa.table(
        {
            "doc_id": doc_ids[linked_rows],
            "leader": _min_component_ids(doc_ids, a, b)[linked_rows],
            "n_links": n_links[linked_rows].astype(np.int64),
        }
    )


def _find_similar_pairs(
    config: SimilarityConfig,
    shingles: HashedWords,
    on_left: np.ndarray,
    on_right: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each unique pair that meets the similarity threshold."""
    (rows, columns, height), width = _build_shingle_matrix(shingles)
    sizes = np.bincount(rows, minlength=height)

    # Prune by size: the intersection is at most the smaller set and the union at least the larger.
    size_filter = sizes[:, None] >= config.least_overlap(sizes)
    pair_mask = size_filter & size_filter.T & np.outer(on_left, on_right)
    if (on_left & on_right).all():
        pair_mask = np.triu(pair_mask, 1)

    def select_rows(row_mask: np.ndarray) -> IncidenceMatrix:
        mask = row_mask[rows]
        return IncidenceMatrix(
            np.cumsum(row_mask)[rows[mask]] - 1, columns[mask], row_mask.sum()
        )

    left_mask = pair_mask.any(axis=1)
    right_mask = pair_mask.any(axis=0)
    overlaps = count_intersections(
        select_rows(left_mask), select_rows(right_mask), width
    )
    is_similar = overlaps >= config.least_overlap(
        np.add.outer(sizes[left_mask], sizes[right_mask]) - overlaps
    )
    a, b = np.nonzero(is_similar & pair_mask[np.ix_(left_mask, right_mask)])
    return np.flatnonzero(left_mask)[a], np.flatnonzero(right_mask)[b]


def _build_shingle_matrix(shingles: HashedWords) -> tuple[IncidenceMatrix, int]:
    """Return the document-by-shingle incidence matrix and its number of distinct shingles."""
    unique_hashes, shingle_ids = distinct(shingles.hashes)
    return IncidenceMatrix(
        *incidence_pairs(shingles.lengths, shingle_ids), len(shingles.lengths)
    ), len(unique_hashes)


def _min_component_ids(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the minimum ID in each row's connected component, given edges ``(a[i], b[i])``."""
    min_ids = ids.copy()
    while (min_ids[a] != min_ids[b]).any():
        np.minimum.at(min_ids, a, min_ids[b])
        np.minimum.at(min_ids, b, min_ids[a])
    return min_ids
