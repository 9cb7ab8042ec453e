"""MinHash signatures and near-duplicate detection with locality-sensitive hashing (LSH).

Each universal hash function simulates a random permutation of all shingles. The probability that
two sets have the same minimum under a permutation equals their Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.llm.arrays import GOLDEN_GAMMA, mix64, lengths_to_offsets
from tumbleturn.llm.corpus import (
    ExactDuplicateGroups,
    deduplicate_by_doc_id,
    select_texts,
)
from tumbleturn.llm.overlap import SimilarityConfig, group_similar_documents
from tumbleturn.llm.tasks import MEGABYTE, map_texts, prepare_workers, stored_result
from tumbleturn.llm.words import HashedWords, iter_chunk_slices
from tumbleturn.scratch import materialise

_VALUE_BYTES = 4
_HALF_BITS = np.uint64(32)
# Small enough for a chunk's shingles to stay in the CPU cache across all permutations.
_CHUNK_BYTES = MEGABYTE // 4


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash and LSH parameters. Signatures are comparable only if parameters and seed match.

    The defaults give 25 bands, with 99.995% recall for pairs at a Jaccard similarity of 0.8.
    """

    shingle_words: int = 5
    permutations: int = 125
    band_rows: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            self.band_rows < 1
            or self.permutations < 1
            or self.permutations % self.band_rows
        ):
            raise ValueError("The permutations must make one or more whole bands")

    def signatures(self, shingles: HashedWords) -> np.ndarray:
        """Return the minimum of (a * x + b) mod 2^64 div 2^32 per document and permutation."""
        coefficients = np.arange(1, 2 * self.permutations + 1, dtype=np.uint64)
        coefficients = mix64(
            coefficients * GOLDEN_GAMMA + np.uint64(self.seed)
        ).reshape(-1, 2)
        non_empty = shingles.lengths > 0
        starts = lengths_to_offsets(shingles.lengths)[:-1][non_empty]
        keys = shingles.hashes >> _HALF_BITS

        permuted = np.empty_like(keys)
        min_hashes = np.empty((len(coefficients), len(starts)), np.uint64)
        for row, (multiplier, increment) in zip(min_hashes, coefficients, strict=True):
            np.multiply(keys, multiplier, out=permuted)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=row)

        signatures = np.full(
            (len(non_empty), self.permutations), np.iinfo(np.uint32).max, np.uint64
        )
        signatures[non_empty] = min_hashes.T >> _HALF_BITS
        return signatures

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band's index and values into an LSH bucket key per document and band."""
        keys = np.arange(self.permutations // self.band_rows, dtype=np.uint64)
        for row in range(self.band_rows):
            keys = mix64(keys * GOLDEN_GAMMA + signatures[:, row :: self.band_rows])
        return keys.view(np.int64)


def fingerprint(text: Column | str, shape: MinHashConfig = MinHashConfig()) -> Column:
    """Compute a binary MinHash signature. Nulls and texts without words share one signature."""

    @F.arrow_udf("binary")
    def minhash(texts: pa.Array) -> pa.Array:
        values = []
        for chunk in iter_chunk_slices(texts, _CHUNK_BYTES):
            signatures = shape.signatures(
                HashedWords.of(texts[chunk]).shingles(shape.shingle_words)
            )
            values.extend(
                row.tobytes() for row in signatures.astype(f">u{_VALUE_BYTES}")
            )
        return pa.array(values, pa.binary())

    prepare_workers(SparkSession.active())
    return minhash(F.coalesce(text, F.lit("")))


def estimate_jaccard(
    left: Column | str, right: Column | str, shape: MinHashConfig = MinHashConfig()
) -> Column:
    """Estimate Jaccard similarity as the fraction of positions where two signatures match."""
    offsets = F.sequence(
        F.lit(1), F.lit(shape.permutations * _VALUE_BYTES), F.lit(_VALUE_BYTES)
    )

    def matches_at(offset: Column) -> Column:
        return F.substring(left, offset, _VALUE_BYTES) == F.substring(
            right, offset, _VALUE_BYTES
        )

    return F.size(F.filter(offsets, matches_at)) / shape.permutations


@stored_result
def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, shape: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Assign each document a ``group_id``: the minimum id in its near-duplicate component.

    Documents that share an LSH bucket are candidates, and are linked if the exact Jaccard
    similarity of their shingles is at least ``threshold``. Groups are the connected components.
    Documents without words form singleton groups.
    """

    def compute_lsh_buckets(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingles = HashedWords.of(batch["text"]).shingles(shape.shingle_words)
        bands = list(shape.bands(shape.signatures(shingles)))
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": shingles.lengths,
                "buckets": bands,
            }
        )

    exact_groups = ExactDuplicateGroups(deduplicate_by_doc_id(select_texts(docs)))
    schema = "doc_id long, n_shingles long, buckets array<long>"
    buckets = materialise(
        map_texts(exact_groups.originals, compute_lsh_buckets, schema, _CHUNK_BYTES)
    )
    similarity = SimilarityConfig(shape.shingle_words, threshold)
    groups = group_similar_documents(
        exact_groups, buckets, similarity, count_links=False
    )
    return groups.selectExpr("doc_id", "component_id AS group_id")
