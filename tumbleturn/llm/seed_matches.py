"""Match seeds to their earlier occurrences without shuffling a row per seed or match.

A bundle holds the seeds of a group of whole documents. Each bundle hash-partitions its rare seeds,
and its local first occurrence of each frequent seed, into buckets. Each bucket sends back the
matches of the rare seeds and the corpus-wide first occurrences of the frequent ones. This limits
skew: however often a frequent seed occurs, its bucket receives it only once per bundle.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tumbleturn.llm.arrays import ranges, runs, argsort_hashes, unpack
from tumbleturn.llm.chaining import LONGEST_SKIP, RESUMING_WORDS
from tumbleturn.llm.tasks import trim_worker_memory

# Approximate upper bound on the matches per bundle or bucket.
MATCHES_PER_BATCH = 400_000
_MIN_BUCKETS = 256

# A seed's flanks pack a few bits of each word before and after it, nearest word in the lowest bits.
FLANK_WORDS = LONGEST_SKIP + RESUMING_WORDS + 1
FLANK_BITS = 4
SEED_DTYPE = np.dtype(
    [
        ("seed", "<u8"),
        ("doc_id", "<i8"),
        ("position", "<i4"),
        ("before", "<i4"),
        ("after", "<i4"),
    ]
)
# ``ends`` is a bitmask of the sides on which an alignment may extend past the match.
MATCH_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("source_id", "<i8"),
        ("x", "<i4"),
        ("y", "<i4"),
        ("ends", "u1"),
    ]
)
OPEN_BEFORE, OPEN_AFTER = 1, 2


def map_matches(
    bundles: DataFrame,
    n_matches: int,
    func: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the matches of each ``bundle``; ``n_matches`` bounds their total count.

    ``rare`` seeds match every earlier occurrence, and ``frequent`` seeds only the first. Both
    columns hold the packed fields of ``SEED_DTYPE``.
    """

    def process_bundle(bundle: pa.Table, results: pa.Table) -> pa.Table:
        trim_worker_memory()
        seeds = np.concatenate(
            [
                _unpack_seeds(bundle["frequent"][0]),
                records(results["firsts"], SEED_DTYPE),
            ]
        )
        first_idx = _first_occurrences(seeds)
        repeat_idx = np.flatnonzero(first_idx != np.arange(len(seeds)))
        matches = matched(seeds.take(repeat_idx), seeds.take(first_idx[repeat_idx]))
        return func(np.concatenate([matches, records(results["matches"], MATCH_DTYPE)]))

    partition_seeds = partial(
        _bucket_seeds, max(n_matches // MATCHES_PER_BATCH, _MIN_BUCKETS)
    )
    bucket_results = (
        bundles.mapInArrow(
            partition_seeds, "bucket long, rare binary, firsts binary, bundle long"
        )
        .groupBy("bucket")
        .applyInArrow(_match_bucket, "bundle long, matches binary, firsts binary")
    )
    cogrouped = (
        bundles.drop("rare").groupBy("bundle").cogroup(bucket_results.groupBy("bundle"))
    )
    return cogrouped.applyInArrow(process_bundle, schema)


def matched(targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
    """Build match records from seed pairs, reducing their flanks to the ``ends`` bitmask."""
    ends = np.zeros(len(targets), np.uint8)
    for flag, flank in ((OPEN_BEFORE, "before"), (OPEN_AFTER, "after")):
        ends += np.uint8(flag) * _may_extend_alignment(
            targets[flank].copy(), sources[flank].copy()
        )
    fields = [
        side[name] for name in ("doc_id", "position") for side in (targets, sources)
    ]
    return np.rec.fromarrays([*fields, ends], MATCH_DTYPE)


def records(column: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode all rows of a binary column into one array of records."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)


def group_by_key(
    key: str, **columns: tuple[np.ndarray, np.ndarray]
) -> dict[str, np.ndarray | pa.Array]:
    """Pack each ``(keys, records)`` pair into a binary column with one row per distinct ``key``."""
    result = {key: np.unique(np.concatenate([keys for keys, _ in columns.values()]))}
    for name, (keys, values) in columns.items():
        order = np.argsort(keys, kind="stable")
        offsets = (
            np.append(np.searchsorted(keys[order], result[key]), len(keys))
            * values.itemsize
        )
        buffers = map(
            pa.py_buffer, (offsets.astype(np.int32), values.take(order).tobytes())
        )
        result[name] = pa.Array.from_buffers(
            pa.binary(), len(result[key]), [None, *buffers]
        )
    return result


def _unpack_seeds(fields: pa.ListScalar) -> np.ndarray:
    columns = list(map(unpack, fields.as_py()))
    return (
        np.rec.fromarrays(columns, SEED_DTYPE) if columns else np.zeros(0, SEED_DTYPE)
    )


def _bucket_seeds(
    buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def key_by_bucket(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (seeds["seed"] % buckets).astype(np.min_scalar_type(buckets)), seeds

    trim_worker_memory()
    for batch in batches:
        for row in batch.to_struct_array():
            rare = _unpack_seeds(row["rare"])
            frequent = _unpack_seeds(row["frequent"])
            firsts = frequent.compress(
                _first_occurrences(frequent) == np.arange(len(frequent))
            )
            columns = group_by_key(
                "bucket", rare=key_by_bucket(rare), firsts=key_by_bucket(firsts)
            )
            columns["bucket"] = columns["bucket"].astype(np.int64)
            columns["bundle"] = np.full(len(columns["bucket"]), row["bundle"].as_py())
            yield pa.record_batch(columns)


def _match_bucket(bucket: pa.Table) -> pa.Table:
    def decode_column(name: str) -> tuple[np.ndarray, np.ndarray]:
        counts = [
            len(packed) // SEED_DTYPE.itemsize for packed in bucket[name].to_numpy()
        ]
        return np.repeat(bucket["bundle"].to_numpy(), counts), records(
            bucket[name], SEED_DTYPE
        )

    bundle_ids, seeds = decode_column("rare")
    later, earlier = _all_pairs(seeds)
    matches = bundle_ids[later], matched(seeds.take(later), seeds.take(earlier))
    bundle_ids, seeds = decode_column("firsts")
    first_idx = _first_occurrences(seeds)
    later = first_idx != np.arange(len(seeds))
    firsts = bundle_ids[later], seeds.take(first_idx[later])
    return pa.table(group_by_key("bundle", matches=matches, firsts=firsts))


def _first_occurrences(seeds: np.ndarray) -> np.ndarray:
    """Return the index of each seed's first occurrence, ordered by ``doc_id`` and position."""
    order = argsort_hashes(seeds["seed"].copy())
    starts, counts = runs(seeds["seed"][order])
    doc_ids = seeds["doc_id"][order]
    ranks = seeds["position"][order].astype(np.int64) << 32 | order
    ranks[doc_ids > np.minimum.reduceat(doc_ids, starts).repeat(counts)] = np.iinfo(
        np.int64
    ).max
    first_idx = np.empty_like(order)
    first_idx[order] = np.minimum.reduceat(ranks, starts).repeat(counts) & 0xFFFFFFFF
    return first_idx


def _all_pairs(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the (later, earlier) indices of every pair of equal seeds."""
    order = argsort_hashes(seeds["seed"].copy())
    starts, counts = runs(seeds["seed"][order])
    pair_counts = ranges(0, counts)
    left = order.repeat(pair_counts)
    right = order[ranges(starts.repeat(counts), pair_counts)]
    doc_ids = seeds["doc_id"]
    positions = seeds["position"]
    same_doc = doc_ids[left] == doc_ids[right]
    later = np.where(
        same_doc, positions[left] > positions[right], doc_ids[left] > doc_ids[right]
    )
    return np.where(later, left, right), np.where(later, right, left)


def _may_extend_alignment(
    target_flanks: np.ndarray, source_flanks: np.ndarray
) -> np.ndarray:
    """Return False only where an alignment cannot extend more than one word into the flanks."""

    def extract(
        packed: np.ndarray, skip: int, n_words: int = RESUMING_WORDS
    ) -> np.ndarray:
        return (packed >> (FLANK_BITS * skip)) & ((1 << FLANK_BITS * n_words) - 1)

    skips = range(FLANK_WORDS - RESUMING_WORDS + 1)
    windows = (
        [extract(side, skip) for skip in skips]
        for side in (target_flanks, source_flanks)
    )
    may_extend = extract(target_flanks, 0, 2) == extract(source_flanks, 0, 2)
    for target, source in product(*windows):
        may_extend |= target == source
    return may_extend
