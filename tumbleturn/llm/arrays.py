"""NumPy helpers for ragged arrays: variable-length sequences stored in one flat array."""

import struct

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

# Packed array header: element count, bytes per value and delta-encoding flag.
_PACK_HEADER = struct.Struct("<QB?")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ...`` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run in which all columns are constant."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``hashes``.

    Packing the indices into the low bits makes this several times faster than plain ``argsort``.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = np.sort((hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64))
    order = (order & index_mask).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique hashes and the inverse indices, like ``np.unique``."""
    order = argsort_hashes(hashes)
    sorted_hashes = hashes[order]
    starts, lengths = runs(sorted_hashes)
    inverse = np.empty_like(order)
    inverse[order] = lengths_to_parent_indices(lengths)
    return sorted_hashes[starts], inverse


def dense_ranks(hashes: np.ndarray) -> np.ndarray:
    """Return the inverse indices of :func:`distinct` without building the unique hash array."""
    order = argsort_hashes(hashes)
    is_new_value = np.diff(hashes[order]) != 0
    ranks = np.zeros_like(order)
    ranks[order[1:]] = np.cumsum(is_new_value)
    return ranks


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def find_minimisers(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties.

    Identical windows select the same relative offset, regardless of their position.
    """
    index_mask = np.uint64(0xFFFFFFFF)
    minima = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        minima = np.minimum(minima[:-step], minima[step:])
        current_size += step
    return (minima & index_mask).view(np.int64)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def pack(values: np.ndarray) -> bytes:
    """Compress integers, using delta encoding for ascending input such as sorted hashes."""
    values = values.astype(np.uint64)
    is_sorted = bool((values[1:] >= values[:-1]).all())
    if is_sorted:
        values[1:] = np.diff(values)
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    byte_planes = (
        values.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :width].T
    )
    header = _PACK_HEADER.pack(len(values), width, is_sorted)
    return header + pa.compress(
        np.ascontiguousarray(byte_planes).ravel(), "zstd", asbytes=True
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` to signed 64-bit integers with the original bits."""
    count, width, is_delta_encoded = _PACK_HEADER.unpack_from(packed)
    byte_planes = pa.decompress(
        packed[_PACK_HEADER.size :], count * width, "zstd", asbytes=True
    )
    value_bytes = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(byte_planes, np.uint8).reshape(width, count)
    ):
        value_bytes[:, byte_index] = plane
    values = value_bytes.view("<i8").ravel()
    return np.cumsum(values) if is_delta_encoded else values
