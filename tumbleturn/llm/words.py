"""Vectorised 64-bit hashing of the words and word n-grams in a batch of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from tumbleturn.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    runs,
)

# Lookup tables of word bytes: anything but ASCII whitespace, or alphanumeric and non-ASCII bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class HashedWords:
    """Per-document hash sequences, stored as concatenated ``hashes`` and their ``lengths``."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, alphabet: bytes = NOT_SPACE) -> Self:
        """Split each text into words and hash them, lowercasing only ASCII letters."""
        data, offsets = text_bytes(texts)
        starts, ends = word_spans(data, offsets, alphabet)
        lengths = np.diff(np.searchsorted(starts, offsets))
        return cls(_hash_spans(data.lower(), starts, ends - starts), lengths)

    @classmethod
    def from_block(cls, block: dict[str, np.ndarray]) -> Self:
        """Decode a block produced by :meth:`to_block`."""
        return cls(
            block["vocabulary"].view(np.uint64)[block["tokens"]], block["lengths"]
        )

    def to_block(self) -> dict[str, np.ndarray]:
        """Dictionary-encode the hashes for compact storage."""
        encoded = pa.array(self.hashes).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy()
        tokens = encoded.indices.to_numpy()
        return {"vocabulary": vocabulary, "tokens": tokens, "lengths": self.lengths}

    def ngrams(self, n: int) -> Self:
        """Return the hashes of each document's word n-grams, in order."""
        return self._rolled(n, np.maximum(self.lengths - n + 1, 0))

    def shingles(self, n: int) -> Self:
        """Like :meth:`ngrams`, but a non-empty document under ``n`` words becomes one shingle."""
        return self._rolled(n, np.maximum(self.lengths - n + 1, self.lengths > 0))

    def _rolled(self, n: int, counts: np.ndarray) -> Self:
        starts = lengths_to_offsets(self.lengths + n)
        padded = np.zeros(starts[-1] + n, np.uint64)
        padded[ranges(starts[:-1], self.lengths)] = self.hashes
        # Build the polynomial hash of n words by doubling the window for each bit of n.
        hashes, size = padded, 1
        for bit in f"{n:b}"[1:]:
            doubled = hashes[:-size] * np.uint64(pow(int(GOLDEN_GAMMA), size, 1 << 64))
            doubled += hashes[size:]
            hashes, size = doubled, 2 * size
            if bit == "1":
                hashes = hashes[:-1]
                hashes *= GOLDEN_GAMMA
                hashes += padded[size:]
                size += 1
        return type(self)(mix64(hashes[ranges(starts[:-1], counts)]), counts)


def incidence_pairs(
    lengths: np.ndarray, items: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (document index, item index) pairs, sorted by document, then item."""
    packed_pairs = np.sort(lengths_to_parent_indices(lengths) << 32 | items)
    packed_pairs = packed_pairs[runs(packed_pairs)[0]]
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of each text within them."""
    offsets = _byte_offsets(texts)
    data = (
        texts.buffers()[2][offsets[0] : offsets[-1]].to_pybytes()
        if offsets[-1]
        else b""
    )
    return data, offsets - offsets[0]


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of whole texts of about ``chunk_bytes``, exceeding it by at most one text."""
    for start, length in zip(
        *runs(_byte_offsets(texts)[:-1] // chunk_bytes), strict=True
    ):
        yield slice(start, start + length)


def word_spans(
    data: bytes, offsets: np.ndarray, alphabet: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's half-open byte span. Words never cross a boundary in ``offsets``."""
    in_word = np.frombuffer(data.translate(alphabet), bool)
    same_word = np.zeros(len(data) + 1, bool)
    same_word[1:-1] = in_word[1:] & in_word[:-1]
    same_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~same_word[:-1]),
        np.flatnonzero(in_word & ~same_word[1:]) + 1,
    )


def _byte_offsets(texts: pa.Array) -> np.ndarray:
    is_large_type = texts.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if is_large_type else np.int32)
    return offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def _hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each span by summing its 8-byte chunk hashes, salted by their distance from the end."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_chunks)
    offsets = 8 * ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        span_idx,
        hash_chunks(starts[span_idx] + offsets, sizes[span_idx] - offsets),
    )
    return hashes
