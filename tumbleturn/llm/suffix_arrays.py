"""An incremental suffix array index based on the Bentley-Saxe logarithmic method."""

import numpy as np


class SuffixArrayFamily:
    """Suffix arrays over one buffer, sorted by the first ``depth`` bytes of each suffix.

    ``levels`` has at most one array per rank, holding 2^rank batches, so both the merges per suffix
    and the levels searched per batch are logarithmic in the batch count. ``matched`` flags the
    indexed suffixes that share their first ``depth`` bytes with another indexed suffix.
    """

    def __init__(self, data: bytes, depth: int) -> None:
        self._prefixes = np.ndarray(
            len(data) - depth + 1, f"S{depth}", data, strides=(1,)
        )
        self.levels: dict[int, np.ndarray] = {}
        self.matched = np.zeros(len(data), bool)

    def add(self, starts: np.ndarray) -> None:
        """Index a non-empty batch of suffixes, marking matches within it and with prior batches."""
        suffixes = self._sorted(starts)
        prefixes = self._prefixes[suffixes]
        self._mark(suffixes[1:], suffixes[:-1], prefixes[1:] == prefixes[:-1])
        for level in self.levels.values():
            self._merge_scan(suffixes, prefixes, level)

        rank = 0
        while rank in self.levels:
            suffixes = self._sorted(np.concatenate([self.levels.pop(rank), suffixes]))
            rank += 1
        self.levels[rank] = suffixes

    def _sorted(self, starts: np.ndarray) -> np.ndarray:
        """Sort by prefix. Stable sort detects sorted runs, so two arrays merge in linear time."""
        return starts[np.argsort(self._prefixes[starts], kind="stable")]

    def _merge_scan(
        self, suffixes: np.ndarray, prefixes: np.ndarray, level: np.ndarray
    ) -> None:
        """Mark matches between each new suffix and the one at its insertion point in ``level``."""
        level_prefixes = self._prefixes[level]
        successor_idx = np.minimum(
            np.searchsorted(level_prefixes, prefixes), len(level) - 1
        )
        self._mark(
            suffixes, level[successor_idx], level_prefixes[successor_idx] == prefixes
        )

    def _mark(self, left: np.ndarray, right: np.ndarray, is_match: np.ndarray) -> None:
        self.matched[left[is_match]] = self.matched[right[is_match]] = True
