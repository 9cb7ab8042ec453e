"""Tests that extracting a block's seeds uses little memory beyond the output itself."""

import tracemalloc
from unittest.mock import Mock

import numpy as np

from tumbleturn.llm import passages
from tumbleturn.llm.counting import KeyCounts
from tumbleturn.llm.words import HashedWords


def test_chunked_seed_extraction_bounds_memory_and_matches_unchunked(monkeypatch):
    monkeypatch.setattr(passages, "CountedBlocks", mock_blocks := Mock())
    passages._find_shared_seeds.__wrapped__(None, passages.PassageSearchConfig())
    extract_keys = mock_blocks.call_args.args[2]
    extract_seeds = mock_blocks.return_value.map.call_args.args[0]

    hashes = np.random.default_rng(0).integers(1 << 63, size=600_000, dtype=np.uint64)
    hashes[-20_000:] = hashes[40_000:60_000]
    lengths = np.tile([0, 3, 40, 957], 600)
    block = {
        "doc_id": np.arange(len(lengths)),
        **HashedWords(hashes, lengths).to_block(),
    }
    key_stats = (
        np.unique(k.hashes, return_inverse=True, return_counts=True)
        for k in extract_keys(block)
    )
    counts = [KeyCounts(totals, inverse) for _, inverse, totals in key_stats]

    tracemalloc.start()
    try:
        seeds = extract_seeds(block, counts)
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes - retained_bytes < hashes.nbytes

    monkeypatch.setattr(passages, "_SEEDED_WORDS", len(hashes))
    assert len(seeds) > 40_000
    sort_keys = [(name, "ascending") for name in ("whole", "doc_id", "position")]
    chunked, unchunked = (
        table.sort_by(sort_keys) for table in (seeds, extract_seeds(block, counts))
    )
    # Past a document boundary, the context columns hold arbitrary adjacent data.
    context_columns = ["before", "after"]
    is_interior = np.isin(chunked["position"], range(40, 900))
    assert chunked.drop_columns(context_columns).equals(
        unchunked.drop_columns(context_columns)
    )
    assert chunked.filter(is_interior).equals(unchunked.filter(is_interior))
