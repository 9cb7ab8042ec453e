"""Test corpus-wide counts against ``Counter``, with single-hop and multi-hop routing."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support.comparing import collect_sorted_rows
from tumbleturn.llm import counting
from tumbleturn.llm.arrays import to_list_array
from tumbleturn.llm.corpus import select_texts
from tumbleturn.llm.counting import CountedBlocks, KeyOccurrences, ButterflyRouter
from tumbleturn.llm.words import HashedWords

TEXTS = EDGE_CASE_TEXTS | {n: "the " * n + generate_text(n, 2 * n) for n in range(60)}


@pytest.mark.parametrize(
    "fan_out", [27, 6, 3], ids=["one hop", "two hops", "three hops"]
)
def test_word_counts_match_reference_for_any_hop_count(spark, monkeypatch, fan_out):
    expected = Counter(word for text in TEXTS.values() for word in split_words(text))
    monkeypatch.setattr(counting, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(counting, "SHARD_KEYS", expected.total() // 27)
    monkeypatch.setattr(counting, "FAN_OUT", fan_out)

    def extract_keys(block):
        hashes = HashedWords.from_block(block).hashes
        return [
            KeyOccurrences(hashes),
            KeyOccurrences(hashes, np.full(len(hashes), 2.0), abridged=False),
        ]

    def build_counts_table(block, counts):
        unweighted, weighted = (
            to_list_array(totals[index], block["lengths"]) for totals, index in counts
        )
        return pa.table(
            {"doc_id": block["doc_id"], "once": unweighted, "twice": weighted}
        )

    docs = select_texts(documents(spark, TEXTS))
    blocks = CountedBlocks(
        docs, lambda batch: HashedWords.of(batch["text"]).to_block(), extract_keys
    )
    actual = blocks.map(
        build_counts_table, "doc_id long, once array<long>, twice array<long>"
    )
    assert collect_sorted_rows(actual) == [
        (
            doc_id,
            *(
                [weight * expected[word] for word in split_words(text)]
                for weight in (1, 2)
            ),
        )
        for doc_id, text in sorted(TEXTS.items())
    ]
    assert blocks.census(kind=1) == (2 * expected.total(), len(expected))


@pytest.mark.parametrize(
    ("shards", "hops"), [(1, 1), (4096, 1), (4097, 2), (10**7, 2), (10**9, 3)]
)
def test_keys_route_to_same_shard_from_any_source_with_bounded_fan_out(shards, hops):
    router = ButterflyRouter.reaching(shards)
    assert router.hops == hops
    assert shards <= router.shards <= 2 * shards

    keys = np.sort(np.random.default_rng(0).integers(0, 2**64, 50_000, np.uint64))
    final_shards = []
    for source in (0, 12_345, 2**62 + 1):
        current_shards = np.full(len(keys), source)
        for hop in range(1, hops + 1):
            next_shards = router.stops(keys, current_shards, hop)
            edges = set(zip(current_shards.tolist(), next_shards.tolist(), strict=True))
            assert (
                max(Counter(sender for sender, _ in edges).values()) <= counting.FAN_OUT
            )
            current_shards = next_shards
        final_shards.append(current_shards.tolist())
    assert (
        final_shards[0] == final_shards[1] == final_shards[2] == sorted(final_shards[0])
    )
    assert 0 <= final_shards[0][0] < final_shards[0][-1] < router.shards
