"""Tests for exact substring deduplication, checked against brute-force sliding window counts."""

import random
from collections import Counter
from itertools import groupby

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    make_dirty_docs,
)
from tests.support.comparing import collect_sorted_rows
from tumbleturn.llm import corpus, counting, suffix_dedup
from tumbleturn.llm.suffix_dedup import remove_repeats


def brute_force_deduplicate(texts, length):
    encoded = {doc_id: (text or "").encode() for doc_id, text in sorted(texts.items())}
    counts = Counter(
        data[start : start + length]
        for data in encoded.values()
        for start in range(len(data) - length + 1)
    )
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"\1" * length
        spans = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        yield doc_id, len(data), [run[0] for run in spans], [
            run[-1] + 1 for run in spans
        ], deduplicated


def test_removes_exactly_the_duplicate_bytes(spark):
    passage = generate_text(1, 200)
    text_to_split = generate_text(2, 80)
    texts = EDGE_CASE_TEXTS | {
        1: f"<{passage[:200]}>",
        2: f"[{passage[:200]}]{passage[300:499]}|",
        3: f"({passage[300:499]})",
        4: generate_text(4, 90, "cc"),
        5: generate_text(4, 90, "cc"),
        6: replace_words(generate_text(4, 90, "cc"), 40),
        7: f"{generate_text(7, 50)} again: {generate_text(7, 50)}",
        8: "ab" * 101,
        9: "cd" * 100,
        10: text_to_split[:150],
        11: text_to_split[150:300],
        12: text_to_split,
        13: f"é{generate_text(13, 50)}é",
        14: f"ɩ{generate_text(13, 50)}è",
        15: "short copy",
        16: "short copy",
    }
    result_df = remove_repeats(make_dirty_docs(documents(spark, texts), repeat=[3, 7]))
    assert collect_sorted_rows(result_df) == list(brute_force_deduplicate(texts, 200))


@pytest.mark.parametrize("length", [9, 16])
def test_skewed_anchors_and_many_shards_do_not_change_result(
    spark, monkeypatch, length
):
    monkeypatch.setattr(suffix_dedup, "ANCHOR_FRAGMENTS", 5)
    monkeypatch.setattr(suffix_dedup, "SHARD_SUFFIXES", 500)
    monkeypatch.setattr(suffix_dedup, "BATCH_SUFFIXES", 40)
    monkeypatch.setattr(counting, "BLOCK_BYTES", 1000)
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    rng = random.Random(length)
    alphabet = "a\0" if length > 10 else "abc"
    texts = {n: "".join(rng.choices(alphabet, k=rng.randrange(150))) for n in range(80)}
    result_df = remove_repeats(documents(spark, texts), length)
    assert collect_sorted_rows(result_df) == list(
        brute_force_deduplicate(texts, length)
    )
