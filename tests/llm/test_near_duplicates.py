"""Test the Jaccard join and MinHash against a brute-force all-pairs comparison."""

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    brute_force_components,
    generate_text,
    get_shingles,
    make_dirty_docs,
)
from tests.support.comparing import collect_sorted_rows
from tumbleturn.llm import counting, overlap
from tumbleturn.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tumbleturn.llm.minhash import (
    MinHashConfig,
    fingerprint,
    estimate_jaccard,
    near_duplicate_groups,
)
from tumbleturn.llm.overlap import SimilarityConfig
from tumbleturn.operators.frames import literal_table

LONG_TEXT_WORDS = generate_text(1, 400).split()
TEXTS = {
    **EDGE_CASE_TEXTS,
    # A chain where only neighbours are similar, plus pairs just above and below the thresholds.
    **{
        step: " ".join(LONG_TEXT_WORDS[4 * step : 4 * step + 100]) for step in range(20)
    },
    **{100 + size: generate_text(2, size) for size in (91, 92, 102, 83, 84, 104, 114)},
    # Near-duplicates, exact duplicates, and distinct texts that share a passage.
    **{
        300 + n: replace_words(generate_text(3, 150), 40 + 10 * (n % 12), f"m{n % 25}")
        for n in range(40)
    },
    **{400 + n: generate_text(4, 60) for n in range(30)},
    **{
        500 + n: f"{generate_text(500 + n, n)} {generate_text(4, 60)}"
        for n in range(30)
    },
}


@pytest.fixture(params=["whole", "tiled"])
def any_block_size(request, monkeypatch):
    if request.param == "tiled":
        monkeypatch.setattr(overlap, "BLOCK_DOCUMENTS", 4)
        monkeypatch.setattr(counting, "BLOCK_BYTES", 5000)


@pytest.mark.usefixtures("any_block_size")
def test_jaccard_join_finds_all_similar_pairs(spark):
    docs = make_dirty_docs(documents(spark, TEXTS), repeat=[3, 400])
    assert collect_sorted_rows(
        jaccard_join(docs, SimilarityConfig(3, 0.9))
    ) == brute_force_components(TEXTS, 3, 90)


def test_large_dense_cluster_skips_tiling(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK_DOCUMENTS", 4)
    monkeypatch.setattr(overlap, "_tile_links", None)
    texts = {n: f"{generate_text(1, 100)} page{n % 50}" for n in range(60)}
    assert collect_sorted_rows(
        jaccard_join(documents(spark, texts))
    ) == brute_force_components(texts, 5, 80)


def test_deduplication_keeps_one_full_row_per_group(spark):
    docs = make_dirty_docs(documents(spark, TEXTS), repeat=[0, 401])
    canonical_ids = {
        group_id for _, _, group_id, _ in brute_force_components(TEXTS, 5, 80)
    }
    expected = docs.filter(docs.doc_id.isin(canonical_ids)).distinct()
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        expected
    )


def test_minhash_lsh_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(overlap, "BLOCK_DOCUMENTS", 16)
    actual = near_duplicate_groups(make_dirty_docs(documents(spark, TEXTS), repeat=[3]))
    assert collect_sorted_rows(actual) == [
        (row[0], row[2]) for row in brute_force_components(TEXTS, 5, 80)
    ]


def test_minhash_estimate_approximates_jaccard_similarity(spark):
    text = generate_text(1, 500)
    others = [
        text.upper(),
        replace_words(text, 100),
        replace_words(text, 20),
        replace_words(text, 8),
        generate_text(2, 500),
        "",
    ]
    pairs = [(text, other) for other in others] + [(None, " ")]
    pairs_df = literal_table(
        spark, [(n, *p) for n, p in enumerate(pairs)], "n int, a string, b string"
    )
    signatures_df = pairs_df.select(
        "n", fingerprint("a").alias("a"), fingerprint("b").alias("b")
    )
    *estimates, blank_estimate = (
        row[1]
        for row in collect_sorted_rows(
            signatures_df.select("n", estimate_jaccard("a", "b"))
        )
    )

    base_shingles = get_shingles(text, 5)
    other_shingles = [get_shingles(other, 5) for other in others]
    expected = [
        len(base_shingles & shingles) / len(base_shingles | shingles)
        for shingles in other_shingles
    ]
    assert estimates == pytest.approx(expected, abs=0.12)
    assert (estimates[0], estimates[-1], blank_estimate) == (1, 0, 1)


@pytest.mark.parametrize(
    "build", [lambda: SimilarityConfig(threshold=0), lambda: MinHashConfig(band_rows=4)]
)
def test_rejects_invalid_config(build):
    with pytest.raises(ValueError):
        build()
