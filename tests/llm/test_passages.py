"""Tests for fuzzy passage deduplication, using edited passages embedded in synthetic text."""

from itertools import product
from operator import eq

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    make_dirty_docs,
)
from tests.support.comparing import collect_sorted_rows
from tumbleturn.llm import passages as searching
from tumbleturn.llm.passages import (
    PassageSearchConfig,
    remove_passages,
    repeated_passages,
)

PASSAGE = generate_text(1, 300)
WORDS = PASSAGE.split()


def embed_passage(seed, passage):
    return f"{generate_text(seed, 140, 'bb')} <{seed} {passage} {seed}> {generate_text(-seed - 1000, 29, 'cc')}"


def replaced(text, positions, prefix="x"):
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split())
    )


TEXTS = {
    **EDGE_CASE_TEXTS,
    1: embed_passage(1, PASSAGE),
    2: embed_passage(2, PASSAGE.upper()),
    3: embed_passage(3, replace_words(PASSAGE, 12)),
    4: embed_passage(
        4, " ".join([*WORDS[:100], "two", "more", *WORDS[100:200], *WORDS[208:]])
    ),
    5: embed_passage(5, " ".join(WORDS[20:70])),
    6: embed_passage(6, " ".join(WORDS[20:69])),
    7: embed_passage(7, " ".join([*WORDS[200:], *WORDS[:100]])),
    8: embed_passage(8, f"{generate_text(80, 60)} | {generate_text(80, 60)}"),
    9: generate_text(90, 55),
    10: generate_text(90, 55),
    11: embed_passage(
        11, " ".join([*WORDS[:100], generate_text(110, 40, "bb"), *WORDS[140:]])
    ),
    12: "ha " * 400,
    13: embed_passage(
        13, " ".join(word for word in generate_text(130, 8).split() for _ in range(17))
    ),
    14: embed_passage(14, generate_text(140, 50)),
    15: embed_passage(15, replaced(generate_text(140, 50), range(4, 45, 5))),
    **{
        20 + n: " ".join(generate_text(20, 50).split()[4 * n : 4 * n + 14])
        for n in range(10)
    },
    30: embed_passage(30, generate_text(20, 50)),
    31: embed_passage(31, generate_text(20, 50)),
    **{100 + n: embed_passage(100 + n, generate_text(100, 70)) for n in range(60)},
}


@pytest.fixture(scope="module")
def docs(spark):
    return make_dirty_docs(documents(spark, TEXTS), repeat=[1, 2])


@pytest.fixture(scope="module")
def passages(docs):
    return repeated_passages(docs)


@pytest.mark.parametrize(
    ("doc_id", "expected"),
    [
        pytest.param(1, [], id="first occurrence"),
        pytest.param(2, [(1, 141, 441, 141, 441, 1)], id="other case"),
        pytest.param(3, [(1, 141, 441, 141, 441, 275 / 300)], id="replaced words"),
        pytest.param(
            4, [(1, 141, 435, 141, 441, 292 / 300)], id="added and dropped words"
        ),
        pytest.param(5, [(1, 141, 191, 161, 211, 1)], id="just long enough"),
        pytest.param(6, [], id="too short"),
        pytest.param(
            7, [(1, 141, 241, 341, 441, 1), (1, 241, 341, 141, 241, 1)], id="swapped"
        ),
        pytest.param(8, [(8, 202, 262, 141, 201, 1)], id="same document"),
        pytest.param(10, [(9, 0, 55, 0, 55, 1)], id="whole copy"),
        pytest.param(
            11,
            [(1, 141, 241, 141, 241, 1), (1, 281, 441, 281, 441, 1)],
            id="new middle",
        ),
        pytest.param(13, [], id="a stutter does not align a text with itself"),
        pytest.param(
            15, [(14, 141, 191, 141, 191, 41 / 50)], id="a single common seed"
        ),
        pytest.param(
            31, [(30, 141, 191, 141, 191, 1)], id="all seeds seen elsewhere before"
        ),
    ],
)
def test_aligns_passage_with_first_occurrence(passages, doc_id, expected):
    assert (
        collect_sorted_rows(passages.filter(passages.doc_id == doc_id).drop("doc_id"))
        == expected
    )


def test_finds_short_passages_with_frequent_edits(spark):
    texts, expected = {}, []
    for n, (num_words, edit_interval) in enumerate(
        product(range(50, 81), range(6, 10))
    ):
        passage = generate_text(2000 + n, num_words)
        texts |= {2 * n: passage, 2 * n + 1: replace_words(passage, edit_interval)}
        last_edit = range(edit_interval // 2, num_words, edit_interval)[-1]
        end = num_words if num_words - last_edit > 3 else last_edit
        if end >= 50:
            expected.append((2 * n + 1, 2 * n, 0, end))
    result_df = repeated_passages(documents(spark, texts))
    assert (
        collect_sorted_rows(result_df, "doc_id", "source_id", "start", "end")
        == expected
    )


def brute_force_repeated_words(texts, doc_id):
    """Return (doc_id, position) for each word in a 50-word window that matches an earlier document.

    Two windows match if at least 40 positions are equal, including the first and last three.
    """

    def sliding_windows(text):
        words = text.split()
        return [words[start : start + 50] for start in range(len(words) - 49)]

    earlier_windows = [
        window
        for other_id in texts
        if other_id < doc_id
        for window in sliding_windows(texts[other_id])
    ]
    return {
        (doc_id, position)
        for start, window in enumerate(sliding_windows(texts[doc_id]))
        for source in earlier_windows
        if window[:3] == source[:3]
        and window[-3:] == source[-3:]
        and sum(map(eq, window, source)) >= 40
        for position in range(start, start + 50)
    }


def test_finds_edited_copy_regardless_of_fragment_frequency(spark):
    texts, edits = [], [[25], range(3, 50, 6), range(4, 45, 8)]
    for n, (num_copies, edit_positions) in enumerate(product([1, 20], edits)):
        passage = generate_text(3000 + n, 50)
        fragments = [
            " ".join(passage.split()[i : i + 14]) for i in range(0, 40, 4)
        ] * num_copies
        texts += [f"{fragment} #{i}" for i, fragment in enumerate(fragments)]
        texts += [
            embed_passage(4000 + n, passage),
            embed_passage(5000 + n, replaced(passage, edit_positions)),
        ]
    texts = dict(enumerate(texts))
    matches = collect_sorted_rows(repeated_passages(documents(spark, texts)))
    assert [doc_id - source_id for doc_id, source_id, *_ in matches] == [1] * 6
    matched_positions = {
        (doc_id, i) for doc_id, _, start, end, *_ in matches for i in range(start, end)
    }
    assert matched_positions == set().union(
        *(brute_force_repeated_words(texts, doc_id) for doc_id in texts)
    )


def test_finds_runs_of_common_repeated_words_from_their_boundaries(spark):
    texts = {n: f"{word} " * 21 for n, word in enumerate(["ha", "ho", "hi"])}
    texts |= {
        10: "ha " * 25 + "one " + "ho " * 25,
        11: "ha " * 25 + "two " + "ho " * 25,
    }
    texts |= {12: "hi " * 50, 13: "hi " * 25 + "three " + "hi " * 24}
    result_df = repeated_passages(documents(spark, texts))
    assert collect_sorted_rows(result_df, "doc_id", "source_id", "start", "end") == [
        (11, 10, 0, 51),
        (13, 12, 0, 50),
    ]


def test_common_passage_yields_one_row_per_copy_not_per_pair(passages):
    pairs = collect_sorted_rows(
        passages.filter("doc_id BETWEEN 100 AND 199"), "doc_id", "source_id"
    )
    assert pairs == [(doc_id, 100) for doc_id in range(101, 160)]


def test_remove_passages_preserves_other_text(docs, passages):
    cleaned_texts = dict(
        collect_sorted_rows(remove_passages(docs, passages), "doc_id", "text")
    )
    assert cleaned_texts.keys() == TEXTS.keys()
    assert all(
        cleaned_texts[doc_id] == (TEXTS[doc_id] or "")
        for doc_id in [*EDGE_CASE_TEXTS, 1, 6, 9, 100]
    )
    assert cleaned_texts[3] == embed_passage(3, "").replace("  ", " ")
    assert cleaned_texts[11] == embed_passage(11, generate_text(110, 40, "bb"))
    assert cleaned_texts[10] == ""
    assert 0 < len(cleaned_texts[12].split()) < 50


def test_rejects_min_words_too_small_for_seeds():
    with pytest.raises(ValueError, match="seeds"):
        PassageSearchConfig(min_words=10)


def test_skips_fetching_words_for_match_that_cannot_be_extended(spark, monkeypatch):
    fetched_pairs = set()
    original_with_pages = searching._with_pages

    def spy_with_pages(chains, docs):
        fetched_pairs.update(collect_sorted_rows(chains, "doc_id", "source_id"))
        return original_with_pages(chains, docs)

    monkeypatch.setattr(searching, "_with_pages", spy_with_pages)
    phrase = generate_text(60, 12)
    passage = generate_text(61, 50)
    snippets = [
        phrase,
        replaced(phrase, [7]),
        passage,
        replaced(passage, range(4, 45, 5)),
    ]
    filler = [" ".join(f"w{n}-{i}" for i in range(490)) for n in range(8)]
    texts = {
        n: f"{filler[n]} {snippet} {filler[4 + n]}"
        for n, snippet in enumerate(snippets)
    }
    result_df = repeated_passages(documents(spark, texts))
    assert collect_sorted_rows(result_df, "doc_id", "source_id", "start", "end") == [
        (3, 2, 490, 540)
    ]
    assert fetched_pairs == {(3, 2)}


def test_batching_frequent_seeds_does_not_change_passages(spark, monkeypatch):
    monkeypatch.setattr(searching, "RARE_OCCURRENCES", 1)
    monkeypatch.setattr(searching, "LOT_PAIRS", 0.5)
    texts = []
    for n in range(4):
        passage = generate_text(3000 + n, 50)
        texts += [" ".join(passage.split()[i : i + 14]) for i in range(0, 40, 4)]
        texts += [
            embed_passage(4000 + n, passage),
            embed_passage(5000 + n, replaced(passage, [25])),
        ]
    result_df = repeated_passages(documents(spark, dict(enumerate(texts))))
    expected = [(12 * n + 11, 12 * n + 10, 141, 191) for n in range(4)]
    assert (
        collect_sorted_rows(result_df, "doc_id", "source_id", "start", "end")
        == expected
    )


def test_matches_common_footer_only_between_docs_with_other_overlap(spark, monkeypatch):
    compared_pairs = set()
    original_chained = searching._chained

    def spy_chained(matches, config):
        pairs_df = matches.selectExpr(
            "place.doc_id", "source.doc_id AS source_id"
        ).distinct()
        compared_pairs.update(
            collect_sorted_rows(pairs_df.filter("doc_id <> source_id"))
        )
        return original_chained(matches, config)

    monkeypatch.setattr(searching, "_chained", spy_chained)
    footer = generate_text(70, 14)
    texts = {n: f"w{n} " * 40 + footer for n in range(60)}
    texts |= {-1: "w7 " * 6, 60: "w7 " * 40 + "and " + footer}
    result_df = repeated_passages(documents(spark, texts))
    assert collect_sorted_rows(result_df, "doc_id", "source_id", "start", "end") == [
        (60, 7, 0, 55)
    ]
    assert compared_pairs == {(60, 7)}


def test_frequent_seed_passage_extends_across_gap_to_common_footer(spark):
    footer = generate_text(70, 14)
    passage = generate_text(71, 80)
    texts = {n: f"<{n} {footer}" for n in range(200)}
    texts |= {n: f"<{n} {passage}" for n in range(200, 220)}
    texts |= {
        220: f"<220 {passage} {footer}",
        221: f"<221 {passage} {generate_text(72, 3, 'bb')} {footer}",
    }
    result_df = repeated_passages(documents(spark, texts)).filter("doc_id = 221")
    assert collect_sorted_rows(result_df, "source_id", "start", "end") == [
        (200, 1, 81),
        (220, 1, 98),
    ]


def form(doc_id, first_value, second_value):
    """Fill two slots in a shared three-line, 39-word template and append a unique suffix."""
    lines = [generate_text(73 + i, 13) for i in range(3)]
    return f"{lines[0]} {first_value} {lines[1]} {second_value} {lines[2]} {doc_id}> {generate_text(7000 + doc_id, 20, 'bb')}"


def test_shared_boilerplate_does_not_cause_all_pairs_join(spark, monkeypatch):
    pair_counts = []
    original_tiled_join = searching.tiled_join

    def spy_tiled_join(*args):
        joined_df = original_tiled_join(*args)
        pair_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr(searching, "tiled_join", spy_tiled_join)
    texts = {n: form(n, f"a{n}", f"b{n}") for n in range(120)}
    # Documents 70 and 110 share only boilerplate seeds, and neither holds their first occurrence.
    prefix = generate_text(76, 12, "cc")
    texts |= {
        70: f"{prefix} {texts[70]}",
        110: f"{replaced(prefix, [3, 7, 11])} {texts[110]}",
    }
    result_df = repeated_passages(documents(spark, texts))
    assert collect_sorted_rows(result_df, "doc_id", "source_id", "start", "end") == [
        (110, 70, 0, 53)
    ]
    assert sum(pair_counts) < len(texts)
