"""Test benchmark decontamination. All questions and the people in them are fictional."""

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, make_dirty_docs
from tests.support.comparing import collect_sorted_rows
from tumbleturn.llm import corpus, decontamination
from tumbleturn.llm.decontamination import benchmark_matches, drop_contaminated
from tumbleturn.operators.frames import literal_table
from tumbleturn.scratch import materialise

QUESTION = (
    "{a} swims {n} {unit} every morning, and {b} swims {m} {unit} more than {a}. If {p} keeps to "
    "{n} {unit}, how much further will {b} have swum than {a} after the whole season?"
)
ORIGINAL = QUESTION.format(a="Nora", b="Theo", n=400, m=50, unit="meters", p="she")
REWRITTEN = QUESTION.format(
    a="Ravi", b="Mary Ann", n="1,250.5", m="two", unit="miles", p="he"
)
INCONSISTENT_REWRITE = (
    "Ann swims 1 mile every morning, and Bo swims 2 feet more than Cy. If he keeps to "
    "3 yards, how much further will Di have swum than Ed after the whole season?"
)
PLAIN = generate_text(50, 40, "bb") + " straße"
ITEMS = [
    (1, ORIGINAL),
    (1, ORIGINAL),
    (2, PLAIN),
    (3, "what is the longest stroke called"),
]
UNUSABLE_ITEMS = [
    (4, None),
    (5, ""),
    (6, "two words"),
    (7, " ".join("123456789" * 3)),
    (None, "?"),
]

TEXTS = EDGE_CASE_TEXTS | {
    1: f"{generate_text(1, 10)}\n{ORIGINAL}\n{generate_text(2, 10)}",
    2: ORIGINAL.upper(),
    3: ORIGINAL.lower().replace(",", " ;"),
    4: f"{REWRITTEN} {generate_text(4, 30)}",
    5: INCONSISTENT_REWRITE,
    6: f"{PLAIN.upper()} {PLAIN}",
    7: f"{generate_text(7, 20)} {' '.join(PLAIN.split()[5:20])}",
    8: f"{generate_text(8, 20)} {' '.join(PLAIN.split()[5:15])}",
    9: "So, what is the longest stroke called?",
    10: " ".join("987654321" * 9),
}
CONTAMINATED_IDS = {1, 2, 3, 4, 6, 7, 9}


@pytest.fixture(scope="module")
def benchmark(spark):
    return literal_table(spark, ITEMS + UNUSABLE_ITEMS, "item_id long, text string")


def test_matches_items_ignoring_case_and_with_consistent_substitutions(
    spark, benchmark, monkeypatch
):
    plans = []

    def materialise_spy(df):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return materialise(df)

    monkeypatch.setattr(decontamination, "materialise", materialise_spy)
    matches = benchmark_matches(
        make_dirty_docs(documents(spark, TEXTS), repeat=[1]), benchmark
    )
    assert collect_sorted_rows(matches, "doc_id", "item_id", "verdict") == [
        (1, 1, "verbatim"),
        (2, 1, "verbatim"),
        (3, 1, "verbatim"),
        (4, 1, "reparameterised"),
        (5, 1, "inconsistent"),
        (6, 2, "verbatim"),
        (6, 2, "verbatim"),
        (7, 2, "verbatim"),
        (9, 3, "verbatim"),
    ]
    full_match = (10, 10 + len(ORIGINAL.split()), 1.0)
    assert collect_sorted_rows(
        matches.where("doc_id = 1"), "start", "end", "coverage"
    ) == [full_match]
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Pandas", "Arrow")
    )


def test_preserves_clean_rows_with_broadcast_disabled(spark, benchmark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    docs = make_dirty_docs(documents(spark, TEXTS), repeat=[1, 8])
    expected = docs.where(~docs.doc_id.isin(CONTAMINATED_IDS))
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark)
    ) == collect_sorted_rows(expected)


def test_slot_heavy_items_match_on_literal_values(spark):
    items = [
        "What is the mean of 12, 15, 18, 22, 27, 31, 35, 40, 44, 48?",
        "3 kg, 40 g, 2 tons, 17 pounds, 5 ounces, 60 grams, 9 mg",
        "Nora 12, Theo 15, Ravi 18, Ann 22, Bo 27",
        "Compute 1 plus 2 plus 1 plus 3 plus 1 plus 4 plus 1 plus 5",
    ]
    texts = {
        n: f"{generate_text(n, 10)} {item} {generate_text(-n, 10)}"
        for n, item in enumerate(items)
    }
    texts |= {10 + n: item.upper() for n, item in enumerate(items)}
    texts |= {20: " ".join(map(str, range(99))), 21: "Cy 1, Di 2, Ed 3, Flo 4, Gus 5"}
    questions = literal_table(
        spark, list(enumerate(items)), "item_id long, text string"
    )
    matches = benchmark_matches(documents(spark, texts), questions)
    assert collect_sorted_rows(matches, "doc_id", "item_id", "coverage", "verdict") == [
        (doc_id, doc_id % 10, 1.0, "verbatim") for doc_id in texts if doc_id < 20
    ]


def test_empty_benchmark_returns_no_matches(spark, benchmark):
    assert benchmark_matches(
        documents(spark, {1: ORIGINAL}), benchmark.limit(0)
    ).isEmpty()


def test_short_boilerplate_generates_no_candidates_but_counts_toward_matches(
    spark, monkeypatch
):
    short_prefix = "which of the following is the best answer to"
    long_prefix = generate_text(60, 13, "bb")
    suffixes = [generate_text(100 + n, 20, "cc").split() for n in range(40)]
    items = [
        (n, " ".join([short_prefix if n < 20 else long_prefix, *words]))
        for n, words in enumerate(suffixes)
    ]
    texts = {
        n: f"{generate_text(n, 9)} {short_prefix} {generate_text(-n, 9)}"
        for n in range(10, 40)
    }
    texts |= {
        1: " ".join([short_prefix, *suffixes[3][:4]]),
        2: " ".join([short_prefix, *suffixes[3][:3]]),
        3: long_prefix,
    }
    original_matching_windows = decontamination._matching_windows
    candidate_ids = set()

    def matching_windows_spy(*args):
        windows = materialise(original_matching_windows(*args))
        candidate_ids.update(
            doc_id for (doc_id,) in collect_sorted_rows(windows, "doc_id")
        )
        return windows

    monkeypatch.setattr(decontamination, "_matching_windows", matching_windows_spy)
    questions = literal_table(spark, items, "item_id long, text string")
    matches = benchmark_matches(documents(spark, texts), questions)
    assert collect_sorted_rows(matches, "doc_id", "item_id", "start", "end") == [
        (1, 3, 0, 13),
        *((3, n, 0, 13) for n in range(20, 40)),
    ]
    assert candidate_ids == {1, 2, 3}
