"""Tests for each corpus pipeline stage, and for every job on empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from tests.llm.corpora import documents, replace_words, generate_text, make_dirty_docs
from tests.support.comparing import collect_sorted_rows
from tumbleturn.cli import get_module_commands
from tumbleturn.llm import queries
from tumbleturn.operators.frames import literal_table
from tumbleturn.scratch import materialise

ITEM = generate_text(999, 30)
CLEAN = [
    (n, generate_text(n, 200), "aa", "small" if n < 10 else "hot") for n in range(60)
]
ROWS = [
    *CLEAN,
    (60, generate_text(60, 2100), None, None),
    (100, None, "aa", "small"),
    (101, "1 2 3", "aa", "small"),
    (102, "", None, None),
    (200, generate_text(1, 200), "aa", "small"),
    (201, replace_words(generate_text(2, 200), 100), "aa", "small"),
    (300, f"{generate_text(300, 50)} {ITEM}", "aa", "small"),
]


def write_tables(spark, tables_dir, docs):
    docs.write.parquet(f"{tables_dir}/documents.parquet")
    benchmark_df = literal_table(spark, [(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


def test_each_stage_filters_expected_rows_without_modifying_any(spark, tmp_path):
    docs = make_dirty_docs(documents(spark, ROWS), repeat=[3])
    tables_dir = write_tables(spark, tmp_path, docs)
    input_rows = set(collect_sorted_rows(docs))
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, tables_dir))
        assert set(collect_sorted_rows(docs)) <= input_rows
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )

    identified, deduplicated, decontaminated, mixed = ids_by_stage
    assert identified == sorted([*range(61), 3, 200, 201, 300])
    assert deduplicated == [*range(61), 300]
    assert decontaminated == list(range(61))
    assert {*range(10), 60} < set(mixed)
    assert (
        len(set(mixed))
        == len(mixed)
        == 1 + round((0.8 * (60 * 201 + 2101) - 2101) / 201)
    )
    assert [
        row[0] for row in collect_sorted_rows(corpus_pipeline.run(spark, tables_dir))
    ] == mixed


@pytest.mark.parametrize(
    ("sizes", "kept"),
    [
        ([30], [30]),
        ([20, 20], [20, 20]),
        ([40, 50], [40, 44]),
        ([1, 19, 80], [1, 19, 60]),
    ],
)
def test_mix_downsamples_no_more_than_needed_to_balance_sources(spark, sizes, kept):
    sources = [f"s{i}" for i, size in enumerate(sizes) for _ in range(size)]
    docs = documents(
        spark,
        [(n, generate_text(n, 9), "aa", source) for n, source in enumerate(sources)],
    )
    counts_df = corpus_pipeline.mix(spark, docs, "").groupBy("source").count()
    assert [count for _, count in collect_sorted_rows(counts_df)] == kept


JOBS = [corpus_pipeline.run, *get_module_commands(queries).values()]


@pytest.fixture(scope="module")
def results_without_rows(spark, tmp_path_factory):
    """Run the jobs on empty input concurrently, since query planning dominates their runtime."""
    tables_dir = write_tables(
        spark, tmp_path_factory.mktemp("empty"), documents(spark, {})
    )

    def run_job(job):
        return job(spark.newSession(), tables_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_job, job) for job in JOBS}


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_result(results_without_rows, job):
    result = results_without_rows[job].result()
    assert (result.num_rows, result.column_names[0]) == (0, "doc_id")
