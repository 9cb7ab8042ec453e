"""Exact substring deduplication: remove every long repeated substring using suffix arrays.

A window is the first ``length`` bytes of a suffix. A global suffix index would not fit on one
machine, so suffixes are sharded by content. A window's anchor is its minimiser: the minimum hash of
its half-length substrings. Equal windows have equal anchors, and adjacent windows usually share
one, so a run of them is shuffled as a single text fragment. Fragments with a unique anchor cannot
match and are filtered out before the shuffle. Each shard indexes its suffixes in batches with a
:class:`~tumbleturn.llm.suffix_arrays.SuffixArrayFamily`. Hashes only select and partition
candidates; matches are confirmed by comparing bytes.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tumbleturn.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    find_minimisers,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    runs,
)
from tumbleturn.llm.corpus import (
    ExactDuplicateGroups,
    left_join_findings,
    deduplicate_by_doc_id,
    select_texts,
    semi_join_ids,
)
from tumbleturn.llm.counting import Block, CountedBlocks, KeyCounts, KeyOccurrences
from tumbleturn.llm.suffix_arrays import SuffixArrayFamily
from tumbleturn.llm.tasks import stored_result
from tumbleturn.llm.words import text_bytes
from tumbleturn.scratch import materialise

SHARD_SUFFIXES = 300_000
BATCH_SUFFIXES = 50_000
# An anchor with more fragments than this is a hot key, so its windows are salted across shards.
ANCHOR_FRAGMENTS = 512

_WINDOWS_PER_CHUNK = 1 << 15


@stored_result
def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """Find the spans covered by ``length``-byte substrings that occur more than once.

    Returns one row per affected document, with the ``starts`` and ``ends`` of its maximal half-open
    spans as UTF-8 byte offsets. All occurrences count, even overlapping ones in the same document.
    Substrings never cross document boundaries, so texts shorter than ``length`` have no spans.
    """
    if length < 2:
        raise ValueError("A repeat must be 2 bytes or longer")
    groups = ExactDuplicateGroups(
        deduplicate_by_doc_id(select_texts(docs)).filter(
            F.octet_length("text") >= length
        )
    )
    candidates = _find_candidate_runs(groups.originals, length)
    unique_runs = _find_unique_windows(groups.originals, candidates, length).groupBy(
        "doc_id"
    )
    unique_runs = unique_runs.agg(
        F.collect_list(F.struct("start", "end")).alias("cleared")
    )

    # Unique runs lie within candidate runs, so zipping the sorted bounds gives their difference.
    matched_runs_sql = """filter(
        zip_with(
            sort_array(concat(runs.start, coalesce(cleared.end, array()))),
            sort_array(concat(runs.end, coalesce(cleared.start, array()))),
            (start, end) -> struct(start, end)),
        run -> run.start < run.end)"""
    duplicates = groups.members.filter("copies > 1")
    partial_spans = (
        candidates.join(duplicates, "doc_id", "left_anti")
        .join(unique_runs, "doc_id", "left")
        .selectExpr("doc_id", f"{matched_runs_sql} AS runs")
        .selectExpr(
            "doc_id",
            "runs.start",
            f"transform(runs.end, at -> at + {length - 1}) AS end",
        )
        .selectExpr(
            "doc_id",
            "filter(start, (at, n) -> n = 0 OR at > get(end, n - 1)) AS starts",
            "filter(end, (at, n) -> n = size(end) - 1 OR at < get(start, n + 1)) AS ends",
        )
    )
    full_spans = duplicates.selectExpr(
        "doc_id", "array(0L) AS starts", "array(n_bytes) AS ends"
    )
    return materialise(partial_spans).filter("size(starts) > 0").union(full_spans)


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Return each document's ``n_bytes``, :func:`repeated_spans` and remaining bytes (``kept``).

    ``kept`` is binary because a span may start or end inside a multi-byte character.
    """
    docs = deduplicate_by_doc_id(select_texts(docs))
    kept_segments_sql = """zip_with(
        concat(array(0L), ends), concat(starts, array(n_bytes)),
        (start, end) -> string(substring(bytes, int(start) + 1, int(end - start))))"""
    return (
        left_join_findings(
            docs.selectExpr("doc_id", "binary(text) AS bytes"),
            repeated_spans(docs, length),
        )
        .selectExpr(
            "doc_id",
            "bytes",
            "bigint(length(bytes)) AS n_bytes",
            "coalesce(starts, array()) AS starts",
            "coalesce(ends, array()) AS ends",
        )
        .withColumn("kept", F.expr(f"binary(array_join({kept_segments_sql}, ''))"))
        .drop("bytes")
    )


@stored_result
def _find_candidate_runs(docs: DataFrame, length: int) -> DataFrame:
    """Find each document's ``runs`` of windows whose anchor occurs more than once."""
    blocks = CountedBlocks(
        docs,
        partial(_anchor_runs, length),
        lambda block: [KeyOccurrences(block["anchors"].view(np.uint64))],
    )
    run_schema = "struct<start: long, end: long, anchor: long, occurrences: long>"
    return blocks.map(_repeated_runs, f"doc_id long, runs array<{run_schema}>")


def _find_unique_windows(
    docs: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Find the ``[start, end)`` runs of candidate windows that occur only once."""

    def search(fragments: pa.Table) -> pa.Table:
        return _search_shard(length, BATCH_SUFFIXES, fragments)

    window_count = F.expr(
        "aggregate(runs, 0L, (total, run) -> total + run.end - run.start)"
    )
    n_shards = (candidates.agg(F.sum(window_count)).first()[0] or 0) // SHARD_SUFFIXES
    n_shards += docs.sparkSession.sparkContext.defaultParallelism

    substring_sql = (
        f"substring(bytes, int(run.start) + 1, int(run.end - run.start) + {length - 1})"
    )
    fragments_sql = f"""inline(transform(
        runs, run -> struct(run.start, run.anchor, run.occurrences, {substring_sql} AS fragment)))"""
    candidate_docs = semi_join_ids(docs, candidates).selectExpr(
        "doc_id", "binary(text) AS bytes"
    )
    fragments = (
        candidate_docs.join(candidates, "doc_id")
        .selectExpr("doc_id", fragments_sql)
        .groupBy("fragment")
        .agg(
            (F.count("*") == 1).alias("single"),
            F.pmod(F.min("anchor"), n_shards).alias("home"),
            F.ceil(F.min("occurrences") / ANCHOR_FRAGMENTS).alias("spread"),
            *(F.min(name).alias(name) for name in ("doc_id", "start")),
        )
    )
    n_windows_sql = f"length(fragment) - {length - 1}"
    window_shards_sql = f"""if(spread = 1, array_repeat(home, {n_windows_sql}), transform(
        sequence(1, {n_windows_sql}),
        at -> (home + pmod(xxhash64(substring(fragment, at, {length})), spread)) % {n_shards}))"""
    return (
        fragments.withColumn("shards", F.expr(window_shards_sql))
        .withColumn("shard", F.explode(F.array_distinct("shards")))
        .withColumn("owned", F.expr("transform(shards, each -> each = shard)"))
        .select("shard", "fragment", "owned", "single", "doc_id", "start")
        .groupBy("shard")
        .applyInArrow(search, "doc_id long, start long, end long")
    )


def _search_shard(length: int, batch_size: int, fragments: pa.Table) -> pa.Table:
    data, offsets = text_bytes(fragments["fragment"].combine_chunks())
    n_windows = np.diff(offsets) - length + 1
    in_shard = (
        fragments["owned"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    )
    suffixes = ranges(offsets[:-1], n_windows)[in_shard]
    fragment_idx = lengths_to_parent_indices(n_windows)[in_shard]

    index = SuffixArrayFamily(data, length)
    for batch_start in range(0, len(suffixes), batch_size):
        index.add(suffixes[batch_start : batch_start + batch_size])

    is_unique = ~index.matched[suffixes] & fragments["single"].to_numpy()[fragment_idx]
    suffixes = suffixes[is_unique]
    fragment_idx = fragment_idx[is_unique]
    first, count = runs(suffixes - np.arange(len(suffixes)))
    fragment_idx = fragment_idx[first]
    start = (
        fragments["start"].to_numpy()[fragment_idx]
        + suffixes[first]
        - offsets[fragment_idx]
    )
    return pa.table(
        {
            "doc_id": fragments["doc_id"].take(fragment_idx),
            "start": start,
            "end": start + count,
        }
    )


def _anchor_runs(length: int, batch: pa.RecordBatch) -> Block:
    """Split each text's windows into runs that share an anchor position."""
    data, offsets = text_bytes(batch["text"])
    anchor_size = length // 2
    n_windows = len(data) - length + 1
    starts, anchors = [], []
    for pos in range(0, n_windows, _WINDOWS_PER_CHUNK):
        hashes = _rolling_hashes(
            data[pos : pos + _WINDOWS_PER_CHUNK + length - 1], anchor_size
        )
        minimiser_idx = find_minimisers(hashes, length - anchor_size + 1)
        run_starts, _ = runs(minimiser_idx)
        starts.append(pos + run_starts)
        anchors.append(hashes[minimiser_idx[run_starts]])

    starts = np.concatenate(starts)
    ends = np.append(starts[1:], n_windows)
    row = np.searchsorted(offsets, ends) - 1
    widths = np.minimum(ends, offsets[row + 1] - length + 1) - np.maximum(
        starts, offsets[row]
    )
    is_nonempty = widths > 0
    return {
        "n_runs": np.bincount(row[is_nonempty], minlength=len(batch)),
        "widths": widths[is_nonempty],
        "anchors": mix64(np.concatenate(anchors)[is_nonempty]),
    }


def _repeated_runs(block: Block, counts: list[KeyCounts]) -> pa.Table:
    occurrences = counts[0].totals[counts[0].index]
    row = lengths_to_parent_indices(block["n_runs"])
    offsets = lengths_to_offsets(block["widths"])
    start = offsets[:-1] - offsets[lengths_to_offsets(block["n_runs"])][row]
    fields = {
        "start": start,
        "end": start + block["widths"],
        "anchor": block["anchors"],
        "occurrences": occurrences,
    }
    is_repeated = occurrences > 1
    doc_idx, n_runs = np.unique(row[is_repeated], return_counts=True)
    doc_runs = to_list_array(
        pa.record_batch(fields).filter(is_repeated).to_struct_array(), n_runs
    )
    return pa.table({"doc_id": block["doc_id"][doc_idx], "runs": doc_runs})


def _rolling_hashes(data: bytes, size: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every ``size``-byte substring using prefix sums."""
    powers, inverse_powers = _powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        np.frombuffer(data, np.uint8) * powers[1 : len(data) + 1], out=prefix_sums[1:]
    )
    return (prefix_sums[size:] - prefix_sums[:-size]) * inverse_powers[
        : len(prefix_sums) - size
    ]


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
    return np.cumprod(np.full(count, GOLDEN_GAMMA)), np.cumprod(np.full(count, inverse))
