"""Detect and remove passages that are exact or near duplicates of earlier text.

The search uses seed-and-extend alignment. Every word k-mer that occurs more than once is a seed,
and one shared seed can be enough to find a passage. The matches between a document and a source are
chained, and each chain is aligned against the surrounding words. A rare seed is joined to all its
earlier occurrences.

A frequent seed is initially joined only to its first occurrence, so a passage with a million copies
takes a million matches rather than an all-pairs comparison. Frequent seeds that remain outside any
passage, and are dense enough to form one on their own, are matched to all earlier dense occurrences
with a tiled join. K-mers of the minimum passage length are also joined to their first occurrence,
so no exact duplicate is missed.

Two kinds of frequent seed appear in many unrelated documents: runs of one repeated word (the
``stutter`` column) and stock phrases (``stock``), which are too short to be a passage and far more
common than the surrounding text. They are matched within a document, and between documents that
share another seed or a boundary key of such a region (``exits``).

A hot key, meaning a seed or boundary key with many rows on both the query and source sides, would
still cause a quadratic join. If the words those documents share cannot form a passage, the join
uses anchors instead: the rarer words through which a match could extend.

Most chains are short, coincidental matches. A sketch of one byte per word prunes those that cannot
extend to a passage, so the words themselves are fetched only for the remaining chains.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tumbleturn.llm.arrays import (
    GOLDEN_GAMMA,
    dense_ranks,
    merge_spans,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack,
    ranges,
    runs,
    unpack,
)
from tumbleturn.llm.chaining import (
    LONGEST_SKIP,
    RESUMING_WORDS,
    Match,
    align_chain,
    chain_matches,
    max_extension_lengths,
)
from tumbleturn.llm.corpus import (
    ExactDuplicateGroups,
    left_join_findings,
    deduplicate_by_doc_id,
    select_texts,
    semi_join_ids,
    word_count,
)
from tumbleturn.llm.counting import Block, CountedBlocks, KeyCounts, KeyOccurrences
from tumbleturn.llm.crowds import ChainingParams, find_gates
from tumbleturn.llm.exits import find_phrase_exits, find_repeated_word_exits
from tumbleturn.llm.seed_matches import (
    FLANK_BITS,
    FLANK_WORDS,
    MATCH_DTYPE,
    MATCHES_PER_BATCH,
    OPEN_AFTER,
    OPEN_BEFORE,
    SEED_DTYPE,
    group_by_key,
    map_matches,
    matched,
    records,
)
from tumbleturn.llm.tasks import map_texts, stored_result, trim_worker_memory
from tumbleturn.llm.words import NOT_SPACE, HashedWords, text_bytes, word_spans
from tumbleturn.operators.frames import union_all
from tumbleturn.operators.joins import lookup, tiled_join, semi_join
from tumbleturn.scratch import IterationCheckpointer, materialise

# Seeds with more occurrences than this in the corpus are considered frequent.
RARE_OCCURRENCES = 16

# Frequent seeds can produce far more pairs than the corpus has words. They are processed in
# sequential chunks of documents, each with about this many pairs per seed in the corpus.
LOT_PAIRS = 4

# A key is hot if it has more rows than this on both the query and source sides. Any other key
# produces at most this many pairs per row.
HOT_KEY_THRESHOLD = 16

# Words are fetched in pages, covering the maximum extension beyond either end of a chain.
_PAGE_WORDS, _REACH = 128, 64
# Each sketch covers the short chains that start within this many words, plus a margin around each.
_SKETCH_WORDS, _MARGIN = 512, 30
# Seeds are extracted from batches of documents totalling about this many words.
_SEEDED_WORDS = 50_000
# In a tandem repeat such as "ha ha ha", a seed is matched to its first occurrence once per window.
_TANDEM_WINDOW_WORDS = 16
# Seed bit flags: in a repeated-word run, starts the run, ends it, and the run resumes past a gap.
_STUTTER, _OPENS, _CLOSES, _RESUMES = 1, 2, 4, 8
# Sentinel used instead of those flags to distinguish a boundary key from a seed.
_BOUNDARY = -1
_BUNDLE_SCHEMA = pa.schema(
    dict.fromkeys(["bundle", "n_seeds", "n_matches"], pa.int64())
    | dict.fromkeys(
        ["whole", "rare", "frequent", "dense", "exits"], pa.list_(pa.binary())
    )
)
_DENSE_SEED_SCHEMA = pa.schema(
    dict.fromkeys(["seed", "doc_id", "neighbours"], pa.int64())
    | dict.fromkeys(["position", "before", "after", "region"], pa.int32())
    | {"wide": pa.bool_(), "stock": pa.bool_(), "stutter": pa.int8()}
)
_BOUNDARY_SCHEMA = pa.schema(
    dict.fromkeys(["seed", "doc_id"], pa.int64())
    | dict.fromkeys(["position", "region"], pa.int32())
    | {"sought": pa.bool_(), "offered": pa.bool_(), "shape": pa.int32()}
)
_JOIN_KEYS = ["seed", "lane"]
_OCCURRENCE_STRUCT = "struct(doc_id, position, before, after)"
_SOURCE_IS_EARLIER = (
    "source.doc_id < place.doc_id "
    "OR source.doc_id = place.doc_id AND source.position < place.position"
)
_CHAIN_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_id": pa.int64(),
        "chain": pa.list_(pa.list_(pa.int64())),
    }
)
_PASSAGE_SCHEMA = (
    "doc_id long, source_id long, start long, end long, source_start long, source_end long, "
    "identity double"
)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Parameters for duplicate passage detection.

    A passage has at least ``min_words`` words and matches its source with an identity of at least
    ``min_identity``. It contains ``seed_words`` consecutive matching words, and three at each end.
    ``gap_cost`` is the chaining penalty per skipped word. More than ``max_gap`` consecutive
    unmatched words end a passage.

    A passage is compared with its source if they share a rare seed, or if its edits are single
    words at least ``seed_words`` apart. Otherwise, only comparison with first occurrences is
    guaranteed.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    gap_cost: float = 0.25
    max_gap: int = 20

    def __post_init__(self) -> None:
        if not 0 < self.min_identity <= 1:
            raise ValueError("The identity lies above 0 and up to 1")
        if self.min_words < 3 * self.seed_words:
            raise ValueError("A passage must be long enough for 3 seeds")

    @property
    def seeded_words(self) -> int:
        """Minimum seed coverage when edits are a seed apart: all matching words except the ends."""
        return ceil(self.min_words * self.min_identity) - 2 * (self.seed_words - 1)

    @property
    def seeded_span(self) -> int:
        """Minimum span of a passage's seeds, which excludes each end and its adjacent edit."""
        return self.min_words - 2 * self.seed_words


@stored_result
def repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage, as a word range ``[start, end)``, duplicated from ``source_id``.

    The source has a lower id or appears earlier in the same document, so first occurrences are
    never reported. Words are split on whitespace, with ASCII letters lowercased. Passages may
    overlap, but each contains a word not covered by any passage from an earlier source. Documents
    shorter than the minimum passage length produce no rows, even if they have exact duplicates.
    """
    docs = deduplicate_by_doc_id(select_texts(docs))
    duplicate_groups = ExactDuplicateGroups(docs)
    seeds = _find_shared_seeds(duplicate_groups.originals, search)
    n_seeds, n_matches = (
        seeds.agg(F.sum("n_seeds"), F.sum("n_matches")).fillna(0).first()
    )
    long_seeds = seeds.selectExpr(
        "bundle", "slice(rare, 1, 0) AS rare", "whole AS frequent"
    )
    exact_passages = map_matches(
        long_seeds, n_matches, partial(_find_exact_passages, search), _PASSAGE_SCHEMA
    )
    exact_passages = materialise(exact_passages)
    sketch_schema = "holder long, part long, sketch binary"
    sketches = materialise(
        map_texts(
            duplicate_groups.originals, partial(_build_sketches, search), sketch_schema
        )
    )
    short_seeds = seeds.select("bundle", "rare", "frequent")
    chains = map_matches(
        short_seeds,
        n_matches,
        partial(_build_chain_table, search),
        from_arrow_schema(_CHAIN_SCHEMA),
    )
    passages = _align_chains(chains, docs, sketches, search).union(exact_passages)
    match_chunks = _remaining_matches(
        seeds, passages, docs, search, ceil(LOT_PAIRS * n_seeds)
    )
    extra_passages = union_all(
        _align_earliest_matches(chunk, docs, sketches, search) for chunk in match_chunks
    )

    duplicates = duplicate_groups.members.where("doc_id <> original_id")
    word_counts = materialise(
        semi_join_ids(docs, duplicates).select("doc_id", word_count("text").alias("n"))
    )
    full_doc_passages = (
        duplicates.join(word_counts, "doc_id")
        .where(F.col("n") >= search.min_words)
        .selectExpr("doc_id", "original_id", "0L", "n", "0L", "n", "1D")
    )
    return _keep_earliest_passages(passages.union(extra_passages)).union(
        full_doc_passages
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the given passages and their trailing whitespace from each document's ``text``.

    ``n_words`` is the original word count, ``n_removed`` the number of words removed, and
    ``n_spans`` the number of contiguous spans removed.
    """
    spans = passages.groupBy("doc_id").agg(
        F.collect_list(F.array("start", "end")).alias("spans")
    )
    docs_with_spans = left_join_findings(
        deduplicate_by_doc_id(select_texts(docs)), materialise(spans)
    )
    schema = "doc_id long, text binary, n_words long, n_removed long, n_spans long"
    return map_texts(docs_with_spans, _strip_passages, schema).withColumn(
        "text", F.col("text").cast("string")
    )


def _remaining_matches(
    seeds: DataFrame,
    passages: DataFrame,
    docs: DataFrame,
    search: PassageSearchConfig,
    pairs_per_chunk: int,
) -> Iterator[DataFrame]:
    """Match seeds in wide, dense spans not yet covered by a passage to all earlier dense seeds.

    Yields chunks of about ``pairs_per_chunk`` matches. A document's matches are all in one chunk.
    """
    passage_pages = passages.selectExpr(
        "doc_id AS holder",
        "start",
        "end",
        f"explode(sequence(start div {_PAGE_WORDS}, end div {_PAGE_WORDS})) AS page",
    )
    in_passage = F.expr(
        f"doc_id = holder AND position div {_PAGE_WORDS} = page "
        f"AND position BETWEEN start AND end - {search.seed_words}"
    )
    dense = _rows(seeds, "dense", _DENSE_SEED_SCHEMA)
    exits = _rows(seeds, "exits", _BOUNDARY_SCHEMA)
    unresolved = materialise(
        dense.where("wide").join(passage_pages, in_passage, "left_anti")
    )
    query_boundaries, source_boundaries = _unresolved_boundaries(exits, unresolved)
    # Repeated-word runs would match at every offset, so interior seeds join only to the ends of
    # runs that resume. Lane 3 stops source stock seeds from joining to equal boundary keys.
    lane_template = (
        f"explode(CASE WHEN stutter = {_STUTTER} THEN array({{}}) WHEN stutter > {_RESUMES} "
        "THEN array(0, {}) WHEN stutter = 0 THEN array({}) ELSE array(0) END) AS lane"
    )
    query_lanes = lane_template.format(1, 2, "0, 3")
    source_lanes = lane_template.format(2, 1, "IF(stock, 3, 0)")
    neighbour_window = (
        Window.partitionBy("doc_id").orderBy("position").rangeBetween(-1, 1)
    )
    neighbour_hash = F.when(
        F.count("*").over(neighbour_window) == 3, F.expr("nullif(neighbours, 0)")
    )
    regular_seeds = unresolved.where("region = 0").withColumns(
        {"amid": neighbour_hash, "spots": F.array("position")}
    )
    queries = union_all(
        [regular_seeds, unresolved.where("region <> 0"), query_boundaries], pad=True
    ).selectExpr(
        "seed",
        f"{_OCCURRENCE_STRUCT} AS place",
        "stutter",
        "amid",
        "spots",
        "region = 0 AS relates",
        query_lanes,
    )
    sources = union_all([dense, source_boundaries], pad=True).selectExpr(
        "seed",
        f"{_OCCURRENCE_STRUCT} AS source",
        "stutter AS source_stutter",
        "neighbours",
        source_lanes,
    )
    queries = materialise(
        queries.withColumn("request", F.monotonically_increasing_id())
    )
    queries, sources = _add_anchor_boundaries(
        queries, _filter_candidate_sources(sources, queries), docs, search
    )
    pairing_sources = sources.where("n > 0")
    region_sources = sources.where("in_region")
    # Adjacent seeds are merged, so sampling the interior of a run produces the same match.
    sample_filter = (
        f"place.position % {search.seed_words} = 0 OR (amid = neighbours) IS NOT TRUE"
    )
    n_chunks = 1 + (sources.agg(F.sum("n")).first()[0] or 0) // max(pairs_per_chunk, 1)
    checkpointer = IterationCheckpointer()
    for chunk_id in range(n_chunks):
        chunk_queries = queries.where(
            F.pmod(F.xxhash64("place.doc_id"), n_chunks) == chunk_id
        )
        matches = tiled_join(
            chunk_queries.where("relates"), pairing_sources, _JOIN_KEYS, "place"
        )
        matches = matches.where(_SOURCE_IS_EARLIER).where(sample_filter)
        region_queries = chunk_queries.where("NOT relates")
        doc_pairs = matches.selectExpr("place.doc_id", "source.doc_id AS source_id")
        doc_pairs = doc_pairs.union(
            region_queries.selectExpr("place.doc_id", "place.doc_id")
        ).distinct()
        region_matches = _related_matches(
            checkpointer.store(doc_pairs), region_queries, region_sources
        )
        yield matches.where("stutter = 0").select("place", "source").union(
            region_matches
        )


def _filter_candidate_sources(sources: DataFrame, queries: DataFrame) -> DataFrame:
    """Keep sources that may match a query; ``n`` counts the key's queries with ``relates`` set."""
    key_stats = queries.groupBy(_JOIN_KEYS).agg(
        F.count_if("relates").alias("n"),
        F.count_if(F.size("spots") > 0).alias("n_spotted"),
        F.bool_or(~F.col("relates")).alias("in_region"),
        F.max("place.doc_id").alias("last"),
    )
    sources = lookup(
        sources.drop("n", "n_spotted", "in_region"), materialise(key_stats), _JOIN_KEYS
    )
    return materialise(sources.where("source.doc_id <= last").drop("last"))


def _add_anchor_boundaries(
    queries: DataFrame, sources: DataFrame, docs: DataFrame, search: PassageSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Add anchors to both join sides as boundary keys that pair documents in place of hot keys.

    Seeds enclosed by anchors are still matched within every candidate document pair.
    """
    hot_sources = sources.where(F.col("n_spotted") > HOT_KEY_THRESHOLD)
    kind = F.expr(f"min(IF(source_stutter = {_BOUNDARY}, {_BOUNDARY}, lane)) AS kind")
    hot_keys = hot_sources.groupBy(_JOIN_KEYS).agg(F.count("*").alias("crowd"), kind)
    hot_keys = materialise(hot_keys.where(F.col("crowd") > HOT_KEY_THRESHOLD))
    if hot_keys.isEmpty():
        return queries, sources
    hot_docs = materialise(_hot_key_documents(queries, hot_sources, hot_keys))
    chaining_params = ChainingParams(search.min_words, search.seed_words, _REACH)
    anchors = find_gates(
        semi_join_ids(docs, hot_docs).join(hot_docs, "doc_id"), chaining_params
    )

    def to_boundary_rows(
        keys_col: str, occurrence_col: str, flags_col: str
    ) -> DataFrame:
        placeholders = (f"0 AS {name}" for name in ("position", "before", "after"))
        rows = anchors.selectExpr(
            f"explode({keys_col}) AS seed", "doc_id", *placeholders
        )
        return rows.selectExpr(
            "seed",
            "0 AS lane",
            f"{_OCCURRENCE_STRUCT} AS {occurrence_col}",
            f"{_BOUNDARY} AS {flags_col}",
        )

    enclosed = anchors.selectExpr("explode(enclosed) AS request", "true AS enclosed")
    queries = (
        lookup(queries, enclosed, ["request"], "left")
        .withColumn("relates", F.expr("relates AND enclosed IS NULL"))
        .where(f"relates OR stutter <> {_BOUNDARY}")
        .drop("request", "enclosed")
    )
    anchor_queries = to_boundary_rows("sought", "place", "stutter").withColumn(
        "relates", F.lit(True)
    )
    queries = materialise(union_all([queries, anchor_queries], pad=True))
    sources = union_all(
        [sources, to_boundary_rows("offered", "source", "source_stutter")], pad=True
    )
    return queries, _filter_candidate_sources(sources, queries)


def _hot_key_documents(
    queries: DataFrame, sources: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Return documents with a hot key on either join side, formatted for :func:`find_gates`."""
    doc_keys = ["doc_id", "kind"]
    query_docs = (
        lookup(queries, hot_keys, _JOIN_KEYS)
        .withColumn("spot", F.explode("spots"))
        .groupBy("place.doc_id", "kind")
        .agg(F.collect_list(F.struct("request", "spot", "crowd")).alias("sought"))
    )
    seeds = queries.where(f"stutter <> {_BOUNDARY}").groupBy("place.doc_id")
    query_docs = query_docs.join(
        seeds.agg(F.collect_set("place.position").alias("seeds")), "doc_id"
    )
    source_groups = lookup(sources, hot_keys, _JOIN_KEYS).groupBy(
        "source.doc_id", "kind"
    )
    return query_docs.join(
        source_groups.agg(F.max("crowd").alias("offers")), doc_keys, "full"
    ).selectExpr(
        *doc_keys,
        "coalesce(offers, 0) AS offers",
        "coalesce(seeds, array()) AS seeds",
        "coalesce(sought.request, array()) AS requests",
        "coalesce(sought.spot, array()) AS spots",
        "coalesce(sought.crowd, array()) AS crowds",
    )


def _rows(seeds: DataFrame, column: str, schema: pa.Schema) -> DataFrame:
    """Unpack one column of the seed bundles into rows with the given schema."""

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trim_worker_memory()
        for fields in (
            fields for batch in batches for fields in batch[column].to_pylist()
        ):
            pairs = zip(map(unpack, fields), schema.types, strict=True)
            yield pa.record_batch(
                [
                    values.astype(arrow_type.to_pandas_dtype())
                    for values, arrow_type in pairs
                ],
                schema,
            )

    return seeds.select(column).mapInArrow(unpack_batches, from_arrow_schema(schema))


def _unresolved_boundaries(
    exits: DataFrame, unresolved: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the boundary keys of unresolved regions and of all sources, both as seed rows."""
    regions = unresolved.where("region <> 0").select("doc_id", "region").distinct()
    # A passage that extends past a stock phrase contains the boundary seed, but it may not contain
    # the first seed of a repeated-word run.
    positions = F.collect_set(F.expr("IF(region > 0, position, NULL)")).alias("spots")
    query_groups = semi_join(exits.where("sought"), regions, regions.columns).groupBy(
        "seed", "doc_id"
    )
    source_groups = exits.where("offered").groupBy(
        "seed", "shape", F.expr("IF(shape = 0, doc_id, 0)")
    )
    sources = source_groups.agg(F.min("doc_id").alias("doc_id"))
    columns = (
        "seed",
        "doc_id",
        "0 AS position",
        "0 AS region",
        f"{_BOUNDARY} AS stutter",
    )
    return query_groups.agg(positions).selectExpr(
        *columns, "spots"
    ), sources.selectExpr(*columns)


def _related_matches(
    doc_pairs: DataFrame, queries: DataFrame, sources: DataFrame
) -> DataFrame:
    """Match query seeds to source seeds within the candidate ``doc_pairs``."""
    queries = queries.withColumn("doc_id", F.col("place.doc_id"))
    sources = sources.withColumn("source_id", F.col("source.doc_id"))
    for side, id_col, seeds_col in (
        (queries, "doc_id", "own"),
        (sources, "source_id", "theirs"),
    ):
        seeds = side.groupBy(id_col).agg(F.collect_set("seed").alias(seeds_col))
        doc_pairs = lookup(doc_pairs, seeds, [id_col])
    shared_seed_col = F.explode(F.array_intersect("own", "theirs")).alias("seed")
    shared_seeds = doc_pairs.select("doc_id", "source_id", shared_seed_col)

    # Repeated-word runs have far fewer end seeds than interior seeds, so join the ends first.
    is_interior = F.col("lane") == 1
    query_ends = shared_seeds.join(queries.where(~is_interior), ["doc_id", "seed"])
    source_ends = shared_seeds.join(sources.where(is_interior), ["source_id", "seed"])
    skip_flank_check = F.expr(
        f"stutter = 0 OR greatest(stutter, source_stutter) > {_RESUMES}"
    )
    return (
        query_ends.join(sources, ["source_id", "seed", "lane"])
        .unionByName(source_ends.join(queries, ["doc_id", "seed", "lane"]))
        .where(_SOURCE_IS_EARLIER)
        .where(
            skip_flank_check
            | _may_extend_past_repeat(_OPENS, "before")
            | _may_extend_past_repeat(_CLOSES, "after")
        )
        .select("place", "source")
    )


def _may_extend_past_repeat(end: int, flank: str) -> Column:
    """Check whether two repeated-word runs match at ``end`` and an alignment may extend past it."""
    mask = (1 << FLANK_BITS * RESUMING_WORDS) - 1
    shifts = [FLANK_BITS * skip for skip in range(LONGEST_SKIP + 1)]
    query_flanks, source_flanks = (
        ", ".join(f"shiftright({side}.{flank}, {shift}) & {mask}" for shift in shifts)
        for side in ("place", "source")
    )
    flanks_overlap = f"arrays_overlap(array({query_flanks}), array({source_flanks}))"
    return F.expr(f"(stutter & source_stutter & {end}) > 0 AND {flanks_overlap}")


def _chained(matches: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Build chains from seed matches, given as ``place`` and ``source`` occurrence pairs."""

    def build_chains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trim_worker_memory()
        for batch in batches:
            yield from _build_chain_table(
                search, records(batch["matches"].flatten(), MATCH_DTYPE)
            ).to_batches()

    return (
        matches.mapInArrow(_pack_matches, "doc_id long, matches binary")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list("matches").alias("matches"))
        .mapInArrow(build_chains, from_arrow_schema(_CHAIN_SCHEMA))
    )


@stored_result
def _align_chains(
    chains: DataFrame, docs: DataFrame, sketches: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Align chains of short seeds and return the resulting passages."""
    chains = _prune_chains(materialise(chains), sketches, search)
    chains = materialise(chains.withColumn("chain_id", F.monotonically_increasing_id()))
    return _with_pages(chains, docs).mapInArrow(
        partial(_align_batches, search), _PASSAGE_SCHEMA
    )


@stored_result
def _align_earliest_matches(
    matches: DataFrame,
    docs: DataFrame,
    sketches: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Chain and align matches, writing only the earliest source of each passage to disk."""
    return _keep_earliest_passages(
        _align_chains(_chained(matches, search), docs, sketches, search)
    )


def _prune_chains(
    chains: DataFrame, sketches: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Drop chains that no alignment can extend to the minimum passage length."""

    def span_sql(side: int) -> str:
        return f"int(element_at(chain, -1)[{side}] + element_at(chain, -1)[2] - chain[0][{side}])"

    is_short = F.expr(f"greatest({span_sql(0)}, {span_sql(1)}) < {search.min_words}")
    short_chains = chains.where(is_short)
    for side, id_col in enumerate(["doc_id", "source_id"]):
        start = f"chain[0][{side}]"
        join_keys = {
            "holder": F.col(id_col),
            "part": F.expr(f"{start} div {_SKETCH_WORDS}"),
        }
        left_start = f"int({start} % {_SKETCH_WORDS}) + 1"
        right_start = f"{left_start} + {_MARGIN} + {span_sql(side)}"
        margins = f"substr(sketch, {left_start}, {_MARGIN}) || substr(sketch, {right_start}, {_MARGIN})"
        short_chains = lookup(
            short_chains.withColumns(join_keys), sketches, list(join_keys)
        )
        short_chains = short_chains.withColumn(f"margins_{side}", F.expr(margins)).drop(
            *join_keys, "sketch"
        )
    short_chains = short_chains.withColumn("span", F.expr(span_sql(0)))
    extendable_chains = short_chains.mapInArrow(
        partial(_prune_chain_batches, search), from_arrow_schema(_CHAIN_SCHEMA)
    )
    return chains.where(~is_short).union(extendable_chains)


def _build_sketches(
    search: PassageSearchConfig, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Build overlapping sketches of each document, with one hash byte per word.

    Margins may cross document boundaries, which at worst causes an unnecessary alignment.
    """
    words = HashedWords.of(batch["text"])
    n_parts = -(-words.lengths // _SKETCH_WORDS)
    row = lengths_to_parent_indices(n_parts)
    part = ranges(0, n_parts)
    starts = lengths_to_offsets(words.lengths)[row] + part * _SKETCH_WORDS
    sizes = np.minimum(
        words.lengths[row] - part * _SKETCH_WORDS, _SKETCH_WORDS + search.min_words
    )
    padded = bytes(_MARGIN) + words.hashes.astype(np.uint8).tobytes() + bytes(_MARGIN)
    sketches = [
        padded[start : start + size + 2 * _MARGIN]
        for start, size in zip(starts, sizes, strict=True)
    ]
    columns = {"holder": batch["doc_id"].take(row), "part": part}
    return pa.record_batch({**columns, "sketch": pa.array(sketches, pa.binary())})


def _prune_chain_batches(
    search: PassageSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trim_worker_memory()
    for batch in batches:
        query_margins, source_margins = (
            np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(
                -1, 2, _MARGIN
            )
            for name in ("margins_0", "margins_1")
        )
        max_lengths = batch["span"].to_numpy() + max_extension_lengths(
            query_margins[:, 1], source_margins[:, 1]
        )
        max_lengths += max_extension_lengths(
            query_margins[:, 0, ::-1], source_margins[:, 0, ::-1]
        )
        yield batch.select(["doc_id", "source_id", "chain"]).filter(
            max_lengths >= search.min_words
        )


@stored_result
def _find_shared_seeds(docs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    """Return bundles of the short and passage-length (``whole``) seeds that are not unique."""

    def extract_in_chunks(block: Block, counts: list[KeyCounts]) -> pa.Table:
        lengths, tables = block["lengths"], []
        word_offsets, *kmer_offsets = (
            lengths_to_offsets(np.maximum(lengths - size + 1, 0))
            for size in (1, *kmer_sizes)
        )
        for start, stop in pairwise(
            [*runs(word_offsets[:-1] // _SEEDED_WORDS)[0], len(lengths)]
        ):
            chunk = {name: block[name][start:stop] for name in ("doc_id", "lengths")}
            chunk["tokens"] = block["tokens"][word_offsets[start] : word_offsets[stop]]
            chunk_counts = [
                KeyCounts(totals, index[offsets[start] : offsets[stop]])
                for (totals, index), offsets in zip(counts, kmer_offsets, strict=True)
            ]
            tables.append(extract_shared_seeds(block | chunk, chunk_counts))
        return pa.concat_tables(tables)

    def extract_shared_seeds(block: Block, counts: list[KeyCounts]) -> pa.Table:
        words, tables = HashedWords.from_block(block), []
        for is_passage_length, size, (totals, index) in zip(
            (False, True), kmer_sizes, counts, strict=True
        ):
            kmers = words.ngrams(size)
            is_shared = totals[index] > 1
            hashes = kmers.hashes[is_shared].view(np.int64)
            row = lengths_to_parent_indices(kmers.lengths)[is_shared]
            position = ranges(0, kmers.lengths)[is_shared]
            seed_offsets = lengths_to_offsets(words.lengths)[row] + position
            columns = {
                "seed": hashes,
                "doc_id": block["doc_id"][row],
                "position": position,
                "whole": np.full(len(row), is_passage_length),
                "partners": np.ones(len(row), np.int16),
            }
            if is_passage_length:
                columns |= dict.fromkeys(
                    ["before", "after"], np.zeros(len(row), np.uint32)
                )
                columns |= dict.fromkeys(
                    ["tandem", "rare", "dense", "wide"], ~columns["whole"]
                )
                columns |= dict.fromkeys(
                    ["stutter", "level"], np.zeros(len(row), np.int8)
                )
            else:
                columns["before"] = _encode_flanks(words, seed_offsets - 1, -1)
                columns["after"] = _encode_flanks(words, seed_offsets + size, 1)
                columns["tandem"] = _is_tandem_repeat(hashes, row, position)
                occurrences = totals[index[is_shared]]
                columns["rare"] = is_rare = occurrences <= RARE_OCCURRENCES
                columns["partners"][is_rare] = occurrences[is_rare] - 1
                columns["dense"], columns["wide"] = flags = np.zeros(
                    (2, len(row)), bool
                )
                flags[:, ~is_rare] = _classify_seed_spans(
                    search, (row << 32 | position)[~is_rare]
                )
                columns["stutter"] = _repeated_word_flags(words, size, row, position)
                columns["level"] = np.frexp(occurrences)[1].astype(np.int8)
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    kmer_sizes = search.seed_words, search.min_words
    blocks = CountedBlocks(
        docs,
        lambda batch: HashedWords.of(batch["text"]).to_block(),
        lambda block: (
            KeyOccurrences(HashedWords.from_block(block).ngrams(size).hashes)
            for size in kmer_sizes
        ),
    )
    return blocks.map(
        extract_in_chunks,
        from_arrow_schema(_BUNDLE_SCHEMA),
        finish=partial(_build_bundles, search),
    )


def _build_bundles(
    search: PassageSearchConfig, block: Block, seeds: pa.Table
) -> pa.Table:
    """Pack a block's seeds by type into bundles, keeping each document in a single bundle."""
    doc_ids = np.sort(block["doc_id"])
    starts, counts = runs(seeds["doc_id"].to_numpy())
    row = np.searchsorted(doc_ids, seeds["doc_id"].take(starts).to_numpy()).repeat(
        counts
    )
    match_counts = np.bincount(row, seeds["partners"].to_numpy()).astype(np.int64)
    bundle_ids = lengths_to_offsets(match_counts)[:-1] // MATCHES_PER_BATCH
    parts = (
        seeds.filter(bundle_ids[row] == bundle_id)
        for bundle_id in np.unique(bundle_ids[match_counts > 0])
    )
    return pa.Table.from_pylist(
        [_pack_bundle(search, block, part) for part in parts], _BUNDLE_SCHEMA
    )


def _pack_bundle(search: PassageSearchConfig, block: Block, seeds: pa.Table) -> dict:
    columns = {name: seeds[name].to_numpy() for name in seeds.column_names}
    columns["frequent"] = ~(columns["whole"] | columns["rare"] | columns["tandem"])
    dense = {name: values[columns["dense"]] for name, values in columns.items()}
    dense["stock"], dense["region"], boundaries = _label_regions(search, block, dense)
    dense["neighbours"] = _hash_neighbours(dense)
    return {
        "bundle": columns["doc_id"][0],
        "n_seeds": len(seeds),
        "n_matches": columns["partners"].sum(),
        **{
            kind: [pack(columns[name][columns[kind]]) for name in SEED_DTYPE.names]
            for kind in ("whole", "rare", "frequent")
        },
        "dense": [pack(dense[name]) for name in _DENSE_SEED_SCHEMA.names],
        "exits": list(map(pack, boundaries)),
    }


def _hash_neighbours(dense: Block) -> np.ndarray:
    """Hash the seeds one word before and after each seed; 0 unless both are outside all regions."""
    positions = (
        lengths_to_parent_indices(runs(dense["doc_id"])[1]) << 32 | dense["position"]
    )
    seeds = dense["seed"].view(np.uint64)
    outside_region = dense["region"] == 0
    has_neighbours = (
        (positions[2:] - positions[:-2] == 2) & outside_region[:-2] & outside_region[2:]
    )
    hashes = np.zeros_like(seeds)
    hashes[1:-1] = (seeds[:-2] * GOLDEN_GAMMA + seeds[2:]) * has_neighbours
    return hashes


def _label_regions(search: PassageSearchConfig, block: Block, dense: Block) -> tuple:
    """Return the stock-phrase mask and region ids of dense seeds, and the region boundary columns.

    Region ids are positive for stock phrases, negative for repeated-word runs, and 0 otherwise. A
    seed's level increases by one each time its count doubles. A seed is in a stock phrase if the
    surrounding seeds at ``level - 1`` or higher, excluding repeated-word runs, cannot form a passage.
    """
    doc_indices = lengths_to_parent_indices(runs(dense["doc_id"])[1])
    repeat_indices = np.flatnonzero(dense["stutter"])
    positions = doc_indices << 32 | dense["position"]
    levels = np.where(dense["stutter"], -1, dense["level"])
    is_stock = np.zeros(len(positions), bool)
    region_ids = np.zeros(len(positions), np.int32)
    for level in np.unique(levels[levels > 0]):
        level_mask = levels >= level - 1
        can_form_passage = np.logical_and(
            *_classify_seed_spans(search, positions[level_mask])
        )
        is_stock[levels == level] = ~can_form_passage[levels[level_mask] == level]
    max_distance = search.seed_words + search.max_gap
    labels, phrase_boundaries = find_phrase_exits(
        dense["seed"].view(np.uint64), positions, levels, is_stock, max_distance
    )
    region_ids[is_stock] = 1 + labels

    rows = np.flatnonzero(np.isin(block["doc_id"], dense["doc_id"][repeat_indices]))
    lengths = block["lengths"][rows]
    tokens = block["tokens"][
        ranges(lengths_to_offsets(block["lengths"])[rows], lengths)
    ]
    words = HashedWords.from_block(block | {"tokens": tokens, "lengths": lengths})
    repeat_locations = (
        lengths_to_parent_indices(runs(doc_indices[repeat_indices])[1]),
        dense["position"][repeat_indices],
    )
    labels, repeat_boundaries = find_repeated_word_exits(
        words, *repeat_locations, search.seed_words, search.min_words
    )
    region_ids[repeat_indices] = -1 - labels

    field_pairs = zip(
        phrase_boundaries,
        repeat_boundaries._replace(member=repeat_indices[repeat_boundaries.member]),
        strict=True,
    )
    keys, seed_indices, *other_columns = map(np.concatenate, field_pairs)
    seed_columns = (
        column[seed_indices]
        for column in (dense["doc_id"], dense["position"], region_ids)
    )
    return is_stock, region_ids, [keys, *seed_columns, *other_columns]


def _classify_seed_spans(
    search: PassageSearchConfig, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for whether each seed's span is dense enough and wide enough for a passage.

    ``positions`` must be sorted in ascending order.
    """
    deltas = np.diff(positions, prepend=positions[:1])
    first, count = runs(np.cumsum(deltas > search.seed_words + search.max_gap))
    span_ids = lengths_to_parent_indices(count)
    coverage = np.cumsum(np.minimum(deltas, search.seed_words))
    last = np.searchsorted(positions, positions + search.min_words) - 1
    is_dense = np.zeros(len(first), bool)
    is_dense[
        span_ids[coverage[last] - coverage + search.seed_words >= search.seeded_words]
    ] = True
    is_wide = (
        positions[first + count - 1] - positions[first] + search.seed_words
        >= search.seeded_span
    )
    return is_dense[span_ids], is_wide[span_ids]


def _repeated_word_flags(
    words: HashedWords, size: int, row: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """Return each seed's repeated-word bit flags, or 0 if its words are not all identical."""
    offsets = lengths_to_offsets(words.lengths)[row] + position

    def repeats_first_word(start: int, count: int) -> np.ndarray:
        shifted_hashes = (
            words.hashes.take(offsets + shift, mode="clip")
            for shift in range(start, start + count)
        )
        return np.all(
            [hashes == words.hashes[offsets] for hashes in shifted_hashes], axis=0
        )

    is_repeat = repeats_first_word(1, size - 1)
    flags = np.zeros(len(offsets), np.int8)
    offsets, row, position = offsets[is_repeat], row[is_repeat], position[is_repeat]
    is_run_start = (position == 0) | ~repeats_first_word(-1, 1)
    is_run_end = (position + size == words.lengths[row]) | ~repeats_first_word(size, 1)
    resumes = np.zeros_like(is_run_start)
    for skip in range(1, LONGEST_SKIP + 1):
        resumes |= is_run_start & repeats_first_word(
            -skip - RESUMING_WORDS, RESUMING_WORDS
        )
        resumes |= is_run_end & repeats_first_word(size + skip, RESUMING_WORDS)
    flags[is_repeat] = (
        _STUTTER + _OPENS * is_run_start + _CLOSES * is_run_end + _RESUMES * resumes
    )
    return flags


def _encode_flanks(
    words: HashedWords, start_offsets: np.ndarray, step: int
) -> np.ndarray:
    """Bit-pack the low hash bits of the words on one side of each seed.

    Flanks may cross document boundaries, which at worst causes an unnecessary alignment.
    """
    flanks = np.zeros(len(start_offsets), np.uint32)
    bits = words.hashes.astype(np.uint32) & ((1 << FLANK_BITS) - 1)
    for distance in range(FLANK_WORDS):
        flanks |= bits.take(start_offsets + step * distance, mode="clip") << (
            FLANK_BITS * distance
        )
    return flanks


def _is_tandem_repeat(
    hashes: np.ndarray, row: np.ndarray, position: np.ndarray
) -> np.ndarray:
    """Flag seeds that already occurred in the same fixed-size window of the document."""
    window_ids = row << 32 | position // _TANDEM_WINDOW_WORDS
    is_tandem = np.zeros(len(row), bool)
    for lag in range(1, _TANDEM_WINDOW_WORDS):
        is_tandem[lag:] |= (hashes[lag:] == hashes[:-lag]) & (
            window_ids[lag:] == window_ids[:-lag]
        )
    return is_tandem


def _pack_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def to_seed_records(side: pa.StructArray) -> np.ndarray:
        fields = [field.to_numpy() for field in side.flatten()]
        return np.rec.fromarrays(fields, names=[field.name for field in side.type])

    trim_worker_memory()
    buffer = []
    for batch in batches:
        buffer.append(
            matched(to_seed_records(batch["place"]), to_seed_records(batch["source"]))
        )
        if sum(map(len, buffer)) >= MATCHES_PER_BATCH:
            yield _group_by_document(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _group_by_document(np.concatenate(buffer))


def _group_by_document(matches: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(group_by_key("doc_id", matches=(matches["doc_id"], matches)))


def _sort_by_diagonal(matches: np.ndarray) -> list[np.ndarray]:
    """Return the match fields, grouped by alignment diagonal and sorted by position within each."""
    doc_ids, source_ids, x, y, _ = fields = [
        matches[name].astype(np.int64) for name in MATCH_DTYPE.names
    ]
    diagonals = np.zeros(len(x), np.uint64)
    for field in (doc_ids, source_ids, x - y):
        diagonals = mix64(diagonals + GOLDEN_GAMMA + field.view(np.uint64))
    order = np.argsort(dense_ranks(diagonals) << 32 | x)
    return [field[order] for field in fields]


def _build_chain_table(search: PassageSearchConfig, matches: np.ndarray) -> pa.Table:
    # A repeated-word run nearly matches itself shifted by one word, so a near duplicate in the same
    # document must be at least a passage length from its source.
    is_valid = matches["x"] - matches["y"] >= search.min_words
    is_valid |= matches["doc_id"] != matches["source_id"]
    *locations, end_flags = _sort_by_diagonal(matches.compress(is_valid))
    chains = _iter_candidate_chains(
        search, *locations, end_flags & OPEN_BEFORE > 0, end_flags & OPEN_AFTER > 0
    )
    return pa.Table.from_pylist(list(chains), _CHAIN_SCHEMA)


def _iter_candidate_chains(
    search: PassageSearchConfig, *matches: np.ndarray
) -> Iterator[dict]:
    """Yield chains that are long enough for a passage or that an alignment might extend.

    Seed count is not a valid filter, because the allowed edits can break all but one seed.
    """
    doc_ids, source_ids, x, y, sizes, is_extendable = _merge_adjacent_seeds(
        search, *matches
    )
    pair_keys = lengths_to_parent_indices(runs(doc_ids, source_ids)[1]) << 32
    max_ends = np.maximum.accumulate(pair_keys + x + sizes) - pair_keys
    first, count = runs(pair_keys, np.cumsum(x - np.roll(max_ends, 1) > _REACH))
    # A match not flagged as extendable can still gain one word at each end.
    min_span = search.min_words - 2
    is_candidate = max_ends[first + count - 1] - x[first] >= min_span
    is_candidate[lengths_to_parent_indices(count)[is_extendable]] = True
    for start, size in zip(first[is_candidate], count[is_candidate], strict=True):
        *match_fields, flags = (
            column[start : start + size].tolist()
            for column in (x, y, sizes, is_extendable)
        )
        can_extend = dict(zip(map(Match, *match_fields), flags, strict=True))
        ids = {"doc_id": doc_ids[start], "source_id": source_ids[start]}
        for chain in _chain_seeds(search, list(can_extend)):
            head, tail = chain[0], chain[-1]
            if (
                can_extend[head]
                or can_extend[tail]
                or tail.x + tail.size - head.x >= min_span
            ):
                yield {**ids, "chain": chain}


def _merge_adjacent_seeds(
    search: PassageSearchConfig, *matches: np.ndarray
) -> list[np.ndarray]:
    """Merge adjacent or overlapping seeds per diagonal, then sort by document pair and position."""
    doc_ids, source_ids, x, y, open_before, open_after = matches
    segment_ids = np.cumsum(np.diff(x, prepend=0) > search.seed_words)
    first, count = runs(doc_ids, source_ids, x - y, segment_ids)
    order = np.lexsort((-y[first], x[first], source_ids[first], doc_ids[first]))
    first, last = first[order], (first + count - 1)[order]
    is_extendable = open_before[first] | open_after[last]
    sizes = x[last] - x[first] + search.seed_words
    return [doc_ids[first], source_ids[first], x[first], y[first], sizes, is_extendable]


def _find_exact_passages(search: PassageSearchConfig, matches: np.ndarray) -> pa.Table:
    """Merge consecutive matches of passage-length seeds into exact duplicate passages."""
    doc_ids, source_ids, x, y, _ = _sort_by_diagonal(matches)
    first, count = runs(doc_ids, source_ids, x - y, x - np.arange(len(x)))
    sizes = count - 1 + search.min_words
    return pa.table(
        {
            "doc_id": doc_ids[first],
            "source_id": source_ids[first],
            "start": x[first],
            "end": x[first] + sizes,
            "source_start": y[first],
            "source_end": y[first] + sizes,
            "identity": np.ones(len(first)),
        }
    )


def _chain_seeds(
    search: PassageSearchConfig, matches: list[Match]
) -> Iterator[list[Match]]:
    """Chain the matches, splitting chains at gaps longer than ``_REACH`` words."""
    if len(matches) == 1:
        yield matches
        return
    for chain in chain_matches(matches, search.gap_cost, overlap=search.seed_words - 1):
        split_points = [
            index
            for index, (left, right) in enumerate(pairwise(chain), 1)
            if max(right.x - left.x, right.y - left.y) - left.size > _REACH
        ]
        yield from (
            chain[start:stop]
            for start, stop in pairwise([0, *split_points, len(chain)])
        )


def _with_pages(chains: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the ``pages`` around each chain from its document (side 0) and its source (side 1)."""
    start_sql = f"greatest(chain[0][side] - {_REACH}, 0)"
    end_sql = f"element_at(chain, -1)[side] + element_at(chain, -1)[2] + {_REACH}"
    required_pages = chains.selectExpr(
        "chain_id", "chain", "posexplode(array(doc_id, source_id)) AS (side, doc_id)"
    ).selectExpr(
        "chain_id",
        "side",
        "doc_id",
        f"explode(sequence({start_sql} div {_PAGE_WORDS}, ({end_sql}) div {_PAGE_WORDS})) AS page",
    )
    required_docs = semi_join_ids(
        docs, materialise(required_pages.select("doc_id").distinct())
    )
    pages = map_texts(
        required_docs, _split_into_pages, "doc_id long, page long, words binary"
    )
    pages_by_chain = lookup(required_pages, pages, ["doc_id", "page"]).groupBy(
        "chain_id"
    )
    sorted_pages = F.sort_array(F.collect_list(F.struct("side", "page", "words")))
    return chains.join(pages_by_chain.agg(sorted_pages.alias("pages")), "chain_id")


def _split_into_pages(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = HashedWords.of(batch["text"])
    row = lengths_to_parent_indices(words.lengths)
    page = ranges(0, words.lengths) // _PAGE_WORDS
    first, _ = runs(row, page)
    parts = [part.tobytes() for part in np.split(words.hashes.astype("<u4"), first)[1:]]
    columns = {"doc_id": batch["doc_id"].take(row[first]), "page": page[first]}
    return pa.record_batch({**columns, "words": pa.array(parts, pa.binary())})


def _align_batches(
    search: PassageSearchConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trim_worker_memory()
    for batch in batches:
        passages = [
            passage
            for row in _iter_chain_rows(batch)
            for passage in _align(search, *row)
        ]
        if passages:
            yield pa.RecordBatch.from_pylist(passages)


def _iter_chain_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each chain's document id, source id, matches, and (word offset, words) per side."""
    pages = batch["pages"].flatten()
    matches = batch["chain"].flatten().flatten().to_numpy()
    row = lengths_to_parent_indices(batch["pages"].value_lengths().to_numpy())
    first, _ = runs(row, pages.field("side").to_numpy())
    words = pages.field("words").to_numpy(zero_copy_only=False).tolist()
    buffers = (
        b"".join(words[start:stop])
        for start, stop in pairwise([*first.tolist(), len(row)])
    )
    word_offsets = (pages.field("page").to_numpy()[first] * _PAGE_WORDS).tolist()
    sides = zip(
        word_offsets,
        (np.frombuffer(buffer, "<u4").tolist() for buffer in buffers),
        strict=True,
    )
    chain_offsets = lengths_to_offsets(batch["chain"].value_lengths().to_numpy())
    chains = (
        matches.reshape(-1, 3)[start:stop].tolist()
        for start, stop in pairwise(chain_offsets)
    )
    ids = (batch[name].to_numpy().tolist() for name in ("doc_id", "source_id"))
    for doc_id, source_id, chain in zip(*ids, chains, strict=True):
        yield doc_id, source_id, chain, next(sides), next(sides)


def _align(
    search: PassageSearchConfig,
    doc_id: int,
    source_id: int,
    matches: list,
    *sides: tuple[int, list[int]],
) -> Iterator[dict]:
    (doc_offset, doc_words), (source_offset, source_words) = sides
    chain = [Match(x - doc_offset, y - source_offset, size) for x, y, size in matches]
    limits = search.min_words, search.min_identity, search.max_gap
    min_diagonal = (
        search.min_words + source_offset - doc_offset
        if doc_id == source_id
        else float("-inf")
    )
    for passage in align_chain(
        doc_words, source_words, chain, *limits, least_lead=min_diagonal
    ):
        yield {
            "doc_id": doc_id,
            "source_id": source_id,
            "start": doc_offset + passage.start,
            "end": doc_offset + passage.end,
            "source_start": source_offset + passage.source_start,
            "source_end": source_offset + passage.source_end,
            "identity": passage.identity,
        }


def _keep_earliest_passages(passages: DataFrame) -> DataFrame:
    """Deduplicate passages, keeping those that are the first, in source order, to cover some word.

    Multiple chains and sources can cover the same words.
    """
    sort_keys = "source_id, start, -end, -identity, source_start, source_end"
    sort_struct = F.expr(
        f"struct({sort_keys}, struct({', '.join(passages.columns)}) AS passage)"
    )
    sorted_passages = F.sort_array(F.collect_list(sort_struct))["passage"].alias(
        "passages"
    )
    return (
        passages.groupBy("doc_id")
        .agg(sorted_passages)
        .mapInArrow(_drop_covered_passages, _PASSAGE_SCHEMA)
    )


def _drop_covered_passages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages = batch["passages"].flatten()
        starts, ends = (passages.field(name).to_numpy() for name in ("start", "end"))
        keep_mask = np.zeros(len(passages), bool)
        for first, stop in pairwise(
            lengths_to_offsets(batch["passages"].value_lengths().to_numpy())
        ):
            is_covered = np.zeros(ends[first:stop].max(), bool)
            for i in range(first, stop):
                keep_mask[i] = not is_covered[starts[i] : ends[i]].all()
                is_covered[starts[i] : ends[i]] = True
        yield pa.RecordBatch.from_struct_array(passages.filter(keep_mask))


def _strip_passages(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = text_bytes(batch["text"])
    word_starts, _ = word_spans(data, offsets, NOT_SPACE)
    first_word = np.searchsorted(word_starts, offsets)
    texts = [data[start:end] for start, end in pairwise(offsets)]
    n_removed, n_spans = np.zeros((2, len(batch)), np.int64)
    for row, spans in enumerate(batch["spans"].to_pylist()):
        if spans:
            starts, ends = merge_spans(*np.transpose(spans))
            n_removed[row], n_spans[row] = (ends - starts).sum(), len(starts)
            byte_offsets = np.append(
                word_starts[first_word[row] : first_word[row + 1]], offsets[row + 1]
            )
            retained_ranges = zip(
                [offsets[row], *byte_offsets[ends]],
                [*byte_offsets[starts], byte_offsets[-1]],
                strict=True,
            )
            texts[row] = b"".join(data[start:end] for start, end in retained_ranges)
    counts = {
        "n_words": np.diff(first_word),
        "n_removed": n_removed,
        "n_spans": n_spans,
    }
    return pa.record_batch({"doc_id": batch["doc_id"], "text": texts, **counts})
