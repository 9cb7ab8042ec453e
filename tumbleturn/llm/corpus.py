"""Read documents and join them to per-document results while shuffling minimal text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.operators.joins import lookup
from tumbleturn.operators.parallel import spread
from tumbleturn.scratch import materialise
from tumbleturn.sources.tables import table_path

# Maximum row count to broadcast. With a few numeric columns, this is tens of megabytes.
BROADCAST_ROWS = 1_000_000


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``documents`` table: doc_id, text, lang, source and n_chars."""
    return spread(spark.read.parquet(table_path(tables_dir, "documents")))


def read_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the ``benchmark`` table of evaluation items: item_id and text."""
    return spark.read.parquet(table_path(tables_dir, "benchmark"))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` (empty if null) and any extra columns, dropping null ids."""
    return docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols,
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text per ``doc_id``, avoiding a shuffle of unique rows."""
    duplicate_ids = materialise(docs.groupBy("doc_id").count().filter("count > 1"))
    if duplicate_ids.isEmpty():
        return docs
    max_text_row = F.max_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    deduped = (
        semi_join_ids(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return anti_join_ids(docs, duplicate_ids).union(deduped)


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised DataFrame of up to ``BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def semi_join_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in the materialised ``ids_df``."""
    return _join_on_doc_id(docs, ids_df, "left_semi")


def anti_join_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with a non-null ``doc_id`` not in the materialised ``ids_df``."""
    return _join_on_doc_id(docs.filter("doc_id IS NOT NULL"), ids_df, "left_anti")


def left_join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left-join materialised findings, which must have at most one row per document.

    If ``findings`` is small enough to broadcast, only the matching documents are shuffled.
    """
    if findings.count() > BROADCAST_ROWS:
        return docs.join(findings, "doc_id", "left")
    matched_docs = semi_join_ids(docs, findings).join(findings, "doc_id")
    return matched_docs.unionByName(
        anti_join_ids(docs, findings), allowMissingColumns=True
    )


class ExactDuplicateGroups:
    """Documents grouped by identical text, so each distinct text is processed only once.

    ``members`` maps each doc_id to its ``n_bytes``, ``original_id`` (the lowest doc_id in its
    group) and ``copies`` (the group size). ``originals`` holds the doc_id and text of each
    group's original document.
    """

    def __init__(self, docs: DataFrame) -> None:
        columns = (
            "bigint(octet_length(text)) AS n_bytes",
            "unhex(sha2(text, 256)) AS digest",
        )
        digests = materialise(docs.selectExpr("doc_id", *columns))
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("original_id"), F.count("*").alias("copies")
        )
        self.members = materialise(lookup(digests, groups, ["digest"]).drop("digest"))
        self.originals = anti_join_ids(
            docs, self.members.filter("doc_id <> original_id")
        )


def _join_on_doc_id(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    join_keys = broadcast_if_small(ids_df.select("doc_id")).alias("listed")
    return docs.alias("docs").join(
        join_keys, F.col("docs.doc_id") == F.col("listed.doc_id"), how
    )
