"""Reports that run each operator on the full ``documents`` table and return a row per document."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tumbleturn.llm.corpus import read_benchmark, read_documents, select_texts
from tumbleturn.llm.decontamination import benchmark_matches
from tumbleturn.llm.jaccard_join import jaccard_join
from tumbleturn.llm.language_id import identify_languages, fit_language_profiles
from tumbleturn.llm.language_model import score_documents
from tumbleturn.llm.license_templates import COMMON_NAMES
from tumbleturn.llm.licenses import license_spans, license_word_count
from tumbleturn.llm.mixing import mixing_plan
from tumbleturn.llm.overlap import SimilarityConfig
from tumbleturn.llm.passages import remove_passages, repeated_passages
from tumbleturn.llm.suffix_dedup import remove_repeats
from tumbleturn.llm.token_files import read_token_files, write_token_files
from tumbleturn.scratch import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's likelihood under a trigram model trained on 90% of the documents."""
    return score_documents(
        read_documents(spark, tables_dir), learn_from=_assign_fold(10) != 0
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, training on the labels of two thirds of the documents."""
    docs = read_documents(spark, tables_dir)
    held_out = _assign_fold(3) == 1
    pred_df = identify_languages(docs, fit_language_profiles(docs.filter(~held_out)))
    return pred_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_spans"
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, with the best ``score`` (0 if none).

    The base columns cover only the plain names of the MIT, Apache and GPL licenses: the number of
    mentions, and the starting word positions of the first and last mention.
    """
    docs = read_documents(spark, tables_dir)
    is_base = F.col("template").isin(list(COMMON_NAMES))
    license_stats = (
        license_spans(docs)
        .groupBy("doc_id")
        .agg(
            F.count_if(is_base).alias("n_base"),
            F.min(F.when(is_base, F.col("start"))).alias("first_word"),
            F.max(F.when(is_base, F.col("start"))).alias("last_word"),
            _concat_distinct(F.when(is_base, F.col("label"))).alias("base_labels"),
            _concat_distinct(F.col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    word_counts = select_texts(docs).select(
        "doc_id", license_word_count("text").alias("n_words")
    )
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return word_counts.join(license_stats, "doc_id", "left").fillna(defaults)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked ``benchmark`` items and max coverage."""
    docs = read_documents(spark, tables_dir)
    leak_stats = (
        benchmark_matches(docs, read_benchmark(spark, tables_dir))
        .filter("leak")
        .groupBy("doc_id")
        .agg(
            F.lit(True).alias("contaminated"),
            F.count("*").alias("n_leaks"),
            F.count_if(F.col("verdict") == "reparameterised").alias(
                "n_reparameterised"
            ),
            F.max("coverage").alias("coverage"),
            _concat_distinct(F.col("item_id")).alias("items"),
        )
    )
    metric_defaults = dict.fromkeys(["n_leaks", "n_reparameterised", "coverage"], 0)
    defaults = {"contaminated": False, **metric_defaults, "items": ""}
    return (
        select_texts(docs)
        .select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .fillna(defaults)
    )


def exact_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings; report removal counts and a hash of what remains."""
    return remove_repeats(read_documents(spark, tables_dir), length=200).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(starts)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan a corpus-sized data mix that rebalances the sources, with at most four epochs each."""
    return mixing_plan(read_documents(spark, tables_dir))


def jaccard_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word-trigram Jaccard similarity at a 0.9 threshold."""
    return jaccard_join(read_documents(spark, tables_dir), SimilarityConfig(3, 0.9))


def fuzzy_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate 50-word passages, keeping the first occurrence, and report what is removed.

    ``times_copied`` counts the passages whose first occurrence is in the document. ``has_repeat``
    is true if the document contains any occurrence of a repeated passage.
    """
    docs = read_documents(spark, tables_dir)
    passages = repeated_passages(docs)
    copy_counts = passages.groupBy(F.col("source_id").alias("doc_id")).count()
    deduplicated = remove_passages(docs, passages).withColumn(
        "text", F.sha2("text", 256)
    )
    return deduplicated.join(copy_counts, "doc_id", "left").selectExpr(
        "doc_id",
        "n_spans > 0 OR count IS NOT NULL AS has_repeat",
        "n_words",
        "n_removed",
        "n_spans",
        "coalesce(count, 0) AS times_copied",
        "text AS kept_sha256",
    )


def token_file_index(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to binary token files and return an index of their positions."""
    return export_tokens(read_documents(spark, tables_dir), out_dir, tokenizer_path)


def export_tokens(
    docs: DataFrame, out_dir: str | None = None, tokenizer_path: str | None = None
) -> DataFrame:
    """Write token files, then read back each document's position and checksum.

    The files go to scratch space unless ``out_dir`` is given. The default tokenizer is loaded from
    the local directory set in the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    folder = out_dir or scratch_folder(spark)
    path = (
        tokenizer_path
        or f"file://{Path(os.environ['TOKENIZER_DIR'], TOKENIZER_FILE).resolve()}"
    )
    write_token_files(docs, path, folder, EOS_TOKEN_ID)
    return read_token_files(spark, folder, with_ids=False)


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC-32 of ``doc_id``, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _concat_distinct(values: Column) -> Column:
    """Aggregate a group's distinct non-null values into a sorted, comma-separated string."""
    return F.array_join(F.sort_array(F.collect_set(values)).cast("array<string>"), ",")
