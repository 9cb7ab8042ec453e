"""Corpus pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Each stage consumes the previous stage's output. All but the last return the retained rows
unchanged, including extra columns. Rows with a null id are dropped up front, and every stage
accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from tumbleturn.llm.corpus import read_benchmark, read_documents
from tumbleturn.llm.decontamination import drop_contaminated
from tumbleturn.llm.jaccard_join import drop_near_duplicates
from tumbleturn.llm.language_id import filter_identified_docs, fit_language_profiles
from tumbleturn.llm.mixing import MixTarget, mix_sources
from tumbleturn.llm.overlap import SimilarityConfig
from tumbleturn.llm.queries import export_tokens
from tumbleturn.scratch import materialise


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their text in one language learned from the labels.

    Texts that are null or have no letters are dropped. Unlabelled documents are scored as usual.
    """
    return filter_identified_docs(docs, fit_language_profiles(docs), min_score=0.5)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates or duplicate rows."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, verbatim or with substituted values."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones as needed, dropping at most 20% of all tokens.

    Upsampling small sources would undo the deduplication. Null is treated as a separate source.
    """
    target = MixTarget(evenness=0.8, max_epochs=1, budget_share=0.8, thin_only=True)
    return mix_sources(docs, target)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location and checksum."""
    return export_tokens(docs, out_dir)


STAGES = [
    ("language_id", identify),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, storing each result as Parquet.

    Token files are written to ``out_dir``, which defaults to scratch space.
    """
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialise(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir, out_dir)
