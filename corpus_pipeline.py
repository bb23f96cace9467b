"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing, tokenization.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
but the last preserve their input columns, regardless of name, and empty input produces empty
output. Texts are never truncated. See each stage's underlying operator for details on how nulls,
ties and duplicate rows are handled.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from claimlake.llm import bpe
from claimlake.llm.documents import read_corpus_table
from claimlake.llm.exact_dedup import drop_exact_duplicates
from claimlake.llm.mixing import mix_sources
from claimlake.llm.near_dedup import drop_near_duplicates
from claimlake.llm.quality import drop_low_quality
from claimlake.llm.queries import MIX_PARAMS
from claimlake.operators.lineage import checkpoint_to_parquet, staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts the classifier rejects, including null and blank ones; duplicates score alike."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest `doc_id` and treating null text as empty."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` per near-duplicate cluster, plus rows with no words or no ID."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to meet per-source word targets; null counts as a source."""
    return mix_sources(docs, **MIX_PARAMS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `token_ids` and `n_tokens` for every row, including duplicates.

    Null text produces no tokens.
    """
    encoded_df = bpe.encode(docs, bpe.load_tokenizer())
    return encoded_df.select(
        "doc_id", "token_ids", size("token_ids").cast("long").alias("n_tokens")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("minhash_near_dedup", deduplicate_nearly),
    ("source_mixing", mix),
    ("byte_bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet.

    Only the final stage's files are retained in the shared directory.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, (final_name, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in intermediate_stages:
            docs, _ = stack.enter_context(staged(stage(spark, docs, sf_dir)))
        return checkpoint_to_parquet(final_stage(spark, docs, sf_dir), final_name)
