"""Named queries that run the corpus operators with production settings on a directory of tables.

The directory contains `documents.parquet` (doc_id, text, source), `labels.parquet` (doc_id,
quality, toxic) and `embeddings.parquet` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    expr,
    length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from claimlake.llm import bpe
from claimlake.llm.documents import read_corpus_table, text_bytes
from claimlake.llm.exact_dedup import mark_exact_duplicates
from claimlake.llm.licenses import scan_licenses
from claimlake.llm.line_dedup import remove_repeated_runs
from claimlake.llm.mixing import plan_mix
from claimlake.llm.near_dedup import find_near_duplicate_groups
from claimlake.llm.quality import classify_quality
from claimlake.llm.search import quantize_vector, top_k_inner_products
from claimlake.llm.sharding import repartition_by_shard
from claimlake.llm.toxicity import score_toxicity
from claimlake.llm.toxicity_training import fit_toxicity

MIX_PARAMS = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}
TOXICITY_THRESHOLD = 0.7
NEAR_DUPLICATE_THRESHOLD = 0.85

# Phrases whose exact-match positions are listed separately in the licence report.
BASE_PHRASES = ["under the mit license", "apache license version 2", "cc by nc"]


def bpe_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = bpe.load_tokenizer()
    token_ids_str = array_join(col("token_ids").cast("array<string>"), " ")
    return bpe.encode(read_corpus_table(spark, path, "documents"), tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_str, 256).alias("ids_sha256"),
        sha2(bpe.decode_to_bytes("token_ids", tokenizer), 256).alias("decoded_sha256"),
    )


def quality_selection(spark: SparkSession, path: str) -> DataFrame:
    """Compute importance weights against the high-quality documents and flag the sampled rows."""
    docs, labels = (
        read_corpus_table(spark, path, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels).drop("text_hash")


def repeated_lines_removed(spark: SparkSession, path: str) -> DataFrame:
    """Remove previously seen lines of any length from each document and report their positions."""
    deduplicated = remove_repeated_runs(read_corpus_table(spark, path, "documents"))
    return deduplicated.select("doc_id", "text", "removed_lines", "removed_runs")


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """Return the word count each document contributes to the training mix and its source's target."""
    plan = plan_mix(read_corpus_table(spark, path, "documents"), **MIX_PARAMS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def sharded_documents(spark: SparkSession, path: str) -> DataFrame:
    """Partition whole documents into shards of at most 64 MiB of text."""
    return repartition_by_shard(read_corpus_table(spark, path, "documents"))


def toxicity_scores(spark: SparkSession, path: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a third of the labels held out."""
    docs, labels = (
        read_corpus_table(spark, path, name) for name in ("documents", "labels")
    )
    is_held_out = expr("crc32(cast(doc_id AS string)) % 3 <=> 1")
    return score_toxicity(docs, fit_toxicity(docs, labels.filter(~is_held_out))).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("hits").cast("long").alias("n_hits"),
    )


def license_notices(spark: SparkSession, path: str) -> DataFrame:
    """Detect licences per document; `score` is 1 for an exact match, lower if fuzzy, 0 if none."""
    scanned = scan_licenses(read_corpus_table(spark, path, "documents"))
    base_matches = F.filter(
        "notices", lambda notice: notice.phrase.isin(BASE_PHRASES) & (notice.edits == 0)
    )
    match_scores = transform(
        "notices", lambda notice: 1 - notice.edits / length(notice.phrase)
    )

    def format_labels(notices_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{notices_col}.label")), ",")

    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("notices").alias("labels"),
        zeroifnull(array_max(match_scores)).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every hundredth embedding."""
    embeddings = read_corpus_table(spark, path, "embeddings")
    vectors = embeddings.select("vec_id", quantize_vector("embedding").alias("vector"))
    return top_k_inner_products(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    docs = read_corpus_table(spark, path, "documents").select("doc_id", "text")
    return mark_exact_duplicates(docs).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2(text_bytes(), 256).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Map each document to the lowest id in its connected component of near-duplicates."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, path, "documents"), NEAR_DUPLICATE_THRESHOLD
    )
