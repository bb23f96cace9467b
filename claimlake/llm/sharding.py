"""Partition a corpus into size-bounded shards using extendible hashing (Fagin et al., 1979).

A shard holds the documents that share a hash prefix. The corpus starts as one bucket with an empty
prefix, and a bucket splits on the next bit only if it exceeds the byte limit. Adding documents
therefore never moves an existing document unless its own shard has to split.

Each pass over the row sizes resolves several bits and builds one directory level, with a slot for
each prefix of that length; all slots of an unsplit bucket map to the same shard. Only buckets that
are still too large get a deeper level. The implementation uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    left,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    rpad,
    sequence,
    shiftrightunsigned,
    struct,
    translate,
    when,
    xxhash64,
)

from claimlake.llm.documents import (
    long_id,
    pack_documents,
    text_bytes,
    unpack_documents,
)
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.operators.lineage import LoopState, checkpoint, checkpoint_with_metrics
from claimlake.operators.ranking import number_rows

MAX_SHARD_BYTES = 64 * 1024**2
HASH_BITS = 63
BITS_PER_LEVEL = 6

# Extra first-level depth beyond what uniformly distributed rows need, so one level usually suffices.
_SPARE_BITS = 2
_SHARD_COLUMNS = ("shard", "shard_depth", "n_bytes")


def assign_shards(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Add `shard` (e.g. `s0110`), `shard_depth` (its prefix length) and `n_bytes` to every row.

    A row's size is the UTF-8 length of its text plus one separator byte, so null and empty texts
    have size 1. The hash covers `doc_id` and text, either of which may be null. No shard exceeds
    `max_bytes` unless it holds a single row. Duplicates on both columns hash identically; if they
    alone exceed the limit they go to overflow shards such as `s0110-2`. Other columns pass through
    unless their names collide with the new ones. Empty input returns no rows.
    """
    return _compute_shard_assignments(docs, max_bytes, seed)[0]


def repartition_by_shard(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Return the output of `assign_shards` with each shard's rows colocated and sorted by `doc_id`.

    A shard's leading bits determine its partition, so each task gets about one shard's worth of
    text regardless of corpus size.
    """
    assigned, depth = _compute_shard_assignments(docs, max_bytes, seed)
    leading_bits = conv(rpad(translate("shard", "s", "0"), depth + 1, "0"), 2, 10).cast(
        "int"
    )
    partition_id = when(col("shard").contains("-"), F.hash("shard")).otherwise(
        leading_bits
    )
    return assigned.repartitionById(2**depth, partition_id).sortWithinPartitions(
        "shard", "doc_id"
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Write one Parquet file per shard to a new `path` and return per-shard row and byte counts."""
    sharded = repartition_by_shard(docs, max_bytes, seed)
    sharded.write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(sharded.schema).parquet(path)
    return written.groupBy("shard", "shard_depth").agg(
        count("*").alias("documents"), F.sum("n_bytes").alias("n_bytes")
    )


def _compute_shard_assignments(
    docs: DataFrame, max_bytes: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the rows with shard assignments, and the depth a uniform distribution would need."""
    if max_bytes < 1:
        raise ValueError("A shard must have room for at least one byte")
    row_hash = xxhash64(lit(seed), long_id(), text_bytes())
    packed = pack_documents(
        docs,
        shiftrightunsigned(row_hash, 64 - HASH_BITS).alias("hash"),
        (octet_length(text_bytes()).cast("long") + 1).alias("n_bytes"),
    )
    levels, n_overflow_slots = _build_directory(
        packed.select("hash", "n_bytes"), max_bytes
    )
    for depth, slots in levels.items():
        slots = materialize_for_join(
            slots.withColumnRenamed("bucket", f"bucket_{depth}")
        )
        packed = lookup_join(
            packed.withColumn("slot", _hash_prefix(depth)), slots, ["slot"]
        )
    bucket = coalesce(*(f"bucket_{depth}" for depth in levels))
    prefix_bits = left(lpad(F.bin("hash"), HASH_BITS, "0"), bucket["depth"])
    packed = packed.select(
        "row",
        "n_bytes",
        concat(lit("s"), prefix_bits).alias("shard"),
        bucket["depth"].alias("shard_depth"),
        bucket["page_rows"].alias("page_rows"),
    )
    packed = _split_overflow_shards(packed) if n_overflow_slots else packed
    return unpack_documents(packed, *_SHARD_COLUMNS), min(levels) - _SPARE_BITS


def _hash_prefix(depth: int) -> Column:
    return shiftrightunsigned("hash", HASH_BITS - depth)


def _build_directory(
    sizes: DataFrame, max_bytes: int
) -> tuple[dict[int, DataFrame], int]:
    """Return the directory levels keyed by prefix length, and the number of overflow slots."""
    levels, n_overflow_slots = {}, 0
    with LoopState(sizes) as unassigned:
        total_bytes = unassigned.rows.agg(F.sum("n_bytes")).first()[0] or 0
        min_depth, max_depth = 0, (total_bytes // max_bytes).bit_length() + _SPARE_BITS
        while True:
            max_depth = min(max_depth, HASH_BITS)
            slots, metrics = checkpoint_with_metrics(
                _build_directory_level(
                    unassigned.rows, min_depth, max_depth, max_bytes
                ),
                open=count_if(isnull("bucket")),
                overflows=count("bucket.page_rows"),
            )
            levels[max_depth] = slots.filter("bucket IS NOT NULL")
            n_overflow_slots += metrics["overflows"]
            if not metrics["open"]:
                return levels, n_overflow_slots
            oversized_slots = materialize_for_join(
                slots.filter("bucket IS NULL").select("slot")
            )
            with_slots = unassigned.rows.withColumn("slot", _hash_prefix(max_depth))
            unassigned.advance(
                lookup_join(with_slots, oversized_slots, ["slot"], "inner").drop("slot")
            )
            min_depth, max_depth = max_depth + 1, max_depth + BITS_PER_LEVEL


def _build_directory_level(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Map each occupied `slot` to its shallowest ancestor `bucket` that fits or cannot be split."""
    aggregations = (
        F.sum("n_bytes").alias("n_bytes"),
        F.max("largest").alias("largest"),
        F.min("least_hash").alias("least_hash"),
        F.max("greatest_hash").alias("greatest_hash"),
    )
    row_stats = sizes.selectExpr(
        "*", "n_bytes AS largest", "hash AS least_hash", "hash AS greatest_hash"
    )
    slots = checkpoint(
        row_stats.groupBy(_hash_prefix(max_depth).alias("slot")).agg(*aggregations)
    )
    slot_prefixes = slots.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    ).withColumn("prefix", expr(f"shiftrightunsigned(slot, {max_depth} - depth)"))
    is_overflowing = col("n_bytes") > greatest(lit(max_bytes), "largest")
    page_rows = when(is_overflowing, expr(f"greatest({max_bytes} div largest, 1)"))
    candidate_buckets = (
        slot_prefixes.groupBy("depth", "prefix")
        .agg(*aggregations)
        .filter(f"n_bytes <= {max_bytes} OR least_hash = greatest_hash")
        .select(
            "depth",
            "prefix",
            struct("depth", page_rows.alias("page_rows")).alias("bucket"),
        )
    )
    slot_buckets = lookup_join(
        slot_prefixes, materialize_for_join(candidate_buckets), ["depth", "prefix"]
    )
    return slot_buckets.groupBy("slot").agg(F.min("bucket").alias("bucket"))


def _split_overflow_shards(df: DataFrame) -> DataFrame:
    overflow_rows = df.filter("page_rows IS NOT NULL")
    # A unique id breaks ties, so any number of duplicate rows can be numbered in parallel.
    overflow_rows = checkpoint(
        overflow_rows.withColumn("row_id", monotonically_increasing_id())
    )
    numbered = number_rows(overflow_rows, ["shard", "row_id"], "row_no")
    shard_offsets = numbered.groupBy("shard").agg(F.min("row_no").alias("first_no"))
    reassigned = lookup_join(
        numbered, materialize_for_join(shard_offsets), ["shard"]
    ).withColumn("shard", expr("concat(shard, '-', (row_no - first_no) div page_rows)"))
    return df.filter("page_rows IS NULL").unionByName(reassigned.select(*df.columns))
