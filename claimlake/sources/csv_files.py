"""Read CSV files as records with line numbers.

Spark's CSV reader cannot split a file across tasks when quoted fields may contain line breaks,
and it does not expose a record's position in the file. This module reads files as lines in
parallel splits. A line with an odd number of quotes opens or closes a multiline record, and only
the lines of those records are shuffled for reassembly. The full text is never copied.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    sequence,
    sort_array,
    struct,
    when,
)

from claimlake.errors import CorruptInputError, MissingInputError
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.operators.lineage import checkpoint, checkpoint_with_metrics
from claimlake.operators.ranking import exclusive_prefix_sum, number_rows

# A quote in the middle of a field, as in `5" needle`, does not open or close a quoted field.
_DELIMITING_QUOTE_PATTERN = r'"(?:(?<![^,"]")|(?![^,"\r]))'
_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_FIELD_PATTERN = (
    rf'^(?:(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT_PATTERN}\z'
)

_LINE_KEY = ["file_name", "line_no"]

# A longer record is treated as two unbalanced quotes, which would otherwise send every line
# between them to a single task.
MAX_LINES_PER_RECORD = 10_000

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def read_csv_records(spark: SparkSession, path: str, data_year: int) -> DataFrame:
    """Read the records of a file, directory or glob using the `release_records` schema.

    `record_no` is the line on which a record starts. An unbalanced quote fails the job with its
    file and line, since every later record boundary in that file would be ambiguous.
    """
    lines_df = _add_line_numbers(_read_lines(spark, path))
    lines_df = lookup_join(
        lines_df,
        materialize_for_join(_find_multiline_record_lines(lines_df)),
        _LINE_KEY,
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "text")))
    multiline_records_df = checkpoint(
        lines_df.filter("record_no IS NOT NULL")
        .groupBy("file_name", "record_no")
        .agg(array_join(sorted_lines["text"], "\n").alias("text"))
    )
    return multiline_records_df.union(
        lines_df.filter("record_no IS NULL").select(*_LINE_KEY, "text")
    ).select(
        "file_name",
        "record_no",
        lit(data_year).alias("data_year"),
        expr(r"trim(TRAILING '\r' FROM text)").alias("record_text"),
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines, with a `position` that is consecutive within each file split (`block`)."""
    try:
        text_df = spark.read.text(path, lineSep="\n")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingInputError(f"There are no CSV files at {path}") from error
        raise
    # Every scan must use the same file splits, but by default they depend on the cluster size.
    if spark.conf.get(_MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(_MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("text"),
    )


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add `line_no`, the 1-based line number within each file."""
    block_key = ["file_name", "block"]
    offset = (
        exclusive_prefix_sum("lines", ["block"], within=["file_name"])
        + 1
        - col("first")
    )
    offsets_df = (
        lines_df.groupBy(*block_key)
        .agg(count("*").alias("lines"), F.min("position").alias("first"))
        .select(*block_key, offset.alias("shift"), "first", "lines")
    )
    in_same_block = expr("position BETWEEN first AND first + lines - 1")
    split_error = raise_error(
        "The settings that split files were changed while a release was read"
    )
    line_no = when(in_same_block, col("position") + col("shift")).otherwise(split_error)
    return lookup_join(
        lines_df, materialize_for_join(offsets_df), block_key
    ).withColumn("line_no", line_no)


def _find_multiline_record_lines(lines_df: DataFrame) -> DataFrame:
    """Map each line of a multiline record, from opening to closing line, to its `record_no`."""
    boundaries_df = lines_df.filter(
        regexp_count("text", lit(_DELIMITING_QUOTE_PATTERN)) % 2 == 1
    ).select(*_LINE_KEY, col("text").rlike(_UNCLOSED_FIELD_PATTERN).alias("can_open"))
    spans_df = (
        number_rows(checkpoint(boundaries_df), _LINE_KEY, "end_no")
        .groupBy("file_name", expr("(end_no + 1) div 2"))
        .agg(
            F.min("line_no").alias("record_no"),
            F.max("line_no").alias("last_line"),
            ((count("*") == 2) & min_by("can_open", "line_no")).alias("is_balanced"),
        )
    )
    is_malformed = expr(
        f"NOT is_balanced OR last_line - record_no >= {MAX_LINES_PER_RECORD}"
    )
    first_malformed = F.min(when(is_malformed, struct("file_name", "record_no")))
    spans_df, metrics = checkpoint_with_metrics(
        spans_df, file=first_malformed["file_name"], line=first_malformed["record_no"]
    )
    if metrics["file"]:
        raise CorruptInputError(
            f"Unbalanced quote in line {metrics['line']} of {metrics['file']}"
        )
    line_numbers = explode(sequence("record_no", "last_line")).alias("line_no")
    return spans_df.select("file_name", line_numbers, "record_no")
