"""Helpers for creating and unioning DataFrames, repeating rows and casting columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, least, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

COPIES_PER_CHUNK = 100_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job audit, that needs no Python workers on executors."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `fill_missing`, fill missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending each one's name as `label_col`."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column.

    Counts above `chunk_size` are first split into chunks and repartitioned, so that no single
    task has to write all copies of a row.
    """
    count = col(count_col)
    chunks_df = (
        df.where(count > chunk_size)
        .withColumn("_done", explode(sequence(lit(0), count - 1, lit(chunk_size))))
        .withColumn(count_col, least(count - col("_done"), lit(chunk_size)))
        .repartition(df.sparkSession.sparkContext.defaultParallelism, "_done")
        .drop("_done")
    )
    return (
        df.where(count.between(1, chunk_size))
        .unionByName(chunks_df)
        .withColumn("_copy", explode(sequence(lit(1), count)))
        .drop("_copy", count_col)
    )


def cast_to_report_types(df: DataFrame) -> DataFrame:
    """Cast decimal columns for charting tools: to bigint if the scale is 0, otherwise to double."""
    casts = {
        field.name: expr(
            f"{'double' if field.dataType.scale else 'bigint'}({field.name})"
        )
        for field in df.schema
        if isinstance(field.dataType, DecimalType)
    }
    return df.withColumns(casts)
