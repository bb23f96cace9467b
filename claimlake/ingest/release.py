"""Parse release records into rows for the three raw tables.

Files in a release differ in column order, padding and completeness, so each record is parsed
using its own file's header.
"""

from dataclasses import dataclass, replace
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    concat,
    expr,
    from_csv,
    lit,
    lower,
    min_by,
    regexp_replace,
    row_number,
    split,
    transform,
)

from claimlake.functions.numbers import parse_decimal
from claimlake.operators.joins import (
    broadcast_if_small,
    lookup_join,
    estimate_row_bytes,
    materialize_for_join,
)
from claimlake.operators.lineage import checkpoint_with_metrics
from claimlake.operators.ranking import compute_block_offsets, first_per_key
from claimlake.schemas import RAW_KEYS, RAW_TABLES, RELEASE_COLUMNS, TEXT

FILE_ORDER = ["file_name", "record_no"]
CHUNK_ROWS = 50_000
RECORDS_PER_BLOCK = 100_000

NUMERIC_COLUMNS = {
    name: dtype for name, dtype in RELEASE_COLUMNS.items() if dtype != TEXT
}

_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
# With the default values for these options, the parser drops backslashes and NUL characters.
_CSV_ESCAPE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_PADDING = r"(?U)^[\x{FEFF}\s]+|\s+\z"
_PADDING_AND_QUOTES = r'(?U)^[\x{FEFF}\s"]+|[\s"]+\z'


def parse_file_headers(records_df: DataFrame, parse_quotes: bool = True) -> DataFrame:
    """Return each file's header record number and lowercase column `names`.

    The record numbers alone give an upper bound on header positions, so the scan skips the text
    of later records. If `parse_quotes` is false, quotes are treated as literal characters.
    """
    delimiter = _COMMA_OUTSIDE_QUOTES if parse_quotes else ","
    padding = _PADDING_AND_QUOTES if parse_quotes else _PADDING
    file_starts_df = records_df.groupBy("file_name").agg(
        F.min("record_no").alias("start")
    )
    candidates_df = records_df.filter(
        col("record_no") <= file_starts_df.select(F.max("start")).scalar()
    )
    header_cells = split(min_by("record_text", "record_no"), delimiter)
    column_names = transform(
        header_cells, lambda cell: lower(regexp_replace(cell, padding, ""))
    )
    return candidates_df.groupBy("file_name").agg(
        F.min("record_no").alias("header_no"), column_names.alias("names")
    )


def expected_column_names() -> Column:
    """Return the expected header names as an array column."""
    return split(lit(",".join(RELEASE_COLUMNS)), ",")


@cache
def number_in(name: str) -> Column:
    """Parse a numeric column to its declared type; unparseable values become null."""
    return parse_decimal(col(name), NUMERIC_COLUMNS[name])


@dataclass(frozen=True)
class Release:
    """A release's data records, each with the `positions` of the expected columns in its file."""

    records: DataFrame
    width: int
    missing_columns: list[str]

    @classmethod
    def of(cls, records_df: DataFrame) -> "Release":
        """Parse the headers in `release_records` rows, then filter out header and blank rows."""
        positions = transform(
            expected_column_names(), lambda name: array_position("names", name)
        )
        layouts_df = parse_file_headers(records_df).select(
            "file_name", "header_no", positions.cast("array<int>").alias("positions")
        )
        layouts_df, metrics = checkpoint_with_metrics(
            layouts_df,
            bytes=F.sum(estimate_row_bytes(layouts_df)),
            width=F.max(array_max("positions")),
            least=array(
                *(expr(f"min(positions[{i}])") for i in range(len(RELEASE_COLUMNS)))
            ),
        )
        layouts_df = broadcast_if_small(layouts_df, metrics["bytes"])
        data_df = (
            lookup_join(records_df, layouts_df, ["file_name"], "inner")
            .filter(col("record_no") > col("header_no"))
            .filter(col("record_text").rlike(r"(?U)\S"))
            .drop("header_no")
        )
        missing_columns = [
            name
            for name, min_pos in zip(RELEASE_COLUMNS, metrics["least"])
            if min_pos == 0
        ]
        return cls(data_df, metrics["width"] or 0, missing_columns)

    def years(self) -> list[int]:
        """Return the release years that have data records, in ascending order."""
        return sorted(
            year for (year,) in self.records.select("data_year").distinct().collect()
        )

    def of_year(self, year: int) -> "Release":
        """Filter the release to a single year."""
        return replace(self, records=self.records.filter(col("data_year") == year))

    def first_chunks(
        self,
        max_chunks: int | None,
        chunk_rows: int = CHUNK_ROWS,
        block_size: int = RECORDS_PER_BLOCK,
    ) -> "Release":
        """Assign `row_no` and `chunk_no` in file order and keep the first `max_chunks` chunks.

        Records are counted per block first, so blocks beyond the limit are never sorted or parsed.
        """
        block_keys = ["file_name", "_block"]
        records_df = self.records.withColumn(
            "_block", expr(f"record_no div {block_size}")
        )
        offsets_df = compute_block_offsets(records_df, block_keys, row_no=lit(1))
        if max_chunks is not None:
            offsets_df = offsets_df.filter(col("row_no") < max_chunks * chunk_rows)
        block_row_number = row_number().over(
            Window.partitionBy(*block_keys).orderBy("record_no")
        )
        numbered_df = (
            records_df.join(materialize_for_join(offsets_df), block_keys)
            .withColumn("row_no", col("row_no") + block_row_number)
            .withColumn(
                "chunk_no", expr(f"cast((row_no - 1) div {chunk_rows} + 1 AS int)")
            )
            .drop("_block")
        )
        if max_chunks is not None:
            numbered_df = numbered_df.filter(col("chunk_no") <= max_chunks)
        return replace(self, records=numbered_df)

    def cells(self) -> DataFrame:
        """Parse the expected columns as unmodified strings; empty and missing values are null."""
        passthrough_cols = self.records.drop("record_text", "positions").columns
        # The prepended comma adds an empty field at position 0, a placeholder for missing columns.
        schema = ", ".join(f"c{position} string" for position in range(self.width + 1))
        parsed = from_csv(concat(lit(","), "record_text"), schema, _CSV_ESCAPE_OPTIONS)
        # Selecting each column separately would generate a method too large for the JVM to compile,
        # and referencing `cells` only once would let the optimiser rebuild it for every position.
        reorder_expr = (
            "transform(positions, p -> if(p < size(cells), cells[p], NULL)) AS expected"
        )
        column_exprs = (
            f"expected[{i}] AS {name}" for i, name in enumerate(RELEASE_COLUMNS)
        )
        return (
            self.records.select(*passthrough_cols, "positions", parsed.alias("split"))
            .selectExpr(*passthrough_cols, "positions", "array(split.*) AS cells")
            .selectExpr(*passthrough_cols, reorder_expr)
            .selectExpr(*passthrough_cols, *column_exprs)
        )

    def typed(self, load_date: date) -> DataFrame:
        """Cast columns to their declared types and add `load_date`; invalid numbers become null."""
        numeric_cols = {name: number_in(name) for name in NUMERIC_COLUMNS}
        return self.cells().withColumns({**numeric_cols, "load_date": lit(load_date)})


def extract_raw_table_rows(typed_df: DataFrame, table_name: str) -> DataFrame:
    """Extract the rows for a raw table from a typed release.

    Every record is a claim row. Providers and procedures repeat across records, so they are
    deduplicated by key, keeping the first record in file order.
    """
    if table_name != "raw_claims":
        typed_df = first_per_key(typed_df, RAW_KEYS[table_name], FILE_ORDER)
    return typed_df.selectExpr(*RAW_TABLES[table_name].names)
