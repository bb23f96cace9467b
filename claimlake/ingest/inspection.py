"""Pre-load checks for a release: schema drift, invalid values and diffs against loaded data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_union,
    col,
    count_if,
    explode,
    inline,
    length,
    lit,
    struct,
    when,
)

from claimlake.functions.numbers import claim_payment
from claimlake.ingest.release import (
    NUMERIC_COLUMNS,
    expected_column_names,
    parse_file_headers,
    number_in,
)
from claimlake.operators.joins import lookup_join, materialize_for_join
from claimlake.operators.lineage import checkpoint
from claimlake.schemas import DECLARED_LENGTHS

REQUIRED_COLUMNS = ("rndrng_npi", "hcpcs_cd")


def detect_schema_drift(records: DataFrame, read_quotes: bool = False) -> DataFrame:
    """Report each column's status (present, missing or unexpected) and header position per file.

    By default, headers are split on every comma so that new quoting is reported as drift. With
    `read_quotes`, they are parsed the same way as during a load.
    """
    column_name = col("column_name")
    position = array_position("names", column_name).cast("int")
    status = (
        when(position == 0, "missing")
        .when(array_contains(expected_column_names(), column_name), "present")
        .otherwise("unexpected")
    )
    return (
        parse_file_headers(records, read_quotes)
        .withColumn(
            "column_name", explode(array_union(expected_column_names(), "names"))
        )
        .select(
            "file_name",
            column_name,
            status.alias("status"),
            when(position > 0, position).alias("header_position"),
        )
    )


def find_cell_violations(df: DataFrame) -> DataFrame:
    """Count the values that violate the declared raw schema by file, column and violation type."""
    checks = {(name, "missing_key"): col(name).isNull() for name in REQUIRED_COLUMNS}
    for name, max_length in DECLARED_LENGTHS.items():
        checks[name, "too_long"] = length(name) > max_length
    for name in NUMERIC_COLUMNS:
        checks[name, "not_a_number"] = col(name).isNotNull() & number_in(name).isNull()
    counts = (
        struct(
            lit(name).alias("column_name"),
            lit(violation_type).alias("problem"),
            count_if(is_invalid).alias("cells"),
        )
        for (name, violation_type), is_invalid in checks.items()
    )
    return (
        df.groupBy("file_name")
        .agg(array(*counts).alias("counts"))
        .select("file_name", inline("counts"))
        .filter("cells > 0")
    )


def diff_redelivery(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return claim keys whose row count, services or payment differ between two versions of a year.

    A correction covers only some providers, so the comparison is limited to those in `incoming`.
    """
    key_cols = ["rndrng_npi", "hcpcs_cd", "place_of_srvc"]
    metrics = ["rows", "services", "payment"]

    def select_metrics(df: DataFrame, prefix: str) -> DataFrame:
        values = lit(1), col("tot_srvcs"), claim_payment()
        return df.select(
            *key_cols, *(v.alias(f"{prefix}_{m}") for m, v in zip(metrics, values))
        )

    new = checkpoint(select_metrics(incoming, "new"))
    providers = materialize_for_join(new.select("rndrng_npi").distinct())
    old = lookup_join(
        select_metrics(existing, "old"),
        providers,
        ["rndrng_npi"],
        "left_semi",
        match_nulls=True,
    )
    metric_cols = [
        f"{prefix}_{metric}" for metric in metrics for prefix in ("old", "new")
    ]
    change_type = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    return (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .fillna(0, ["old_rows", "new_rows"])
        .filter(
            " OR ".join(
                f"old_{metric} IS DISTINCT FROM new_{metric}" for metric in metrics
            )
        )
        .select(*key_cols, change_type.alias("difference"), *metric_cols)
    )
