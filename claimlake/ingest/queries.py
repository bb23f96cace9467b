"""Named queries for release ingestion. Queries that load data use an isolated warehouse."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from claimlake.defaults import RELEASE_YEAR, REPORT_DATE, REPORT_TIME
from claimlake.functions.numbers import claim_payment
from claimlake.history.audits import diff_snapshots
from claimlake.ingest import inspection
from claimlake.ingest.load import LoadMode, load_release
from claimlake.ingest.raw_tables import (
    create_raw_tables,
    import_raw_tables,
    count_raw_rows,
)
from claimlake.ingest.release import CHUNK_ROWS, Release, extract_raw_table_rows
from claimlake.ingest.reload import get_claim_log, reload_year
from claimlake.operators.shaping import create_literal_df, cast_to_report_types
from claimlake.schemas import RAW_TABLES, RELEASE_COLUMNS
from claimlake.sources.tables import open_tables, read_table
from claimlake.sources.warehouse import create_scratch_warehouse, trial_warehouse

TRIAL_CHUNKS = 20


def release_scan(spark: SparkSession, path: str) -> DataFrame:
    """Parse each data record into string columns using its file's header."""
    return (
        _read_release(spark, path)
        .cells()
        .selectExpr("file_name", "data_year", *RELEASE_COLUMNS)
    )


def release_typed_claims(
    spark: SparkSession, path: str, load_date: date = REPORT_DATE
) -> DataFrame:
    """Return each data record as a typed raw claim row."""
    return cast_to_report_types(
        extract_raw_table_rows(
            _read_release(spark, path).typed(load_date), "raw_claims"
        )
    )


def release_first_providers(
    spark: SparkSession, path: str, load_date: date = REPORT_DATE
) -> DataFrame:
    """Return raw provider rows deduplicated by year and NPI, keeping the first record."""
    return cast_to_report_types(
        extract_raw_table_rows(
            _read_release(spark, path).typed(load_date), "raw_providers"
        )
    )


def release_first_procedures(
    spark: SparkSession, path: str, load_date: date = REPORT_DATE
) -> DataFrame:
    """Return raw procedure rows deduplicated by year and code, keeping the first record."""
    return extract_raw_table_rows(
        _read_release(spark, path).typed(load_date), "raw_procedures"
    )


def release_schema_drift(spark: SparkSession, path: str) -> DataFrame:
    """Report the present, missing and unexpected columns in each file."""
    return inspection.detect_schema_drift(read_table(spark, path, "release_records"))


def release_cell_violations(spark: SparkSession, path: str) -> DataFrame:
    """Report missing keys, overlong strings and unparseable numbers per file and column."""
    return inspection.find_cell_violations(_read_release(spark, path).cells())


def release_capped_load(
    spark: SparkSession,
    path: str,
    year: int = RELEASE_YEAR,
    max_chunks: int | None = TRIAL_CHUNKS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return the record keys for a trial load of the first `max_chunks` chunks in file order."""
    capped_release = (
        _read_release(spark, path).of_year(year).first_chunks(max_chunks, chunk_rows)
    )
    return capped_release.cells().select(
        "row_no", "chunk_no", "rndrng_npi", "hcpcs_cd", "place_of_srvc"
    )


def release_redelivery_diff(
    spark: SparkSession, path: str, year: int = RELEASE_YEAR
) -> DataFrame:
    """Report the claims that a corrected release would insert, delete or update for `year`."""
    incoming_df = _read_release(spark, path).of_year(year).typed(REPORT_DATE)
    existing_df = read_table(spark, path, "raw_claims").filter(col("data_year") == year)
    return cast_to_report_types(inspection.diff_redelivery(existing_df, incoming_df))


def release_reload_changes(
    spark: SparkSession,
    path: str,
    year: int = RELEASE_YEAR,
    load_date: date = REPORT_DATE,
    compare_load_dates: bool = False,
) -> DataFrame:
    """Return the inserts, deletes and update pairs that reloading `year` emits downstream."""
    incoming_df = extract_raw_table_rows(
        _read_release(spark, path).of_year(year).typed(load_date), "raw_claims"
    )
    existing_df = read_table(spark, path, "raw_claims").filter(col("data_year") == year)
    return cast_to_report_types(
        diff_snapshots(existing_df, incoming_df, compare_load_dates)
    )


def reload_change_log(
    spark: SparkSession, path: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Reload each year in the release and return the change log in the `claim_changes` schema."""
    release = _read_release(spark, path)
    warehouse = create_scratch_warehouse(spark)
    import_raw_tables(warehouse, open_tables(spark, path), ["raw_claims"])
    for year in release.years():
        reload_year(warehouse, release, year, now, claims_only=True)
    return cast_to_report_types(get_claim_log(warehouse).read())


def raw_tables_create(spark: SparkSession, path: str) -> DataFrame:
    """Create the raw tables, load them and rerun the setup, counting rows after each step."""
    with trial_warehouse(spark) as warehouse:
        step_counts = [
            count_raw_rows(warehouse),
            create_raw_tables(warehouse),
            import_raw_tables(warehouse, open_tables(spark, path)),
            create_raw_tables(warehouse),
        ]
        rows = [
            (
                name,
                len(warehouse.read(name).columns),
                *(counts[name] for counts in step_counts),
            )
            for name in RAW_TABLES
        ]
    return create_literal_df(
        spark,
        rows,
        "table_name string, column_count int, rows_before_setup bigint, rows_after_setup bigint,"
        " rows_after_load bigint, rows_after_rerun bigint",
    )


def release_ingest(
    spark: SparkSession,
    path: str,
    year: int = RELEASE_YEAR,
    load_date: date = REPORT_DATE,
) -> DataFrame:
    """Overwrite the raw tables with one year's release and return the load audit."""
    with trial_warehouse(spark) as warehouse:
        import_raw_tables(warehouse, open_tables(spark, path))
        audits = load_release(
            warehouse, _read_release(spark, path).of_year(year), load_date
        )
    return create_literal_df(
        spark,
        [
            (a.table_name, a.rows_before, a.rows_inbound, a.rows_after, a.mismatch)
            for a in audits
        ],
        "table_name string, rows_before bigint, rows_inbound bigint, rows_after bigint,"
        " mismatch boolean",
    )


def raw_claims_year_reload(
    spark: SparkSession, path: str, load_date: date = REPORT_DATE
) -> DataFrame:
    """Overwrite raw claims only for the years in the release, then profile every year."""
    table_names = ["raw_claims"]
    with trial_warehouse(spark) as warehouse:
        import_raw_tables(warehouse, open_tables(spark, path), table_names)
        release = _read_release(spark, path)
        (audit,) = load_release(
            warehouse, release, load_date, LoadMode.YEARS, table_names, allow_empty=True
        )
        yearly_stats = (
            warehouse.read("raw_claims")
            .groupBy("data_year")
            .agg(count("*"), F.max("load_date"), F.sum(claim_payment()).cast("double"))
            .collect()
        )
    return create_literal_df(
        spark,
        [
            (year, year in audit.years, audit.before[year], *stats)
            for year, *stats in yearly_stats
        ],
        "data_year int, replaced boolean, rows_before bigint, rows_after bigint,"
        " latest_load_date date, total_payment double",
    )


def raw_append_load(
    spark: SparkSession, path: str, load_date: date = REPORT_DATE
) -> DataFrame:
    """Append all incoming claims, plus the providers and procedures that are new for their year."""
    with trial_warehouse(spark) as warehouse:
        import_raw_tables(warehouse, open_tables(spark, path))
        release = _read_release(spark, path)
        audits = load_release(
            warehouse, release, load_date, LoadMode.APPEND, allow_empty=True
        )
    return create_literal_df(
        spark,
        [
            (
                audit.table_name,
                year,
                audit.before[year],
                rows_after - audit.before[year],
                rows_after,
            )
            for audit in audits
            for year, rows_after in sorted(audit.after.items())
        ],
        "table_name string, data_year int, rows_before bigint, rows_appended bigint,"
        " rows_after bigint",
    )


def _read_release(spark: SparkSession, path: str) -> Release:
    return Release.of(read_table(spark, path, "release_records"))
