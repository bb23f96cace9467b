"""Factories for test input rows. All providers, members, users and amounts are synthetic."""

import csv
import io
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from claimlake.schemas import INPUT_TABLES, RAW_CLAIMS, RELEASE_COLUMNS

NPI, CODE = "9000000001", "98107"
MEASURES = RAW_CLAIMS.names[3:10]


def make_row(table: str, **values) -> dict:
    """Build a row for an input table, defaulting unspecified columns to null."""
    schema = INPUT_TABLES[table]
    for name, value in values.items():
        if isinstance(schema[name].dataType, DecimalType) and value is not None:
            values[name] = Decimal(str(value))
    return dict.fromkeys(schema.names) | values


def claim(
    npi=NPI, code=CODE, year=2022, place="O", services=10, paid=20, **values
) -> dict:
    defaults = dict.fromkeys(MEASURES, 5) | {"load_date": date(2023, 6, 1)}
    overrides = {
        "tot_srvcs": services,
        "avg_mdcr_pymt_amt": paid,
        "place_of_srvc": place,
    }
    key = {"rndrng_npi": npi, "hcpcs_cd": code, "data_year": year}
    return make_row("raw_claims", **key | defaults | overrides | values)


def make_provider(
    npi=NPI, year=2022, state="CA", loaded=date(2023, 6, 1), **values
) -> dict:
    defaults = {
        "last_org_name": "Dorvan",
        "ent_cd": "I",
        "type": "Cardiology",
        "state_abrvtn": state,
    }
    columns = {
        f"rndrng_prvdr_{name}": value for name, value in (defaults | values).items()
    }
    return make_row(
        "raw_providers", rndrng_npi=npi, data_year=year, load_date=loaded, **columns
    )


def procedure(
    code=CODE, year=2022, text="Office visit", drug="N", loaded=date(2023, 6, 1)
) -> dict:
    values = {"hcpcs_cd": code, "hcpcs_desc": text, "hcpcs_drug_ind": drug}
    return make_row("raw_procedures", data_year=year, load_date=loaded, **values)


def make_change(
    change_id, action, of_claim, update=False, at=datetime(2024, 1, 16), statement=1
) -> dict:
    log_columns = {
        "change_id": change_id,
        "statement_id": statement,
        "committed_at": at,
        "change_action": action,
        "is_update": update,
        "row_id": f"row{change_id}",
    }
    return log_columns | of_claim


def make_delivery(feed_row_id, claim_id, **values) -> dict:
    defaults = {
        "member_id": "M1",
        "service_date": date(2023, 1, 2),
        "loaded_at": datetime(2023, 2, 1),
    }
    return make_row(
        "payer_claims", feed_row_id=feed_row_id, claim_id=claim_id, **defaults | values
    )


def make_release_row(npi=NPI, code=CODE, **overrides) -> dict:
    """Build a release row whose default values pass all data quality tests."""
    values = claim(npi, code) | make_provider(npi) | procedure(code) | overrides
    return {name: values[name] for name in RELEASE_COLUMNS}


def format_csv_record(fields: Iterable) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n").writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def format_csv_records(
    rows: Iterable[dict], columns: Sequence[str] = tuple(RELEASE_COLUMNS)
) -> list[str]:
    """Return a title-case header followed by one CSV record per row."""
    records = (format_csv_record(row.get(name) for name in columns) for row in rows)
    return [",".join(columns).title(), *records]


def make_release_records(
    file_name: str, records: Iterable[str], year=2022, first_no=1
) -> list[dict]:
    return [
        make_row(
            "release_records",
            file_name=file_name,
            record_no=record_no,
            data_year=year,
            record_text=text,
        )
        for record_no, text in enumerate(records, first_no)
    ]


def make_dataframe(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), INPUT_TABLES[table])


def write_file(path: Path, table: str, rows: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)
    return str(path)


def write_tables(tables_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write each input table to `tables_dir` as Parquet, leaving unspecified tables empty."""
    for table in INPUT_TABLES:
        write_file(tables_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(tables_dir)


def _to_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table]))
