"""Schemas and primary keys of the input tables.

Keys and string lengths are informational. They are not enforced on load, so the raw layer
preserves the source data as delivered; the data quality reports list any violations.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BIGINT = LongType()
AMOUNT = DecimalType(12, 2)
TIMESTAMP_NTZ = TimestampNTZType()


def column(name: str, data_type: DataType, comment: str | None = None) -> StructField:
    """Build a nullable `StructField` with an optional catalog comment."""
    return StructField(
        name, data_type, metadata={"comment": comment} if comment else None
    )


_NPI_FIELD = column(
    "rndrng_npi", TEXT, "Ten-digit provider id, kept as text for its leading zeros"
)
_HCPCS_CODE_FIELD = column("hcpcs_cd", TEXT, "Procedure code")
_LOAD_METADATA_FIELDS = [
    column("load_date", DateType(), "Day on which the row was loaded"),
    column("data_year", IntegerType(), "Release year that the row describes"),
]

RAW_PROVIDERS = StructType(
    [
        _NPI_FIELD,
        column(
            "rndrng_prvdr_last_org_name",
            TEXT,
            "Family name, or the name of an organisation",
        ),
        column("rndrng_prvdr_first_name", TEXT, "Given name of an individual"),
        column("rndrng_prvdr_mi", TEXT, "Middle initial of an individual"),
        column(
            "rndrng_prvdr_crdntls",
            TEXT,
            "Degrees and licences as written; NA is one of them",
        ),
        column("rndrng_prvdr_gndr", TEXT, "M or F; newer releases leave it out"),
        column(
            "rndrng_prvdr_ent_cd", TEXT, "I for an individual, O for an organisation"
        ),
        column("rndrng_prvdr_st1", TEXT, "Street and number of the practice"),
        column(
            "rndrng_prvdr_st2", TEXT, "Suite, floor or other addition to the street"
        ),
        column("rndrng_prvdr_city", TEXT, "City of the practice"),
        column(
            "rndrng_prvdr_state_abrvtn", TEXT, "Postal code of the state or territory"
        ),
        column(
            "rndrng_prvdr_state_fips", TEXT, "Two-digit federal number of the state"
        ),
        column("rndrng_prvdr_zip5", TEXT, "Five-digit ZIP code of the practice"),
        column(
            "rndrng_prvdr_ruca",
            DecimalType(4, 1),
            "Commuting area: 1 urban to 10 rural",
        ),
        column("rndrng_prvdr_ruca_desc", TEXT, "The commuting area in words"),
        column("rndrng_prvdr_cntry", TEXT, "Country of a practice abroad"),
        column("rndrng_prvdr_type", TEXT, "Specialty under which the provider bills"),
        column(
            "rndrng_prvdr_mdcr_prtcptg_ind",
            TEXT,
            "Y if the provider accepts assignment",
        ),
        *_LOAD_METADATA_FIELDS,
    ]
)

RAW_PROCEDURES = StructType(
    [
        _HCPCS_CODE_FIELD,
        column("hcpcs_desc", TEXT, "What the code stands for"),
        column("hcpcs_drug_ind", TEXT, "Y if the code is a drug, N if not"),
        *_LOAD_METADATA_FIELDS,
    ]
)

RAW_CLAIMS = StructType(
    [
        _NPI_FIELD,
        _HCPCS_CODE_FIELD,
        column("place_of_srvc", TEXT, "F for a facility, O for an office"),
        column("tot_benes", DecimalType(10, 0), "People served; null where suppressed"),
        column("tot_srvcs", AMOUNT, "Services billed; drug units can be fractional"),
        column(
            "tot_bene_day_srvcs", AMOUNT, "Services counted once per person and day"
        ),
        column("avg_sbmtd_chrg", AMOUNT, "Dollars charged per service"),
        column("avg_mdcr_alowd_amt", AMOUNT, "Dollars allowed per service"),
        column("avg_mdcr_pymt_amt", AMOUNT, "Dollars paid per service"),
        column(
            "avg_mdcr_stdzd_amt",
            AMOUNT,
            "Dollars paid per service before regional adjustment",
        ),
        *_LOAD_METADATA_FIELDS,
    ]
)

RAW_TABLES = {
    "raw_providers": RAW_PROVIDERS,
    "raw_procedures": RAW_PROCEDURES,
    "raw_claims": RAW_CLAIMS,
}

RAW_KEYS = {
    "raw_providers": ["rndrng_npi", "data_year"],
    "raw_procedures": ["hcpcs_cd", "data_year"],
    "raw_claims": ["rndrng_npi", "hcpcs_cd", "place_of_srvc", "data_year"],
}

DECLARED_LENGTHS = {
    "rndrng_npi": 10,
    "hcpcs_cd": 5,
    "rndrng_prvdr_zip5": 5,
    "hcpcs_desc": 256,
}

# The 29 columns of a release file, mapped to their data types in the raw tables.
RELEASE_COLUMNS = {
    field.name: field.dataType
    for schema in RAW_TABLES.values()
    for field in schema
    if field not in _LOAD_METADATA_FIELDS
}

RELEASE_RECORDS = StructType(
    [
        column("file_name", TEXT),
        column("record_no", BIGINT),
        column("data_year", IntegerType()),
        column("record_text", TEXT),
    ]
)

CLAIM_CHANGES = StructType(
    [
        column("change_id", BIGINT, "Position in the change log"),
        column("statement_id", BIGINT, "Statement that made the change"),
        column("committed_at", TIMESTAMP_NTZ, "When that statement committed"),
        column("change_action", TEXT, "INSERT or DELETE"),
        column("is_update", BooleanType(), "True on both halves of an update"),
        column("row_id", TEXT, "Identity that a row keeps through its updates"),
        *RAW_CLAIMS,
    ]
)

PAYER_CLAIMS = StructType(
    [
        column("feed_row_id", BIGINT, "Position in the feed"),
        column("claim_id", TEXT, "The payer's id of the claim"),
        column("member_id", TEXT, "The insured person"),
        column("provider_npi", TEXT, "The billing provider"),
        column("service_date", DateType(), "Day of the service"),
        column("icd10_primary", TEXT, "Main diagnosis"),
        column("billed_amount", AMOUNT, "Dollars billed"),
        column("allowed_amount", AMOUNT, "Dollars allowed"),
        column("paid_amount", AMOUNT, "Dollars paid; negative for a reversal"),
        column("claim_status", TEXT, "PENDING, PAID, DENIED, ADJUSTED or REVERSED"),
        column("source_file_name", TEXT, "File in which the row was delivered"),
        column("loaded_at", TIMESTAMP_NTZ, "Time of the delivery"),
    ]
)

QUERY_HISTORY = StructType(
    [
        column("query_id", BIGINT),
        column("query_type", TEXT),
        column("query_text", TEXT),
        column("warehouse_name", TEXT),
        column("warehouse_size", TEXT),
        column("start_time", TIMESTAMP_NTZ),
        column("execution_status", TEXT),
        column("execution_ms", BIGINT),
        column("queued_ms", BIGINT),
        column("compile_ms", BIGINT),
        column("bytes_scanned", BIGINT),
        column("rows_produced", BIGINT),
        column("credits_used", DecimalType(12, 6)),
    ]
)

TASK_HISTORY = StructType(
    [
        column("run_id", BIGINT),
        column("task_name", TEXT),
        column("stream_name", TEXT),
        column("task_state", TEXT),
        column("scheduled_time", TIMESTAMP_NTZ),
        column("query_start_time", TIMESTAMP_NTZ),
        column("completed_time", TIMESTAMP_NTZ),
        column("rows_affected", BIGINT),
        column("error_message", TEXT),
    ]
)

TABLE_STORAGE = StructType(
    [
        column("table_id", BIGINT),
        column("table_catalog", TEXT),
        column("table_schema", TEXT),
        column("table_name", TEXT),
        column("active_bytes", BIGINT),
        column("time_travel_bytes", BIGINT),
        column("failsafe_bytes", BIGINT),
    ]
)

_USER = column("user_principal_name", TEXT)

INPUT_TABLES = {
    **RAW_TABLES,
    "release_records": RELEASE_RECORDS,
    "claim_changes": CLAIM_CHANGES,
    "payer_claims": PAYER_CLAIMS,
    "user_region_mapping": StructType([_USER, column("allowed_region", TEXT)]),
    "user_facility_mapping": StructType([_USER, column("allowed_entity_type", TEXT)]),
    "query_history": QUERY_HISTORY,
    "task_history": TASK_HISTORY,
    "table_storage": TABLE_STORAGE,
}
