"""Staging views that give raw columns readable names without filtering rows or changing values."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from claimlake.functions.calendar import timestamp_ntz_sql
from claimlake.schemas import RAW_TABLES

LOADED_AT = "_loaded_at"
_LOAD_METADATA_COLUMNS = {"data_year": "data_year", "load_date": "_source_load_date"}


@dataclass(frozen=True)
class StagingView:
    """A view defined by a source table and a mapping from raw to staging column names."""

    source: str
    comment: str
    names: dict[str, str]

    def select_list(self, loaded_at: datetime) -> list[str]:
        """Return the view's columns as SQL expressions."""
        select_exprs = [
            f"{raw_name} AS {name}" for raw_name, name in self.names.items()
        ]
        return [*select_exprs, f"{timestamp_ntz_sql(loaded_at)} AS {LOADED_AT}"]

    def over(self, raw_df: DataFrame, loaded_at: datetime) -> DataFrame:
        """Apply the view's projection to any DataFrame with the source table's schema."""
        return raw_df.selectExpr(*self.select_list(loaded_at))

    def column_comments(self) -> dict[str, str]:
        """Return the source table's column comments, keyed by staging column name."""
        schema = RAW_TABLES[self.source]
        comments = {
            name: schema[raw_name].metadata["comment"]
            for raw_name, name in self.names.items()
        }
        return {**comments, LOADED_AT: "When the models were built"}


CLAIMS_VIEW = StagingView(
    "raw_claims",
    "Yearly use and payment per provider, procedure and place of service",
    {
        "rndrng_npi": "provider_npi",
        "hcpcs_cd": "hcpcs_code",
        "place_of_srvc": "place_of_service",
        "tot_benes": "beneficiary_count",
        "tot_srvcs": "total_services",
        "tot_bene_day_srvcs": "beneficiary_day_services",
        "avg_sbmtd_chrg": "avg_submitted_charge",
        "avg_mdcr_alowd_amt": "avg_medicare_allowed_amount",
        "avg_mdcr_pymt_amt": "avg_medicare_payment",
        "avg_mdcr_stdzd_amt": "avg_medicare_standardized_amount",
        **_LOAD_METADATA_COLUMNS,
    },
)

PROVIDERS_VIEW = StagingView(
    "raw_providers",
    "Provider attributes as of each release year and load",
    {
        "rndrng_npi": "provider_npi",
        "rndrng_prvdr_last_org_name": "last_org_name",
        "rndrng_prvdr_first_name": "first_name",
        "rndrng_prvdr_mi": "middle_initial",
        "rndrng_prvdr_crdntls": "credentials",
        "rndrng_prvdr_ent_cd": "entity_code",
        "rndrng_prvdr_st1": "address_line_1",
        "rndrng_prvdr_st2": "address_line_2",
        "rndrng_prvdr_city": "city",
        "rndrng_prvdr_state_abrvtn": "state_abbr",
        "rndrng_prvdr_state_fips": "state_fips",
        "rndrng_prvdr_zip5": "zip5",
        "rndrng_prvdr_ruca": "ruca_code",
        "rndrng_prvdr_ruca_desc": "ruca_description",
        "rndrng_prvdr_cntry": "country",
        "rndrng_prvdr_type": "specialty",
        "rndrng_prvdr_mdcr_prtcptg_ind": "medicare_participating_ind",
        **_LOAD_METADATA_COLUMNS,
    },
)

PROCEDURES_VIEW = StagingView(
    "raw_procedures",
    "Procedure descriptions as of each release year and load",
    {
        "hcpcs_cd": "hcpcs_code",
        "hcpcs_desc": "hcpcs_description",
        "hcpcs_drug_ind": "drug_indicator",
        **_LOAD_METADATA_COLUMNS,
    },
)

VIEWS = {
    "stg_claims": CLAIMS_VIEW,
    "stg_providers": PROVIDERS_VIEW,
    "stg_procedures": PROCEDURES_VIEW,
}
