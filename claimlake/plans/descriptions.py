"""Catalog comments for derived mart columns. Other columns inherit their staging comments."""

PROVIDER_DESCRIPTIONS = {
    "provider_name": "Display name: 'Last, First I' for an individual, else the organisation",
    "gender": "Always null, as current releases no longer publish it",
    "entity_type": "Individual, Organization or Unknown",
    "urban_rural_classification": "Class of the provider's commuting area code",
    "source_data_year": "Release year from which the attributes come",
}

PROCEDURE_DESCRIPTIONS = {
    "hcpcs_level": "Level I for codes that start with a digit, else level II",
    "hcpcs_category": "Kind of service, told by the start of the code",
    "source_data_year": "Release year from which the description comes",
}

GEOGRAPHY_DESCRIPTIONS = {
    "avg_ruca_code": "Mean commuting area code of the state's provider rows",
    "provider_count": "Provider rows of the state, over all years and loads",
    "state_name": "Full name, or the code itself if it is not a known state or territory",
    "census_region": "One of the four census regions, or Territory / Other",
    "census_division": "One of the nine census divisions, or Territory / Other",
    "urban_rural_classification": "Class of the state's mean commuting area code",
}

DATE_DESCRIPTIONS = {
    "date_day": "The day; there are no gaps",
    "year": "Calendar year",
    "quarter_of_year": "Calendar quarter, 1 to 4",
    "quarter_label": "Calendar quarter as Q1 to Q4",
    "month_of_year": "Month, 1 to 12",
    "month_name": "English name of the month",
    "month_name_short": "First three letters of the month",
    "year_month": "Year and month as text that sorts in time order",
    "week_of_year": "ISO week, 1 to 53",
    "day_of_month": "Day within the month",
    "day_of_year": "Day within the year",
    "day_of_week_iso": "Monday is 1 and Sunday is 7",
    "day_name": "First three letters of the weekday",
    "is_weekend": "True on Saturdays and Sundays",
    "fiscal_year": "Fiscal year, which opens on October 1 of the year before",
    "fiscal_quarter": "Fiscal quarter; October to December is 1",
}

FACT_DESCRIPTIONS = {
    "claim_key": "MD5 of provider, procedure and year",
    "state_abbr": "The provider's current state, which may differ from that in the fact's year",
    "total_services": "Services over all places",
    "beneficiary_count": "Greatest count of people served in any one place",
    "total_beneficiary_day_services": "Services counted once per person and day, over all places",
    "avg_submitted_charge": "Dollars charged per service, weighted by services",
    "avg_medicare_payment": "Dollars paid per service, weighted by services",
    "total_submitted_charges": "Dollars charged, estimated from averages and services",
    "total_medicare_allowed": "Dollars allowed, estimated from averages and services",
    "total_medicare_payment": "Dollars paid, estimated from averages and services",
    "total_medicare_standardized": "Dollars paid before regional adjustment, estimated likewise",
}

PROVIDER_HISTORY_DESCRIPTIONS = {
    "version_no": "Number of the version, from 1 for each provider",
    "valid_from_year": "First release year of the version",
    "valid_to_year": "First release year of the next version; null for the last",
    "is_current": "Whether this is the version that the provider dimension shows",
}
