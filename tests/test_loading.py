from datetime import date

import pytest

from claimlake.errors import MissingInputError, ConfirmationRequiredError
from claimlake.ingest.load import LoadMode, load_release
from claimlake.ingest.raw_tables import create_raw_tables, count_raw_rows
from claimlake.ingest.release import Release
from claimlake.schemas import RAW_TABLES, RELEASE_COLUMNS
from claimlake.sources.warehouse import RAW
from tests import made_up
from tests.made_up import make_release_row
from tests.support import stopping_before_commit

RELEASE_ROWS = [
    make_release_row("1", "A"),
    make_release_row("1", "B", rndrng_prvdr_city="Later"),
    make_release_row("", "A"),
]


@pytest.fixture
def load(spark, warehouse):
    def load_rows(
        rows, year=2022, mode=LoadMode.REPLACE, columns=tuple(RELEASE_COLUMNS)
    ):
        records = made_up.make_release_records(
            "release.csv", made_up.format_csv_records(rows, columns), year
        )
        release = Release.of(made_up.make_dataframe(spark, "release_records", records))
        audits = load_release(warehouse, release, date(2024, 1, 20), mode)
        assert not any(audit.mismatch for audit in audits)
        return {audit.table_name: audit for audit in audits}

    return load_rows


def test_load_preserves_schema_and_keeps_first_record_per_provider(warehouse, load):
    audits = load(RELEASE_ROWS)
    assert [(a.rows_before, a.rows_after) for a in audits.values()] == [
        (-1, 2),
        (-1, 2),
        (-1, 3),
    ]
    assert {name: warehouse.read(name).schema for name in RAW_TABLES} == RAW_TABLES
    cities_df = warehouse.read("raw_providers").select(
        "rndrng_npi", "rndrng_prvdr_city"
    )
    assert dict(cities_df.collect()) == {"1": None, None: None}


@pytest.mark.parametrize(
    "mode, claims, providers",
    [
        (LoadMode.REPLACE, {2022: 1}, {2022: 1}),
        (LoadMode.YEARS, {2021: 3, 2022: 1}, {2021: 2, 2022: 1}),
        (LoadMode.APPEND, {2021: 3, 2022: 2}, {2021: 2, 2022: 1}),
    ],
)
def test_row_counts_per_load_mode_after_reloading_year(load, mode, claims, providers):
    load(RELEASE_ROWS, 2021)
    load(RELEASE_ROWS[2:], 2022, mode)
    audits = load(RELEASE_ROWS[2:], 2022, mode)
    assert (audits["raw_claims"].after, audits["raw_providers"].after) == (
        claims,
        providers,
    )


def test_interrupted_load_commits_nothing_and_can_be_retried(warehouse, load):
    load(RELEASE_ROWS)
    with stopping_before_commit():
        load(RELEASE_ROWS[:1], mode=LoadMode.YEARS)
    assert warehouse.read("raw_claims").count() == 3
    load(RELEASE_ROWS[:1], mode=LoadMode.YEARS)
    assert count_raw_rows(warehouse) == dict.fromkeys(RAW_TABLES, 1)


def test_empty_release_raises_without_modifying_tables(warehouse, load):
    create_raw_tables(warehouse)
    with pytest.raises(MissingInputError):
        load([])
    assert {warehouse.table(RAW, name).latest().operation for name in RAW_TABLES} == {
        "create"
    }


def test_missing_columns_log_warning(load, caplog):
    load(
        RELEASE_ROWS,
        columns=[name for name in RELEASE_COLUMNS if name != "rndrng_prvdr_gndr"],
    )
    assert "lacks them: rndrng_prvdr_gndr" in caplog.text


def test_drop_first_requires_confirmation(warehouse, load):
    load(RELEASE_ROWS)
    with pytest.raises(ConfirmationRequiredError):
        create_raw_tables(warehouse, drop_first=True)
    create_raw_tables(warehouse, ["raw_claims"], drop_first=True, confirmed=True)
    row_counts = create_raw_tables(warehouse)
    assert row_counts == {"raw_providers": 2, "raw_procedures": 2, "raw_claims": 0}
