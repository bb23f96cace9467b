"""Tests for reading CSV files. All malformed input here is synthetic."""

import gzip
from random import Random

import pytest

from claimlake.errors import CorruptInputError, MissingInputError
from claimlake.ingest.release import FILE_ORDER, Release
from claimlake.schemas import RELEASE_COLUMNS
from claimlake.sources.csv_files import MAX_LINES_PER_RECORD, read_csv_records
from tests import made_up
from tests.support import settings

CSV_FRAGMENTS = ["a", "NA", "007", " ", ",", '"', "\n", "\r\n", "\r"]
CSV_FRAGMENTS += ["\\", "\t", "#", "\0", "é", "😀", "null"]
SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
}
MALFORMED_RECORDS = {
    "never closed": '1,"A\n2,B\n',
    "never opened": '1,A"\n2,B"\n',
    "two strays far apart": '1,"A\n' + "2,B\n" * MAX_LINES_PER_RECORD + '3,"C\n',
}


def read_cells(spark, path, *columns) -> list[tuple]:
    release = Release.of(read_csv_records(spark, str(path), 2022))
    return list(
        map(tuple, release.cells().orderBy(FILE_ORDER).select(*columns).collect())
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_arbitrary_cells_round_trip_across_file_splits(spark, tmp_path, line_end):
    rng = Random(1)

    def generate_cell() -> str:
        return "".join(rng.choices(CSV_FRAGMENTS, k=rng.randint(0, 3)))

    expected = []
    for name in ("first.csv", "second.csv"):
        rows = [
            {column: generate_cell() for column in RELEASE_COLUMNS} for _ in range(100)
        ]
        records = made_up.format_csv_records(
            rows, rng.sample(list(RELEASE_COLUMNS), 29)
        )
        (tmp_path / name).write_bytes(line_end.join(records).encode("utf-8-sig"))
        expected += [tuple(cell or None for cell in row.values()) for row in rows]
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert read_cells(spark, tmp_path, *RELEASE_COLUMNS) == expected


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    header = ' HCPCS_Cd ,New,"Rndrng_NPI",hcpcs_cd'
    (tmp_path / "a.csv").write_text(f"{header}\nA1,x,01,again,more\n\n \nA2\n")
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b'rndrng_npi,hcpcs_desc\n"",5" needle\n')
    )
    assert read_cells(spark, tmp_path, "rndrng_npi", "hcpcs_cd", "hcpcs_desc") == [
        ("01", "A1", None),
        (None, "A2", None),
        (None, None, '5" needle'),
    ]


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        read_csv_records(spark, str(tmp_path / "nowhere"), 2022)


@pytest.mark.parametrize("records", MALFORMED_RECORDS.values(), ids=MALFORMED_RECORDS)
def test_unbalanced_quote_raises_instead_of_merging_records(spark, tmp_path, records):
    for name in ("first.csv", "second.csv"):
        (tmp_path / name).write_text(f"rndrng_npi,hcpcs_cd\n{records}")
    with pytest.raises(
        CorruptInputError, match="Unbalanced quote in line 2 of .*first.csv"
    ):
        read_cells(spark, tmp_path, "rndrng_npi")


@pytest.mark.parametrize("max_chunks, kept", [(None, 20), (3, 12), (9, 20), (0, 0)])
def test_max_chunks_limits_load_to_whole_chunks_in_file_order(spark, max_chunks, kept):
    records = []
    for name in "ba":
        lines = [line for number in range(10) for line in (f"{name}{number}", "")]
        records += made_up.make_release_records(name, ["rndrng_npi", *lines])
    Random(1).shuffle(records)
    release = Release.of(made_up.make_dataframe(spark, "release_records", records))
    actual_df = release.first_chunks(max_chunks, chunk_rows=4, block_size=3).cells()
    npis = [f"{name}{number}" for name in "ab" for number in range(10)][:kept]
    assert sorted(actual_df.select("row_no", "chunk_no", "rndrng_npi").collect()) == [
        (position + 1, position // 4 + 1, npi) for position, npi in enumerate(npis)
    ]
