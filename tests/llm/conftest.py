import pyarrow.parquet as pq
import pytest

from claimlake.operators import joins
from claimlake.operators.shaping import create_literal_df
from tests.support import settings


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Return the sample corpus directory."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(sample) -> dict[int, str]:
    rows = pq.read_table(f"{sample}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="session")
def sample_labels(sample) -> list[dict]:
    return pq.read_table(f"{sample}/labels.parquet").to_pylist()


@pytest.fixture(scope="session")
def docs_of(spark):
    """Return a factory for DataFrames of (doc_id, text, ...) rows; extra columns are strings."""

    def create_docs_df(rows, *extra_columns: str):
        string_columns_ddl = ", ".join(
            f"`{name}` string" for name in ("text", *extra_columns)
        )
        return create_literal_df(
            spark, rows, f"doc_id long, {string_columns_ddl}"
        ).repartition(3)

    return create_docs_df


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so both sides are shuffled, as they would be on a large corpus."""
    monkeypatch.setattr(joins, "BROADCAST_BUDGET_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
