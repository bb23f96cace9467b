import os
import uuid
from pathlib import Path

import pytest

from claimlake.plans.star import Star
from claimlake.session import build_session
from claimlake.sources.stored import StoredTable
from claimlake.sources.warehouse import Warehouse
from tests import made_up, odd_rows, parallel

# The tests run many small queries, for which the optimizing JIT compiler only adds overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1g"
    " -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


def pytest_runtestloop(session):
    return parallel.run_in_workers(session) or None


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session in a time zone with daylight saving to expose time zone bugs."""
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    """Return a directory of all input tables, with nulls, duplicates, ties and extreme values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_rows.generate_edge_case_tables()
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return an empty warehouse with a unique catalog prefix."""
    prefix = f"t{uuid.uuid4().hex[:8]}_"
    return Warehouse(spark, str(tmp_path / "the warehouse"), catalog_prefix=prefix)


@pytest.fixture
def table(spark, tmp_path) -> StoredTable:
    """Return a stored table that has not been created yet."""
    return StoredTable(spark, str(tmp_path / "table"))


@pytest.fixture
def star_over(spark, tmp_path_factory):
    """Return a factory that builds the star schema from the given rows for each input table."""

    def build_star(**rows_by_table) -> Star:
        tables_dir = made_up.write_tables(
            tmp_path_factory.mktemp("tables"), **rows_by_table
        )
        return Star.at(spark, tables_dir)

    return build_star
