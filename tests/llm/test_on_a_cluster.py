"""Test corpus queries under large-cluster conditions: no broadcasts and different partitioning."""

import re
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from claimlake.llm import queries
from claimlake.llm.__main__ import main
from claimlake.llm.batches import BATCH_BYTES_SETTING
from claimlake.operators import joins
from tests.support import assert_same_rows, get_final_plan, settings

QUERIES_WITH_JOINS = [
    queries.near_duplicates,
    queries.quality_selection,
    queries.repeated_lines_removed,
    queries.source_mix,
    queries.sharded_documents,
    queries.toxicity_scores,
    queries.nearest_embeddings,
    queries.exact_duplicates,
]
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    BATCH_BYTES_SETTING: "20000",
}


@pytest.fixture(scope="module")
def outcomes(spark, sample, tmp_path_factory) -> dict:
    """Map each query to its baseline rows and its (plan, rows) on repartitioned tables."""
    repartitioned_dir = tmp_path_factory.mktemp("shuffled")
    for table in ("documents.parquet", "labels.parquet", "embeddings.parquet"):
        spark.read.parquet(f"{sample}/{table}").repartition(3).write.parquet(
            f"{repartitioned_dir}/{table}"
        )

    def run_repartitioned(query) -> tuple[str, list]:
        result_df = query(spark, str(repartitioned_dir))
        return get_final_plan(result_df), result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        baselines = list(
            pool.map(lambda query: query(spark, sample).collect(), QUERIES_WITH_JOINS)
        )
        with settings(spark, LARGE_DATA_CONF), patch.object(
            joins, "BROADCAST_BUDGET_BYTES", -1
        ):
            return dict(
                zip(
                    QUERIES_WITH_JOINS,
                    zip(baselines, pool.map(run_repartitioned, QUERIES_WITH_JOINS)),
                )
            )


@pytest.mark.parametrize("query", QUERIES_WITH_JOINS)
def test_results_are_independent_of_join_strategy_partitioning_and_batch_size(
    outcomes, query
):
    baseline, (plan, rows) = outcomes[query]
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
    assert_same_rows(rows, baseline)


def test_cli_writes_query_output_and_refuses_to_overwrite(spark, sample, tmp_path):
    argv = ["license_notices", "--tables", sample, "--output", str(tmp_path / "found")]
    assert (main(argv), main(argv)) == (0, 1)
    assert (
        not spark.read.parquet(str(tmp_path / "found"))
        .filter("labels = 'mit'")
        .isEmpty()
    )
