"""Quarantine invalid raw rows, build models from the valid rows, and publish them if tests pass.

The raw tables are not modified. The staging views filter out invalid rows, which are written to
quarantine tables so that they can be corrected at the source.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, expr, when
from pyspark.sql.types import ArrayType, DecimalType, StructType

from claimlake.jobs.build import publish_views, stage_mart
from claimlake.operators.shaping import create_literal_df
from claimlake.plans.staging import VIEWS
from claimlake.plans.star import MART_MODELS, Star
from claimlake.quality.declared import build_model_tests
from claimlake.quality.expectations import MAX_PAYMENT
from claimlake.quality.testing import run_model_tests, summarise_tests
from claimlake.schemas import RAW_CLAIMS, RAW_TABLES, TEXT, column
from claimlake.session import map_concurrently
from claimlake.sources.layout import Definition
from claimlake.sources.warehouse import MARTS, REPORTS, Warehouse

_REPORT_SCHEMA = (
    "model string, quarantined_rows bigint, row_count bigint, warned int, failed int,"
    " published boolean"
)


@dataclass(frozen=True)
class _CandidateModels(Star):
    """Models whose marts are staged but not yet published."""

    marts: Mapping[str, DataFrame] = field(default_factory=dict)

    @property
    def is_published(self) -> bool:
        return True

    def model(self, name: str) -> DataFrame:
        return self.marts[name] if name in self.marts else super().model(name)


def publish_with_quarantine(warehouse: Warehouse, star: Star) -> DataFrame:
    """Quarantine invalid rows, build and test the models, and publish them if no test fails.

    Returns one report row per model. Each run overwrites the `reports.quarantined_<raw table>`
    tables, whether or not it publishes.
    """
    spark = warehouse.spark
    rules_by_table = {
        view.source: _get_quarantine_rules(star, name) for name, view in VIEWS.items()
    }
    filtered_star = replace(
        star,
        row_filters={
            name: _build_valid_row_predicate(rules)
            for name, rules in rules_by_table.items()
        },
    )
    raw_counts = map_concurrently(
        spark,
        lambda item: _quarantine_invalid_rows(warehouse, star, *item),
        rules_by_table.items(),
    )

    tables = {name: warehouse.table(MARTS, name) for name in MART_MODELS}
    base_versions = {name: table.latest() for name, table in tables.items()}
    staged = map_concurrently(
        spark, lambda name: stage_mart(warehouse, filtered_star, name), tables
    )
    snapshots = dict(zip(tables, staged))
    marts = {name: tables[name].read(snapshot) for name, snapshot in snapshots.items()}
    candidate = _CandidateModels(
        star.tables, star.loaded_at, star.span, filtered_star.row_filters, marts
    )
    test_summaries = summarise_tests(run_model_tests(candidate)).collect()
    if all(summary.run_passed for summary in test_summaries):
        for name, snapshot in snapshots.items():
            tables[name].publish(snapshot, "replace", base_versions[name])
        publish_views(warehouse, filtered_star)

    row_counts = dict(zip(VIEWS, raw_counts)) | {
        name: (None, s.row_count) for name, s in snapshots.items()
    }
    report = [
        (t.model, *row_counts[t.model], t.warned, t.failed, t.run_passed)
        for t in test_summaries
    ]
    return create_literal_df(spark, report, _REPORT_SCHEMA)


def _get_quarantine_rules(star: Star, view_name: str) -> dict[str, str]:
    """Map each rule name for a view's raw table to the SQL predicate that matches violations."""
    view = VIEWS[view_name]
    raw_names = {name: raw_name for raw_name, name in view.names.items()}
    rules = {}
    for test in build_model_tests(star.span)[view_name]:
        raw_name = raw_names[test.column]
        rules[f"{raw_name}_{test.kind}"] = test.fails_when.replace(
            test.column, raw_name, 1
        )
    if view.source == "raw_claims":
        measures = (
            raw_field.name
            for raw_field in RAW_CLAIMS
            if isinstance(raw_field.dataType, DecimalType)
        )
        rules |= {f"{name}_not_negative": f"{name} < 0" for name in measures}
        rules["avg_mdcr_pymt_amt_plausible"] = f"avg_mdcr_pymt_amt > {MAX_PAYMENT}"
    return rules


def _build_valid_row_predicate(rules: Mapping[str, str]) -> str:
    return f"({' OR '.join(rules.values())}) IS NOT TRUE"


def _quarantine_invalid_rows(
    warehouse: Warehouse, star: Star, table_name: str, rules: Mapping[str, str]
) -> tuple[int, int]:
    """Quarantine a raw table's invalid rows and return the (invalid, valid) row counts."""
    raw_df = star.tables.read(table_name)
    violations = array(
        *(when(expr(condition), rule) for rule, condition in rules.items())
    )
    violations_field = column(
        "broken_rules", ArrayType(TEXT), "Every rule that the row breaks"
    )
    schema = StructType([*RAW_TABLES[table_name], violations_field])
    snapshot = warehouse.table(REPORTS, f"quarantined_{table_name}").replace(
        raw_df.filter(~expr(_build_valid_row_predicate(rules))).withColumn(
            violations_field.name, array_compact(violations)
        ),
        Definition(schema, f"Rows of {table_name} kept out of the marts"),
    )
    return snapshot.row_count, raw_df.count() - snapshot.row_count
