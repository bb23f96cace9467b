"""Publish the staging views and build the mart tables."""

import logging
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from claimlake.operators.shaping import union_all
from claimlake.plans.staging import VIEWS
from claimlake.plans.star import CALENDAR, MART_MODELS, STATIC, Star
from claimlake.session import map_concurrently
from claimlake.sources import catalog
from claimlake.sources.stored import Snapshot
from claimlake.sources.warehouse import MARTS, STAGING, Warehouse

log = logging.getLogger(__name__)


def publish_views(warehouse: Warehouse, star: Star) -> list[str]:
    """Create or replace the staging views over the raw tables of `star` and return their names."""
    spark = warehouse.spark
    for name, view in VIEWS.items():
        view_name = warehouse.catalog_name(STAGING, name)
        columns = ", ".join(view.select_list(star.loaded_at))
        query = f"SELECT {columns} FROM {star.tables.sql_name(view.source)}"
        if condition := star.row_filters.get(view.source):
            query += f" WHERE {condition}"
        catalog.ensure_database(spark, view_name, warehouse.layer_path(STAGING))
        catalog.publish_view(
            spark, view_name, view.comment, view.column_comments(), query
        )
    return list(VIEWS)


def stage_mart(warehouse: Warehouse, star: Star, name: str) -> Snapshot:
    """Write a new mart snapshot without publishing it. An extended calendar keeps its bounds."""
    table = warehouse.table(MARTS, name)
    mart = MART_MODELS[name]
    mart_df = mart.derive(star.whole())
    snapshot = table.stage(mart_df, mart.definition(mart_df), rebalance=False)
    return replace(snapshot, marks=table.marks()) if name == CALENDAR else snapshot


def build_marts(
    warehouse: Warehouse, star: Star, cadence: str | None = None
) -> dict[str, int]:
    """Rebuild the marts with the given cadence (default: all) from the staging models of `star`.

    Each mart is replaced atomically, so an interrupted build is safe to rerun. Returns the row
    count of each mart.
    """

    def build_mart(name: str) -> int:
        table = warehouse.table(MARTS, name)
        previous = table.latest()
        published = table.publish(
            stage_mart(warehouse, star, name), "replace", previous
        )
        log.info("Built %s with %d rows", name, published.row_count)
        return published.row_count

    mart_names = [
        name for name, mart in MART_MODELS.items() if cadence in (None, mart.cadence)
    ]
    return dict(
        zip(mart_names, map_concurrently(warehouse.spark, build_mart, mart_names))
    )


def build_models(
    warehouse: Warehouse, star: Star, cadence: str | None = None
) -> list[str]:
    """Publish the views (daily cadence), then the marts, and return the built model names."""
    views = [] if cadence == STATIC else publish_views(warehouse, star)
    return [*views, *build_marts(warehouse, star, cadence)]


def register_warehouse(warehouse: Warehouse, star: Star) -> list[str]:
    """Register all tables and views in a new catalog and return their SQL names.

    A session without a metastore starts with an empty catalog, so call this before running any SQL.
    """
    tables = [warehouse.table(*name) for name in warehouse.table_names()]
    for table in tables:
        table.register()
    views = [
        warehouse.catalog_name(STAGING, name) for name in publish_views(warehouse, star)
    ]
    return [*(table.catalog_name for table in tables), *views]


def count_published_rows(warehouse: Warehouse, models: Iterable[str]) -> DataFrame:
    """Return each model's layer, materialization and row count as queried through the catalog."""

    def count_model_rows(model: str) -> DataFrame:
        layer, materialization = (
            (STAGING, "view") if model in VIEWS else (MARTS, "table")
        )
        return warehouse.spark.table(warehouse.catalog_name(layer, model)).select(
            lit(model).alias("model"),
            lit(layer).alias("layer"),
            lit(materialization).alias("materialization"),
            count("*").alias("row_count"),
        )

    return union_all(map(count_model_rows, models))
