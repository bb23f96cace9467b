"""Registry of the warehouse's streaming consumers, with their source schemas and target tables."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from claimlake.errors import MissingInputError
from claimlake.ingest.reload import get_change_log
from claimlake.plans.star import Star
from claimlake.schemas import CLAIM_CHANGES, PAYER_CLAIMS
from claimlake.sources.tables import Feed
from claimlake.sources.warehouse import REPORTS, STAGING, Warehouse
from claimlake.streaming import claim_merge, claim_streams, payer_merge, payer_monitors


class Consumer(NamedTuple):
    """A streaming consumer. `start` takes a feed and a target table, plus `star` if `needs_star`."""

    feed_schema: StructType
    layer: str
    table: str
    start: Callable[..., StreamingQuery]
    needs_star: bool = False


CONSUMERS = {
    "claim-changes": Consumer(
        CLAIM_CHANGES, STAGING, claim_merge.STAGING_TABLE, claim_streams.sync_claims
    ),
    "new-claims": Consumer(
        CLAIM_CHANGES,
        STAGING,
        claim_streams.NEW_CLAIMS_TABLE,
        claim_streams.append_new_claims,
    ),
    "live-totals": Consumer(
        CLAIM_CHANGES,
        REPORTS,
        claim_streams.LIVE_TOTALS_TABLE,
        claim_streams.track_payment_totals,
        needs_star=True,
    ),
    "payer-claims": Consumer(
        PAYER_CLAIMS,
        STAGING,
        payer_merge.CURRENT_CLAIMS_TABLE,
        payer_merge.merge_payer_feed,
    ),
    "payer-first-deliveries": Consumer(
        PAYER_CLAIMS,
        STAGING,
        payer_merge.FIRST_DELIVERIES_TABLE,
        partial(payer_merge.merge_payer_feed, insert_only=True),
    ),
    "payer-hours": Consumer(
        PAYER_CLAIMS,
        REPORTS,
        payer_monitors.HOURLY_TABLE,
        payer_monitors.monitor_deliveries,
    ),
    "payer-members": Consumer(
        PAYER_CLAIMS,
        REPORTS,
        payer_monitors.MEMBERS_TABLE,
        payer_monitors.estimate_monthly_members,
    ),
}


def start_consumer(
    warehouse: Warehouse,
    name: str,
    feed_path: str | None,
    hourly: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the named consumer from `CONSUMERS`, resuming from its checkpoint.

    Without a `feed_path`, claim change consumers read the change log written by warehouse reloads.
    """
    consumer = CONSUMERS[name]
    if consumer.feed_schema == CLAIM_CHANGES:
        feed = replace(
            get_change_log(warehouse, feed_path), files_per_batch=files_per_batch
        )
    elif feed_path:
        feed = Feed(warehouse.spark, feed_path, consumer.feed_schema, files_per_batch)
    else:
        raise MissingInputError(f"The stream {name} needs the path of the payer feed")
    table = warehouse.table(consumer.layer, consumer.table)
    extra_kwargs = {"star": Star(warehouse)} if consumer.needs_star else {}
    return consumer.start(feed, table, hourly=hourly, **extra_kwargs)
