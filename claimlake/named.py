"""Registry of named queries for the CLI and other callers that look them up by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from claimlake.dashboard import queries as dashboard
from claimlake.history import queries as history
from claimlake.ingest import queries as ingest
from claimlake.insights import queries as insights
from claimlake.jobs import queries as jobs
from claimlake.monitoring import queries as monitoring
from claimlake.plans import queries as plans
from claimlake.quality import queries as quality
from claimlake.streaming import queries as streaming

_QUERY_MODULES = (
    ingest,
    plans,
    jobs,
    quality,
    dashboard,
    streaming,
    history,
    monitoring,
    insights,
)

NAMED_QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
