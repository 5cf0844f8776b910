"""Registry of batch jobs by name. A job is a public function that takes `(spark, source, ...)`."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from dockhand.exchange import cleaning, exports, flat_files, vendor_extracts
from dockhand.hierarchies import bridges, dated, health, lineage
from dockhand.history import orders, reconciliation, vendors
from dockhand.models import anomalies, categories, forecasts, segments
from dockhand.monitoring import messages, outcomes
from dockhand.plans import archiving, promotion, runs, snapshots
from dockhand.quality import duplicates, integrity, profiles
from dockhand.recipes import lookups, rows, values
from dockhand.reports import approvals, payables, rates, rollups, spend


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


JOBS = _discover_jobs(
    runs,
    snapshots,
    promotion,
    archiving,
    bridges,
    dated,
    health,
    lineage,
    exports,
    flat_files,
    vendor_extracts,
    cleaning,
    outcomes,
    messages,
    vendors,
    orders,
    reconciliation,
    spend,
    rollups,
    approvals,
    payables,
    rates,
    integrity,
    profiles,
    duplicates,
    forecasts,
    categories,
    segments,
    anomalies,
)
RECIPES = _discover_jobs(values, rows, lookups)
