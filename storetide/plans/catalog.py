"""Registry of the named queries available to the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from storetide.plans import (
    campaigns,
    estimates,
    loading,
    loyalty,
    metrics,
    network,
    predictions,
    privacy,
    quality,
    reports,
    stays,
    streams,
    traffic,
)

QUERY_MODULES = (
    *(reports, metrics, campaigns, loading, quality, privacy),
    *(traffic, loyalty, stays, network, streams, estimates, predictions),
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
