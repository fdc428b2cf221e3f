"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tiffin.plans import (
    couriers,
    customers,
    deliveries,
    ingest,
    live,
    menus,
    orders,
    places,
    predictions,
    quality,
    reports,
    restaurants,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    live,
    upkeep,
    quality,
    reports,
    orders,
    deliveries,
    restaurants,
    menus,
    customers,
    couriers,
    places,
    predictions,
)

JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
