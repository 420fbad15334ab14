"""Jobs exposed as ``(spark, folder)`` query functions, where ``folder`` contains the clinical tables.

See :class:`~cohortflow.sources.warehouse.Warehouse` for the tables. Queries write their output to
a new directory under ``spark.checkpoint.dir``. To override the location, pass ``output`` where
supported, or call the jobs in ``plans`` and ``streaming`` directly. Each module has a matching
``<module>_sql`` module with equivalent DuckDB SQL for independent validation.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortflow.queries import (
    audits,
    cohorts,
    estimates,
    features,
    files,
    merges,
    scoring,
    statistics,
    streams,
    training,
)

_BATCH_MODULES = (
    files,
    cohorts,
    statistics,
    features,
    audits,
    estimates,
    training,
    scoring,
)
_STATEFUL_MODULES = (merges, streams)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in _BATCH_MODULES + _STATEFUL_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
