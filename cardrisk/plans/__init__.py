"""Named queries over a data folder. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output also take `out`, the output folder, which defaults to a new temporary folder.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cardrisk.plans import (
    drift,
    evaluation,
    features,
    loading,
    monitoring,
    scoring,
    streams,
    training,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in (
            loading,
            features,
            training,
            scoring,
            evaluation,
            drift,
            monitoring,
            streams,
        )
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
