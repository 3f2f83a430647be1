"""Named queries over a data directory. Each is a function of `(spark, data_dir)` that returns a DataFrame.

Queries apply the operators and jobs to the standard tables. Any output is written to a new scratch
directory; call the underlying job to choose the path. The `*_sql` modules provide independent DuckDB SQL
reference implementations that the tests compare against.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallygraph.plans import census, edits, files, links, network, streams


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in this package, keyed by name."""
    return {
        name: function
        for module in (files, census, streams, links, network, edits)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
