"""Change detection between two versions of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.numbers import zero_if_null
from tallygraph.graph.model import ENDPOINT_COLUMNS, Graph

_BEFORE, _AFTER, _BOTH = 1, 2, 3


def graph_changes(before: Graph, after: Graph) -> DataFrame:
    """Count the distinct outgoing edges added, removed and kept for each vertex in either graph.

    `change` is 'added' or 'removed' for a vertex present in only one graph, and otherwise 'relinked' or 'unchanged'.
    """
    presence = F.col("sides")
    edges = _flag_row_presence(
        before.edges.select(*ENDPOINT_COLUMNS), after.edges.select(*ENDPOINT_COLUMNS)
    )
    counts = edges.groupBy(F.col("src").alias("id")).agg(
        F.count_if(presence == _AFTER).alias("n_added"),
        F.count_if(presence == _BEFORE).alias("n_removed"),
        F.count_if(presence == _BOTH).alias("n_kept"),
    )
    change_type = (
        F.when(presence == _AFTER, "added")
        .when(presence == _BEFORE, "removed")
        .when(F.col("n_added") + F.col("n_removed") > 0, "relinked")
        .otherwise("unchanged")
    )
    vertices = _flag_row_presence(
        before.vertices.select("id"), after.vertices.select("id")
    ).join(counts, "id", "left")
    return vertices.select(
        "id", change_type.alias("change"), *map(zero_if_null, counts.columns[1:])
    )


def _flag_row_presence(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row with a `sides` bitmask of the inputs that contain it.

    Partial aggregation deduplicates rows before the single shuffle.
    """
    tagged = before.withColumn("side", F.lit(_BEFORE)).union(
        after.withColumn("side", F.lit(_AFTER))
    )
    return tagged.groupBy(*before.columns).agg(F.bit_or("side").alias("sides"))
