"""Audit how many documents each filter in a chain removes, for every possible filter order.

The text is scanned once. Each document is reduced to a bitmask of the filters it fails, and the masks are counted per
corpus part, so a part of any size has at most one row per mask. A task builds a decision diagram from those rows and
swaps adjacent levels to enumerate every order. The all-pass path gives the per-step counts for each order.

Null text and null parts are treated as empty strings, and a null outcome as a pass. Text is never truncated. Every row
is counted, including duplicates. Among rows with identical text, all but those with the smallest key are flagged as
duplicates; rows with a null key are excluded from that comparison. Empty input produces an empty audit. Other columns
are not read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallygraph.functions.columns import column
from tallygraph.llm.decision_diagrams import DecisionDiagram
from tallygraph.llm.tasks import sanitize_text
from tallygraph.storage import stage

# The audit emits one row per step per order: 322,560 rows per part at this limit.
MAX_FILTERS = 8

_STEP_KEY_SCHEMA = "part string, filter_order string, step int"
_STEP_COUNT_COLUMNS = ("kept", "removed", "redundant", "unique_fails")


def evaluate_filters(
    docs: DataFrame,
    failures: Mapping[str, Column],
    copies: str | None = None,
    keep: Sequence[str] = (),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the key, the `keep` columns and one boolean column per filter that is true if the row fails it.

    `copies` names an optional deduplication filter, which fails a row if its text also appears with a smaller key
    anywhere in the table. Texts are compared by SHA-256 digest, so the text itself is never shuffled.
    """
    output_names = [key, *keep, *failures]
    output_cols = [
        *map(column, [key, *keep]),
        *(F.coalesce(failed, F.lit(False)) for failed in failures.values()),
    ]
    if copies is None:
        return docs.select(*output_cols).toDF(*output_names)
    row_struct = F.struct(
        *(col.alias(f"field{i}") for i, col in enumerate(output_cols))
    )
    digest = F.unhex(F.sha2(sanitize_text(text), 256))
    outcomes_df = stage(
        docs.select(row_struct, digest, column(key)).toDF("row", "digest", "id"),
        "filter-outcomes",
    )
    originals_df = (
        outcomes_df.groupBy("digest")
        .agg(F.min("id").alias("id"))
        .withColumn("is_original", F.lit(True))
    )
    # Including the id in the join key avoids skew by spreading duplicates of one text across all tasks.
    flagged_df = outcomes_df.join(originals_df, ["digest", "id"], "left")
    return flagged_df.select("row.*", F.isnull("is_original") & F.isnotnull("id")).toDF(
        *output_names, copies
    )


def audit_filter_orders(
    outcomes: DataFrame,
    filters: Sequence[str],
    part: str | None = None,
    losses: Mapping[str, Column] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Return one row per `part`, `filter_order` and 1-based `step`, given boolean columns that are true on failure.

    `kept` counts the documents remaining after the step, and `removed` those it drops. Of the documents that fail the
    step's `filter`, `redundant` counts those dropped earlier and `unique_fails` those that fail no other filter. Each
    entry in `losses` adds a count of the removed documents that match a condition, such as a good label. `shapley` is
    the sum of the filter's removals over all orders, which equals its Shapley value times the number of orders.
    """
    filters, losses = list(filters), dict(losses or {})
    if not 1 <= len(set(filters)) == len(filters) <= MAX_FILTERS:
        raise ValueError(
            f"An audit of all orders takes 1 to {MAX_FILTERS} different filters."
        )
    failure_mask = reduce(
        add,
        (F.when(column(name), 1 << i).otherwise(0) for i, name in enumerate(filters)),
    )
    counts = F.array(F.count("*"), *map(F.count_if, losses.values()))
    mask_counts_df = outcomes.groupBy(
        F.lit("") if part is None else sanitize_text(part), failure_mask
    ).agg(counts)
    count_names = [*_STEP_COUNT_COLUMNS, *losses, "shapley"]
    fields = [
        *StructType.fromDDL(_STEP_KEY_SCHEMA),
        *(StructField(name, LongType()) for name in count_names),
    ]

    def audit_part(table: pa.Table) -> pa.Table:
        diagram = DecisionDiagram(
            len(filters),
            {row["mask"]: tuple(row["counts"]) for row in table.to_pylist()},
        )
        orders, step_counts = _enumerate_filter_orders(diagram)
        order_labels = [separator.join(filters[i] for i in order) for order in orders]
        return pa.table(
            {
                "part": pa.repeat(table["part"][0], orders.size),
                "filter_order": np.repeat(order_labels, len(filters)),
                "step": np.tile(
                    np.arange(1, len(filters) + 1, dtype=np.int32), len(orders)
                ),
                **dict(zip(count_names, step_counts, strict=True)),
                "filter": np.take(filters, orders.ravel()),
            }
        )

    by_part = mask_counts_df.toDF("part", "mask", "counts").groupBy("part")
    return by_part.applyInArrow(audit_part, StructType(fields).add("filter", "string"))


def _enumerate_filter_orders(
    diagram: DecisionDiagram,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return every order as a row of filter indices, along with the count columns for all steps."""
    orders, passed, failed = [], [], []
    for order in diagram.orders():
        orders.append(order)
        for node in diagram.all_pass_path():
            passed.append(node.passed.counts[0])
            failed.append(node.failed.counts)
    orders, (removed, *losses) = np.array(orders), np.array(failed).T
    n_filters = orders.shape[1]
    filter_ids = orders.ravel()
    total_fails, shapley = np.zeros((2, n_filters), np.int64)
    # When a filter runs first, its removal count equals its total failure count.
    total_fails[orders[:, 0]] = removed[::n_filters]
    np.add.at(shapley, filter_ids, removed)
    unique_fails = np.array([diagram.counts_of(1 << i)[0] for i in range(n_filters)])
    return orders, [
        np.array(passed),
        removed,
        total_fails[filter_ids] - removed,
        unique_fails[filter_ids],
        *losses,
        shapley[filter_ids],
    ]
