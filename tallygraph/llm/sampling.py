"""Deterministic, size-bounded sampling for model training. Never used for scoring or search."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.columns import column
from tallygraph.llm.tasks import sanitize_text
from tallygraph.storage import checkpoint_observing, scratch_scope, stage

_HASH_RANGE = 1 << 62


class LabelledTexts(NamedTuple):
    texts: pa.Array
    labels: np.ndarray


def presample_by_hash(
    df: DataFrame, n_rows: int, sample_size: int, *key_cols: Column | str
) -> DataFrame:
    """Add a hash of `key_cols` as `draw` and keep roughly the `2 * sample_size` lowest-hash rows out of `n_rows`."""
    hashed = df.withColumn("draw", F.shiftrightunsigned(F.xxhash64(*key_cols), 2))
    return hashed.where(
        F.col("draw")
        < min(_HASH_RANGE, _HASH_RANGE * (2 * sample_size + 100) // max(n_rows, 1))
    )


def take_bounded_sample(
    df: DataFrame, n_rows: int, sample_size: int, *key_cols: Column | str
) -> DataFrame:
    """Return up to `sample_size` rows with the smallest `draw`. Presampling keeps the total task output small."""
    return (
        presample_by_hash(df, n_rows, sample_size, *key_cols)
        .orderBy("draw")
        .limit(sample_size)
    )


def collect_labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    max_bytes: int,
    key: str,
    text: str,
) -> LabelledTexts:
    """Collect untruncated texts and their binary labels, limited to `max_rows` rows and `max_bytes` in total.

    When a limit is hit, the two classes are sampled round-robin so that the minority class is downsampled last. Null
    labels and labels with no matching document are ignored. Duplicate keys resolve to the majority label (1 on a tie)
    and one of their texts. Texts larger than a quarter of `max_bytes` are excluded.
    """
    docs = docs.select(column(key).alias("id"), sanitize_text(text).alias("text"))
    majority_labels = labels.where(column(label).isNotNull()).groupBy(
        column(key).alias("id")
    )
    majority_labels = majority_labels.agg(
        (F.avg(column(label).cast("double")) >= 0.5).alias("label")
    )
    with scratch_scope():
        matched = majority_labels.join(docs.select("id").distinct(), "id", "left_semi")
        matched, counts = checkpoint_observing(
            matched, ones=F.count_if("label"), zeros=F.count_if(~F.col("label"))
        )
        sampled_ids = take_bounded_sample(
            matched.where("label"), counts["ones"], max_rows, "id"
        )
        sampled_ids = sampled_ids.union(
            take_bounded_sample(
                matched.where("NOT label"), counts["zeros"], max_rows, "id"
            )
        )
        candidates = docs.join(F.broadcast(sampled_ids), "id").where(
            F.octet_length("text") <= max_bytes // 4
        )
        candidates = stage(
            candidates.groupBy("draw", "label").agg(F.min("text").alias("text")),
            "sample",
        )

        sizes = (
            candidates.select("draw", "label", F.octet_length("text").alias("size"))
            .toArrow()
            .to_pandas()
        )
        sizes = (
            sizes.assign(turn=sizes.groupby("label")["draw"].rank())
            .sort_values(["turn", "label"])
            .head(max_rows)
        )
        cutoff_by_label = (
            sizes[sizes["size"].cumsum() <= max_bytes]
            .groupby("label")["draw"]
            .max()
            .to_dict()
        )
        cutoff = F.when(F.col("label"), cutoff_by_label.get(True, -1)).otherwise(
            cutoff_by_label.get(False, -1)
        )
        sample = candidates.where(F.col("draw") <= cutoff).toArrow().sort_by("draw")
    return LabelledTexts(sample["text"].combine_chunks(), sample["label"].to_numpy())
