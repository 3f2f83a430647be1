"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Documents are linked if their fingerprints are within a small Hamming distance, and groups are the connected components.
The search is exact. It runs on distinct fingerprints, so exact duplicates add no search cost.

Null text is treated as empty. Text with no words has fingerprint zero and is matched like any other. Long texts are
processed in full, in 1 MB chunks. Duplicate rows belong to the same group, a null ID represents a group only if it has
no non-null IDs, empty input produces empty output, and matching reads only the key and text columns.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.columns import column
from tallygraph.llm.arrays import expand, expand_in_blocks, to_byte_buffer, prefix_sums
from tallygraph.llm.components import find_component_roots, compute_spanning_links
from tallygraph.llm.hamming import Segment, build_segments
from tallygraph.llm.tasks import apply_text_udf
from tallygraph.llm.words import find_byte_runs, split_off_long_texts, translate
from tallygraph.operators.joins import (
    broadcast_if_small,
    checkpoint_and_check_size,
    lookup_join,
)
from tallygraph.storage import stage, stage_and_count

SEED = 42
TILE_ROWS = 1024
ROWS_PER_GROUP = 200_000

# Approximate cost of shuffling one probe, measured in fingerprint comparisons.
_PROBE_COST = 50

_NORMALIZATION_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r",
    b"abcdefghijklmnopqrstuvwxyz     ",
)


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the SimHash of each text as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle of `shingle_words` words (or the whole text,
    if shorter) is joined by spaces and hashed with XXH64. A bit is set if it is set in more than half of the hashes.
    """
    short_texts, long_texts = split_off_long_texts(texts)
    bit_votes = _compute_bit_votes(short_texts, shingle_words)
    for row, chunks in long_texts.items():
        bit_votes[row] = _compute_chunked_bit_votes(chunks, shingle_words)
    return pa.array(np.packbits(bit_votes > 0, bitorder="little").view("<i8"))


def _compute_chunked_bit_votes(
    chunks: Iterable[bytes], shingle_words: int
) -> np.ndarray:
    """Sum bit votes over a long text, carrying each chunk's trailing partial shingle into the next chunk."""
    bit_votes = np.zeros(64, np.int64)
    carryover = b""
    is_short = True
    for chunk in chunks:
        text = carryover + b" " + chunk
        words = text.rsplit(maxsplit=shingle_words - 1)
        if len(words) == shingle_words:
            bit_votes += _compute_bit_votes(pa.array([text]), shingle_words)[0]
            words, is_short = words[1:], False
        carryover = b" ".join(words)
    return (
        _compute_bit_votes(pa.array([carryover]), shingle_words)[0]
        if is_short
        else bit_votes
    )


def _compute_bit_votes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """For each text and bit position, return the count of ones minus the count of zeros across its shingle hashes."""
    data, text_offsets = to_byte_buffer(texts)
    data = translate(data, _NORMALIZATION_TABLE)
    in_word = data != ord(" ")
    words = find_byte_runs(data, in_word, text_offsets)
    extra_spaces = np.flatnonzero(~in_word[1:] & ~in_word[:-1]) + 1
    shift = np.searchsorted(extra_spaces, words.starts)
    normalized = np.delete(data, extra_spaces).tobytes()

    n_words = np.diff(words.bounds)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    text_idx, first_word = expand(words.bounds[:-1], words.bounds[:-1] + n_shingles)
    last_word = np.minimum(first_word + shingle_words, words.bounds[1:][text_idx]) - 1
    spans = zip(
        (words.starts - shift)[first_word].tolist(),
        (words.ends - shift)[last_word].tolist(),
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(normalized[start:end], SEED) for start, end in spans], np.uint64
    )

    bit_counts = np.zeros((len(texts), 64), np.int64)
    has_shingles = n_shingles > 0
    starts = prefix_sums(n_shingles)[:-1][has_shingles]
    for bit in range(64):
        bit_counts[has_shingles, bit] = np.add.reduceat((hashes >> bit) & 1, starts)
    return 2 * bit_counts - n_shingles[:, None]


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component_id` (the smallest key in its near-duplicate group)."""
    rows = _assign_duplicate_groups(docs, shingle_words, max_distance, key, text)
    groups = rows.groupBy("root").agg(
        F.min("id").alias("leader"), F.count("*").alias("size")
    )
    representatives, can_broadcast = checkpoint_and_check_size(
        groups.filter(F.col("size") > 1).drop("size")
    )
    joined = lookup_join(rows, representatives, "root", "left", can_broadcast)
    return joined.select(
        F.col("id").alias(key),
        "fingerprint",
        F.coalesce("leader", "id").alias("component_id"),
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row of each group, with all its columns: that with the smallest key.

    Rows that share a key are told apart by a hash of their text. Of rows that share both, any one stays.
    """
    rows = _assign_duplicate_groups(docs, shingle_words, max_distance, key, text)
    first = F.min(F.struct(F.col("id").isNull(), "id", "text_hash"))
    representatives = rows.groupBy("root").agg(
        F.struct(first["id"].alias("id"), first["text_hash"].alias("hash")).alias("row")
    )
    # Duplicate rows are combined before the shuffle, and matching key types let the join reuse that partitioning.
    join_key = F.struct(column(key), F.xxhash64(column(text))).cast(
        representatives.schema["row"].dataType
    )
    keyed_docs = docs.select(
        join_key.alias("row"), F.struct(*map(column, docs.columns)).alias("document")
    )
    return (
        keyed_docs.dropDuplicates(["row"])
        .join(representatives, "row", "left_semi")
        .select("document.*")
    )


def link_similar_fingerprints(
    df: DataFrame, n_fingerprints: int, max_distance: int, n_segments: int | None = None
) -> DataFrame:
    """Return (`node`, `parent`) edges spanning the components formed by distinct fingerprints within `max_distance`.

    Each fingerprint is indexed in one table per segment and probes the Hamming ball around its segment value.
    Matching entries and probes are co-located to verify the full distance. `n_segments` affects only performance.
    """
    segments = build_segments(
        max_distance, n_segments or _choose_segment_count(n_fingerprints, max_distance)
    )
    probe_masks = F.inline(_build_probe_masks(segments))
    segment_value = F.expr("shiftrightunsigned(fingerprint, shift) & mask")
    entries = df.select(
        "fingerprint",
        F.inline(_build_probe_masks([seg._replace(flips=[0]) for seg in segments])),
    )
    entries = entries.select(
        "fingerprint",
        "shift",
        segment_value.alias("value"),
        F.lit(False).alias("is_probe"),
    )
    # Hamming distance is symmetric, so only the larger value of a pair needs to probe.
    probe_value = segment_value.bitwiseXOR(F.col("flip"))
    probes = df.select("fingerprint", probe_masks).filter(probe_value <= segment_value)
    probes = probes.select(
        "fingerprint",
        "shift",
        probe_value.alias("value"),
        F.lit(True).alias("is_probe"),
    )

    n_rows = n_fingerprints * sum(len(seg.flips) + 3 for seg in segments) // 2
    n_groups = max(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        n_rows // ROWS_PER_GROUP,
    )
    tiled = _assign_tiles(entries, probes, segments).withColumn(
        "group", F.pmod("tile", F.lit(n_groups))
    )
    return tiled.groupBy("group").applyInArrow(
        lambda rows: _match_fingerprints(rows, max_distance),
        "node bigint, parent bigint",
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, key: str, text: str
) -> DataFrame:
    """Return each row's `id`, `text_hash`, `fingerprint` and `root` (its group's representative fingerprint)."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    text_bytes = F.coalesce(column(text).cast("string"), F.lit("")).cast("binary")
    fingerprint = apply_text_udf(
        docs.sparkSession,
        partial(fingerprints, shingle_words=shingle_words),
        "bigint",
        text_bytes,
    )
    rows = docs.select(
        column(key).alias("id"),
        F.xxhash64(column(text)).alias("text_hash"),
        fingerprint.alias("fingerprint"),
    )
    rows = stage(rows, "fingerprints")
    distinct, n_distinct = stage_and_count(
        rows.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    roots = find_component_roots(
        link_similar_fingerprints(distinct, n_distinct, max_distance)
    ).toDF("fingerprint", "root")
    with_roots = lookup_join(rows, roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return stage(with_roots, "groups")


def _choose_segment_count(n_fingerprints: int, radius: int) -> int:
    """Choose the cheapest segment count. Wide segments need more probes; narrow ones have more entries per value."""

    def estimate_cost(n_segments: int) -> float:
        segment_bits = 64 // n_segments
        segment_radius = radius // n_segments
        ball_size = sum(math.comb(segment_bits, n) for n in range(segment_radius + 1))
        return n_segments * ball_size * (_PROBE_COST + n_fingerprints / 2**segment_bits)

    return min(range(2, radius + 3), key=estimate_cost)


def _build_probe_masks(segments: list[Segment]) -> Column:
    literals = (
        f"({seg.shift}, {seg.mask}L, {flip}L)" for seg in segments for flip in seg.flips
    )
    return F.expr(
        f"CAST(array({', '.join(literals)}) AS array<struct<shift: int, mask: bigint, flip: bigint>>)"
    )


def _assign_tiles(
    entries: DataFrame, probes: DataFrame, segments: list[Segment]
) -> DataFrame:
    """Assign entries and probes with the same segment value to the same `tile`.

    To handle skew when many near-duplicates share a value, its entries and their probes are salted into slices, and
    each (entry slice, probe slice) pair gets its own tile.
    """
    hot_keys = (
        entries.groupBy("shift", "value").count().filter(F.col("count") > TILE_ROWS)
    )
    hot_keys = hot_keys.select(
        F.col("shift").alias("at"),
        "value",
        F.ceil(F.col("count") / TILE_ROWS).alias("slices"),
    )
    slice_counts = (
        hot_keys.select("*", F.inline(_build_probe_masks(segments)))
        .filter("shift = at AND value ^ flip <= value")
        .groupBy("shift", F.expr("value ^ flip").alias("value"))
        .agg(
            F.max(F.when(F.col("flip") == 0, F.col("slices"))).alias("n_entry"),
            F.sum("slices").alias("n_probe"),
        )
    )
    rows = entries.unionByName(probes).join(
        broadcast_if_small(slice_counts), ["shift", "value"], "left"
    )
    rows = rows.fillna(1, ["n_entry", "n_probe"])
    is_probe = F.col("is_probe")
    other_salt = F.col("other")
    salt = F.pmod(
        F.xxhash64("fingerprint"),
        F.when(is_probe, F.col("n_probe")).otherwise(F.col("n_entry")),
    )
    other_salts = F.sequence(
        F.lit(0), F.when(is_probe, F.col("n_entry")).otherwise(F.col("n_probe")) - 1
    )
    tile = F.xxhash64(
        "shift",
        "value",
        F.when(is_probe, other_salt).otherwise(salt),
        F.when(is_probe, salt).otherwise(other_salt),
    )
    return rows.withColumn("other", F.explode(other_salts)).select(
        tile.alias("tile"), "fingerprint", "is_probe"
    )


def _match_fingerprints(rows: pa.Table, max_distance: int) -> pa.Table:
    tile, fingerprint, is_probe = (
        rows[name].to_numpy() for name in ("tile", "fingerprint", "is_probe")
    )
    order = np.argsort(tile)
    entries = order[~is_probe[order]]
    probes = order[is_probe[order]]
    starts, ends = (
        np.searchsorted(tile[entries], tile[probes], side) for side in ("left", "right")
    )
    node = parent = np.zeros(0, np.int64)
    for probe_idx, entry_idx in expand_in_blocks(starts, ends):
        left = fingerprint[probes[probe_idx]]
        right = fingerprint[entries[entry_idx]]
        is_match = (left != right) & (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        )
        node, parent = compute_spanning_links(
            np.concatenate([node, left[is_match]]),
            np.concatenate([parent, right[is_match]]),
        )
    return pa.table({"node": node, "parent": parent})
