"""Helpers for applying vectorised Arrow functions to a text column in size-bounded chunks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygraph.functions.columns import column

CHUNK_BYTES = 1 << 20

# Per-row overhead added when sizing chunks, which also caps the number of rows per chunk.
_ROW_BYTES = 512


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with cloudpickle. Each Python worker deserialises it once and reuses it, caches included."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(value)))


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(col_name).cast("string"), F.lit("")))


def split_on_whitespace(col_name: str) -> Column:
    """Split a text column on ASCII whitespace. Nulls produce an empty array."""
    return F.regexp_extract_all(sanitize_text(col_name), F.lit(r"\S+"), 0)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_bytes`. Texts are never split, so the longest determines peak memory."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    chunk_ids = (np.cumsum(row_sizes) - row_sizes) // chunk_bytes
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
    for start, end in zip(bounds, bounds[1:]):
        yield texts[start:end]


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    texts: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of `texts` as an Arrow UDF. Only the text column is sent to the Python workers."""
    broadcast_func = broadcast_with_code(spark, func)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_func.value, iter_text_chunks(batch, chunk_bytes))

    return F.arrow_udf(process_batches, return_type)(texts)


def with_struct_fields(
    df: DataFrame, struct_col: Column, *field_names: str
) -> DataFrame:
    """Add struct fields as top-level columns, replacing any with the same names. The struct is evaluated once."""
    return df.withColumns({name: struct_col[name] for name in field_names})


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array where row i is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class _PickledPayload:
    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self):
        return pickle.loads, (self.payload,)
