"""Session helpers. Library functions use the caller's session and never start or stop one."""

from __future__ import annotations

import math
import sys
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_JOBS = 6

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_thread_local = threading.local()


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; the master comes from `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def side_session(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[SparkSession]:
    """Yield a cloned session with temporary config overrides, leaving the original session unchanged.

    The clone is cached per thread because executors recompile generated code for every session.
    """
    original, clone = getattr(_thread_local, "sessions", (None, None))
    if spark is not original and spark is not clone:
        original, clone = _thread_local.sessions = spark, SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
    original_conf = original.conf.getAll
    clone_conf = clone.conf.getAll
    for name in clone_conf.keys() - original_conf.keys():
        clone.conf.unset(name)
    for name, value in original_conf.items() - clone_conf.items():
        clone.conf.set(name, value)
    with settings(clone, values):
        yield clone


def bind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind `df` to `spark` so that it is planned with that session's settings."""
    if df.sparkSession is spark:
        return df
    # A union inherits the session of its left side, which the optimiser then prunes because it is empty.
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    ]
    return spark.range(0).select(*null_columns).limit(0).union(df)


def partitions_for(
    spark: SparkSession, workload_size: float, *, least: int, most: int
) -> int:
    """Choose a partition count for a workload that adaptive query execution cannot size by bytes.

    Uses all cores as long as each gets about `least` units of work, and caps each partition at `most` units.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(workload_size / least)
    )
    return max(2, parallelism, math.ceil(workload_size / most))


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model coefficients."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_in_parallel(
    spark: SparkSession, work: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `work` to each item in a thread pool, so independent Spark jobs overlap and keep the cluster busy."""
    with ThreadPoolExecutor(max_workers=MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(
    spark: SparkSession, work: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run `work` in a background thread. On exit, wait for it to finish and propagate any exception."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(copy_context().run, inheritable_thread_target(spark)(work))
        yield future
        future.result()


def register_module_by_value(module_name: str) -> None:
    """Pickle a module by value with the tasks that use it, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
