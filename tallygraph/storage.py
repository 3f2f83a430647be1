"""Parquet tables, scratch directories and reliable checkpoints.

Intermediate results are written to the shared directory set by `spark.checkpoint.dir`, so they survive
executor loss. Cleanup only removes files that this process wrote there.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from contextvars import Context, ContextVar, copy_context
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallygraph.session import settings

# Concurrent writers let a task skip sorting its rows when it writes to only a few output partitions.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 4}

_RUN_FOLDER = f"tallygraph-{uuid.uuid4().hex}"
_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def join_path(base_path: str, *parts: str) -> str:
    """Join path parts; works for URIs as well as for local paths."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has the `_SUCCESS` marker of a committed write."""
    return exists(spark, join_path(path, "_SUCCESS"))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Create a `_SUCCESS` marker in a directory that was committed as part of a larger write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, join_path(path, "_SUCCESS"))
    file_system.create(hadoop_path, True).close()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file within one file system. Fails if `target` already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, target):
        raise FileExistsError(f"{target} exists already.")
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {path} to {target}.")


def write_json_atomic(
    spark: SparkSession, path: str, values: Mapping[str, object]
) -> None:
    """Atomically write a small mapping as a JSON file. Fails if `path` already exists."""
    temp_path = join_path(path.rpartition("/")[0], f".draft-{uuid.uuid4().hex}")
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(bytearray(json.dumps(values).encode()))
    move(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> dict:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="tallygraph-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the shared directory."""
    path = join_path(
        get_shared_dir(spark), _RUN_FOLDER, f"{name}-{uuid.uuid4().hex[:12]}"
    )
    _register_cleanup(lambda: delete_owned_dir(spark, path))
    return path


@contextmanager
def scratch_scope() -> Iterator[Context]:
    """On exit, delete the scratch directories and checkpoints that this thread created inside the block.

    Those created outside any scope are kept, since a DataFrame returned to the caller may still read them.
    Yields the enclosing context; use its `run` method to create results that must outlive this scope.
    """
    outer_context = copy_context()
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield outer_context


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` as a Parquet table at `path`, overwriting any existing data, and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS if partition_by else {}):
        writer.parquet(path, partitionBy=list(partition_by) or None)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.select(*df.columns) if partition_by else stored


def require_no_path_overlap(source: DataFrame, path: str) -> None:
    """Raise `ValueError` if writing to `path` would overwrite input files of `source`."""
    file_system, hadoop_path = _resolve_hadoop_path(source.sparkSession, path)
    output_uri = urlsplit(file_system.makeQualified(hadoop_path).toUri().toString())
    for input_file in source.inputFiles():
        input_uri = urlsplit(input_file)
        if input_uri[:2] == output_uri[:2] and f"{input_uri.path}/".startswith(
            f"{output_uri.path}/"
        ):
            raise ValueError(
                f"{path} holds the input. Write the new version to another folder."
            )


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialise `df` as a scratch table. Best for results that are as large as the input or only partially read."""
    return write_table(df, new_scratch_path(df.sparkSession, name))


def stage_and_count(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Stage `df` and count its rows in the same pass."""
    observation = Observation()
    return (
        stage(df.observe(observation, F.count("*").alias("rows")), name),
        observation.get["rows"],
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` and truncate its lineage. Faster than staging for small results, and preserves partitioning."""
    get_shared_dir(df.sparkSession)
    checkpointed = df.checkpoint(eager=True)
    _register_cleanup(lambda: release_checkpoint(checkpointed))
    return checkpointed


def checkpoint_observing(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Checkpoint `df` and evaluate aggregates over its rows in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(
            observation, *[expr.alias(name) for name, expr in aggregates.items()]
        )
    )
    return checkpointed, observation.get


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    checkpointed, metrics = checkpoint_observing(df, rows=F.count("*"))
    return checkpointed, metrics["rows"]


def release_checkpoint(checkpointed: DataFrame) -> None:
    """Delete the files backing a DataFrame returned by `checkpoint`. It must not be read afterwards."""
    checkpoint_path = (
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    if checkpoint_path.isDefined():
        delete_owned_dir(checkpointed.sparkSession, checkpoint_path.get())


def _register_cleanup(callback: Callable[[], None]) -> None:
    if (cleanup := _cleanup_stack.get()) is not None:
        cleanup.callback(callback)


def delete_owned_dir(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this run."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
