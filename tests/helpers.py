"""Helpers for building test data and comparing results."""

from __future__ import annotations

import datetime
import math
import os
import random
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallygraph.cli import main
from tallygraph.graph.model import Graph
from tallygraph.schemas import (
    CENSUS_SCHEMA,
    LINES_SCHEMA,
    LINKS_SCHEMA,
    MESSAGES_SCHEMA,
)
from tallygraph.session import settings, create_small_df

START_TIME = datetime.datetime(2024, 3, 1)
CENSUS_HEADER = ",".join(CENSUS_SCHEMA.names)


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an isolated in-memory database with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()),
        key=_row_sort_key,
    )


def assert_rows_equal(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, records), key=_row_sort_key) for records in (actual, expected)
    )
    assert len(actual) == len(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(_values_equal, a, b))
    ]
    assert not mismatches[:3]


def assert_matches_sql(
    df: DataFrame, connection: duckdb.DuckDBPyConnection, query: str
) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    actual = connection.from_arrow(df.toArrow())
    expected = connection.sql(query)
    assert list(zip(actual.columns, actual.types)) == list(
        zip(expected.columns, expected.types)
    )
    assert_rows_equal(actual.fetchall(), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def capture_executed_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Return the physical plans of all queries that `action` runs, including writes and checkpoints."""

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [
            executions.apply(index)
            for index in range(max(0, executions.size() - 300), executions.size())
        ]

    last_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    action()
    return [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_id
    ]


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object], *metric_names: str
) -> list[int]:
    """Sum the named Spark task metrics, such as `inputRecords`, over the stages that `action` runs."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    )
    stages = [
        context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return [sum(getattr(stage, name)() for stage in stages) for name in metric_names]


def measure_io_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> tuple[int, int]:
    """Return the bytes read and written by `action` across tables, checkpoints and scratch directories."""

    def get_io_totals() -> tuple[int, int]:
        fs_stats = getattr(
            spark._jvm, "org.apache.hadoop.fs.FileSystem"
        ).getAllStatistics()
        return sum(stats.getBytesRead() for stats in fs_stats), sum(
            stats.getBytesWritten() for stats in fs_stats
        )

    baseline = get_io_totals()
    # Vectored reads bypass the counters.
    with settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        action()
    return tuple(after - before for after, before in zip(get_io_totals(), baseline))


def make_lines_df(spark: SparkSession, files: Mapping[int, Sequence[str]]) -> DataFrame:
    """Build a DataFrame of lines in reverse order, with gaps in the line numbers."""
    records = [
        (file_id, 10 + 2 * index, text)
        for file_id, lines in files.items()
        for index, text in enumerate(lines)
    ]
    return create_small_df(spark, reversed(records), LINES_SCHEMA)


def make_graph(
    spark: SparkSession, vertices: Iterable[int], edges: Iterable[tuple]
) -> Graph:
    return Graph.from_tables(
        create_small_df(spark, zip(vertices), "id bigint"),
        create_small_df(spark, edges, LINKS_SCHEMA),
    )


def person(x: int, **answers) -> dict:
    """Build a synthetic census record whose income is determined by its age and occupation."""
    rng = random.Random(x)
    age = rng.randrange(18, 70)
    occupation = rng.choice(["Baker", "Clerk", "Farmer", "Nurse", "Pilot"])
    is_high = age > 45 and occupation in ("Baker", "Nurse", "Pilot")
    record = {
        field.name: "same" if field.dataType.typeName() == "string" else 1
        for field in CENSUS_SCHEMA
    }
    record |= {
        "x": x,
        "age": age,
        "occupation": occupation,
        "fnlwgt": rng.randrange(10**6),
    }
    return (
        record
        | {"gender": rng.choice("FM"), "income": "high" if is_high else "low"}
        | answers
    )


def make_census_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return create_small_df(
        spark, [tuple(record.values()) for record in records], CENSUS_SCHEMA
    )


def census_line(x: int, **answers) -> str:
    return ",".join(
        "" if value is None else str(value) for value in person(x, **answers).values()
    )


def run(command: str, **options) -> None:
    main(
        [
            command,
            *[
                arg
                for name, value in options.items()
                for arg in (f"--{name.replace('_', '-')}", str(value))
            ],
        ]
    )


def read_output_lines(output_dir) -> list[str]:
    return [
        line
        for file in sorted(output_dir.rglob("part-*"))
        for line in file.read_text().splitlines()
    ]


def page_line(page_id: int, name: str = "Page") -> str:
    n_editors = page_id % 13
    fields = [
        page_id,
        name,
        "2020-01-01T00:00:00Z",
        "Article",
        1,
        0,
        0.5,
        0.1,
        10 * n_editors + 3,
        n_editors,
        0,
        0,
        100,
    ]
    return "\t".join(map(str, fields))


def make_message(
    partition: int, offset: int, payload: str | bytes | None, minute: int = 0
) -> tuple:
    encoded = f"{payload}\n".encode() if isinstance(payload, str) else payload
    return (
        partition,
        offset,
        "test",
        START_TIME + datetime.timedelta(minutes=minute),
        None,
        encoded,
    )


def write_stream_file(
    source_dir: Path, records: Iterable[tuple], schema=MESSAGES_SCHEMA
) -> None:
    """Add one Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], to_arrow_schema(schema)
    )
    existing_mtimes = [file.stat().st_mtime for file in source_dir.iterdir()]
    pq.write_table(table, file := source_dir / f"{len(existing_mtimes):05d}.parquet")
    # The file source orders files by modification time, at millisecond precision.
    os.utime(file, (max([time.time(), *existing_mtimes]) + 0.002,) * 2)


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | None)]
    return exact_values, [
        repr(round(value, 6) if isinstance(value, float) else value) for value in row
    ]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, int | float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
