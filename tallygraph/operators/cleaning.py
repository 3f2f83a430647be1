"""Column selection and filtering of incomplete records."""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, StringType

from tallygraph.functions.columns import column
from tallygraph.functions.numbers import is_finite, zero_if_null
from tallygraph.schemas import PredictionTask
from tallygraph.session import create_small_df


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns, treating each name as a literal identifier."""
    return df.select(*map(column, columns))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns. Unlike `DataFrame.drop`, raise an error if a column does not exist."""
    missing_cols = sorted(set(columns) - set(df.columns))
    if missing_cols:
        raise ValueError(f"No such columns: {', '.join(missing_cols)}.")
    return df.drop(*columns)


def columns_of_type(df: DataFrame, data_type: type[DataType] = StringType) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def select_by_type(df: DataFrame, data_type: type[DataType] = StringType) -> DataFrame:
    return select_columns(df, columns_of_type(df, data_type))


def sentinel_to_null(
    df: DataFrame, columns: Sequence[str], sentinel: str = "?"
) -> DataFrame:
    """Replace exact matches of `sentinel` with null in the given columns."""
    return df.withColumns(
        {name: F.when(column(name) != sentinel, column(name)) for name in columns}
    )


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column, checking only `subset` if given."""
    return df.dropna(subset=None if subset is None else list(subset))


def clean_records(df: DataFrame, task: PredictionTask) -> DataFrame:
    """Keep records with no missing values in the task's columns. Other columns pass through unchanged."""
    conditions = [column(name).isNotNull() for name in task.columns]
    conditions += [column(name) != task.unknown for name in task.unknown_in]
    # `dropna` also catches NaN, but unlike these simple predicates it is not pushed down to the scan.
    fractional_cols = [
        name for name in columns_of_type(df, FractionalType) if name in task.columns
    ]
    complete_df = df.filter(functools.reduce(operator.and_, conditions))
    return (
        drop_null_rows(complete_df, fractional_cols) if fractional_cols else complete_df
    )


def has_unknown(task: PredictionTask) -> Column:
    """Return whether a record has the missing-value sentinel in any of the `task.unknown_in` columns."""
    return F.lit(task.unknown).isin([column(name) for name in task.unknown_in])


def filter_finite_records(df: DataFrame, task: PredictionTask) -> DataFrame:
    """Keep records whose numeric features and label are all non-null and finite."""
    return df.filter(
        functools.reduce(
            operator.and_,
            [is_finite(column(name)) for name in (*task.features, task.label)],
        )
    )


def audit_cleaning(df: DataFrame, task: PredictionTask) -> DataFrame:
    """Report the data loss from `clean_records` for each feature and for the label.

    `n_question` counts the missing-value sentinel in any column, `n_sole_cause` the records dropped
    solely because of this column, and `n_distinct_clean` the distinct values left after cleaning.
    """
    columns = [*task.features, task.label]

    def is_missing(name: str) -> Column:
        missing = column(name).isNull()
        return (
            missing | (column(name) == task.unknown)
            if name in task.unknown_in
            else missing
        )

    n_missing = functools.reduce(
        operator.add, [is_missing(name).cast("int") for name in columns]
    )
    wide_df = df.select(
        n_missing.alias("n_missing"),
        *[column(name).cast("string").alias(name) for name in columns],
    )
    value_counts = (
        wide_df.unpivot("n_missing", columns, "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("n_missing") == 0).alias("n_clean"),
            F.count_if(F.col("n_missing") == 1).alias("n_one_missing"),
        )
    )
    is_null = F.col("value").isNull()
    is_sentinel = F.col("value") == task.unknown
    causes_drop = is_null | (is_sentinel & F.col("column_name").isin(*task.unknown_in))
    audit = value_counts.groupBy("column_name").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_clean").alias("n_clean"),
        F.sum(F.when(is_null, F.col("n_rows"))).alias("n_null"),
        F.sum(F.when(is_sentinel, F.col("n_rows"))).alias("n_question"),
        F.sum(F.when(causes_drop, F.col("n_one_missing"))).alias("n_sole_cause"),
        F.count_if(F.col("n_clean") > 0).alias("n_distinct_clean"),
    )
    columns_df = create_small_df(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return columns_df.join(audit, "column_name", "left").select(
        "column_name", *map(zero_if_null, audit.columns[1:])
    )
