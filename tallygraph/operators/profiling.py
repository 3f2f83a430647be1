"""Summary statistics for profiling features before model training."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygraph.functions.columns import column
from tallygraph.functions.numbers import finite_or_null, zero_if_null
from tallygraph.session import create_small_df


def compute_bin_edges(
    df: DataFrame, columns: Sequence[str], n_bins: int, relative_error: float = 0.0005
) -> DataFrame:
    """Compute the edges of `n_bins` equal-frequency bins in one pass, for columns of the same numeric type.

    Each edge is a value from its column whose rank is within `relative_error` of the exact quantile's.
    """
    quantiles = F.lit([edge_no / n_bins for edge_no in range(1, n_bins)])
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.percentile_approx(
                column(name), quantiles, round(1 / relative_error)
            ).alias("edges"),
            F.count(column(name)).alias("n_values"),
        )
        for name in columns
    ]
    return (
        df.agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select("column_name", F.posexplode("edges").alias("index", "edge"), "n_values")
        .select(
            "column_name", (F.col("index") + 1).alias("edge_no"), "edge", "n_values"
        )
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations, each over the rows where both columns are finite.

    The correlation is null if either column is constant on those rows.
    """
    columns = sorted(columns)
    pairs = list(itertools.combinations(range(len(columns)), 2))
    numeric_df = df.select(
        *[
            finite_or_null(column(name).cast("double")).alias(f"v{i}")
            for i, name in enumerate(columns)
        ]
    )
    stack_args = ", ".join(
        f"{pair_id}, v{a}, v{b}" for pair_id, (a, b) in enumerate(pairs)
    )
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    correlations_df = (
        numeric_df.selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .dropna()
        .groupBy("pair")
        .agg(
            F.count("*").alias("n_records"),
            F.when(has_variance, pearson).alias("correlation"),
        )
    )
    all_pairs_df = create_small_df(
        df.sparkSession,
        [(pair_id, columns[a], columns[b]) for pair_id, (a, b) in enumerate(pairs)],
        "pair int, variable_a string, variable_b string",
    )
    return all_pairs_df.join(correlations_df, "pair", "left").select(
        "variable_a", "variable_b", zero_if_null("n_records"), "correlation"
    )
