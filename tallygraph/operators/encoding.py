"""Categorical encoding and feature vector assembly.

Codes start at 0 in descending frequency order, with ties broken by code point. MLlib's `StringIndexer` is not
used to fit them because it collects all distinct values on one node and breaks ties in UTF-16 order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallygraph.functions.columns import column
from tallygraph.operators.cleaning import columns_of_type
from tallygraph.operators.joins import lookup_join
from tallygraph.operators.ordering import add_group_row_index, top_n_per_group
from tallygraph.storage import checkpoint, checkpoint_and_count, write_table
from tallygraph.versions import VersionedFolder

# Number of most frequent categories per column that are encoded with an inline lookup instead of a join.
MAX_TOP_CATEGORIES = 255
# Maximum number of dictionary rows to rank with a plain window function.
WINDOW_ROWS = 200_000


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given columns into one (`column_name`, `category`) row per non-null value."""
    return df.unpivot(
        list(keep), list(map(column, columns)), "column_name", "category"
    ).dropna(subset="category")


def count_categories(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the records per category for several columns in one pass."""
    return (
        unpivot_categories(df, columns, by)
        .groupBy(*by, "column_name", "category")
        .agg(F.count("*").alias("n_records"))
    )


def assign_codes(counts: DataFrame) -> DataFrame:
    """Add `code` to the result of `count_categories`. Scales to columns of any cardinality."""
    counts, n_categories = checkpoint_and_count(counts)
    if n_categories <= WINDOW_ROWS:
        return assign_group_codes(counts, by=())
    ranked = add_group_row_index(counts, ["column_name"], _code_order(), "code")
    return ranked.withColumn("code", F.col("code").cast("int"))


def assign_group_codes(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign `code` independently within each group. Groups must be of bounded size, such as a batch."""
    window = Window.partitionBy(*by, "column_name").orderBy(*_code_order())
    return counts.withColumn("code", F.row_number().over(window) - 1)


def collect_top_categories(
    df: DataFrame, columns: Sequence[str], limit: int
) -> dict[str, list[str]]:
    """Collect the `limit` most frequent categories of each column, in code order."""
    if not columns:
        return {}
    top_categories = top_n_per_group(
        count_categories(df, columns), ["column_name"], _code_order(), limit
    )
    rows = sorted(top_categories.collect(), key=lambda row: row.place)
    return {
        name: [row.category for row in rows if row.column_name == name]
        for name in columns
    }


def collect_all_categories(
    df: DataFrame, columns: Sequence[str], limit: int
) -> tuple[dict[str, list[str]], int]:
    """Return all categories of each column in code order, along with the row count, in one pass.

    The categories are collected to the driver. If there are more than `limit`, this raises instead of truncating.
    """
    if not columns:
        return {}, df.count()
    unpivoted = df.unpivot([], list(map(column, columns)), "column_name", "category")
    counts = (
        unpivoted.groupBy("column_name", "category")
        .count()
        .limit(limit + len(columns) + 1)
        .collect()
    )
    ranked = sorted(
        (row for row in counts if row.category is not None),
        key=lambda row: (-row[2], row.category),
    )
    if len(ranked) > limit:
        raise ValueError(
            f"The columns {', '.join(columns)} have more than {limit} categories between them."
        )
    categories = {
        name: [row.category for row in ranked if row.column_name == name]
        for name in columns
    }
    return categories, sum(row[2] for row in counts) // len(columns)


def get_most_frequent_value(df: DataFrame, name: str) -> str | None:
    """Return the most frequent category (code 0), or None for an empty table."""
    return next(iter(collect_top_categories(df, [name], 1)[name]), None)


class CategoryDictionary:
    """Category-to-code mapping for string columns, as a table of `column_name`, `category`, `n_records` and `code`."""

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str] | None = None
    ) -> CategoryDictionary:
        """Fit a dictionary on the given columns, or on all string columns by default."""
        return cls(
            checkpoint(
                assign_codes(
                    count_categories(
                        df, columns_of_type(df) if columns is None else columns
                    )
                )
            )
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> CategoryDictionary:
        """Load a saved dictionary, the latest version by default. Saving later versions does not change its codes."""
        return cls(spark.read.parquet(VersionedFolder(spark, path).folder(version)))

    def save(self, path: str) -> CategoryDictionary:
        """Save the dictionary as the next version under `path` and return the saved copy."""
        return self.publish(VersionedFolder(self.table.sparkSession, path))

    def publish(self, versions: VersionedFolder) -> CategoryDictionary:
        with versions.publishing() as folder:
            return CategoryDictionary(write_table(self.table, folder))

    def changes_to(self, newer: CategoryDictionary) -> DataFrame:
        """Return each category's `old_code` and `new_code`, for migrating encoded data to a newer dictionary.

        `change` is 'added', 'dropped', 'moved' or 'same'.
        """
        join_keys = ["column_name", "category"]
        old = F.col("old_code")
        new = F.col("new_code")
        joined = self.table.select(*join_keys, F.col("code").alias("old_code")).join(
            newer.table.select(*join_keys, F.col("code").alias("new_code")),
            join_keys,
            "full",
        )
        change = (
            F.when(old.isNull(), "added")
            .when(new.isNull(), "dropped")
            .when(old != new, "moved")
            .otherwise("same")
        )
        return joined.withColumn("change", change)

    def size(self, name: str) -> int:
        return self._summary[name].size if name in self._summary else 0

    def encode(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace the given columns with their codes. Nulls stay null; unseen categories get the code `size(name)`.

        The most frequent categories use an inline lookup. A join is only needed for columns with more categories,
        and it handles skew from any hot value in `df`, whether or not the value is in the dictionary.
        """
        codes = {}
        for name in columns:
            top_entries = self._summary[name].common if name in self._summary else []
            position = F.array_position(
                F.lit([entry.category for entry in top_entries]).cast("array<string>"),
                column(name),
            )
            code = F.when(position > 0, position - 1)
            if self.size(name) > len(top_entries):
                df = self._join_rare(df, name, is_rare=position == 0)
                code = F.coalesce(code, column(f"_rare_{name}"))
            codes[name] = F.when(
                column(name).isNotNull(),
                F.coalesce(code, F.lit(self.size(name))).cast("int"),
            )
        return df.withColumns(codes).drop(*[f"_rare_{name}" for name in columns])

    @cached_property
    def _summary(self) -> dict:
        entry = F.when(F.col("code") < MAX_TOP_CATEGORIES, F.struct("code", "category"))
        summary_df = self.table.groupBy("column_name").agg(
            F.count("*").alias("size"),
            F.sort_array(F.collect_list(entry)).alias("common"),
        )
        return {row.column_name: row for row in summary_df.collect()}

    def _join_rare(self, df: DataFrame, name: str, is_rare: Column) -> DataFrame:
        rare_df = self.table.filter(
            (F.col("column_name") == name) & (F.col("code") >= MAX_TOP_CATEGORIES)
        )
        rare_df = rare_df.select(F.xxhash64("category"), "category", "code").toDF(
            "_hash", "_category", f"_rare_{name}"
        )
        keyed_df = df.withColumns(
            {
                "_hash": F.when(is_rare, F.xxhash64(column(name))),
                "_category": column(name),
            }
        )
        return lookup_join(keyed_df, rare_df, "_hash", "left", also=["_category"]).drop(
            "_hash", "_category"
        )


def index_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Encode the given columns, or all string columns by default, with a dictionary fitted on `df`."""
    columns = columns_of_type(df) if columns is None else columns
    return CategoryDictionary.fit(df, columns).encode(df, columns)


def index_strings_per_group(
    df: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    """Encode the given columns with codes fitted separately on each group. Groups must be of bounded size."""
    codes = assign_group_codes(count_categories(df, columns, [by]), [by])
    entry = F.struct("category", "code")
    code_maps = codes.groupBy(by).agg(
        *[
            F.map_from_entries(
                F.collect_list(F.when(F.col("column_name") == name, entry))
            ).alias(f"_codes_{name}")
            for name in columns
        ]
    )
    lookups = {
        name: F.try_element_at(column(f"_codes_{name}"), column(name))
        for name in columns
    }
    encoded = df.join(code_maps, by).withColumns(lookups)
    return encoded.select(*map(column, df.columns))


def assemble_features(
    df: DataFrame, columns: Sequence[str], output: str = "features"
) -> DataFrame:
    """Assemble numeric columns into one dense array column, in the given order and without scaling."""
    return df.withColumn(output, F.array(*map(column, columns)).cast("array<double>"))


def _code_order() -> list[Column]:
    return [F.desc("n_records"), F.asc("category")]
