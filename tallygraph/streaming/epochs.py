"""Parquet tables with exactly-once streaming writes.

Each micro-batch writes to its own `epoch=<n>` directory and reads only earlier ones, so replaying it after a crash
overwrites only its own output.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallygraph.session import create_small_df
from tallygraph.storage import (
    join_path,
    is_complete,
    list_names,
    mark_complete,
    delete_owned_dir,
    write_table,
)


class EpochTable:
    """An append-only table with one directory per micro-batch, or per other numbered `unit` of work."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        unit: str = "epoch",
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self._unit, self._prefix = unit, f"{unit}="
        self._written: set[int] = set()

    def folder(self, epoch: int) -> str:
        return join_path(self.path, f"{self._prefix}{epoch}")

    def epochs(self, first: int = 0, before: int | None = None) -> list[int]:
        """List the stored epochs in ascending order, from `first` (inclusive) to `before` (exclusive, if given)."""
        names = list_names(self.spark, self.path)
        stored_epochs = sorted(
            int(name.removeprefix(self._prefix))
            for name in names
            if name.startswith(self._prefix)
        )
        return [
            epoch
            for epoch in stored_epochs
            if first <= epoch and (before is None or epoch < before)
        ]

    def finished(self, first: int = 0, before: int | None = None) -> list[int]:
        """Like `epochs`, but exclude trailing epochs that are still being written or whose writer crashed."""
        stored_epochs = self.epochs(first, before)
        while stored_epochs and not is_complete(
            self.spark, self.folder(stored_epochs[-1])
        ):
            stored_epochs.pop()
        return stored_epochs

    def retire(self, before: int) -> None:
        """Delete the epochs below `before` that this run wrote. Epochs from earlier runs are retained."""
        for epoch in [epoch for epoch in self._written if epoch < before]:
            delete_owned_dir(self.spark, self.folder(epoch))
            self._written.remove(epoch)

    def write(self, df: DataFrame, epoch: int) -> DataFrame:
        """Write the rows of one epoch and return the stored copy."""
        self._written.add(epoch)
        return write_table(
            df.select(*self.schema.names), self.folder(epoch), self.partition_by
        )

    def write_several(self, df: DataFrame, epoch_col: Column, epochs: range) -> None:
        """Write a range of `epochs` in one job and mark them complete in ascending order. Each must have rows."""
        self._written.update(epochs)
        partitioned = df.select(
            *self.schema.names, epoch_col.alias(self._unit)
        ).repartition(self._unit)
        writer = partitioned.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, partitionBy=[self._unit, *self.partition_by])
        for epoch in epochs:
            mark_complete(self.spark, self.folder(epoch))

    def read(self, epochs: Iterable[int] | None = None) -> DataFrame:
        """Read the given epochs (all by default) without listing the files of any others."""
        paths = [
            self.folder(epoch)
            for epoch in (self.epochs() if epochs is None else epochs)
        ]
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)
