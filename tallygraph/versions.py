"""Versioned publishing of tables and models.

Each version is written to a new directory and becomes visible through its commit marker, which is written last.
Publishing is therefore atomic: a failed writer leaves the previous version current, and readers of a version are
isolated from later ones. A bad version is rolled back by committing a new marker that points to an earlier version's
directory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallygraph.session import create_small_df
from tallygraph.storage import (
    join_path,
    exists,
    list_names,
    read_json,
    delete_owned_dir,
    write_json_atomic,
)


class Journal:
    """A directory of numbered JSON log entries. Each entry is written once, atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def file(self, entry_id: int) -> str:
        return join_path(self.path, str(entry_id))

    def numbers(self) -> list[int]:
        return sorted(
            int(name) for name in list_names(self.spark, self.path) if name.isdigit()
        )

    def get(self, entry_id: int) -> dict | None:
        return (
            read_json(self.spark, self.file(entry_id))
            if exists(self.spark, self.file(entry_id))
            else None
        )

    def put(self, entry_id: int, **values: object) -> None:
        write_json_atomic(self.spark, self.file(entry_id), values)


class VersionedFolder:
    """Manages the versions under `path`, numbered from 1.

    If `keep` is set, a version published by this instance expires once it is no longer among the latest `keep`.
    Its data files are retained if it has been restored.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("The newest version must be kept.")
        self.spark = spark
        self.path = path
        self.keep = keep
        self._commits = Journal(spark, join_path(path, "_commits"))
        self._published: dict[int, str] = {}

    def versions(self) -> list[int]:
        return self._commits.numbers()

    def newest(self) -> int:
        """Return the current version number, or 0 if there is none."""
        return max(self.versions(), default=0)

    def folder(self, version: int | None = None) -> str:
        """Return the data directory of a version, defaulting to the latest."""
        return join_path(self.path, self._commit(version)["folder"])

    def history(self) -> DataFrame:
        """Return each `version` with its `folder`, the version it `restores` (if any), and an `is_current` flag."""
        commits = {
            version: commit
            for version in self.versions()
            if (commit := self._commits.get(version))
        }
        latest = max(commits, default=0)
        rows = [
            (version, entry["folder"], entry.get("restores"), version == latest)
            for version, entry in commits.items()
        ]
        return create_small_df(
            self.spark,
            rows,
            "version bigint, folder string, restores bigint, is_current boolean",
        )

    @contextmanager
    def publishing(self, based_on: int | None = None) -> Iterator[str]:
        """Yield a directory to write to, and commit it as the next version if the block succeeds.

        Optimistic concurrency control prevents lost updates: raises `FileExistsError` if another writer has published
        since version `based_on` or, by default, since the block was entered.
        """
        version = (self.newest() if based_on is None else based_on) + 1
        dir_name = f"v{version}-{uuid.uuid4().hex[:12]}"
        self._require_next(version)
        yield join_path(self.path, dir_name)
        # A concurrent writer's marker may already have expired, so an unused number does not rule out a conflict.
        self._require_next(version)
        self._commits.put(version, folder=dir_name)
        self._published[version] = join_path(self.path, dir_name)
        for expired in [
            published
            for published in self._published
            if self.keep and published <= version - self.keep
        ]:
            self._retire(expired)

    def restore(self, version: int) -> int:
        """Restore an earlier version as a new commit and return the new version number. No data is copied."""
        new_version = self.newest() + 1
        self._commits.put(
            new_version, folder=self._commit(version)["folder"], restores=version
        )
        return new_version

    def _commit(self, version: int | None) -> dict:
        commit = self._commits.get(self.newest() if version is None else version)
        if commit is None:
            raise FileNotFoundError(
                f"{self.path} holds no version{'' if version is None else f' {version}'}."
            )
        return commit

    def _require_next(self, version: int) -> None:
        if (latest := self.newest()) != version - 1:
            raise FileExistsError(
                f"{self.path} is at version {latest}, but this update follows version {version - 1}."
            )

    def _retire(self, version: int) -> None:
        version_dir = self._published.pop(version)
        delete_owned_dir(self.spark, self._commits.file(version))
        untracked_versions = (
            later
            for later in self.versions()
            if later > version and later not in self._published
        )
        if version_dir not in map(self.folder, untracked_versions):
            delete_owned_dir(self.spark, version_dir)
