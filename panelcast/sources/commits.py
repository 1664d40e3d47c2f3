"""Atomic multi-table Parquet writes, using a new directory and a commit marker for each."""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast.sources import files
from panelcast.workspace import default_setting, run_concurrently

_COMMIT_MARKER = "_commit.json"


@dataclass(frozen=True)
class Commit:
    """A directory of fully written tables. Its commit marker is loaded lazily."""

    spark: SparkSession
    path: str

    @property
    def schemas(self) -> Mapping[str, Any]:
        return self._marker["schemas"]

    @property
    def info(self) -> Mapping[str, Any]:
        return self._marker["info"]

    def read(self, table: str, partition_dir: str = "") -> DataFrame:
        """Read a table, or one of its partition directories, without the partition columns."""
        return read_across_commits([self], table, partition_dir)

    def read_partitioned(self, table: str) -> DataFrame:
        """Read a table, including its partition columns."""
        schema = StructType.fromJson(self.schemas[table])
        return self.spark.read.schema(schema).parquet(f"{self.path}/{table}")

    def partition_columns(self, table: str) -> Sequence[str]:
        return self._marker["partition_by"].get(table, ())

    @cached_property
    def _marker(self) -> dict:
        return json.loads(files.read_text(self.spark, f"{self.path}/{_COMMIT_MARKER}"))


def read_across_commits(
    commits: Sequence[Commit], table: str, partition_dir: str = ""
) -> DataFrame:
    """Read a table from multiple commits. Its schema must be the same in all of them."""
    reader = commits[0].spark.read.schema(
        StructType.fromJson(commits[0].schemas[table])
    )
    paths = [f"{commit.path}/{table}/{partition_dir}" for commit in commits]
    df = reader.parquet(*paths, recursiveFileLookup=True)
    return df.drop(*commits[0].partition_columns(table))


class CommitLog:
    """The commits under ``root``, stored in directories named by sequence number and label."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def newest_first(self, label: str | None = None) -> Iterator[Commit]:
        """Yield commits, optionally filtered by label. Skip incomplete writes with no marker."""
        for dir_name in self._folders(
            "*" if label is None else safe_folder_name(label)
        ):
            if files.exists(self.spark, f"{self.root}/{dir_name}/{_COMMIT_MARKER}"):
                yield Commit(self.spark, f"{self.root}/{dir_name}")

    def latest(self) -> Commit | None:
        return next(self.newest_first(), None)

    def find(self, label: str) -> Commit | None:
        """Return the latest commit with this label. Jobs use this to skip completed work."""
        return next(self.newest_first(label), None)

    def all(self) -> list[Commit]:
        """Return all commits, newest first. Raise ``FileNotFoundError`` if there are none."""
        if not (commits := list(self.newest_first())):
            raise FileNotFoundError(f"Nothing has been saved under {self.root}")
        return commits

    def commit(
        self,
        label: str,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
        path: str | None = None,
        publish: Callable[[], None] = lambda: None,
        **info: Any,
    ) -> Commit:
        """Write the tables, call ``publish``, then write a marker with their schemas and ``info``.

        If a table references its own location, get a ``path`` from :meth:`next_path` first.
        """
        path, partition_by = path or self.next_path(label), partition_by or {}

        def write_table(name: str) -> None:
            tables[name].write.parquet(
                f"{path}/{name}", partitionBy=partition_by.get(name)
            )

        run_concurrently(self.spark, write_table, tables)
        publish()
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        marker = {"schemas": schemas, "partition_by": partition_by, "info": info}
        files.publish_text(self.spark, f"{path}/{_COMMIT_MARKER}", json.dumps(marker))
        return Commit(self.spark, path)

    def next_path(self, label: str) -> str:
        """Return a new commit path that sorts after all existing ones."""
        sequence_number = 1 + int(next(self._folders("*"), "0").split("_")[0])
        return f"{self.root}/{sequence_number:08d}_{safe_folder_name(label)}_{uuid.uuid4().hex[:8]}"

    def _folders(self, label: str) -> Iterator[str]:
        return files.list_names_descending(self.spark, f"{self.root}/[0-9]*_{label}_*")


def unsorted_partition_writes(
    spark: SparkSession, n_partitions: int
) -> AbstractContextManager[None]:
    """Enable concurrent output writers, with one open file per partition directory.

    By default, Spark first sorts each task's rows by partition. It still falls back to sorting
    when a task writes to more than ``n_partitions`` partitions.
    """
    return default_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", n_partitions + 1
    )


def safe_folder_name(label: str) -> str:
    """Return the label if it is safe to use in a directory name, otherwise its hash."""
    if re.fullmatch("[a-z0-9-]{1,40}", label):
        return label
    return hashlib.sha256(label.encode()).hexdigest()[:24]
