"""A partitioned store in which each run overwrites only the partitions it writes."""

import json
import threading
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.functions.sql import column, to_column_map, to_aliased_columns
from panelcast.operators.densify import union_by_name
from panelcast.operators.joins import join_group_facts
from panelcast.sources import files
from panelcast.sources.commits import Commit, CommitLog
from panelcast.workspace import get_full_parallelism, materialize

RECORDS = "records"

_MIN_ROWS_PER_TASK = 1000
_MAX_DEDICATED_FOLDERS = 128
_SHARED_FOLDER = "shared"
"""Cannot collide with a dedicated folder name, since those end in a hash."""
_APPEND_LOCK = threading.Lock()
"""Jobs in one application may save concurrently, but appends to a table must be serialized."""


class PartitionStore:
    """Time series tables partitioned by ``partition_cols``, such as dataset and month.

    Each run writes its tables to its own folder, then appends one manifest record per partition
    to the ``records`` table. A partition's latest record points to the folder holding its rows,
    so a partition is overwritten in full without affecting the others. The manifest is partitioned
    by ``filed_by``, a subset of the partition columns, so readers scan only the records they need.

    If a column has more than 128 distinct values in a run, they share one folder whose files are
    sorted by partition key. The file count then scales with cluster size, not partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_cols: Sequence[str],
        filed_by: Sequence[str],
    ):
        self.spark = spark
        self.log = CommitLog(spark, root)
        self.slot = list(partition_cols)
        self.filed_by = filed_by
        self._records_path = f"{root}/{RECORDS}"

    def save(
        self,
        records: DataFrame,
        tables: Mapping[str, DataFrame],
        attachments: Mapping[str, DataFrame] | None = None,
        label: str = "run",
        **info: Any,
    ) -> Commit:
        """Save ``tables`` for the partitions in ``records``, whose ``n_rows`` gives their sizes.

        ``attachments`` are saved unpartitioned in the same commit.
        """
        records = materialize(records)
        distinct_counts = records.agg(*map(F.count_distinct, self.slot)).first()
        folder_exprs = {
            f"{name}_folder": (
                files.folder_name_sql(name)
                if n <= _MAX_DEDICATED_FOLDERS
                else f"'{_SHARED_FOLDER}'"
            )
            for name, n in zip(self.slot, distinct_counts)
        }
        path_expr = " || '/' || ".join(
            f"'{key}=' || {expr}" for key, expr in folder_exprs.items()
        )
        path = self.log.next_path(label)
        schemas = json.dumps(
            {name: table.schema.json() for name, table in tables.items()}
        )
        run_metadata = {
            "commit_path": path,
            "schemas": schemas,
            "run": path.rsplit("/", 1)[1],
        }
        records = records.withColumns(
            to_column_map(**folder_exprs, slot_folder=path_expr)
        )
        records = records.withColumns(
            {key: F.lit(run_metadata[key]) for key in run_metadata}
        )
        outputs = {RECORDS: records.drop(*folder_exprs), **(attachments or {})}
        outputs |= self._filed(tables, records, list(folder_exprs))

        def publish_manifest() -> None:
            folder_cols = [*(f"{name}_folder" for name in self.filed_by), "run"]
            with _APPEND_LOCK:
                records.write.parquet(
                    self._records_path, mode="append", partitionBy=folder_cols
                )

        partition_by = dict.fromkeys(tables, list(folder_exprs))
        return self.log.commit(
            label, outputs, partition_by, path, publish_manifest, **info
        )

    def records(self, **filters: str) -> DataFrame:
        """Return the latest manifest record for each partition matching ``filters``."""
        return self.latest_records(self.slot, **filters)

    def latest_records(
        self, keys: Sequence[str], *tie_breakers: str, **filters: str
    ) -> DataFrame:
        """Return the latest run's record per ``keys``, among records matching ``filters``."""
        if unknown := set(filters) - set(keys):
            raise ValueError(
                f"Records are chosen by {list(keys)}, not by {sorted(unknown)}"
            )
        folders = {
            f"{name}_folder": self._folders(filters.get(name)) for name in self.filed_by
        }
        is_point_lookup = set(keys) == set(filters) == set(self.filed_by)
        paths = set()
        for folder_names in product(*folders.values()):
            pattern = "/".join(
                [
                    self._records_path,
                    *map("=".join, zip(folders, folder_names)),
                    "run=*",
                ]
            )
            if latest_path := next(
                files.list_paths_descending(self.spark, pattern), None
            ):
                latest_only = is_point_lookup and _SHARED_FOLDER not in folder_names
                paths.add(
                    latest_path
                    if latest_only
                    else pattern.split("*")[0].rsplit("/", 1)[0]
                )
        if not paths:
            return self._any_commit().read(RECORDS).limit(0)
        records = self.spark.read.option("basePath", self._records_path).parquet(
            *sorted(paths)
        )
        allowed_values = {name: [value] for name, value in filters.items()}
        allowed_values |= {
            name: values for name, values in folders.items() if values != ["*"]
        }
        for name, values in allowed_values.items():
            records = records.filter(F.col(name).isin(values))
        records = records.drop(*(f"{name}_folder" for name in self.slot))
        latest = F.max_by(F.struct(*records.columns), F.struct("run", *tie_breakers))
        return records.groupBy(*keys).agg(latest.alias("record")).select("record.*")

    def read(self, table: str, **filters: str) -> DataFrame:
        """Read a table's current rows from the partitions matching ``filters`` (default: all)."""
        tables = read_recorded_partitions(
            materialize(self.records(**filters)), self.slot, [table]
        )
        return tables[table] if tables else self._any_commit().read(table).limit(0)

    def _any_commit(self) -> Commit:
        """Return the latest commit, which supplies the schema for empty results."""
        if not (latest := self.log.latest()):
            raise FileNotFoundError(f"Nothing has been saved under {self.log.root}")
        return latest

    def _folders(self, value: str | None) -> list[str]:
        """Return the candidate folders for a partition value, or a wildcard for ``None``."""
        if value is None:
            return ["*"]
        (folder,) = self.spark.sql(
            f"SELECT {files.folder_name_sql(':text')}", {"text": value}
        ).first()
        return [folder, _SHARED_FOLDER]

    def _filed(
        self,
        tables: Mapping[str, DataFrame],
        records: DataFrame,
        folder_cols: list[str],
    ) -> dict[str, DataFrame]:
        """Add the folder columns to each table, computing them per partition rather than per row.

        With multiple partitions, rows are salted so each folder gets tasks in proportion to its
        row count. A small folder is written as one file, and a large one does not cause skew.
        """
        stats = records.agg(F.count("*"), F.sum("n_rows"), *map(F.min, folder_cols))
        n_partitions, n_rows, *folder_names = stats.first()
        if n_partitions <= 1:
            literals = {
                key: F.lit(name).cast("string")
                for key, name in zip(folder_cols, folder_names)
            }
            return {name: table.withColumns(literals) for name, table in tables.items()}
        n_tasks = min(
            get_full_parallelism(self.spark),
            n_partitions + n_rows // _MIN_ROWS_PER_TASK,
        )
        task_counts = to_aliased_columns(
            _n_tasks=f"1 + int(sum(n_rows) / {max(n_rows, 1)} * {n_tasks})"
        )
        partitions = records.select(
            *self.slot, *folder_cols, *to_aliased_columns(_n="n_rows")
        )
        partitions = partitions.join(
            records.groupBy(folder_cols).agg(*task_counts), folder_cols
        )
        salted_key = F.hash(*folder_cols) + F.expr(
            "pmod(xxhash64(series_id), _n_tasks)"
        )
        return {
            name: join_group_facts(table, partitions, self.slot, "_n")
            .repartitionById(n_tasks, F.pmod(salted_key, n_tasks).cast("int"))
            .drop("_n", "_n_tasks")
            .sortWithinPartitions(*folder_cols, *self.slot)
            for name, table in tables.items()
        }


def read_recorded_partitions(
    records: DataFrame, partition_cols: Sequence[str], tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Read exactly the partitions listed in ``records``; return an empty dict if there are none.

    All runs that wrote a table with the same schema are read in one scan. A run with multiple
    requested partitions is read in full, then filtered by a join with the records. Shared folders
    are filtered the same way, unless only one partition is requested, which uses a pushdown filter.
    """
    spark = records.sparkSession
    paths_by_schema = defaultdict(list)
    aggs = F.count("*").alias("n_slots"), F.min("slot_folder").alias("slot_folder")
    runs = (
        records.groupBy("commit_path", "schemas")
        .agg(*aggs, F.min(F.struct(*partition_cols)))
        .collect()
    )
    has_shared_folder = any(
        f"={_SHARED_FOLDER}/" in f"{run.slot_folder}/" for run in runs
    )
    for path, schemas, n_partitions, partition_folder, _ in runs:
        if not files.exists(spark, path):
            raise FileNotFoundError(f"{path} is missing")
        for table, schema in json.loads(schemas).items():
            if table in tables:
                folder = (
                    f"{path}/{table}/{partition_folder if n_partitions == 1 else ''}"
                )
                paths_by_schema[table, schema] += (
                    [folder] if files.exists(spark, folder) else []
                )

    scans = defaultdict(list)
    requested = records.selectExpr(*partition_cols, "run AS _run", "n_rows AS _n")
    for (table, schema), paths in paths_by_schema.items():
        reader = spark.read.schema(StructType.fromJson(json.loads(schema)))
        df = reader.parquet(*paths, recursiveFileLookup=True)
        if has_shared_folder and sum(run.n_slots for run in runs) == 1:
            for name, value in zip(partition_cols, runs[0][-1]):
                df = df.filter(F.col(name) == value)
        elif len(runs) == 1 and runs[0].n_slots > 1:
            df = join_group_facts(df, requested, partition_cols, "_n").select(
                *map(column, df.columns)
            )
        elif has_shared_folder or any(run.n_slots > 1 for run in runs):
            run = F.split_part(
                "_metadata.file_path", F.lit("/"), F.lit(-3 - len(partition_cols))
            )
            joined = join_group_facts(
                df.withColumn("_run", run), requested, [*partition_cols, "_run"], "_n"
            )
            df = joined.select(*map(column, df.columns))
        scans[table].append(df)
    return {table: union_by_name(dfs) for table, dfs in scans.items()}
