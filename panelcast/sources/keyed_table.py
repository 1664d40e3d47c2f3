"""Idempotent batch upserts on append-only, partitioned Parquet."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.functions.sql import column
from panelcast.sources import files
from panelcast.workspace import get_full_parallelism

N_BUCKETS = 4

_WHOLE, _CHANGES = "whole", "changes"


class KeyedTable:
    """A merge-on-read table with one current row per key, partitioned by series bucket and month.

    Each batch appends its upserts and tombstones under a write ID, then commits by creating a
    marker with that ID. A key's current row comes from the latest committed write, so partial
    output from an interrupted batch is ignored. A batch reads only the partitions it affects.
    Input DataFrames are evaluated several times, so they should be cheap to recompute.

    Attributes:
        series_keys: The key columns hashed to assign a row's bucket.
        other_keys: The remaining key columns.
        month_of: The date key used to partition by month, or None for no month partitioning.
        n_buckets: Fixed by the first batch. Choose it so that a few tasks can process a partition.
        max_writes: The maximum number of writes a read has to merge. A batch that would exceed it
            compacts the table before writing, so a replay can still read the pre-batch state.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        series_keys: Sequence[str],
        other_keys: Sequence[str] = (),
        month_of: str | None = None,
        n_buckets: int = N_BUCKETS,
        max_writes: int = 100,
    ):
        self.spark = spark
        self.root = root
        self.month_of = month_of
        self.max_writes = max_writes
        self.series_keys = list(series_keys)
        self.keys = [*series_keys, *other_keys]
        latest_marker = next(
            files.list_names_descending(spark, f"{root}/done/*.json"), None
        )
        self.n_buckets = (
            self._marker(latest_marker)["n_buckets"] if latest_marker else n_buckets
        )

    def has_batch(self, batch: int) -> bool:
        return any(
            files.list_names_descending(
                self.spark, f"{self.root}/done/*_{batch:d}_*_*.json"
            )
        )

    def applied_batches(self) -> list[int]:
        """Return the IDs of the committed batches, in the order they were applied."""
        markers = files.list_names_descending(
            self.spark, f"{self.root}/done/*[0-9]_*[0-9]_*_*.json"
        )
        return [int(name.split("_")[1]) for name in markers][::-1]

    def read(self, pruning_df: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions that ``pruning_df`` maps to."""
        if not (markers := self._markers_in_force()):
            raise FileNotFoundError(f"Nothing has been saved under {self.root}")
        return self._current(markers, pruning_df)

    def read_before(
        self, batch: int, pruning_df: DataFrame, whole: bool = False
    ) -> DataFrame:
        """Read the pre-batch state of the partitions ``pruning_df`` maps to, even on replay."""
        markers = self._markers_in_force(without=batch)
        return (
            self._current(markers, None if whole else pruning_df)
            if markers
            else pruning_df.limit(0)
        )

    def add(
        self, batch: int, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Aggregate new rows with existing ones using ``combine``, which yields one row per key."""
        if not self.has_batch(batch):
            existing_df = self.read_before(batch, rows)
            existing_df = (
                existing_df.join(rows, self.keys, "left_semi")
                if self.keys
                else existing_df
            )
            self._append(batch, _CHANGES, combine(existing_df.unionByName(rows)))

    def merge(
        self, batch: int, rows: DataFrame, within: DataFrame | None = None
    ) -> None:
        """Upsert ``rows``, and delete any other rows that match the keys in ``within``.

        ``within`` must contain at least the series keys.
        """
        if self.has_batch(batch):
            return
        delete_candidates_df = None
        if within is not None and self._markers_in_force():
            delete_candidates_df = self.read(within).join(
                within, within.columns, "left_semi"
            )
        self._append(batch, _CHANGES, rows, delete_candidates_df)

    def replace(self, batch: int, rows: DataFrame) -> None:
        """Replace the contents of the table with ``rows``."""
        if not self.has_batch(batch):
            self._append(batch, _WHOLE, rows)

    def compact(self) -> None:
        """Write a full snapshot so that reads skip older writes. Call only between batches."""
        self._append("compaction", _WHOLE, self.read())

    def _append(
        self,
        batch: int | str,
        write_type: str,
        rows: DataFrame,
        delete_candidates_df: DataFrame | None = None,
    ) -> None:
        if write_type == _CHANGES and len(self._markers_in_force()) >= self.max_writes:
            self.compact()
        latest_marker = next(
            files.list_names_descending(self.spark, f"{self.root}/done/*.json"), "0"
        )
        write_id = f"{1 + int(latest_marker.split('_')[0]):08d}_{batch}_{write_type}_{uuid.uuid4().hex[:8]}"
        changes_df = rows.withColumn("is_present", F.lit(True))
        if delete_candidates_df is not None:
            tombstones_df = delete_candidates_df.select(self.keys).join(
                rows, self.keys, "left_anti"
            )
            changes_df = changes_df.unionByName(
                tombstones_df.withColumn("is_present", F.lit(False)), True
            )
        parallelism = get_full_parallelism(self.spark)
        salt = F.pmod(
            F.xxhash64(F.lit(0), *self.keys),
            max(1, parallelism // (8 * self.n_buckets)),
        )
        output_df = changes_df.withColumns(
            {"part": self._part(rows), "write": F.lit(write_id)}
        )
        writer = output_df.repartition(parallelism, "part", salt).write.partitionBy(
            "part", "write"
        )
        writer.parquet(f"{self.root}/rows", mode="append")
        marker = {"n_buckets": self.n_buckets, "schema": rows.schema.jsonValue()}
        files.publish_text(
            self.spark, f"{self.root}/done/{write_id}.json", json.dumps(marker)
        )

    def _markers_in_force(self, without: int | None = None) -> list[str]:
        """Return the commit markers from the latest write back to the latest full snapshot."""
        markers = []
        for name in files.list_names_descending(self.spark, f"{self.root}/done/*.json"):
            _, batch, write_type, _ = name.split("_")
            if batch != str(without):
                markers.append(name)
                if write_type == _WHOLE:
                    break
        return markers

    def _marker(self, name: str) -> dict:
        return json.loads(files.read_text(self.spark, f"{self.root}/done/{name}"))

    def _current(self, markers: list[str], pruning_df: DataFrame | None) -> DataFrame:
        schema = StructType.fromJson(self._marker(markers[0])["schema"])
        metadata_schema = (
            StructType().add("is_present", "boolean").add("write", "string")
        )
        reader = self.spark.read.schema(StructType([*schema, *metadata_schema]))
        versions_df = reader.option("basePath", f"{self.root}/rows").parquet(
            *self._folders(pruning_df)
        )
        is_committed = F.col("write").isin(
            [name.removesuffix(".json") for name in markers]
        )
        value_cols = [
            name for name in (*schema.names, "is_present") if name not in self.keys
        ]
        # Numbers and dates allow hash aggregation; a struct or string would force a full sort.
        sequence_number = F.substring_index("write", "_", 1).cast("long")
        return (
            versions_df.filter(is_committed)
            .groupBy(self.keys)
            .agg(
                *(
                    F.max_by(column(name), sequence_number).alias(name)
                    for name in value_cols
                )
            )
            .filter("is_present")
            .select(*map(column, schema.names))
        )

    def _part(self, rows: DataFrame) -> Column:
        """Return the partition value: the bucket, plus the month if the date column is present."""
        bucket = F.concat(
            F.lit("b"), F.pmod(F.hash(F.lit(0), *self.series_keys), self.n_buckets)
        )
        month = (
            [F.date_format(self.month_of, "yyyy-MM")]
            if self.month_of in rows.columns
            else []
        )
        return F.concat_ws("_", bucket, *month)

    def _folders(self, pruning_df: DataFrame | None) -> list[str]:
        """Return the paths to read. Collects only partition names, at most buckets x months."""
        if pruning_df is None:
            return [f"{self.root}/rows"]
        target_parts = {
            f"part={name}"
            for name, in pruning_df.select(self._part(pruning_df)).distinct().collect()
        }
        parts = files.list_names_descending(self.spark, f"{self.root}/rows/part=*")
        return [
            f"{self.root}/rows/{part}"
            for part in parts
            if {part, part.split("_")[0]} & target_parts
        ]
