"""Read WARC archives in parallel byte ranges, verifying record boundaries by reachability.

A task that starts mid-file cannot tell whether magic bytes begin a record or are part of a payload,
which may itself be an entire archive. Each task therefore emits every well-formed *candidate* with
its successor offset. The real records are those reachable from offset 0, which pointer jumping
finds in a logarithmic number of steps: first within each range, then across ranges using joins.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from panelcast.llm.warc.records import ArchiveRange, resolve_filesystem, extract_payload
from panelcast.operators.joins import join_group_facts
from panelcast.workspace import materialize, scratch_tables

_CANDIDATES_SCHEMA = "path string, offset bigint, successor bigint, exit bigint"
_RECORDS_SCHEMA = "path string, offset bigint, fields map<string,string>, payload binary, error string"
_BYTES_PER_TASK = 256 << 20


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 4 << 20
) -> DataFrame:
    """Read the records of all ``.warc`` and ``.warc.gz`` files at ``path``.

    Each row has the file ``path``, the byte ``offset``, the header ``fields`` with lowercase names,
    and the ``payload``. If the record chain breaks, as in a truncated file, one row reports the
    offset and an ``error``; the rest of the file is skipped because its record boundaries cannot
    be verified. Empty files and directories yield no rows. ``range_bytes`` is roughly how much a
    task holds in memory at once and does not affect the result.
    """
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = materialize(files.where("length > 0").select("path", "length"))
    total_bytes, max_file_bytes = (
        files.agg(F.sum("length"), F.max("length")).fillna(1).first()
    )
    n_tasks = max(spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK)

    def map_ranges(starts: DataFrame, parse_range: Callable, schema: str) -> DataFrame:
        end_expr = f"(start div {range_bytes} + 1) * {range_bytes} AS end"
        ranges = starts.selectExpr("path", "start", end_expr)
        return ranges.repartition(n_tasks).mapInArrow(
            _make_range_reader(parse_range, schema), schema
        )

    splits = files.withColumn(
        "start", F.expr(f"explode(sequence(0L, length - 1, {range_bytes}))")
    )
    candidates = map_ranges(splits, _scan_candidates, _CANDIDATES_SCHEMA)
    verified_starts = _find_range_starts(
        candidates, math.ceil(max_file_bytes / range_bytes)
    )
    starts = files.selectExpr("path", "0L AS start").unionByName(verified_starts)
    return map_ranges(starts, _records, _RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the record that contains the payload.

    For a revisit this is the referenced record, or null if that record is missing. Any other record
    is its own original. ``records`` must have a ``fields`` column and is scanned several times, so
    materialize it first. The join handles skew from records with very many revisits.
    """
    referenced_id = F.col("fields")["warc-refers-to"]
    is_revisit = F.col("fields")["warc-type"].eqNullSafe("revisit")
    originals = records.where(~is_revisit).withColumn("original", F.struct(*columns))
    revisits = records.where(is_revisit).withColumn(
        "record_id", F.coalesce(referenced_id, F.lit(""))
    )
    originals_by_id = originals.groupBy(
        F.col("fields")["warc-record-id"].alias("record_id")
    ).agg(F.first("original").alias("original"))
    revisit_counts = revisits.groupBy("record_id").agg(F.count("*").alias("n_revisits"))
    resolved = join_group_facts(
        revisits,
        revisit_counts.join(originals_by_id, "record_id", "left"),
        ["record_id"],
        "n_revisits",
    )
    return originals.unionByName(resolved.drop("record_id", "n_revisits"))


def _find_range_starts(candidates: DataFrame, max_ranges: int) -> DataFrame:
    """Find the ``start`` offset of the first real record in each range except a file's first.

    A chain can only enter a range at some candidate's ``exit``, so only those offsets are
    considered. Each iteration marks the targets of reached nodes as reached, then doubles the
    distance of every pointer.
    """
    join_keys = ["path", "offset"]
    with scratch_tables(candidates.sparkSession) as save:
        candidates = save(candidates.select(*join_keys, "exit"))
        exits = candidates.selectExpr(
            "path", "explode(array(0L, exit)) AS offset"
        ).distinct()
        nodes = candidates.join(exits, join_keys).withColumn(
            "reached", F.col("offset") == 0
        )
        for _ in range(math.ceil(math.log2(max_ranges))):
            nodes = save(nodes)
            targets = nodes.where("reached").selectExpr(
                "path", "exit AS offset", "true AS marked"
            )
            next_hops = nodes.selectExpr("path", "offset AS exit", "exit AS further")
            nodes = (
                nodes.join(targets, join_keys, "left")
                .join(next_hops, ["path", "exit"], "left")
                .selectExpr(
                    *join_keys,
                    "further AS exit",
                    "reached OR marked IS NOT NULL AS reached",
                )
            )
        entry_points = nodes.where("reached AND offset > 0")
        return materialize(entry_points.selectExpr("path", "offset AS start"))


def _make_range_reader(
    parse_range: Callable[[ArchiveRange], Iterator[tuple]], schema: str
) -> Callable:
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, end in zip(
                *(values.to_pylist() for values in batch.columns)
            ):
                filesystem, fs_path = resolve_filesystem(path)
                with filesystem.open_input_file(fs_path) as file:
                    parsed_rows = parse_range(
                        ArchiveRange(file, start, end, path.endswith(".gz"))
                    )
                    rows = pa.array([(path, *row) for row in parsed_rows], row_type)
                yield pa.RecordBatch.from_struct_array(rows)

    return read_ranges


def _scan_candidates(archive: ArchiveRange) -> Iterator[tuple]:
    """Return each candidate's offset, its successor, and where its chain exits the range."""
    edges = [
        (offset, end)
        for offset in archive.magic_offsets()
        if (end := archive.successor(offset))
    ]
    offsets, successors = np.array(edges, np.int64).reshape(-1, 2).T
    exits = successors.copy()
    while (can_jump := np.isin(exits, offsets)).any():
        exits[can_jump] = exits[np.searchsorted(offsets, exits[can_jump])]
    return zip(offsets.tolist(), successors.tolist(), exits.tolist())


def _records(archive: ArchiveRange) -> Iterator[tuple]:
    """Yield consecutive records from a verified start offset to the end of the range."""
    offset = archive.start
    while offset < min(archive.end, archive.file_size) and (
        unpacked := archive.unpack(offset)
    ):
        for fields, block in unpacked[1]:
            yield offset, fields, extract_payload(fields, block), None
        offset = unpacked[0]
    if offset < archive.file_size and (
        offset < archive.end or not archive.successor(offset)
    ):
        yield offset, None, None, "No well-formed record starts here"
