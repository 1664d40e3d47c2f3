"""Ingestion of CSV files with header rows, where the column order can differ per file.

Files are read as splittable text, so large files are processed by many tasks in parallel. The
first pass extracts each file's header, and the second parses each line using its file's header.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.csv_fields import NUMBER, is_number, split_fields
from panelcast.functions.dates import STANDARD_DATE_FORMATS, with_parsed_date
from panelcast.functions.sql import column, to_column_map, to_aliased_columns, quoted
from panelcast.operators.joins import join_group_facts
from panelcast.settings import PanelSpec
from panelcast.sources import files
from panelcast.sources.commits import (
    Commit,
    CommitLog,
    read_across_commits,
    unsorted_partition_writes,
)
from panelcast.workspace import (
    default_setting,
    batched_file_listing,
    materialize_with_metrics,
)

POSTINGS = "postings"
QUARANTINE = "quarantine"

_LINES = "lines"
_BYTE_ORDER_MARK_SIZE = 3
_OPEN_COST_BYTES = 256 * 1024
_FILES_PER_TASK, _USUAL_FOLDERS = 4096, 8
_HASH_AGG_FALLBACK_CONF = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
_FILE_COLUMNS = ("file_path", "dataset", "stem", "stem_folder")
_FIELD_COUNT_MATCHES_HEADER = "(array_size(fields) = array_size(names)) <=> true"
_COUNT_PATTERN = r"-?\d{1,12}"
_AMOUNT_PATTERN = r"-?\d{1,12}(?:\.\d\d?)?"


@dataclass(frozen=True)
class CsvExports:
    """Reads the configured columns from all ``.csv`` files found recursively under ``root``.

    Attributes:
        amounts: Measures with up to two decimal places, or any number if ``in_cents`` is false.
        counts: Integer measures.
        url_encoded_names: Whether file and directory names on disk are percent-encoded. Overlong
            names are split across nested directories, with ``@`` marking each continuation.
        keep_fields: Whether to keep ``fields``, a map of the raw values of all columns other than
            the date and entity columns.
    """

    spark: SparkSession
    root: str
    date_column: str = "posted_date"
    entity_column: str = "billing_entity"
    amounts: tuple[str, ...] = ("total_charge", "total_payment")
    counts: tuple[str, ...] = ("charge_count", "payment_count", "visit_count")
    date_formats: tuple[str, ...] = STANDARD_DATE_FORMATS
    in_cents: bool = True
    url_encoded_names: bool = False
    keep_fields: bool = False

    @classmethod
    def for_spec(cls, spark: SparkSession, root: str, spec: PanelSpec) -> "CsvExports":
        """Create a reader from ``spec``. Measures other than the known counts are amounts."""
        measures = (spec.value_column, *spec.extra_columns)
        counts = tuple(name for name in measures if name in cls.counts)
        amounts = tuple(name for name in measures if name not in counts)
        key_cols = (spec.date_column, spec.entity_column)
        return cls(
            spark,
            root,
            *key_cols,
            amounts,
            counts,
            spec.date_formats,
            spec.round_to_cents,
        )

    def lines(self, streaming: bool = False) -> DataFrame:
        """Read all files as LF-delimited lines. An LF ends a line even inside a quoted field."""
        reader = self.spark.readStream if streaming else self.spark.read
        with batched_file_listing(self.spark):
            raw_df = reader.text(
                self.root,
                lineSep="\n",
                pathGlobFilter="*.csv",
                recursiveFileLookup=True,
            )
        return raw_df.selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS block_start",
            "_metadata.file_size",
            "value",
        )

    def ingest(self, lines_df: DataFrame, commit_log: CommitLog, label: str) -> Commit:
        """Write valid lines to typed ``postings``, by file stem, and the rest to ``quarantine``.

        A rejected line keeps its file path, raw text and ``status``, which is the first failed
        check among ``bad_header``, ``malformed``, ``no_entity``, ``bad_date`` and ``bad_number``.
        Both tables are partitions of a single write; read them with :func:`read_ingested_table`.
        """
        with small_file_packing(self.spark), unsorted_partition_writes(
            self.spark, _USUAL_FOLDERS
        ):
            # Header extraction would fall back to sort-based aggregation above 128 files per task.
            with default_setting(self.spark, _HASH_AGG_FALLBACK_CONF, _FILES_PER_TASK):
                validated_df = self._judge(self._with_headers(lines_df))
            return commit_log.commit(
                label, {_LINES: validated_df}, {_LINES: ["table", "stem_folder"]}
            )

    def empty_table(self, table: str) -> DataFrame:
        """Return an empty ``postings`` or ``quarantine`` table, for use before any file arrives."""
        validated_df = self._judge(self._with_headers(self.lines().limit(0)))
        return _build_output_table(validated_df.drop("table", "stem_folder"), table)

    def infer_schemas(self) -> DataFrame:
        """Infer each column's type per file, and count non-empty, empty and non-numeric values."""
        field = F.col("field")
        conditions = {
            "n_values": field != "",
            "n_empty": field == "",
            "n_text": (field != "") & ~is_number(field),
            "n_points": field.contains("."),
        }
        # Count every line, then subtract the header once, so repeated headers count as data.
        counts = [
            (F.count_if(cond) - F.max((cond & F.col("is_header")).cast("int"))).alias(
                name
            )
            for name, cond in conditions.items()
        ]
        inferred_type = """CASE WHEN n_text > 0 OR n_values = 0 THEN 'string'
                                WHEN n_points > 0 THEN 'double'
                                ELSE 'long' END AS inferred_type"""
        keys = ("file_path", "position", "column_name")
        return (
            self._with_headers(self.lines())
            .withColumn("fields", split_fields(F.col("text")))
            .selectExpr(
                "*",
                f"posexplode(if({_FIELD_COUNT_MATCHES_HEADER}, fields, NULL)) AS (place, field)",
            )
            .withColumns(
                to_column_map(position="place + 1", column_name="names[place]")
            )
            .groupBy(*keys)
            .agg(*counts)
            .selectExpr(*keys, inferred_type, "n_values", "n_empty", "n_text")
        )

    def folders(self) -> DataFrame:
        """List each ``dataset``, that is, each subdirectory containing a non-empty file."""
        with batched_file_listing(self.spark):
            files_df = self.spark.read.load(
                self.root, "binaryFile", recursiveFileLookup=True
            )
        dataset = _parent_folder(
            self._relative_path(F.col("_metadata.file_path"))
        ).alias("dataset")
        return files_df.select(dataset).filter("dataset != ''").distinct()

    @property
    def _wanted(self) -> tuple[str, ...]:
        return (self.date_column, self.entity_column, *self.amounts, *self.counts)

    def _relative_path(self, uri: Column) -> Column:
        root_pattern = (
            rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{files.depth(self.spark, self.root)}}}/"
        )
        path = _percent_decode(F.regexp_replace(uri, root_pattern, ""))
        return (
            _percent_decode(F.replace(path, F.lit("@/")))
            if self.url_encoded_names
            else path
        )

    def _with_headers(self, lines_df: DataFrame) -> DataFrame:
        """Return each non-empty line's ``text``, joined with its file and header metadata."""
        header_names = F.col("names")
        positions = [
            F.array_position(header_names, name).cast("int") for name in self._wanted
        ]
        is_unique = F.array_size(F.array_distinct(header_names)) == F.array_size(
            header_names
        )
        headers_df, (n_trailing_cr_files,) = materialize_with_metrics(
            first_and_last_lines(lines_df)
            .withColumn("names", split_fields(F.col("header")))
            .withColumn("file_path", self._relative_path(F.col("uri")))
            .withColumn("stem", F.regexp_extract("file_path", r"([^/]*)\.csv\z", 1))
            .withColumns(
                {
                    "dataset": _parent_folder(F.col("file_path")),
                    "stem_folder": F.expr(files.folder_name_sql("stem")),
                    "positions": F.array(*positions),
                    "header_ok": (is_unique & (F.least(*positions[:2]) > 0)).eqNullSafe(
                        True
                    ),
                }
            ),
            F.count("open_end"),
        )
        joined_df = join_group_facts(
            lines_df.select("uri", "value"), headers_df, ["uri"], "file_size"
        )
        text_df = joined_df.withColumn("text", _strip_trailing_cr(F.col("value")))
        if n_trailing_cr_files:
            matches_last_line = F.col("value").eqNullSafe(F.col("open_end"))
            is_last_line = (
                F.row_number().over(Window.partitionBy("uri").orderBy("value")) == 1
            )
            last_line_matches_df = text_df.filter(matches_last_line).withColumn(
                "text", F.when(is_last_line, F.col("value")).otherwise(F.col("text"))
            )
            text_df = text_df.filter(~matches_last_line).unionByName(
                last_line_matches_df
            )
        return text_df.filter("text != ''").withColumn(
            "is_header", F.col("text") == F.col("header")
        )

    def _judge(self, lines_df: DataFrame) -> DataFrame:
        """Parse each line's date and measures, and add its validation ``status``."""
        field_exprs = {
            name: f"get(fields, positions[{i}] - 1)"
            for i, name in enumerate(self._wanted)
        }
        non_key_fields = F.map_filter(
            F.expr(
                f"if(header_ok AND {_FIELD_COUNT_MATCHES_HEADER}, map_from_arrays(names, fields), NULL)"
            ),
            lambda name, value: (value != "")
            & ~name.isin(self.date_column, self.entity_column),
        )
        fields_df = lines_df.withColumn("fields", split_fields(F.col("text"))).select(
            *_FILE_COLUMNS,
            "text",
            "is_header",
            "header_ok",
            *to_aliased_columns(fits=_FIELD_COUNT_MATCHES_HEADER, **field_exprs),
            non_key_fields.alias("fields"),
        )
        amount_pattern = _AMOUNT_PATTERN if self.in_cents else NUMBER
        status = (
            F.when(~F.col("header_ok"), "bad_header")
            .when(~F.col("fits"), "malformed")
            .when(column(self.entity_column) == "", "no_entity")
            .when(F.isnull("ds"), "bad_date")
            .when(
                _all_fields_match(self.amounts, amount_pattern)
                & _all_fields_match(self.counts, _COUNT_PATTERN),
                "ok",
            )
            .otherwise("bad_number")
        )
        dtypes = dict.fromkeys(self.amounts, "double") | dict.fromkeys(
            self.counts, "bigint"
        )
        cast_exprs = {
            name: f"try_cast({quoted(name)} AS {dtype})"
            for name, dtype in dtypes.items()
        }
        parsed_df = with_parsed_date(
            fields_df, self.date_column, "ds", self.date_formats
        )
        validated_df = parsed_df.withColumn("status", status)
        value_cols = to_aliased_columns(
            **cast_exprs,
            text="if(status = 'ok', NULL, text)",
            table=f"if(status = 'ok', '{POSTINGS}', '{QUARANTINE}')",
        )
        base_cols = (column(self.entity_column), "ds", *["fields"] * self.keep_fields)
        return validated_df.select(
            *_FILE_COLUMNS, "status", "is_header", *base_cols, *value_cols
        ).withColumn("stem_folder", F.expr("if(status = 'ok', stem_folder, 'any')"))


def small_file_packing(spark: SparkSession) -> AbstractContextManager[None]:
    """Lower the file open cost so a task reads hundreds of small files instead of the default 32.

    Each task writes one file per stem, so this also avoids many small files in the typed table.
    """
    return default_setting(spark, "spark.sql.files.openCostInBytes", _OPEN_COST_BYTES)


def read_ingested_table(commits: Sequence[Commit], table: str) -> DataFrame:
    """Read the ``postings`` or ``quarantine`` table written by :meth:`CsvExports.ingest`."""
    partition_dir = f"table={table}"
    matching_commits = [
        c
        for c in commits
        if files.exists(c.spark, f"{c.path}/{_LINES}/{partition_dir}")
    ]
    lines_df = (
        read_across_commits(matching_commits, _LINES, partition_dir)
        if matching_commits
        else commits[0].read(_LINES).limit(0)
    )
    return _build_output_table(lines_df, table)


def first_and_last_lines(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header``, and its last line as ``open_end`` if it ends in a bare CR.

    Each input split is reduced to one row on the map side. Using ``collect_set`` for the split's
    single file size makes Spark use hash aggregation; with only the string aggregates, it would
    sort all lines first.
    """
    splits_df = (
        lines_df.withColumn("order", F.monotonically_increasing_id())
        .withColumn("is_filled", ~F.col("value").isin("", "\r"))
        .groupBy("uri", "block_start")
        .agg(
            *to_aliased_columns(
                first="min_by(value, if(is_filled, order, NULL))",
                last="max_by(value, order)",
                n_filled="count_if(is_filled)",
                n_bytes="sum(octet_length(value) + 1)",
                file_size="collect_set(file_size)[0]",
            )
        )
    )
    files_df = splits_df.groupBy("uri", "file_size").agg(
        *to_aliased_columns(
            first="min_by(first, if(n_filled > 0, block_start, NULL))",
            last="max_by(last, block_start)",
            n_filled="sum(n_filled)",
            lacks_feed=f"sum(n_bytes) - 1 IN (file_size, file_size - {_BYTE_ORDER_MARK_SIZE})",
        )
    )
    unterminated_line = F.when(
        F.col("lacks_feed") & F.col("last").endswith("\r"), F.col("last")
    )
    is_only_line = F.col("n_filled") == (F.col("last") != "\r").cast("int")
    header = F.coalesce(
        F.when(is_only_line, unterminated_line), _strip_trailing_cr(F.col("first"))
    )
    return files_df.select(
        "uri", "file_size", header.alias("header"), unterminated_line.alias("open_end")
    )


def read_csv_sources(
    spark: SparkSession, input_dir: str, spec: PanelSpec, multi_line: bool = False
) -> dict[str, DataFrame]:
    """Read each well-formed ``NAME.csv`` file or directory as a source, using Spark's CSV reader.

    A malformed line or non-numeric measure fails the job; use :class:`CsvExports` to quarantine
    such lines instead. With ``multi_line``, quoted fields may contain line breaks, which are
    preserved. Files are then not splittable, so a large source should consist of multiple files.
    """
    sources = {}
    for path in sorted(files.list_paths_descending(spark, f"{input_dir}/*.csv")):
        options = (
            {"multiLine": True, "lineSep": _detect_line_separator(spark, path)}
            if multi_line
            else {}
        )
        raw_df = spark.read.csv(
            path, header=True, escape='"', mode="FAILFAST", **options
        )
        measures = {spec.value_column, *spec.extra_columns}.intersection(raw_df.columns)
        stem = path.rsplit("/", 1)[1].removesuffix(".csv")
        sources[stem] = raw_df.withColumns(
            {name: column(name).cast("double") for name in measures}
        )
    return sources


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the header's line ending. Without ``lineSep``, Spark rewrites quoted line breaks."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def _parent_folder(file_path: Column) -> Column:
    """Return the parent directory of a path, or an empty string for a top-level file."""
    return F.regexp_extract(file_path, r"(?s)\A(.*)/", 1)


def _all_fields_match(col_names: tuple[str, ...], pattern: str) -> Column:
    """Check that each field is null, empty or matches ``pattern``. Fields never contain an LF."""
    concatenated = F.concat_ws("\n", *map(column, col_names), F.lit(""))
    return concatenated.rlike(rf"\A(?:(?:{pattern})?\n)*+\z")


def _percent_decode(encoded: Column) -> Column:
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _strip_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _build_output_table(validated_df: DataFrame, table: str) -> DataFrame:
    if table == POSTINGS:
        return validated_df.filter("status = 'ok'").drop("is_header", "text")
    return _get_rejected_lines(validated_df)


def _get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, excluding one copy of each file's header."""
    columns = ["file_path", "status", "text"]
    duplicate_headers_df = (
        validated_df.filter("is_header")
        .groupBy(*columns)
        .agg((F.count("*") - 1).cast("int").alias("n_repeats"))
        .withColumn(
            "repeat", F.explode(F.array_repeat(F.lit(True), F.col("n_repeats")))
        )
    )
    invalid_df = validated_df.filter("status != 'ok' AND NOT is_header")
    return invalid_df.select(columns).unionByName(duplicate_headers_df.select(columns))
