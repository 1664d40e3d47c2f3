"""All archives in these tests are synthetic, and some are deliberately corrupted."""

import gzip
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from panelcast.llm import queries, queries_sql
from panelcast.llm.warc import read_archives, write_archives
from panelcast.llm.warc.records import format_record
from panelcast.queries.inputs import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.llm.building import random_text, table

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_resource_record(block: bytes, compress: bool = False) -> bytes:
    """Build a WARC resource record, optionally gzipped at level 0 so nested members stay visible."""
    record = format_record({"WARC-Type": "resource"}, block, compress=False)
    return gzip.compress(record, compresslevel=0) if compress else record


def make_edge_case_pages() -> list[tuple]:
    nested_records = (make_resource_record(b"inner") * 30).decode()
    return [
        (-1, None, None),
        (-2, "http://a.example/\r\nWARC-Type: revisit é", ""),
        *((key, "http://a.example/short", "x" * 999) for key in (-3, -4)),
        *((key, f"http://a.example/{key}", "é" * 500) for key in (-5, -7, -6)),
        *((key, "http://a.example/nested", nested_records) for key in (-8, -9)),
        (-10, "http://a.example/long", random_text(0, 100_000)),
    ]


@pytest.mark.parametrize("range_bytes", [700, 1 << 20])
def test_archives_nested_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, range_bytes
):
    rng, expected = random.Random(0), set()
    for name, compress in (("a b%.warc", False), ("b.warc.gz", True)):
        content = b""
        for record_index in range(12):
            nested = b"".join(
                make_resource_record(b"fake", compress)
                for _ in range(rng.randrange(25))
            )
            # With its trailer stripped, the last nested record ends at the same offset as the outer one.
            block = rng.choice(
                [nested, nested[:-4], b"WARC/1.1\r\n" * 90, rng.randbytes(record_index)]
            )
            expected.add((name, len(content), block))
            content += make_resource_record(block, compress)
        (tmp_path / name).write_bytes(content)
    (tmp_path / "empty.warc").touch()
    actual = read_archives(spark, str(tmp_path), range_bytes).collect()
    assert len(actual) == len(expected)
    assert {
        (row.path.rsplit("/")[-1], row.offset, bytes(row.payload)) for row in actual
    } == expected


def read_records_sequentially(content: bytes) -> list[tuple]:
    records = []
    while content:
        header, content = content.split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert content[size : size + 4] == b"\r\n\r\n"
        payload = content[:size].partition(b"\r\n\r\n")[2]
        content = content[size + 4 :]
        records.append((fields["Page-ID"], fields["WARC-Type"], payload))
    return records


@pytest.mark.parametrize("compress", [False, True])
def test_range_reads_match_sequential_read(spark, tmp_path, compress):
    archive_dir = tmp_path / "archives"
    decompress = gzip.decompress if compress else bytes
    write_archives(
        table(spark, make_edge_case_pages(), PAGES_SCHEMA),
        str(archive_dir),
        compress=compress,
    )
    contents = (
        decompress(path.read_bytes()) for path in archive_dir.glob("[!.]*.warc*")
    )
    expected = sorted(
        record for content in contents for record in read_records_sequentially(content)
    )
    actual = (
        read_archives(spark, str(archive_dir), 900)
        .select("fields", "payload")
        .collect()
    )
    assert (
        sorted(
            (fields["page-id"], fields["warc-type"], bytes(payload))
            for fields, payload in actual
        )
        == expected
    )
    assert len(expected) == len(make_edge_case_pages())


def test_reports_errors_for_corrupt_archives(spark, tmp_path):
    record = make_resource_record(b"x" * 200)
    member = make_resource_record(b"x" * 200, compress=True)
    files = {
        "cut.warc": record * 3 + record[:-9],
        "cut.warc.gz": member * 2 + member[:-3],
        "junk.warc": b"junk" + record,
        "gap.warc": record + b"?" + record * 3,
        "whole.warc.gz": gzip.compress(record * 2),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    rows = read_archives(spark, str(tmp_path), 300).collect()
    actual = [(row.path.rsplit("/")[-1], row) for row in rows]
    assert Counter(name for name, row in actual if not row.error) == {
        "cut.warc": 3,
        "cut.warc.gz": 2,
        "gap.warc": 1,
        "whole.warc.gz": 2,
    }
    assert sorted((name, row.offset) for name, row in actual if row.error) == [
        ("cut.warc", 3 * len(record)),
        ("cut.warc.gz", 2 * len(member)),
        ("gap.warc", len(record)),
        ("junk.warc", 0),
    ]


def test_uncompressed_archives_round_trip_all_payloads(spark, tmp_path):
    rows = [
        *make_edge_case_pages(),
        (None, "http://a.example/", "no id"),
        make_edge_case_pages()[4],
    ]
    pages_df = table(spark, rows, PAGES_SCHEMA).selectExpr("*", "1 AS content")
    archive_dir = str(tmp_path / "new")
    assert write_archives(
        pages_df, archive_dir, compress=False, min_revisit_bytes=1 << 30
    ) == len(rows)
    actual = read_archives(spark, archive_dir, 100_000).collect()
    assert Counter(
        (row.fields.get("page-id"), row.payload.decode()) for row in actual
    ) == Counter((key and str(key), html or "") for key, _, html in rows)
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_query_matches_sql(spark, small_tables, tmp_path):
    pages_df = read_table(spark, small_tables, "pages").union(
        table(spark, make_edge_case_pages(), PAGES_SCHEMA)
    )
    pq.write_table(pages_df.toArrow(), tmp_path / "pages.parquet")
    expected = run_sql(queries_sql.ARCHIVED_PAGES_SQL, tmp_path)
    assert expected["record_type"].to_pylist().count("revisit") == 3
    assert_same_rows(
        queries.archive_round_trip(spark, str(tmp_path)).toArrow(), expected
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    pq.write_table(table(spark, [], PAGES_SCHEMA).toArrow(), tmp_path / "pages.parquet")
    assert queries.archive_round_trip(spark, str(tmp_path)).collect() == []
