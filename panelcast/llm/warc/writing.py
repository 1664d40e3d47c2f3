"""Write pages as WARC response records, deduplicating payloads with revisit records."""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.sql import column
from panelcast.llm.frames import broadcast_if_small, utf8
from panelcast.llm.warc.records import format_record, resolve_filesystem
from panelcast.operators.joins import join_group_facts
from panelcast.sources.files import exists
from panelcast.workspace import materialize

PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]"


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 1_000,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per page to a new folder, one file per task, and return the record count.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the page with the largest
    id is written as the response and the rest as revisits that refer to it. The page id is stored
    in the ``Page-ID`` header field.

    Null HTML becomes an empty payload. A null URL becomes ``about:blank``, and characters that are
    invalid in a URI are percent-encoded. A null id is omitted from the header and sorts lowest.
    Duplicate rows are all written and share a record id. Other columns are ignored. The
    ``_SUCCESS`` marker is written last and is the only output for empty input. Payloads are never
    split across records.

    Payloads are compared by SHA-256, so grouping uses only the digests. Each task writes a hidden
    temporary file and then renames it, so failed or retried tasks leave no partial or duplicate
    archives.
    """
    if exists(pages.sparkSession, folder):
        raise FileExistsError(f"{folder} already exists")
    hashed_pages = pages.select(
        F.struct(column(id_column).alias("id"), utf8(url_column).alias("url")).alias(
            "page"
        ),
        utf8(html_column).alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    large_pages = materialize(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes).drop("payload")
    )
    originals = (
        large_pages.groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
    )
    revisits = (
        join_group_facts(large_pages, originals, ["content"], "n_pages")
        .filter("page != original")
        .select("content", "page", "original")
        .distinct()
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    filesystem, root = resolve_filesystem(folder)
    filesystem.create_dir(root)
    n_records = (
        hashed_pages.join(broadcast_if_small(revisits), ["content", "page"], "left")
        .mapInArrow(
            partial(_write_partition, folder, date, compress), "n_records bigint"
        )
        .agg(F.sum("n_records"))
        .first()[0]
    )
    filesystem.open_output_stream(f"{root}/_SUCCESS").close()
    return n_records or 0


def _write_partition(
    folder: str, date: str, compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    first_row = next(rows, None)
    if first_row is None:
        return
    filesystem, root = resolve_filesystem(folder)
    filename = (
        f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
    )
    temp_path = f"{root}/.{uuid.uuid4().hex}-{filename}"
    n_records = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as file:
        for row in chain([first_row], rows):
            file.write(format_record(*_build_page_record(date, **row), compress))
            n_records += 1
    filesystem.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"n_records": [n_records]})


def _build_page_record(
    date: str, content: bytes, page: dict, payload: bytes, original: dict | None
) -> tuple[dict, bytes]:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, content, page),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        PAGE_ID_FIELD: None if page["id"] is None else quote(str(page["id"])),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    if not original:
        return fields, http_header + payload
    return (
        fields
        | {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, content, original),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        },
        http_header,
    )


def _record_id(date: str, content: bytes, page: dict) -> str:
    """Build a deterministic record id, so a revisit can reference its response without a lookup."""
    name = f"{date} {content.hex()} {page['id']} ".encode() + page["url"]
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"], safe=_URI_SAFE_CHARACTERS) or "about:blank"
