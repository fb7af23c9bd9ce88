"""Write web pages to WARC archives and read archives back record by record."""

import hashlib
import io
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chalkline.llm.batches import to_record_batches
from chalkline.llm.frames import broadcast_if_small
from chalkline.llm.warc_format import (
    DamagedArchive,
    Record,
    get_content_length,
    gzip_member,
    compute_labelled_digest,
    pack_record,
    parse_digest,
    parse_record,
    unpack_members,
)
from chalkline.operators.joins import join_aggregate
from chalkline.storage import Storage
from chalkline.workspace import materialize_to_table

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MEMBER_SCHEMA = pa.schema({"member": pa.binary()})
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "damage": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 5000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per (page_id, url, html) row to .warc.gz files in a new directory.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the row with the largest
    page id is stored as a response and the others as revisits of it. Rows tied for that id and rows
    with a null id are all responses. Null html becomes an empty payload, and a null url is omitted.

    Each page is one record regardless of size. Other columns are ignored, and empty input produces
    an archive with no records.
    """
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        members = (
            {"member": _strip_trailing_zero(_build_page_record(warc_date, **row))}
            for row in rows
        )
        return to_record_batches(members, _MEMBER_SCHEMA, "member")

    # Spark's text writer passes bytes through and appends the line separator, which restores the
    # stripped zero byte. Using it lets Spark's committer handle task retries on any file system.
    members = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        serialize_partition, "member binary"
    )
    lines = members.select(F.col("member").cast("string"))
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    storage = Storage(pages.sparkSession, output_dir)
    for name in storage.names_in(output_dir):
        if name.endswith(".txt"):
            storage.commit(
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_loaded_bytes: int = 64 * 1024 * 1024,
) -> DataFrame:
    """Return one row per record in the .warc.gz files at `path`, reading each file sequentially.

    `payload_bytes` and `payload_digest` (hex SHA-1) describe the full payload, even for revisits,
    whose own `payload` is null. If `strict`, corrupt data fails the job. Otherwise it produces a
    row with the error in `damage`, and reading resumes at the next valid record.

    Spark loads files up to `max_loaded_bytes`. Larger ones are streamed through Arrow file systems.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    is_small = F.col("length") <= max_loaded_bytes
    small_files = files.where(is_small).select("path", "content")
    large_files = files.where(~is_small).select(
        "path", F.lit(None).cast("binary").alias("content")
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                with _open_archive(archive_path, content.as_py()) as stream:
                    yield from to_record_batches(
                        _read_archive_rows(archive_path, stream, strict),
                        _RECORD_SCHEMA,
                        "payload",
                    )

    return small_files.union(large_files).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def extract_pages(records: DataFrame) -> DataFrame:
    """Return (page_id, url, html) for the response and revisit records from `read_archives`.

    A revisit takes its html from a response with the same digest, or null if there is none.
    """
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "url", "payload_digest"
    )
    digests = revisits.select("payload_digest").distinct()
    referenced_responses = join_aggregate(responses, digests, "payload_digest")
    payloads = referenced_responses.groupBy("payload_digest").agg(
        F.first("payload").alias("payload")
    )
    resolved_revisits = join_aggregate(revisits, payloads, "payload_digest", "left")
    columns = (
        "page_id",
        "url",
        F.make_valid_utf8(F.col("payload").cast("string")).alias("html"),
    )
    return responses.select(*columns).union(resolved_revisits.select(*columns))


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add each page's revisit target as `original`. Finding duplicates shuffles only digests."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
    pages = pages.select(F.col("page_id").cast("long"), url, payload.alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    duplicate_digests = (
        pages.where(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
        .where("least < original")
        .drop("least")
    )
    joined = pages.join(
        broadcast_if_small(materialize_to_table(duplicate_digests), row_bytes=128),
        "digest",
        "left",
    )
    return joined.selectExpr(
        "page_id",
        "url",
        "payload",
        "IF(page_id < original, original, NULL) AS original",
    )


def _build_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = compute_labelled_digest(payload)

    def make_record_id(page_key: int | str | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date} {page_key} {digest}').urn}>"

    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": make_record_id(url if page_id is None else page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": url and quote(url, safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if original is None:
        return pack_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "Refers-To-Page-ID": original,
    }
    return pack_record(headers | revisit_headers, http_header)


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip the trailing zero byte from a gzip member.

    A member ends with its uncompressed size, whose last byte is zero below 16 MB. If that byte is
    nonzero, an empty member is appended first.
    """
    return (member if member[-1] == 0 else member + gzip_member(b""))[:-1]


def _open_archive(archive_path: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    filesystem, path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", archive_path), safe="/:@")
    )
    return filesystem.open_input_stream(
        path, compression=None, buffer_size=4 * 1024 * 1024
    )


def _read_archive_rows(
    archive_path: str, stream: BinaryIO, strict: bool
) -> Iterator[dict]:
    for offset, content in unpack_members(stream):
        try:
            if isinstance(content, DamagedArchive):
                raise content
            columns = _record_to_columns(parse_record(content))
        except DamagedArchive as error:
            if strict:
                raise DamagedArchive(f"{archive_path}: {error}") from error
            columns = {"damage": str(error)}
        yield {"archive": archive_path, "offset": offset, **columns}


def _record_to_columns(record: Record) -> dict:
    headers, payload = record.headers, record.payload
    size = len(payload)
    digest = hashlib.sha1(payload).hexdigest()
    if headers.get("warc-type") == "revisit":
        payload = None
        size = get_content_length(record.http_headers)
        digest = None
        if "warc-payload-digest" in headers:
            algorithm, value = parse_digest(headers["warc-payload-digest"])
            digest = value.hex() if algorithm == "sha1" else None

    def parse_page_id(header_name: str) -> int | None:
        value = headers.get(header_name, "")
        is_int64 = (
            re.fullmatch("-?[0-9]{1,19}", value) and -(2**63) <= int(value) < 2**63
        )
        return int(value) if is_int64 else None

    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": parse_page_id("page-id"),
        "refers_to": parse_page_id("refers-to-page-id"),
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
