import gzip
import hashlib
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from chalkline.llm.warc import extract_pages, read_archives, write_archives
from chalkline.llm.warc_format import (
    compute_labelled_digest,
    pack_record,
    unpack_members,
)

PAGES_SCHEMA = "page_id long, url string, html string"


def record(block: bytes) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Payload-Digest": compute_labelled_digest(block),
    }
    return pack_record(headers, block)


@pytest.mark.parametrize("max_loaded_bytes", [0, 2**30])
def test_pages_round_trip_through_archives(spark, tmp_path, max_loaded_bytes):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [
        (1, "http://a.example/", large_html),
        (3, "http://a.example/é \r\nPage-ID: 9", large_html),
        (3, None, large_html),
        (None, None, large_html),
        (4, None, small_html),
        (5, None, small_html),
        (6, "", None),
        (7, None, "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"),
        (8, None, random.Random(1).randbytes(50_000).hex() * 170),
    ]
    output_dir = tmp_path / "two words"
    write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1),
        str(output_dir),
        records_per_file=4,
    )

    rows = read_archives(
        spark, str(output_dir), max_loaded_bytes=max_loaded_bytes
    ).collect()

    assert sorted(str(row.page_id) for row in rows) == sorted(
        str(page[0]) for page in pages
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    for row in rows:
        payload = payloads[row.page_id]
        assert (row.payload_bytes, row.payload_digest) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        expected = (
            ("revisit", 3, None) if row.page_id == 1 else ("response", None, payload)
        )
        assert (row.record_type, row.refers_to, row.payload) == expected
    by_id = {row.page_id: row for row in rows}
    assert (
        by_id[1].refers_to_record == by_id[3].record_id
        and by_id[1].url == "http://a.example/"
    )
    archives = [
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    ]
    assert len(archives) == 3 and all(
        content.startswith(b"WARC/1.1\r\n") for content in archives
    )


def test_extract_pages_resolves_revisit_records(spark, tmp_path):
    pages = [(i, f"http://a.example/{i}", f"<p>{i % 3}é" * 400) for i in range(300)]
    write_archives(spark.createDataFrame(pages, PAGES_SCHEMA), f"{tmp_path}/out")
    records_df = read_archives(spark, f"{tmp_path}/out")
    assert records_df.filter("record_type = 'response'").count() == 3
    assert sorted(extract_pages(records_df).collect()) == pages


def test_reads_third_party_record_at_correct_offset(spark, tmp_path):
    digest = hashlib.sha256(b"hello").hexdigest()
    header = (
        f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: sha256:{digest}"
    )
    external_record = gzip.compress(
        f"{header}\r\ncontent-length: 5\r\n\r\nhello\r\n\r\n".encode()
    )
    (tmp_path / "a.warc.gz").write_bytes(record(b"first") + external_record)
    rows = (
        read_archives(spark, str(tmp_path))
        .select("offset", "record_type", "payload")
        .collect()
    )
    assert rows == [
        (0, "resource", b"first"),
        (len(record(b"first")), "resource", b"hello"),
    ]


def test_corrupt_records_are_reported_and_raise_only_in_strict_mode(spark, tmp_path):
    # Synthetic test data: these records are deliberately corrupted.
    valid = record(b"hello")
    bad_digest = gzip.compress(gzip.decompress(valid).replace(b"hello", b"jello"))
    bad_length = gzip.compress(
        gzip.decompress(valid).replace(b"Length: 5", b"Length: 4")
    )
    (tmp_path / "a.warc.gz").write_bytes(bad_digest + bad_length + valid + valid[:-9])
    (tmp_path / "b.warc.gz").write_bytes(b"no gzip at all")

    rows = read_archives(spark, str(tmp_path), strict=False).collect()

    assert sorted(str(row.damage).split()[-1] for row in rows) == [
        "None",
        "corrupt",
        "match",
        "off",
        "says",
    ]
    assert [row.payload for row in rows if not row.damage] == [b"hello"]
    with pytest.raises(PythonException, match="DamagedArchive"):
        read_archives(spark, str(tmp_path)).collect()


@settings(deadline=None, derandomize=True)
@given(
    size=st.integers(0, 50_000),
    share_left=st.floats(0, 0.9),
    filler=st.binary(max_size=20),
)
def test_truncated_gzip_member_does_not_affect_other_records(size, share_left, filler):
    # Synthetic test data: a deliberately truncated record followed by garbage bytes.
    first = record(b"first")
    last = record(random.Random(0).randbytes(20_000))
    complete = record(random.Random(size).randbytes(size))
    truncated = complete[: 1 + int(share_left * len(complete))] + filler

    offsets, contents = zip(*unpack_members(io.BytesIO(first + truncated + last)))

    assert offsets == (0, len(first), len(first + truncated))
    assert contents[::2] == (gzip.decompress(first), gzip.decompress(last))
    assert f"at byte {len(first)}" in str(contents[1])


def test_out_of_range_or_non_numeric_page_id_reads_as_null(spark, tmp_path):
    members = (
        pack_record({"Page-ID": page_id}, b"") for page_id in (-(2**63), 2**63, "seven")
    )
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members))
    rows = read_archives(spark, str(tmp_path)).collect()
    assert [row.page_id for row in rows] == [-(2**63), None, None]
