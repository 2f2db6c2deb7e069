"""Tests for writing pages to WARC archives and reading them back in chunks. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import tracemalloc

import pytest

from tapeloom.llm import warc
from tapeloom.llm.kernels.warc_files import read_files
from tests.llm.corpus import generate_text, with_clashing_columns
from tests.rows import collect_dicts, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
SHARED = "é" * 500
SMALL = "s" * 999
LONG = generate_text(1, 30_000)
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def sha1(text: str | None) -> str:
    return hashlib.sha1((text or "").encode()).hexdigest()


def test_round_trip_preserves_payloads_and_revisit_records(spark, tmp_path):
    pages = [
        (None, SHARED),
        (1, SHARED),
        (1, SHARED),
        (2, SMALL),
        (3, SMALL),
        (4, None),
        (5, ""),
        (6, LONG),
    ]
    pages += [(7, EMBEDDED_WARC_HEADER), (8, "x" * 8192), (9, SHARED), (9, SHARED)]
    urls = {4: None, 5: "https://example.org/a b\r\nWARC-Type: revisit"}
    rows = [
        (page_id, urls.get(page_id, "https://example.org/ü"), html)
        for page_id, html in pages
    ]
    archive_dir = str(tmp_path / "archives")
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "digest", "payload"
    ).coalesce(2)
    archives = warc.write_pages(
        pages_df, archive_dir, chunk_bytes=1000, archive_bytes=2000
    )
    assert archives.count() == warc.find_archives(spark, archive_dir).count() > 2

    chunks = warc.read_chunks(warc.find_archives(spark, archive_dir), chunk_bytes=4096)
    expected = []
    for page_id, html in pages:
        type_and_ref = (
            ("revisit", 9) if html == SHARED and page_id != 9 else ("response", None)
        )
        expected.append(
            (page_id, len((html or "").encode()), sha1(html), *type_and_ref, True)
        )
    index = warc.build_record_index(chunks)
    assert collect_tuples(index, *index.columns[:6]) == expected

    payload = b""
    for chunk_no, chunk in enumerate(
        collect_dicts(chunks.filter("headers['page-id'] = '6'").orderBy("chunk_no"))
    ):
        payload += chunk["data"]
        assert len(chunk["data"]) <= 4096 and (
            chunk["chunk_no"],
            chunk["bytes_so_far"],
        ) == (chunk_no, len(payload))
        assert chunk["digest_so_far"] == hashlib.sha1(payload).hexdigest()
    assert payload.decode() == LONG
    with pytest.raises(FileExistsError):
        warc.write_pages(pages_df, archive_dir)


def test_archive_follows_warc_format(spark, tmp_path):
    warc.write_pages(
        spark.createDataFrame([(1, "https://example.org/", "<p>")], PAGE_SCHEMA),
        str(tmp_path / "out"),
    )
    (path,) = (tmp_path / "out").iterdir()
    header, block = gzip.decompress(path.read_bytes()).split(b"\r\n\r\n", 1)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ") for line in lines)
    assert version == "WARC/1.1" and {
        "WARC-Record-ID",
        "WARC-Date",
        "WARC-Type",
        "WARC-Target-URI",
    } <= set(fields)
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\n<p>\r\n\r\n"
    )
    assert int(fields["Content-Length"]) == len(block) - 4


def make_external_record(payload: bytes) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:1>\r\nWARC-Payload-Digest: sha1:%s\r\n"
    return header % digest + b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (
        len(payload),
        payload,
    )


def test_reads_and_verifies_uncompressed_external_archives(spark, tmp_path):
    # The second record is deliberately corrupted.
    records = make_external_record(b"hello") + make_external_record(b"planet").replace(
        b"planet", b"plenty"
    )
    (tmp_path / "other.warc").write_bytes(records)
    index = warc.build_record_index(
        warc.read_chunks(warc.find_archives(spark, str(tmp_path)))
    )
    assert collect_tuples(index, "payload_bytes", "record_type", "intact") == [
        (5, "resource", True),
        (6, "resource", False),
    ]


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    (tmp_path / "huge.warc.gz").write_bytes(
        gzip.compress(make_external_record(bytes(2**26)), 1)
    )
    tracemalloc.start()
    num_chunks = sum(
        len(batch) for batch in read_files([str(tmp_path / "huge.warc.gz")], 2**16)
    )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_chunks == 2**10 and peak < 2**24


def test_truncated_archive_raises_error(tmp_path):
    (tmp_path / "cut.warc").write_bytes(make_external_record(b"x" * 100)[:-50])
    with pytest.raises(ValueError, match="cut.warc.*cut short"):
        list(read_files([str(tmp_path / "cut.warc")], 16))


def test_empty_input_produces_no_records(spark, tmp_path):
    archives = warc.write_pages(
        spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "archives")
    )
    assert warc.build_record_index(warc.read_chunks(archives)).isEmpty()


def test_parses_http_status_and_headers(tmp_path):
    blocks = {
        "request": ("application/http", "GET / HTTP/1.1\r\nHost: example.org\r\n\r\n"),
        "resource": ("text/plain", "HTTP/1.1 200 OK"),
        "response": (
            "application/http",
            "HTTP/1.1 404 Not Found\r\nContent-Type: text/html\r\n\r\ngone",
        ),
    }
    template = "WARC/1.1\r\nWARC-Record-ID: {}\r\nContent-Type: {}\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    archive = "".join(
        template.format(name, content_type, len(block), block)
        for name, (content_type, block) in blocks.items()
    )
    (tmp_path / "crawl.warc").write_bytes(archive.encode())
    (chunks,) = read_files([str(tmp_path / "crawl.warc")], 16)
    assert [
        (row["http_status"], row["http_headers"], row["data"])
        for row in chunks.to_pylist()
    ] == [
        (None, [("host", "example.org")], b""),
        (None, None, b"HTTP/1.1 200 OK"),
        (404, [("content-type", "text/html")], b"gone"),
    ]


def test_truncated_gzip_error_includes_file_name(tmp_path):
    """The archive is deliberately truncated."""
    compressed = gzip.compress(
        b"WARC/1.1\r\nContent-Length: 256\r\n\r\n" + bytes(range(256))
    )
    (tmp_path / "half.warc.gz").write_bytes(compressed[: len(compressed) // 2])
    with pytest.raises(ValueError, match="half.warc.gz: Compressed file ended"):
        list(read_files([str(tmp_path / "half.warc.gz")], 16))
