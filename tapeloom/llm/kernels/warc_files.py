"""Read and write WARC files (ISO 28500) as rows of chunks, streaming each record one chunk at a time."""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs

CHUNK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_status": pa.int32(),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)

_BATCH_BYTES = 2**22
_BATCH_ROWS = 4096
_MAX_HEADER_BYTES = 2**24
_GZIP_WBITS = 31
_STATUS_LINE_PATTERN = re.compile(rb"HTTP/\S+ +([0-9]{3})")


def write_files(
    chunks: Iterable[tuple[bytes, bool]], output_dir: str, stem: str, archive_bytes: int
) -> list[str]:
    """Write (data, is_last_chunk) pairs as one gzip member per record and return the archive paths.

    Temporary files are renamed only after all are complete, so a failed task leaves no partial archive
    and its retry overwrites any archives it had already committed.
    """
    filesystem, root = fs.FileSystem.from_uri(output_dir)
    temp_paths, compressor, archive = [], None, None
    with ExitStack() as stack:
        for data, is_last_chunk in chunks:
            if archive is None:
                temp_paths.append(f"{root}/.{stem}-{uuid.uuid4().hex}.open")
                archive = stack.enter_context(
                    filesystem.open_output_stream(
                        temp_paths[-1], None, buffer_size=2**20
                    )
                )
            compressor = compressor or zlib.compressobj(wbits=_GZIP_WBITS)
            archive.write(compressor.compress(data))
            if is_last_chunk:
                archive.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
                compressor = None
                if archive.tell() >= archive_bytes:
                    archive.close()
                    archive = None
    filenames = [f"{stem}-{i:05}.warc.gz" for i in range(len(temp_paths))]
    for temp_path, filename in zip(temp_paths, filenames):
        filesystem.move(temp_path, f"{root}/{filename}")
    return [f"{output_dir}/{filename}" for filename in filenames]


def read_files(paths: Iterable[str], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Read the archives and yield their record chunks in batches of bounded size."""
    rows, buffered_bytes = [], 0
    for path in paths:
        for row in _iter_archive_chunks(path, chunk_bytes):
            rows.append(row)
            buffered_bytes += len(row["data"])
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)


def _iter_archive_chunks(path: str, chunk_bytes: int) -> Iterator[dict]:
    filesystem, fs_path = fs.FileSystem.from_uri(path)
    with io.BufferedReader(filesystem.open_input_stream(fs_path, None), 2**20) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw) if raw.peek(2).startswith(b"\x1f\x8b") else raw
        )
        try:
            while line := stream.readline(_MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _iter_record_chunks(stream, path, chunk_bytes)
                elif line.strip():
                    raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            raise ValueError(f"{path}: {exc}") from exc


def _iter_record_chunks(
    stream: BinaryIO, path: str, chunk_bytes: int
) -> Iterator[dict]:
    headers, _ = _read_headers(stream, _MAX_HEADER_BYTES)
    record = {
        "archive": path,
        "record_id": headers.get("warc-record-id"),
        "headers": headers,
    }
    if not headers.get("content-length", "").isdecimal():
        raise ValueError(f"record {record['record_id']} has no length")
    length = int(headers["content-length"])
    if headers.get("content-type", "").startswith("application/http"):
        max_bytes = min(length, _MAX_HEADER_BYTES)
        first_line = stream.readline(max_bytes)
        http_headers, bytes_read = _read_headers(stream, max_bytes - len(first_line))
        status_match = _STATUS_LINE_PATTERN.match(first_line)
        record |= {
            "http_status": status_match and int(status_match[1]),
            "http_headers": http_headers,
        }
        length -= len(first_line) + bytes_read

    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError(f"record {record['record_id']} is cut short")
        digest.update(data)
        chunk_metadata = {
            "chunk_no": chunk_no,
            "is_last": end == length,
            "bytes_so_far": end,
        }
        yield {
            **record,
            **chunk_metadata,
            "data": data,
            "digest_so_far": digest.hexdigest(),
        }


def _read_headers(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to a blank line. Return them keyed by lowercase name, with the number of bytes read."""
    headers, bytes_read, name = {}, 0, ""
    while True:
        raw_line = stream.readline(max_bytes - bytes_read)
        bytes_read += len(raw_line)
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            break
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            headers[name] = value.strip(" \t")
    # Crawlers write SHA-1 digests in Base32. Convert them to hex so Spark can compare them with computed digests.
    algorithm, _, declared_digest = headers.get("warc-payload-digest", "").partition(
        ":"
    )
    if algorithm == "sha1" and len(declared_digest) == 32:
        headers["warc-payload-digest"] = (
            "sha1:" + base64.b32decode(declared_digest, casefold=True).hex()
        )
    return headers, bytes_read
