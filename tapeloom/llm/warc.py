"""Read and write web archives (WARC 1.1) in chunks, so that no record has to fit in memory.

Each row of the *chunk table* holds one byte range of a record's payload, keyed by ``record_id`` and
``chunk_no``, with the cumulative size and SHA-1 of the payload through that chunk. The last chunk
therefore describes the whole payload, so records can be indexed and verified without reassembly.

Folders must be accessible to PyArrow on every executor: a shared mount, HDFS, S3 or GCS.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapeloom.llm.frames import with_columns_evaluated_once, prepare_skew_join
from tapeloom.llm.kernels.warc_files import CHUNK_SCHEMA, read_files, write_files
from tapeloom.runtime import broadcast_if_small, materialize
from tapeloom.sources.files import Folder

CHUNK_BYTES = 2**16

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_pages(
    pages: DataFrame,
    folder: str,
    *,
    revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = 2**28,
) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) and return each archive's ``path``.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id is the
    ``response`` and the others are ``revisit`` records that reference it. Null ids sort lowest.
    Rows that tie for the largest id are all responses and share one record id. A null ``html`` is an empty
    payload and a null ``url`` is ``about:blank``; spaces and control characters in URLs become ``%20``.
    Other columns are ignored. ``folder`` must not exist. Archives roll over after ``archive_bytes``.
    """
    target = Folder(pages.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    target.create()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (data.as_py(), is_last.as_py())
            for batch in batches
            for data, is_last in zip(*batch.columns)
        )
        paths = write_files(
            chunks, folder, f"pages-{TaskContext.get().partitionId():06}", archive_bytes
        )
        yield pa.record_batch({"path": pa.array(paths, pa.string())})

    chunks = _serialize_record_chunks(
        _build_page_records(pages, revisit_bytes), chunk_bytes
    )
    return materialize(
        chunks.select("data", "is_last").mapInArrow(write_partition, "path string")
    )


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every ``.warc`` and ``.warc.gz`` file in a folder."""
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).select("path")


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the archives listed in the ``path`` column into a chunk table, in parallel.

    The columns are ``archive``, ``record_id``, ``headers`` (keyed by lowercase name), ``chunk_no``,
    ``is_last``, ``data``, ``bytes_so_far`` and ``digest_so_far``. The payload of an HTTP record is the body
    after its ``http_status`` and ``http_headers``, which are null when absent. An empty payload yields one
    empty chunk. A corrupt archive raises an error that identifies the file.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return read_files(
            (path for batch in batches for path in batch["path"].to_pylist()),
            chunk_bytes,
        )

    partitioned_paths = archives.select("path").repartitionByRange(
        max(archives.count(), 1), "path"
    )
    return partitioned_paths.mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record in a chunk table, resolving revisits to the payload they reference.

    ``payload_bytes`` and ``payload_digest`` are computed from the bytes read. For a revisit they come from
    the referenced response, whose page id is ``refers_to``, and are null if that response is missing.
    ``intact`` indicates whether the computed digest matches the declared one, and is null if none is declared.
    """
    headers = F.col("headers")
    records = materialize(
        chunks.where("is_last").select(
            "archive",
            "record_id",
            headers["warc-type"].alias("record_type"),
            headers["warc-target-uri"].alias("url"),
            headers["page-id"].try_cast("long").alias("page_id"),
            headers["warc-payload-digest"].alias("stated_digest"),
            # Fall back to the record's own id to avoid skew from null join keys.
            F.coalesce(headers["warc-refers-to"], "record_id").alias("source_id"),
            F.struct(
                F.col("bytes_so_far").alias("bytes"),
                F.col("digest_so_far").alias("digest"),
            ).alias("payload"),
        )
    )
    responses = (
        records.where(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("source_id"))
        .agg(F.max(F.struct("page_id", "payload")).alias("source"))
    )
    is_revisit = F.col("record_type") == "revisit"
    payload = F.when(is_revisit, F.col("source.payload")).otherwise(F.col("payload"))
    return records.join(prepare_skew_join(responses), "source_id", "left").select(
        "page_id",
        payload["bytes"].alias("payload_bytes"),
        payload["digest"].alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("source.page_id")).alias("refers_to"),
        (F.lower("stated_digest") == F.concat(F.lit("sha1:"), payload["digest"])).alias(
            "intact"
        ),
        "url",
        "record_id",
        "archive",
    )


def _build_page_records(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Add a ``record_id`` to each page and, for revisits, the ``source_id`` of the referenced response."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    duplicate_digests = (
        pages.where(F.length("payload") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("last_page"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    is_source = F.col("copies").isNotNull() & F.col("page_id").eqNullSafe(
        F.col("last_page")
    )
    # Derive a revisited response's id from its digest, so that revisits can reference it without a lookup.
    digest_uuid = F.regexp_replace(
        "digest", "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "$1-$2-5$3-8$4-$5"
    )
    return pages.join(
        broadcast_if_small(duplicate_digests), "digest", "left"
    ).withColumns(
        {
            "record_id": _format_urn(
                F.when(is_source, digest_uuid).otherwise(F.expr("uuid()"))
            ),
            "source_id": F.when(
                F.col("copies").isNotNull() & ~is_source, _format_urn(digest_uuid)
            ),
        }
    )


def _format_urn(uuid: Column) -> Column:
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def _serialize_record_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    """Serialize each record to consecutive chunk rows in one partition, with the headers in the first chunk."""
    is_revisit = F.col("source_id").isNotNull()
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, F.length("payload"))
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.date_format(
            F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()),
            "y-MM-dd'T'HH:mm:ss'Z'",
        ),
        "WARC-Target-URI": F.coalesce(
            F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.lit("about:blank")
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("source_id"),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header
    ).cast("binary")

    last_chunk_no = F.greatest(
        F.ceil(F.length("body") / chunk_bytes).cast("int") - 1, F.lit(0)
    )
    chunks = with_columns_evaluated_once(records, head=header, body=body).withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    )
    body_chunk = F.substring("body", F.col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    data = F.when(F.col("chunk_no") == 0, F.concat("head", body_chunk)).otherwise(
        body_chunk
    )
    return chunks.select(
        "record_id",
        "chunk_no",
        data.alias("data"),
        (F.col("chunk_no") == last_chunk_no).alias("is_last"),
    )
