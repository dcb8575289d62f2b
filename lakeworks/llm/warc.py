"""Read and write WARC 1.1 archives with payload deduplication.

Each record is a separate gzip member, so it can be fetched by offset and length alone.
"""

import gzip
import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from itertools import chain
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakeworks.llm.relations import text_key
from lakeworks.llm.words import iter_chunk_slices, to_utf8
from lakeworks.operators.joins import lookup_join
from lakeworks.session import get_shuffle_partitions
from lakeworks.sources.files import to_arrow_uri
from lakeworks.sources.filesystem import join_path
from lakeworks.sources.tables import write_parquet

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
BLANK_LINE = b"\r\n\r\n"
UNKNOWN_URL = "about:blank"
GZIP_LEVEL = 3
GZIP_WBITS = 16 + zlib.MAX_WBITS
READ_BYTES = 1 << 14
BUFFER_BYTES = 4 << 20

CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "fetched_at": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "payload": pa.binary(),
    }
)


def _payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page: dict, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['page_id'], page['url'], page['date'], digest))).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or UNKNOWN_URL, safe=punctuation)


def _serialize_record(page: dict, original: dict | None, payload: bytes) -> bytes:
    """Serialize a page as a gzipped response record, or as a headers-only revisit record if ``original`` is set."""
    digest = _payload_digest(payload)
    block = HTTP_HEADER_TEMPLATE % len(payload) + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return gzip.compress(
        header.encode() + BLANK_LINE + block + BLANK_LINE, GZIP_LEVEL, mtime=0
    )


def write_archives(
    pages: DataFrame,
    output_dir: str,
    fetched_at: Column,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write a WARC record for each ``(page_id, url, html)`` row and return the manifest ``(archive, records, bytes)``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest ``page_id`` is written as the
    response and the rest as revisit records. The manifest, also saved to ``output_dir/manifest``, lists the files
    written by successful tasks. Each task attempt uses unique file names, so a failed or retried task leaves at
    worst an orphan file that is not in the manifest.

    Null HTML defaults to an empty payload, a null URL to ``about:blank`` and a null timestamp to the Unix epoch.
    Spaces, control and non-ASCII characters in URLs are percent-encoded. Payloads are not truncated. Null ids sort
    first, and rows tied for the largest id, such as duplicate rows, are all responses. Other columns are ignored.
    """
    fetched_at_utc = F.convert_timezone(
        None, F.lit("UTC"), F.coalesce(fetched_at, F.timestamp_seconds(F.lit(0)))
    )
    date = F.date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date")
    keyed_pages = pages.select(
        text_key("html").alias("key"),
        F.struct("page_id", "url", date).alias("page"),
        "html",
    )
    payload_groups = keyed_pages.where(
        F.length(to_utf8("html")) >= min_revisit_bytes
    ).groupBy("key")
    originals = payload_groups.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    original = F.when(
        ~F.col("page.page_id").eqNullSafe(F.col("original.page_id")), F.col("original")
    )
    records = lookup_join(
        keyed_pages, originals, ["key"], "left", identity=["page"]
    ).select("page", original.alias("original"), to_utf8("html").alias("payload"))
    uri = to_arrow_uri(pages.sparkSession, output_dir)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        row_chunks = (
            batch[chunk].to_pylist()
            for batch in batches
            for chunk in iter_chunk_slices(batch["payload"])
        )
        serialized_records = (
            _serialize_record(**row) for row in chain.from_iterable(row_chunks)
        )
        for first_record in serialized_records:
            filename = f"{uuid.uuid4().hex}.warc.gz"
            count = 0
            size = 0
            filesystem.create_dir(root)
            with filesystem.open_output_stream(
                join_path(root, filename), None, BUFFER_BYTES
            ) as stream:
                for record in chain([first_record], serialized_records):
                    count, size = count + 1, size + stream.write(record)
                    if size >= archive_bytes:
                        break
            yield pa.record_batch(
                {
                    "archive": [join_path(uri, filename)],
                    "records": [count],
                    "bytes": [size],
                }
            )

    manifest = records.mapInArrow(
        write_partition, "archive string, records long, bytes long"
    )
    return write_parquet(manifest, join_path(output_dir, "manifest"))


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (data := buffer or stream.read(READ_BYTES)):
                raise ValueError(f"the record at offset {offset} is cut off")
            chunks.append(decompressor.decompress(data))
            buffer = decompressor.unused_data
            length += len(data) - len(buffer)
        yield offset, length, b"".join(chunks)
        offset += length


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_capture(record: bytes) -> dict | None:
    """Parse a response or revisit record. Return None for other record types."""
    fields, body = _parse_message(record)
    if fields.get("warc-type") not in ("response", "revisit"):
        return None
    http_headers, payload = _parse_message(body[: int(fields["content-length"])])
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    int_fields = {
        "page_id": fields.get("page-id"),
        "refers_to": fields.get("refers-to-page-id"),
    }
    capture = {
        "url": fields.get("warc-target-uri"),
        "fetched_at": fields["warc-date"],
        "record_type": fields["warc-type"],
    }
    if fields["warc-type"] == "revisit":
        capture["payload_digest"], int_fields["payload_bytes"] = (
            declared_digest,
            http_headers.get("content-length"),
        )
    else:
        capture |= {
            "payload_digest": _payload_digest(payload),
            "payload_bytes": len(payload),
            "payload": payload,
        }
        if algorithm == "sha1" and declared_digest != capture["payload_digest"]:
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
    return capture | {name: int(value) for name, value in int_fields.items() if value}


def read_archives(manifest: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Read one row per response or revisit record from the files in the ``archive`` column; see ``CAPTURE_SCHEMA``.

    Files are streamed, so they need not fit in memory. Response digests are recomputed, and a corrupt archive
    fails the job. Revisit records have a null payload.
    """
    schema = (
        CAPTURE_SCHEMA
        if with_payloads
        else CAPTURE_SCHEMA.remove(CAPTURE_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (
            uri for batch in batches for uri in batch["archive"].to_pylist()
        ):
            filesystem, path = fs.FileSystem.from_uri(archive)
            captures, size = [], 0
            with filesystem.open_input_stream(path, None, BUFFER_BYTES) as stream:
                for offset, length, record in _iter_gzip_members(stream):
                    if capture := _parse_capture(record):
                        captures.append(
                            capture
                            | {"archive": archive, "offset": offset, "length": length}
                        )
                        size += len(record)
                    if size >= BUFFER_BYTES:
                        yield pa.RecordBatch.from_pylist(captures, schema)
                        captures, size = [], 0
            yield pa.RecordBatch.from_pylist(captures, schema)

    archives = (
        manifest.select("archive")
        .dropna()
        .repartition(get_shuffle_partitions(manifest.sparkSession))
    )
    return archives.mapInArrow(read_partition, from_arrow_schema(schema)).withColumn(
        "fetched_at", F.to_timestamp("fetched_at")
    )
