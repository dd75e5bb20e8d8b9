"""Read and write web archives (WARC 1.1, one gzip member per record) as DataFrames of payload chunks.

Each record has one row per ``chunk_no``, holding a slice of the payload and the record's header fields. Reads and
writes are streamed chunk by chunk, with an incremental SHA-1 on read, so large records are never fully buffered.
"""

import base64
import gzip
import hashlib
import itertools
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from searchlens.llm import storage
from searchlens.llm.ids import find_exact_duplicates, deduplicate_by_id
from searchlens.llm.tasks import Batches, rows_to_batches, iter_rows, map_batches
from searchlens.sources import files
from searchlens.sources.scratch import materialize

CHUNK_BYTES = 1 << 16

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "refers_to": pa.string(),
        "status": pa.string(),
        "content_type": pa.string(),
        "stated_bytes": pa.int64(),
        "stated_digest": pa.string(),
        "chunk": pa.binary(),
        "is_last": pa.bool_(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "archive": pa.string(),
    }
)

_WRITE_COLUMNS = CHUNK_SCHEMA.names[: CHUNK_SCHEMA.names.index("is_last") + 1]
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_MAX_LINE_BYTES = 1 << 20


def _base32_sha1(payload: Column) -> Column:
    """Return the Base32-encoded SHA-1, converting each 40-bit group from ten hex digits to eight Base32 digits."""
    groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")), ""
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the ``page_id`` from a record ID generated by ``build_page_chunks``, or return null for other IDs."""
    return F.regexp_extract(record_id, r"^<urn:page:.*:(-?\d+)>$", 1).try_cast("long")


def build_page_chunks(
    pages_df: DataFrame,
    captured_at: datetime,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Convert each page (``page_id``, ``url``, ``html``) into a chunked WARC record with a UTF-8 HTML payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes a
    response record, and the rest become revisit records that refer to it and have no payload. Null HTML is treated as
    empty, and a missing URL defaults to the record ID. Null and duplicate IDs are handled by ``deduplicate_by_id``.
    """
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads_df = deduplicate_by_id(
        pages_df.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    payload_size = F.length("payload")
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    digests_df = payloads_df.filter(payload_size >= min_revisit_bytes).select(
        "page_id", digest
    )
    revisits_df = materialize(
        find_exact_duplicates(materialize(digests_df, "digests"), "page_id"), "revisits"
    )

    def build_urn(id_col: str) -> Column:
        return F.concat(F.lit(f"urn:page:{date}:"), F.col(id_col).cast("string"))

    is_response = F.col("original").isNull()
    records_df = payloads_df.join(revisits_df, "page_id", "left").select(
        F.concat(F.lit("<"), build_urn("page_id"), F.lit(">")).alias("record_id"),
        F.when(is_response, "response").otherwise("revisit").alias("record_type"),
        F.coalesce(F.nullif("url", F.lit("")), build_urn("page_id")).alias(
            "target_uri"
        ),
        F.lit(date).alias("date"),
        F.concat(F.lit("<"), build_urn("original"), F.lit(">")).alias("refers_to"),
        F.lit("HTTP/1.1 200 OK").alias("status"),
        F.lit("text/html; charset=utf-8").alias("content_type"),
        payload_size.cast("long").alias("stated_bytes"),
        _base32_sha1(F.col("payload")).alias("stated_digest"),
        F.when(is_response, F.col("payload")).otherwise(F.lit(b"")).alias("payload"),
    )
    last_chunk_no = F.greatest(F.ceil(payload_size / chunk_bytes) - 1, F.lit(0))
    chunk = F.substring(
        "payload", (F.col("chunk_no") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes)
    )
    exploded_df = records_df.withColumn(
        "chunk_no", F.explode(F.sequence(F.lit(0), last_chunk_no))
    )
    return exploded_df.withColumns(
        {"chunk": chunk, "is_last": F.col("chunk_no") == last_chunk_no}
    ).select(*_WRITE_COLUMNS)


def _format_headers(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _stored_bytes(record: dict) -> int:
    return 0 if record["record_type"] == "revisit" else record["stated_bytes"]


def _format_record_headers(record: dict) -> bytes:
    payload_fields = {
        "Content-Type": record["content_type"],
        "Content-Length": record["stated_bytes"],
    }
    http_headers = (
        _format_headers(record["status"], payload_fields) if record["status"] else b""
    )
    warc_fields = {
        "WARC-Type": record["record_type"],
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["date"],
        "WARC-Target-URI": record["target_uri"]
        and quote(record["target_uri"], _URI_SAFE_CHARS),
        "WARC-Payload-Digest": record["stated_digest"]
        and f"sha1:{record['stated_digest']}",
        "WARC-Refers-To": record["refers_to"],
        "WARC-Profile": (
            _REVISIT_PROFILE if record["record_type"] == "revisit" else None
        ),
        "Content-Type": (
            "application/http; msgtype=response"
            if http_headers
            else record["content_type"]
        ),
        "Content-Length": len(http_headers) + _stored_bytes(record),
    }
    return _format_headers("WARC/1.1", warc_fields) + http_headers


def _gzip_members(chunks: Iterator[dict], compression_level: int) -> Iterator[bytes]:
    for record in chunks:
        compressor = zlib.compressobj(compression_level, wbits=31)
        bytes_written = 0
        yield compressor.compress(_format_record_headers(record))
        for chunk_no, row in enumerate(itertools.chain([record], chunks)):
            if (row["record_id"], row["chunk_no"]) != (record["record_id"], chunk_no):
                raise ValueError(
                    f"Chunk {chunk_no} of {record['record_id']} is missing or out of order."
                )
            bytes_written += len(row["chunk"])
            yield compressor.compress(row["chunk"])
            if row["is_last"]:
                break
        if bytes_written != _stored_bytes(record):
            raise ValueError(
                f"{record['record_id']} has {bytes_written} bytes instead of {_stored_bytes(record)}."
            )
        yield compressor.compress(b"\r\n\r\n") + compressor.flush()


def sort_chunks_by_record(chunks_df: DataFrame) -> DataFrame:
    """Repartition by record and restore chunk order after a shuffle or a round trip through a table."""
    return chunks_df.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )


def write_archives(
    chunks_df: DataFrame, directory: str, compression_level: int = 1
) -> int:
    """Write one archive per partition to an empty directory and return the total size in bytes.

    Each record's chunks must be contiguous and in order, as returned by ``build_page_chunks``, ``read_archives`` and
    ``sort_chunks_by_record``. Otherwise the write fails rather than producing a corrupt record.
    """
    directory = storage.require_empty_folder(chunks_df.sparkSession, directory)

    def write_partition(batches: Batches) -> Batches:
        buffers = _gzip_members(iter_rows(batches), compression_level)
        if (first_buffer := next(buffers, None)) is not None:
            with storage.create_file(
                files.join(
                    directory, f"part-{TaskContext.get().partitionId():06d}.warc.gz"
                )
            ) as out:
                bytes_written = sum(
                    map(out.write, itertools.chain([first_buffer], buffers))
                )
            yield pa.record_batch({"size": [bytes_written]})

    return (
        map_batches(chunks_df.select(*_WRITE_COLUMNS), write_partition, "size long")
        .agg(F.zeroifnull(F.sum("size")))
        .first()[0]
    )


def _read_fields(stream: BinaryIO, end: int) -> dict[str, str]:
    fields = {}
    while line := stream.readline(min(_MAX_LINE_BYTES, end - stream.tell())).strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _read_record_headers(stream: BinaryIO) -> tuple[dict, int]:
    """Parse the headers preceding the payload. Return the record's column values and remaining byte count."""
    warc_fields = _read_fields(stream, stream.tell() + _MAX_LINE_BYTES)
    if not warc_fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no length")
    end = stream.tell() + int(warc_fields["content-length"])
    record_type = warc_fields.get("warc-type")
    status = None
    payload_fields = warc_fields
    if record_type in ("response", "revisit") and warc_fields.get(
        "content-type", ""
    ).startswith("application/http"):
        status = (
            stream.readline(min(_MAX_LINE_BYTES, end - stream.tell()))
            .strip()
            .decode(errors="replace")
        )
        payload_fields = _read_fields(stream, end)
    remaining_bytes = end - stream.tell()
    content_length = payload_fields.get("content-length", "")
    algorithm, _, digest = warc_fields.get("warc-payload-digest", "").partition(":")
    record = {
        "record_id": warc_fields.get("warc-record-id"),
        "record_type": record_type,
        "target_uri": warc_fields.get("warc-target-uri"),
        "date": warc_fields.get("warc-date"),
        "refers_to": warc_fields.get("warc-refers-to"),
        "status": status,
        "content_type": payload_fields.get("content-type"),
        "stated_bytes": (
            int(content_length)
            if record_type == "revisit" and content_length.isdecimal()
            else remaining_bytes
        ),
        "stated_digest": digest if algorithm == "sha1" else None,
    }
    return record, remaining_bytes


def _read_chunks(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        record, payload_size = _read_record_headers(stream)
        hasher = hashlib.sha1()
        for chunk_no, start in enumerate(range(0, max(payload_size, 1), chunk_bytes)):
            end = min(start + chunk_bytes, payload_size)
            if len(chunk := stream.read(end - start)) < end - start:
                raise EOFError("the last record is cut off")
            hasher.update(chunk)
            cumulative_fields = {
                "bytes_so_far": end,
                "digest_so_far": base64.b32encode(hasher.digest()).decode(),
            }
            yield record | cumulative_fields | {
                "chunk_no": chunk_no,
                "chunk": chunk,
                "is_last": end == payload_size,
            }


def _read_files(paths: Iterable[str], chunk_bytes: int) -> Iterator[dict]:
    for path in paths:
        with storage.open_file(path) as file, gzip.GzipFile(
            fileobj=file, mode="rb"
        ) as stream:
            try:
                for row in _read_chunks(stream, chunk_bytes):
                    yield row | {"archive": path}
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{path} is damaged: {error}") from error


def read_archives(
    spark: SparkSession, directory: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``*.warc.gz`` files in a directory into a DataFrame with ``CHUNK_SCHEMA``.

    Every record has at least one chunk. On the last chunk, ``bytes_so_far`` and ``digest_so_far`` describe the payload
    actually read and can be validated against ``stated_bytes`` and ``stated_digest``. A revisit record declares the
    size and digest of its original. A corrupt archive raises an error that includes its path.
    """
    paths_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(directory)
        .select("path")
    )

    def read_partition(batches: Batches) -> Batches:
        rows = _read_files((row["path"] for row in iter_rows(batches)), chunk_bytes)
        return rows_to_batches(rows, CHUNK_SCHEMA, lambda row: len(row["chunk"]))

    return map_batches(
        paths_df, read_partition, from_arrow_schema(CHUNK_SCHEMA).toDDL()
    )
