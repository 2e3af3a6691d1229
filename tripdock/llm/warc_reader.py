"""Read WARC archives: parse records, reassemble segments, decode HTTP and resolve revisits."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripdock.llm.joins import salted_join, unique_column_name
from tripdock.llm.warc_writer import PAGE_ID_FIELD
from tripdock.sources.objects import ObjectStores

OK = "ok"
MALFORMED = "malformed"
TRUNCATED = "truncated"
BROKEN_SEGMENTS = "broken_segments"
WRONG_TOTAL_LENGTH = "wrong_total_length"
BAD_CHUNKS = "bad_chunks"

# Maps column names to WARC header fields.
_WARC_HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "url": "WARC-Target-URI",
    "date": "WARC-Date",
    "content_type": "Content-Type",
    "declared_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "page_id": PAGE_ID_FIELD,
    "segment": "WARC-Segment-Number",
    "origin": "WARC-Segment-Origin-ID",
    "total_length": "WARC-Segment-Total-Length",
}
_RECORD_PREFIX = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_HEADER_RE = re.compile(re.escape(_RECORD_PREFIX) + b".*?" + _BLANK_LINE, re.DOTALL)
_HEADER_FOLD_RE = re.compile(r"\r\n[ \t]+")
_CHUNKED_ENCODING_RE = re.compile(
    rb"\ntransfer-encoding:[^\r\n]*\bchunked\b", re.IGNORECASE
)
_CHUNK_SIZE_RE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_BATCH_BYTES = 4 << 20


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the uncompressed or gzipped archives at ``path`` into one row per logical record.

    Each row has the main header fields, ``http_head``, the dechunked ``payload`` and a ``status``.
    Corrupt records do not fail the read. They get a null payload and a status naming the cause:
    truncation, a missing length, missing or conflicting segments, a total length mismatch, or
    invalid chunked encoding. Segments may be spread across archives in any order. Duplicate
    records are preserved.

    Only segmented records are shuffled. Each archive is streamed through a single task regardless
    of size. Gzipped archives use Spark's text reader. Uncompressed archives use Arrow's file
    systems, because Spark would split them mid-record.
    """
    unsegmented = _read_raw_records(spark, path, segmented=False).drop(
        "segment", "origin", "total_length"
    )
    records = unsegmented.unionByName(
        _reassemble_segments(_read_raw_records(spark, path, segmented=True))
    )
    is_http = F.lower("content_type").startswith("application/http")
    block = F.when(F.col("status") == OK, F.col("block"))
    records = records.withColumn("message", _parse_http_message(block, is_http))
    is_undecodable = (F.col("status") == OK) & F.col("message.payload").isNull()
    return records.withColumns(
        {
            "page_id": F.col("page_id").try_cast("long"),
            "status": F.when(is_undecodable, BAD_CHUNKS).otherwise(F.col("status")),
            "http_head": F.col("message.head").cast("string"),
            "payload": F.col("message.payload"),
        }
    ).drop("block", "message")


def resolve_revisits(
    records: DataFrame, columns: Sequence[str], *, output_column: str = "original"
) -> DataFrame:
    """Add a struct of ``columns`` from the record each row refers to, or null if there is none.

    ``records`` is scanned several times, so it should be materialized first. The join is salted
    to avoid skew from pages with many revisits.
    """
    temp_column = unique_column_name(output_column, records)
    originals = records.filter("refers_to IS NULL").groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals = originals.agg(F.max(F.struct(*columns)).alias(temp_column))
    revisits = records.filter("refers_to IS NOT NULL")
    revisits = salted_join(revisits, originals, ["refers_to"], "record_id", "left")
    resolved = records.filter("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )
    return (
        resolved
        if temp_column == output_column
        else resolved.drop(output_column).withColumnRenamed(temp_column, output_column)
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in segment-number order and set its validation status."""
    segment_number = F.col("segment").try_cast("int").alias("number")
    header_columns = [
        name
        for name in _WARC_HEADER_FIELDS
        if name not in ("record_id", "segment", "origin", "total_length")
    ]
    part = F.struct(segment_number, F.col("block").cast("string").alias("block"))
    groups = segments.groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        F.min_by(F.struct(*header_columns), segment_number).alias("head"),
        F.sort_array(F.collect_set(part)).alias("parts"),
        F.max(F.col("total_length").try_cast("long")).alias("total_length"),
        F.max(F.nullif("status", F.lit(OK))).alias("damage"),
        F.greatest(F.count_if(segment_number == 1), F.lit(1)).alias("copies"),
    )
    groups = groups.withColumn("block", F.concat_ws("", "parts.block").cast("binary"))
    is_contiguous = F.col("parts.number").eqNullSafe(
        F.sequence(F.lit(1), F.size("parts"))
    )
    status = F.when(~is_contiguous | F.col("total_length").isNull(), BROKEN_SEGMENTS)
    status = status.when(F.length("block") != F.col("total_length"), WRONG_TOTAL_LENGTH)
    return groups.select(
        "record_id",
        "head.*",
        F.coalesce("damage", status, F.lit(OK)).alias("status"),
        "block",
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
    ).drop("copy")


def _read_raw_records(spark: SparkSession, path: str, *, segmented: bool) -> DataFrame:
    """Read physical records: only segments if ``segmented``, otherwise only unsegmented ones."""
    header_names = [field.lower() for field in _WARC_HEADER_FIELDS.values()]
    schema = pa.schema(
        {
            **dict.fromkeys([*_WARC_HEADER_FIELDS, "status"], pa.string()),
            "block": pa.binary(),
        }
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in zip(batch[0].to_pylist(), batch[1])
        )
        rows, buffered_bytes = [], 0
        for uri, archive_chunks in groupby(chunks, itemgetter(0)):
            content = _iter_archive_bytes(
                uri, (chunk.as_py() for _, chunk in archive_chunks)
            )
            for fields, status, block in _parse_records(content):
                if ("warc-segment-number" in fields) == segmented:
                    rows.append((*map(fields.get, header_names), status, block))
                    buffered_bytes += len(block) + 1024
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.record_batch(list(zip(*rows)), schema=schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    file_path = F.col("_metadata.file_path")
    gzipped = spark.read.text(
        path,
        lineSep=_RECORD_PREFIX.decode(),
        pathGlobFilter="*.gz",
        recursiveFileLookup=True,
    )
    plain = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    uri = F.regexp_replace("path", "^([^:/]+):/(?!/)", "$1:///")
    plain = plain.filter(~file_path.endswith(".gz")).select(
        uri, F.lit(None).cast("binary")
    )
    chunks = gzipped.select(file_path, F.col("value").cast("binary")).union(plain)
    return chunks.mapInArrow(
        parse_batches, ", ".join(f"{field.name} {field.type}" for field in schema)
    )


def _iter_archive_bytes(uri: str, chunks: Iterable[bytes | None]) -> Iterator[bytes]:
    """Yield an archive's bytes from chunks split on the record prefix, or from ``uri`` if None."""
    for index, chunk in enumerate(chunks):
        if chunk is not None:
            yield _RECORD_PREFIX + chunk if index else chunk
            continue
        with ObjectStores().open(uri) as source:
            while data := source.read(_BATCH_BYTES):
                yield data


def _parse_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], str, bytes]]:
    """Yield each record's header fields, status and block from arbitrarily split archive bytes.

    A block may itself contain the record prefix, so only Content-Length determines where it ends.
    """
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        while header := _HEADER_RE.search(buffer):
            fields = _parse_header_fields(header[0])
            end = header.end()
            length = fields.get("content-length", "")
            if not (length.isdecimal() and len(length) < 19):
                yield fields, MALFORMED, b""
            elif len(buffer) < end + int(length):
                break
            else:
                yield fields, OK, bytes(buffer[end : (end := end + int(length))])
            del buffer[:end]
    if _RECORD_PREFIX in buffer:
        header_bytes = buffer.partition(_RECORD_PREFIX)[2].partition(_BLANK_LINE)[0]
        yield _parse_header_fields(header_bytes), TRUNCATED, b""
    elif buffer.strip():
        yield {}, MALFORMED, b""


def _parse_header_fields(header: bytearray) -> dict[str, str]:
    lines = _HEADER_FOLD_RE.sub(" ", header.decode(errors="replace")).split("\r\n")[1:]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }


def _parse_http_message(block: Column, is_http: Column) -> Column:
    """Split an HTTP message into its head and decoded body. A non-HTTP block is all payload."""

    @F.arrow_udf("head binary, payload binary")
    def http_message(blocks: pa.Array, http_flags: pa.Array) -> pa.Array:
        messages = []
        for block, has_head in zip(blocks, http_flags.to_pylist()):
            head, body = None, block.as_py()
            if has_head and body is not None:
                head, _, body = body.partition(_BLANK_LINE)
            messages.append(
                (
                    head,
                    (
                        _decode_chunked(body)
                        if head and _CHUNKED_ENCODING_RE.search(head)
                        else body
                    ),
                )
            )
        return pa.array(
            messages, pa.struct({"head": pa.binary(), "payload": pa.binary()})
        )

    return http_message(block, is_http)


def _decode_chunked(body: bytes) -> bytes | None:
    """Decode a chunked body, or return None if malformed. An empty body (a revisit) is valid."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE_RE.match(body, offset):
        offset = size_match.end() + int(size_match[1], 16)
        if offset == size_match.end():
            return b"".join(chunks)
        if body[offset : offset + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : offset])
        offset += 2
    return None if body else b""
