"""Write web pages as WARC 1.1 archives, with revisit records and segmentation.

Records are built with native Spark functions and written by Spark's text writer, whose commit
protocol makes task retries safe. Spark strings preserve arbitrary bytes.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripdock.cluster import pin
from tripdock.llm.joins import broadcast_if_small, salted_join

CRLF = "\r\n"
PAGE_ID_FIELD = "Page-ID"

_HTTP_HEAD = CRLF.join(
    [
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Transfer-Encoding: chunked",
        CRLF,
    ]
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    captured_at: datetime | None = None,
) -> None:
    """Write ``pages (page_id, url, html)`` to a new ``output_dir``, one gzipped archive per task.

    Archives use Spark's default text file names, ``part-*.txt.gz``.

    Each page becomes a chunked HTTP response with its UTF-8 html as the body. Identical bodies of
    at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored in full
    and the others become revisit records. Responses longer than ``segment_bytes`` are split into
    continuation records.

    Null html becomes an empty body, and a null url becomes ``about:blank``. Pages with a null id
    are always stored in full. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select(F.col("page_id").cast("long"), "url", payload)
    pages = pages.withColumn("version", F.xxhash64("url", "payload"))
    pages = pages.join(
        _find_revisits(pages, min_revisit_bytes), ["page_id", "version"], "left"
    )

    is_revisit = F.col("original").isNotNull()
    body = F.when(is_revisit, "").otherwise(
        _encode_chunked(F.col("payload"), chunk_bytes)
    )
    escaped_url = F.regexp_replace(F.regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    responses = pages.select(
        "page_id",
        _record_id("page_id", "version").alias("record_id"),
        F.when(is_revisit, _record_id("original.page_id", "original.version")).alias(
            "refers_to"
        ),
        F.coalesce(escaped_url, F.lit("about:blank")).alias("url"),
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("digest"),
        F.concat(F.lit(_HTTP_HEAD), body).cast("binary").alias("whole"),
    )
    blocks = F.when(
        F.col("refers_to").isNull(), _split_bytes(F.col("whole"), segment_bytes)
    )
    segments = responses.withColumn("total", F.length("whole")).select(
        "*", F.posexplode(blocks.otherwise(F.array("whole"))).alias("segment", "block")
    )
    timestamp = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    records = segments.select(
        _build_record(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}", segment_bytes)
    )
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(output_dir, compression="gzip", lineSep=2 * CRLF)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map pages with duplicate bodies to their originals, shuffling digests instead of payloads."""
    eligible = pages.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = pin(
        eligible.select(
            "page_id", "version", F.unhex(F.sha2("payload", 256)).alias("sha")
        )
    )
    originals = digests.groupBy("sha").agg(
        F.max(F.struct("page_id", "version")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates = salted_join(
        digests, originals.filter("copies > 1"), ["sha"], "page_id"
    )
    duplicates = duplicates.filter("page_id != original.page_id")
    return broadcast_if_small(
        duplicates.select("page_id", "version", "original").distinct()
    )


def _split_bytes(data: Column, size: int) -> Column:
    """Split ``data`` into chunks of up to ``size`` bytes. Empty input yields one empty chunk."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(size))
    return F.transform(starts, lambda start: F.substring(data, start, size))


def _encode_chunked(payload: Column, size: int) -> Column:
    def encode_chunk(chunk: Column) -> Column:
        return F.concat(
            F.hex(F.length(chunk)), F.lit(CRLF), chunk.cast("string"), F.lit(CRLF)
        )

    chunks = F.when(
        F.length(payload) > 0, F.transform(_split_bytes(payload, size), encode_chunk)
    )
    return F.concat_ws("", chunks, F.lit("0" + 2 * CRLF))


def _record_id(*key_columns: str) -> Column:
    """Build a name-based UUID, so that record ids are stable across task retries."""
    digest = F.md5(F.concat_ws("/", *key_columns))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_record(date: str, segment_bytes: int) -> Column:
    """Serialize one response segment as a WARC record, without the trailing blank lines."""
    total_length = F.col("total")
    segment_number = F.col("segment") + 1
    is_first = segment_number == 1
    is_last = segment_number * segment_bytes >= total_length
    is_revisit = F.col("refers_to").isNotNull()
    is_segmented = ~is_revisit & (total_length > segment_bytes)
    record_type = (
        F.when(is_revisit, "revisit")
        .when(is_first, "response")
        .otherwise("continuation")
    )
    record_id = F.when(is_first, F.col("record_id")).otherwise(
        _record_id("record_id", "segment")
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.when(is_first, F.col("digest")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("refers_to"),
        "WARC-Segment-Number": F.when(is_segmented, segment_number),
        "WARC-Segment-Origin-ID": F.when(~is_first, F.col("record_id")),
        "WARC-Segment-Total-Length": F.when(is_segmented & is_last, total_length),
        PAGE_ID_FIELD: F.when(is_first, F.col("page_id")),
        "Content-Type": F.when(is_first, "application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(
        CRLF, F.lit("WARC/1.1"), *lines, F.lit(""), F.col("block").cast("string")
    )
