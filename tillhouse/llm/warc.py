"""WARC archives (ISO 28500): write captures, read records, and assemble records into captures.

A capture consists of several records, in any order and in any files: a response (or a revisit, if an earlier
record has the same payload), plus request and metadata records linked to it by ``WARC-Concurrent-To``.
"""

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import bind_once, null_to_empty
from tillhouse.operators.joins import broadcast_if_small, salted_join
from tillhouse.runtime import parallel_map, materialize
from tillhouse.sources.files import FileSystem, escape_glob

MAX_FILE_BYTES = 256 << 20

_RECORD_END = "\r\n\r\n"
# Line separator for Spark's text reader. It cannot overlap itself, so all input splits agree on chunk boundaries.
_SPLIT_DELIMITER = b"\nWARC/"
_BLOCK_BYTES = 1 << 20
_MIN_HOT_COPIES = 10_000
_RECORD_SCHEMA = (
    "record_id string, type string, target_uri string, date string, concurrent_to array<string>, refers_to string, "
    "payload_digest string, http_head string, payload binary, file string"
)
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_URI = "about:blank"
# The base-32 alphabets of Spark's conv() and of RFC 4648.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column | str) -> Column:
    """Return the SHA-1 digest in upper-case Base32, as used in WARC. Ten hex digits map to eight Base32 digits."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            F.lpad(F.conv(hex_digest.substr(start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return F.translate(F.concat(*groups), _RADIX_DIGITS, _BASE32_DIGITS)

    return bind_once(F.sha1(payload), hex_to_base32)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Write each page to a new folder as a request, a response or revisit, and metadata with its ``page_id``.

    The payload is ``html`` in UTF-8, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest id (then URL; null sorts lowest) is stored, and the others
    become revisits. A null URL is written as ``about:blank``, and control characters in URLs are
    percent-encoded. Duplicate rows produce identical records, including ids, so they read back as one capture.
    A page is never truncated or split across records. Empty input produces a folder with no records.

    Each record is a separate gzip member, which allows random access by offset. A ``.warc.gz`` file can exceed
    ``max_file_bytes`` only if it contains a capture whose compressed size exceeds that limit or 1 MiB.
    Files are written through Spark's commit protocol, so a failed task leaves no partial output.
    """
    rows = pages.select(
        "page_id", "url", null_to_empty("html").alias("html")
    ).withColumn("content", F.sha2("html", 256))
    by_content = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = by_content.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("copies"),
    )
    duplicates = materialize(originals.where("copies > 1"))
    # Broadcast a small duplicates table to avoid shuffling the pages; otherwise salt the hot keys.
    captures = salted_join(
        rows,
        broadcast_if_small(duplicates.drop("copies")),
        "content",
        hot_left=_find_hot_payloads(duplicates),
    )

    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    block_bytes = min(_BLOCK_BYTES, max_file_bytes)
    blocks = _format_records(captures, warc_date).mapInArrow(
        partial(_compress_captures, block_bytes), "block binary"
    )
    # The text writer copies bytes unchanged but always appends a separator, so use that as the block's final zero byte.
    writer = blocks.select(
        F.expr("substring(block, 1, length(block) - 1)").cast("string")
    ).write
    writer.options(lineSep="\0", maxRecordsPerFile=max_file_bytes // block_bytes).text(
        folder, compression="none"
    )

    fs = FileSystem(pages.sparkSession, folder)
    stems = (f"{fs.root}/{name.removesuffix('.txt')}" for name in fs.files_in(fs.root))
    parallel_map(
        pages.sparkSession,
        lambda stem: fs.move(f"{stem}.txt", f"{stem}.warc.gz"),
        stems,
    )


def _compress_captures(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Gzip each record and pack whole captures into blocks that end in a zero byte.

    A block holds at most ``block_bytes``, or a single larger capture.
    """
    block = bytearray()
    terminator = _RECORD_END.encode()
    for batch in batches:
        for records in zip(
            *(column.cast(pa.large_binary()) for column in batch.columns)
        ):
            members = b"".join(
                gzip.compress(record.as_py() + terminator, 1, mtime=0)
                for record in records
            )
            # A gzip member ends with the high byte of its uncompressed size; if nonzero, append an empty member.
            members += gzip.compress(b"", mtime=0) if members[-1] else b""
            if block and len(block) + len(members) > block_bytes:
                yield pa.record_batch({"block": [bytes(block)]})
                block.clear()
            block += members
    if block:
        yield pa.record_batch({"block": [bytes(block)]})


def _find_hot_payloads(duplicates: DataFrame) -> dict[str, float]:
    """Map the hash of each heavily duplicated payload to its share of all copies."""
    total = duplicates.agg(F.sum("copies")).first()[0]
    hot_rows = (
        duplicates.where(F.col("copies") > _MIN_HOT_COPIES)
        .orderBy(F.desc("copies"))
        .take(1000)
    )
    return {row.content: row.copies / total for row in hot_rows}


def _format_records(captures: DataFrame, warc_date: str) -> DataFrame:
    """Return one row per capture with its three serialized records, each without its trailing blank lines."""

    def build_record_id(record_type: str, page_col: str) -> Column:
        hex_digest = F.md5(F.concat(F.lit(record_type), "content", F.to_json(page_col)))
        return F.regexp_replace(
            hex_digest,
            "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
            "<urn:uuid:$1-$2-3$3-8$4-$5>",
        )

    with_page = captures.withColumn("page", F.struct("page_id", "url"))
    with_ids = with_page.select(
        *("page_id", "html"),
        _target_uri("url").alias("uri"),
        F.concat(F.lit("sha1:"), payload_digest("html")).alias("digest"),
        *(
            build_record_id(record_type, "page").alias(record_type)
            for record_type in ("request", "response", "metadata")
        ),
        F.when(
            F.col("original") != F.col("page"), build_record_id("response", "original")
        ).alias("refers_to"),
    )

    def format_record(
        record_type: Column,
        id_col: str,
        content_type: str,
        block: Column,
        extra_fields: dict[str, Column],
    ) -> Column:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": F.col(id_col),
            "WARC-Date": F.lit(warc_date),
        }
        fields |= {
            "WARC-Target-URI": F.col("uri"),
            **extra_fields,
            "Content-Type": F.lit(content_type),
        }
        fields["Content-Length"] = F.octet_length(block).cast("string")
        # Fields with a null value are omitted.
        lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
        return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), block)

    is_revisit = F.col("refers_to").isNotNull()
    http_head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    response_block = F.concat(
        F.format_string(http_head, F.octet_length("html")),
        F.when(is_revisit, "").otherwise(F.col("html")),
    )
    host, path = (
        F.regexp_extract("uri", r"^[^:/]+://([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    request_block = F.concat(
        F.lit("GET /"), path, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")
    )
    metadata_block = null_to_empty(
        F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n"))
    )

    link_fields = {"WARC-Concurrent-To": F.col("response")}
    response_fields = {
        "WARC-Payload-Digest": F.col("digest"),
        "WARC-Refers-To": F.col("refers_to"),
    }
    response_fields["WARC-Profile"] = F.when(is_revisit, _IDENTICAL_PAYLOAD)
    response_type = F.when(is_revisit, "revisit").otherwise("response")
    records = (
        format_record(
            F.lit("request"),
            "request",
            "application/http; msgtype=request",
            request_block,
            link_fields,
        ),
        format_record(
            response_type,
            "response",
            "application/http; msgtype=response",
            response_block,
            response_fields,
        ),
        format_record(
            F.lit("metadata"),
            "metadata",
            "application/warc-fields",
            metadata_block,
            link_fields,
        ),
    )
    return with_ids.select(*records).toDF("request", "response", "metadata")


def _target_uri(url_col: str) -> Column:
    """Return a header-safe URL: percent-encode spaces and control characters, and default to ``about:blank``."""
    uri = F.coalesce(F.nullif(F.col(url_col), F.lit("")), F.lit(_UNKNOWN_URI))
    unsafe_chars = r"[\x00-\x20\x7F]"

    def encode_char(char: Column) -> Column:
        return F.when(
            char.rlike(unsafe_chars), F.format_string("%%%02X", F.ascii(char))
        ).otherwise(char)

    return F.when(
        uri.rlike(unsafe_chars),
        F.array_join(F.transform(F.split(uri, ""), encode_char), ""),
    ).otherwise(uri)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives under a folder, one row per record. Files may be plain, or gzipped per file or per record.

    For HTTP messages, ``http_head`` is the status or request line plus the headers, and ``payload`` is the
    body; otherwise ``payload`` is the whole block. Missing fields are null. A corrupt or truncated file
    fails the job with an error that names the file.

    Files of any size are streamed: a task buffers one batch of records, never a whole file. Spark does not
    split ``.gz`` files. It may split other files, so their chunks are first repartitioned by path and sorted.
    """
    options = {"lineSep": _SPLIT_DELIMITER.decode(), "recursiveFileLookup": True}
    chunks = spark.read.options(**options).text(escape_glob(folder))
    is_gzip = F.col("_metadata.file_name").endswith(".gz")
    columns = F.col("_metadata.file_path").alias("path"), F.col("value").cast(
        "binary"
    ).alias("piece")
    sort_keys = F.col("_metadata.file_block_start").alias(
        "split"
    ), F.monotonically_increasing_id().alias("number")
    splittable = chunks.where(~is_gzip).select(*columns, *sort_keys)
    sorted_chunks = (
        splittable.repartition("path")
        .sortWithinPartitions("path", "split", "number")
        .select("path", "piece")
    )

    schema = StructType.fromDDL(_RECORD_SCHEMA)
    parse = partial(_parse_pieces, to_arrow_schema(schema))
    return (
        chunks.where(is_gzip)
        .select(*columns)
        .union(sorted_chunks)
        .mapInArrow(parse, schema)
    )


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from its chunks, restoring the delimiter between them."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._rest = memoryview(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if not self._rest and (chunk := next(self._pieces, None)) is not None:
            self._rest = memoryview(_SPLIT_DELIMITER + chunk)
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        return size


def _parse_pieces(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["path"].to_pylist(), batch["piece"])
    )
    buffer, buffer_bytes = [], 0
    for path, file_rows in groupby(rows, itemgetter(0)):
        for *fields, payload in _parse_file(
            path, _ReassembledStream(chunk.as_py() for _, chunk in file_rows)
        ):
            buffer.append((*fields, payload, path))
            buffer_bytes += len(payload) + len(path)
            if buffer_bytes >= _BLOCK_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=schema)
                buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def _parse_file(path: str, raw_stream: io.RawIOBase) -> Iterator[tuple]:
    stream = io.BufferedReader(raw_stream, 1 << 16)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    try:
        for line in stream:
            if line.strip():
                yield _parse_record(line, stream)
    except (EOFError, OSError, KeyError, ValueError) as error:
        raise ValueError(f"{path} is no sound WARC file: {error!r}") from error


def _parse_record(version_line: bytes, stream: io.BufferedIOBase) -> tuple:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("a record does not begin with its version")
    fields, concurrent_to, name = {}, [], ""
    while line := stream.readline().decode("utf-8", "replace").rstrip("\r\n"):
        if line[0] in " \t":
            fields[name] = f"{fields[name]} {line.strip()}".lstrip()
            continue
        name, _, value = line.partition(":")
        name = name.lower()
        fields[name] = value.strip(" \t")
        if name == "warc-concurrent-to":
            concurrent_to.append(fields[name])

    content_length = int(fields["content-length"])
    http_head = None
    payload = stream.read(content_length)
    if len(payload) != content_length:
        raise EOFError("a record is cut short")
    if fields.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
        http_head = http_head.decode("utf-8", "replace")
    core_fields = (
        fields.get(f"warc-{name}")
        for name in ("record-id", "type", "target-uri", "date")
    )
    return (
        *core_fields,
        concurrent_to,
        fields.get("warc-refers-to"),
        fields.get("warc-payload-digest"),
        http_head,
        payload,
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit: ``capture_id``, ``response`` and ``request`` structs, and ``metadata``.

    The structs contain all record columns, so drop the payloads first if they are not needed.
    A request or metadata record belongs to every capture linked to it by ``concurrent_to``, in either
    direction. ``metadata`` is sorted by record id and may be empty. ``request`` is the first request by
    id, or null if there is none. Records are deduplicated by id. Records that have no id, are of another
    type, or belong to no capture are dropped.
    """
    with_ids = records.where("record_id IS NOT NULL")
    rows = materialize(
        with_ids.select(
            "record_id", "type", "concurrent_to", F.struct("*").alias("record")
        )
    )
    is_capture = F.col("type").isin("response", "revisit")
    captures = rows.where(is_capture)
    related_records = rows.where(F.col("type").isin("request", "metadata"))

    capture_links = captures.selectExpr(
        "record_id AS capture_id", "explode(concurrent_to) AS record_id"
    )
    capture_records = (
        captures.select(
            F.col("record_id").alias("capture_id"), "record_id", "type", "record"
        )
        .union(
            related_records.select(
                F.explode("concurrent_to").alias("capture_id"),
                "record_id",
                "type",
                "record",
            )
        )
        .union(
            capture_links.join(related_records, "record_id").select(
                "capture_id", "record_id", "type", "record"
            )
        )
    )
    # Deduplication also runs before the shuffle, so a heavily duplicated record does not create a skewed group.
    by_capture = capture_records.dropDuplicates(["capture_id", "record_id"]).groupBy(
        "capture_id"
    )

    def collect_sorted_records(condition: Column) -> Column:
        matches = F.collect_list(F.when(condition, F.struct("record_id", "record")))
        return F.array_sort(
            matches, lambda a, b: F.when(a.record_id < b.record_id, -1).otherwise(1)
        ).getField("record")

    assembled = by_capture.agg(
        F.get(collect_sorted_records(is_capture), 0).alias("response"),
        F.get(collect_sorted_records(F.col("type") == "request"), 0).alias("request"),
        collect_sorted_records(F.col("type") == "metadata").alias("metadata"),
    )
    return assembled.where("response IS NOT NULL")


def with_originals(captures: DataFrame) -> DataFrame:
    """Add an ``original`` struct with the capture that each revisit refers to, or null for other rows.

    ``captures`` is scanned several times, so materialize it first.
    """
    is_revisit = F.col("response.type").eqNullSafe("revisit")
    revisits = captures.where(is_revisit).withColumn(
        "original_id", F.col("response.refers_to")
    )
    originals = captures.where(~is_revisit).selectExpr(
        "capture_id AS original_id", "struct(*) AS original"
    )
    resolved = salted_join(revisits, originals, "original_id").drop("original_id")
    return resolved.unionByName(captures.where(~is_revisit), allowMissingColumns=True)
