"""Web archives (WARC, ISO 28500): writing pages, making archives seekable, and reading records.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
:func:`normalise_archives` decompresses it once and rewrites each record as a separate gzip member,
with a sidecar offset index. This allows random access to records and lets any number of tasks read
an archive in parallel. Executors stream the files through Arrow, so the folders may be on a shared
mount, HDFS, S3 or GCS.
"""

import gzip
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from pathlib import PurePosixPath
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    floor,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    replace,
    sha1,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from statefold.llm.columns import coalesce_text
from statefold.llm.workers import (
    decode_utf8,
    batched_udf,
    distribute_library,
    slice_batches,
)
from statefold.operators.joins import lookup_join
from statefold.operators.skew import task_count
from statefold.staging import stage
from statefold.storage import make_folder, qualify_path

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = (
    "archive string, offset long, length long, record_id string, target_uri string"
)
RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "refers_to": pa.string(),
        "stated_digest": pa.string(),
        "stated_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

# Constants defined by the WARC 1.1 standard.
_LINE_END = "\r\n"
_SECTION_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BUFFER_BYTES = 1024**2
_RANGE_BYTES = 2 * 1024**2


def write_pages(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 1000
) -> None:
    """Write ``(page_id, url, html)`` rows to a new folder as single-stream gzip WARC files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    id is stored as a response, and the others as revisits of it. Rows tied for that id are all
    responses, and null ids sort lowest. Null html is treated as empty, a null url becomes
    ``about:blank``, line breaks in a url are percent-encoded, and other columns are ignored. Empty
    input produces an archive with no records.
    """
    payload = coalesce_text("html")
    # Deduplicate on SHA-256 rather than the WARC digest, because SHA-1 collisions can be crafted.
    content_hash = when(
        octet_length(payload) >= min_revisit_bytes, unhex(sha2(payload, 256))
    )
    captures = pages.select(
        "page_id", "url", payload.alias("payload"), content_hash.alias("content")
    )
    duplicates = stage(
        captures.groupBy("content")
        .agg(F.max("page_id").alias("original_id"), count("content").alias("count"))
        .where("count > 1")
    )
    joined = lookup_join(
        captures,
        duplicates,
        ["content"],
        salt_by=["page_id", "url"],
        counts=duplicates.frame,
    )
    records = joined.select(_format_record(captured_at))
    records.write.text(folder, compression="gzip", lineSep=_SECTION_END.decode())
    duplicates.release()


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a :func:`write_pages` record id, or return null for other ids."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def normalise_archives(spark: SparkSession, source: str, target: str) -> int:
    """Rewrite each ``*.gz`` archive under ``source`` as seekable, and return the record count.

    Archives keep their relative paths under ``target``, so files with the same name in different
    folders do not collide. Raises ``ValueError`` if either folder contains the other.

    Records keep their bytes and order, and need not fit in memory. Files are renamed into place
    only when complete, with the index last, and a retried task writes identical bytes, so executor
    loss and reruns are safe. A corrupt archive fails the job and gets no index.
    """
    source, target = (
        posixpath.join(qualify_path(spark, folder), "") for folder in (source, target)
    )
    if source.startswith(target) or target.startswith(source):
        raise ValueError(
            f"{target} must lie apart from {source}, whose archives stay as they are."
        )
    files = spark.read.load(
        source, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    make_folder(spark, target)
    normalise_udf = batched_udf(
        partial(_normalise_archive, root=source, folder=target), "long"
    )
    counts = files.select(normalise_udf(col("path")).alias("records"))
    return counts.agg(F.sum("records")).first()[0] or 0


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record offset index of a normalised folder. Filter it to select records to read."""
    reader = spark.read.schema(INDEX_SCHEMA).option(
        "pathGlobFilter", f"*{INDEX_SUFFIX}"
    )
    archive_path = concat(lit(f"{qualify_path(spark, folder)}/"), "archive")
    entries = reader.json(folder, mode="FAILFAST", recursiveFileLookup=True)
    return entries.withColumn("archive", archive_path)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by :func:`read_index` rows, using ``RECORD_SCHEMA``.

    ``payload`` is the content block without HTTP headers, so it is empty for a revisit. The digest
    and size declared in the headers describe the full payload.
    """
    distribute_library()
    ranges = index.select("archive", "offset", "length").repartition(
        task_count(index.sparkSession), "archive", floor(col("offset") / _RANGE_BYTES)
    )
    sorted_ranges = ranges.sortWithinPartitions("archive", "offset")
    return sorted_ranges.mapInArrow(_fetch_records, from_arrow_schema(RECORD_SCHEMA))


def _format_record(captured_at: datetime) -> Column:
    """Format a page as a WARC record, without the trailing blank lines."""
    payload = col("payload")
    original_id = col("original_id")
    digest = sha1("payload")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))

    def format_record_id(page_id: Column) -> Column:
        return format_string("<urn:page:%s:%s>", page_id, digest)

    uri = coalesce("url", lit("about:blank"))
    for line_break in _LINE_END:
        uri = replace(uri, lit(line_break), lit(quote(line_break)))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": octet_length(payload),
        },
    )
    block = concat(http_header, when(is_revisit, "").otherwise(payload))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": format_record_id(col("page_id")),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": concat(lit("sha1:"), digest),
        "WARC-Refers-To": when(is_revisit, format_record_id(original_id)),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(block),
    }
    return concat(_format_header("WARC/1.1", fields), block)


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header with its trailing blank line, omitting null fields."""
    lines = [concat(lit(f"{name}: "), lit(value)) for name, value in fields.items()]
    return concat_ws(_LINE_END, lit(first_line), *lines, lit(_LINE_END))


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a WARC or HTTP header into a dict keyed by lowercase field name."""
    lines = re.sub(r"\r\n[ \t]+", " ", decode_utf8(header)).split(_LINE_END)[1:]
    return {
        name.lower(): value.strip()
        for name, _, value in (x.partition(":") for x in lines)
    }


def _normalise_archive(location: str, root: str, folder: str) -> int:
    relative_path = str(PurePosixPath(location).relative_to(root))
    file_system, path = _resolve_filesystem(location)
    record_count = 0
    with (
        file_system.open_input_stream(path, compression=None) as compressed,
        gzip.open(compressed) as source,
        _open_atomic_output(f"{folder}{relative_path}{INDEX_SUFFIX}") as index,
        _open_atomic_output(f"{folder}{relative_path}") as archive,
    ):
        try:
            while header := _read_next_header(source):
                fields, offset = _parse_header_fields(header), archive.tell()
                _write_gzip_member(
                    header, int(fields["content-length"]), source, archive
                )
                entry = {
                    "archive": relative_path,
                    "offset": offset,
                    "length": archive.tell() - offset,
                    "record_id": fields.get("warc-record-id"),
                    "target_uri": fields.get("warc-target-uri"),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                record_count += 1
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(
                f"{location} is damaged after {record_count} records: {error!r}"
            ) from error
    return record_count


def _read_next_header(source: BinaryIO) -> bytes:
    """Read the next record header, including its blank line. Return empty bytes at EOF."""
    header = source.readline(_BUFFER_BYTES)
    while header.isspace():
        header = source.readline(_BUFFER_BYTES)
    while header and not header.endswith(_SECTION_END):
        line = source.readline(_BUFFER_BYTES - len(header))
        if not line or not header.startswith(b"WARC/"):
            raise ValueError("A record has no complete header.")
        header += line
    return header


def _write_gzip_member(
    header: bytes, block_bytes: int, source: BinaryIO, archive: BinaryIO
) -> None:
    compressor = zlib.compressobj(wbits=zlib.MAX_WBITS | 16)
    archive.write(compressor.compress(header))
    while block_bytes > 0 and (chunk := source.read(min(block_bytes, _BUFFER_BYTES))):
        archive.write(compressor.compress(chunk))
        block_bytes -= len(chunk)
    if source.read(len(_SECTION_END)) != _SECTION_END:
        raise ValueError("A record does not end where its length says.")
    archive.write(compressor.compress(_SECTION_END) + compressor.flush())


@contextmanager
def _open_atomic_output(location: str) -> Iterator[pa.NativeFile]:
    """Open a stream to a hidden temporary file that is renamed to ``location`` on success."""
    file_system, path = _resolve_filesystem(location)
    folder = posixpath.dirname(path)
    file_system.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    stream = file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    )
    try:
        with stream:
            yield stream
    except BaseException:
        file_system.delete_file(temp_path)
        raise
    file_system.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", location), safe="/:@"))


def _fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fetch records one archive byte range at a time to limit memory use with large records."""

    def get_range_key(entry: dict) -> tuple[str, int]:
        return entry["archive"], entry["offset"] // _RANGE_BYTES

    for batch in slice_batches(batches):
        for (location, _), entries in groupby(batch.to_pylist(), get_range_key):
            file_system, path = _resolve_filesystem(location)
            with file_system.open_input_file(path) as archive:
                records = [
                    _parse_record(member)
                    for member in _read_gzip_members(archive, list(entries))
                ]
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def _read_gzip_members(archive: pa.NativeFile, entries: list[dict]) -> Iterator[bytes]:
    """Yield the gzip members for entries sorted by offset, coalescing nearby reads."""
    last_end = entries[-1]["offset"] + entries[-1]["length"]
    buffer, start = b"", 0
    for offset, length in map(itemgetter("offset", "length"), entries):
        if offset + length > start + len(buffer):
            readahead_bytes = min(_BUFFER_BYTES, last_end - offset)
            buffer = archive.read_at(max(length, readahead_bytes), offset)
            start = offset
        yield buffer[offset - start : offset - start + length]


def _parse_record(member: bytes) -> dict:
    header, _, body = gzip.decompress(member).partition(_SECTION_END)
    fields = _parse_header_fields(header)
    payload = body.removesuffix(_SECTION_END)
    content_length = ""
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_SECTION_END)
        content_length = _parse_header_fields(http_header).get("content-length", "")
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "stated_digest": fields.get("warc-payload-digest"),
        "stated_bytes": (
            int(content_length) if re.fullmatch("[0-9]{1,18}", content_length) else None
        ),
        "payload": payload,
    }
