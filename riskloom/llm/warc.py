"""Reader and writer for WARC 1.1 archives of web pages.

Each record is its own gzip member, so it can be read independently from its offset. Each task
attempt writes archives under unique names and lists them in a manifest that Spark commits. Files
orphaned by a failed attempt are not in any manifest, so they are never read.
"""

import base64
import hashlib
import posixpath
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, struct, unix_seconds

from riskloom.errors import RiskloomError
from riskloom.llm.rows import text_or_empty, deduplicate_by_key
from riskloom.llm.tasks import Batches, map_batches, to_local_path
from riskloom.operators.joins import lookup_join
from riskloom.storage.editions import VersionedFolder
from riskloom.storage.files import Location
from riskloom.storage.scratch import stage

RESPONSE, REVISIT = "response", "revisit"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP, _READ_BYTES = 31, 1 << 14
_MANIFEST_SCHEMA = "archive string"


class CorruptArchiveError(RiskloomError, ValueError):
    """An archive is truncated, or a record's content does not match its digest."""


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record with its offset and length in the archive. Header names are lower-cased."""

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        return self.block.partition(_BLANK_LINE)[2]


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` as the folder's next version; return its manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest id is stored as a response record and the others as revisit records that refer to it.
    ``fetched_at`` is either one timestamp for all pages or the name of a timestamp column, in
    which nulls default to the Unix epoch.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Rows with
    a null id are dropped, and rows that share an id are deduplicated, keeping the greatest html.
    """
    spark = pages.sparkSession
    if isinstance(fetched_at, str):
        epoch_seconds = coalesce(unix_seconds(fetched_at), lit(0))
    else:
        epoch_seconds = lit(
            int(fetched_at.replace(tzinfo=fetched_at.tzinfo or UTC).timestamp())
        )
    captures = pages.select(
        col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        epoch_seconds.alias("second"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, because SHA-1, which the format uses, has known collisions.
    with_digest = deduplicate_by_key(captures, "page_id", "payload").withColumn(
        "digest", sha2("payload", 256)
    )
    originals = stage(
        with_digest.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url", "second")).alias("original"),
            count("*").alias("n"),
        )
        .filter("n > 1")
        .drop("n")
    )
    records = lookup_join(with_digest, originals, "digest").drop("digest")
    with VersionedFolder(spark, folder).new_edition() as path:
        archive_dir = Location(spark, f"{path}/archives").uri()
        manifest = map_batches(
            records,
            lambda batches: _write(batches, archive_dir, archive_bytes),
            _MANIFEST_SCHEMA,
        )
        manifest.write.parquet(f"{path}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the path of every ``archive`` in the folder's current version."""
    version_path = VersionedFolder(spark, folder).current()
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{version_path}/manifest")


def read_records(archive: str, offset: int = 0) -> Iterator[WarcRecord]:
    """Stream an archive's records from ``offset``, validating each against its block digest."""
    fs, path = _resolve_file_system(archive)
    with fs.open_input_file(path) as stream:
        stream.seek(offset)
        buffer = b""
        while buffer := buffer or stream.read(_READ_BYTES):
            decompressor, chunks, length = zlib.decompressobj(_GZIP), [], 0
            while not decompressor.eof:
                if not (data := buffer or stream.read(_READ_BYTES)):
                    raise CorruptArchiveError(
                        f"{archive} ends inside the record at {offset}"
                    )
                chunks.append(decompressor.decompress(data))
                buffer = decompressor.unused_data
                length += len(data) - len(buffer)
            record = WarcRecord(offset, length, *_parse_record(b"".join(chunks)))
            expected = record.headers.get("warc-block-digest", "")
            if (
                expected.startswith("sha1:")
                and expected != f"sha1:{sha1_digest(record.block)}"
            ):
                raise CorruptArchiveError(
                    f"{archive} has an altered record at {offset}"
                )
            yield record
            offset += length


def sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in upper-case base32."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def percent_encode_uri(url: str) -> str:
    """Percent-encode whitespace, control and non-ASCII characters in the URL."""
    return quote(url, safe=string.punctuation) or "about:blank"


def _write(batches: Batches, folder: str, archive_bytes: int) -> Batches:
    members = (
        _build_gzip_member(page) for batch in batches for page in batch.to_pylist()
    )
    while member := next(members, None):
        archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        fs, path = _resolve_file_system(archive)
        fs.create_dir(posixpath.dirname(path))
        with fs.open_output_stream(
            path, compression=None, buffer_size=1 << 20
        ) as stream:
            size = stream.write(member)
            while size < archive_bytes and (member := next(members, None)):
                size += stream.write(member)
        yield pa.record_batch({"archive": [archive]})


def _build_gzip_member(page: dict) -> bytes:
    payload = page["payload"]
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    block = (
        _HTTP_HEADER_TEMPLATE % len(payload)
        + _BLANK_LINE
        + (b"" if is_revisit else payload)
    )
    headers = {
        "WARC-Type": REVISIT if is_revisit else RESPONSE,
        **dict(
            zip(
                ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
                _capture_identity(page),
            )
        ),
        "WARC-Block-Digest": f"sha1:{sha1_digest(block)}",
        "WARC-Payload-Digest": f"sha1:{sha1_digest(payload)}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        names = ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date")
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            **dict(zip(names, _capture_identity(original))),
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return zlib.compress(header.encode() + _BLANK_LINE + block + _BLANK_LINE, 1, _GZIP)


def _capture_identity(page: dict) -> tuple[str, str, str]:
    """Return a capture's record id, URI and date, which are deterministic across tasks."""
    uri = percent_encode_uri(page["url"])
    date = (
        datetime.fromtimestamp(page["second"], UTC).isoformat().replace("+00:00", "Z")
    )
    name = f"{page['page_id']} {date} {uri}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", uri, date


def _parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = content.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    headers = {name.lower(): value.strip() for name, _, value in fields}
    return headers, body[: int(headers["content-length"])]


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    if path := to_local_path(uri):
        return LocalFileSystem(), path
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
