"""Write pages to WARC archives (ISO 28500) and locate the records in an archive.

Tasks stream files through PyArrow's file systems, so an archive may be larger than memory.
"""

import gzip
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecastframe.llm.columns import text_or_empty, values_of
from forecastframe.workspace import materialize

BUFFER_BYTES = 1 << 20
MAX_HEADER_BYTES = 1 << 16
_TERMINATOR = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_HEADER_FIELD = re.compile(rb"\r\n([\w-]+):[ \t]*([^\r\n]*)")
_INFLATE_STRIDE = 1 << 12


class Extent(NamedTuple):
    """A byte range in a file: a record with its header fields, or corrupt data with no fields."""

    offset: int
    length: int
    fields: dict[bytes, bytes]


class Archive:
    """Random-access reader with a bounded buffer, for uncompressed or per-record gzipped files."""

    def __init__(self, file: pa.NativeFile, compressed: bool):
        self._file, self.size = file, file.size()
        self._marker = _GZIP_MAGIC if compressed else _WARC_MAGIC
        self._record_at = self._member_at if compressed else self._plain_at
        self._start, self._buffer = 0, b""

    def read(self, offset: int, length: int) -> bytes:
        """Read up to ``length`` bytes starting at ``offset``."""
        end = min(offset + length, self.size)
        if offset >= end:
            return b""
        if offset < self._start or end > self._start + len(self._buffer):
            read_size = min(max(length, BUFFER_BYTES), self.size - offset)
            self._start, self._buffer = offset, self._file.read_at(read_size, offset)
        return self._buffer[offset - self._start : end - self._start]

    def extents(self, start: int = 0, stop: int | None = None) -> Iterator[Extent]:
        """Yield extents for the records that start in a byte range and any corrupt data after each.

        After corrupt data, reading resumes at the next valid record. Extents from adjacent ranges
        cover every byte; they overlap only if a range starts inside a record that embeds another.
        """
        stop = self.size if stop is None else min(stop, self.size)
        offset = self._next_record(start, stop) if start else 0
        if offset >= stop:
            return
        while offset < self.size:
            record = self._record_at(offset)
            if record and offset >= stop:
                return
            extent = record or Extent(
                offset, self._next_record(offset + 1, self.size) - offset, {}
            )
            yield extent
            offset += extent.length

    def _plain_at(self, offset: int) -> Extent | None:
        head = self.read(offset, MAX_HEADER_BYTES)
        fields = _parse_header_fields(head)
        if not re.fullmatch(
            rb"\d{1,18}", content_length := fields.get(b"content-length", b"").strip()
        ):
            return None
        length = head.index(_TERMINATOR) + len(_TERMINATOR) + int(content_length)
        is_terminated = self.read(offset + length, len(_TERMINATOR)) == _TERMINATOR
        return (
            Extent(offset, length + len(_TERMINATOR), fields) if is_terminated else None
        )

    def _member_at(self, offset: int) -> Extent | None:
        decompressor = zlib.decompressobj(wbits=31)
        head = b""
        end = offset
        while not decompressor.eof:
            data = self.read(end, _INFLATE_STRIDE)
            if not data:
                return None
            try:
                head += decompressor.decompress(data)[: MAX_HEADER_BYTES - len(head)]
            except zlib.error:
                return None
            end += len(data) - len(decompressor.unused_data)
        fields = _parse_header_fields(head)
        return Extent(offset, end - offset, fields) if fields else None

    def _next_record(self, offset: int, stop: int) -> int:
        for start in range(offset, stop, MAX_HEADER_BYTES):
            # Read a few extra bytes to catch a marker that spans a chunk boundary.
            for match in re.finditer(
                self._marker, self.read(start, MAX_HEADER_BYTES + 8)
            ):
                if self._record_at(start + match.start()):
                    return start + match.start()
        return self.size


def resolve_path(folder: str, file: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for ``folder`` (a local path or URI) and the full path of ``file``."""
    if re.match(r"\w+:/", folder):
        filesystem, path = fs.FileSystem.from_uri(
            quote(re.sub("^s3[an]:", "s3:", folder), "/:@")
        )
    else:
        filesystem = fs.LocalFileSystem()
        path = os.path.abspath(folder)
    return filesystem, f"{path.rstrip('/')}/{file}"


@contextmanager
def open_archive(folder: str, file: str) -> Iterator[Archive]:
    """Open an archive in ``folder``, inferring compression from the file extension."""
    filesystem, path = resolve_path(folder, file)
    with filesystem.open_input_file(path) as input_file:
        yield Archive(input_file, compressed=file.endswith(".gz"))


def write_file_atomically(folder: str, file: str, chunks: Iterator[bytes]) -> int:
    """Write a file atomically, so task retries are safe, and return the number of chunks written."""
    filesystem, path = resolve_path(folder, file)
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/.{uuid.uuid4().hex}.unfinished"
    count = 0
    filesystem.create_dir(parent)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as out:
        for count, chunk in enumerate(chunks, start=1):
            out.write(chunk)
    filesystem.move(temp_path, path)
    return count


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the relative ``file`` name and ``length`` of each non-empty .warc or .warc.gz in a folder."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.option("pathGlobFilter", "*.{warc,warc.gz}").load(folder)
    prefix = resolve_path(folder, "")[1]
    relative_path = F.substr("path", F.instr("path", prefix) + len(prefix))
    return files.select(relative_path.alias("file"), "length")


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write each partition of ``pages`` to a .warc.gz file; return ``file`` and ``n_records``.

    The folder must not already exist. Each row becomes a resource record in its own gzip member,
    with a record id derived from its id and URL. Null HTML is written as an empty body and a null
    URL as about:blank. Rows are not deduplicated, and empty partitions produce no file.
    """
    filesystem, path = resolve_path(folder, "")
    if filesystem.get_file_info(path).type != fs.FileType.NotFound:
        raise ValueError(f"{folder} exists already")
    filesystem.create_dir(path)
    date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_record(page: dict) -> bytes:
        uri = quote(page["url"], "!#$%&'()*+,/:;=?@[]") or "about:blank"
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, page["id"] + b" " + page["url"])
        header = (
            f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:{record_id}>\r\n"
            f"WARC-Date: {date}\r\nWARC-Target-URI: {uri}\r\n"
            f"Content-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['html'])}"
        )
        return gzip.compress(
            header.encode() + _TERMINATOR + page["html"] + _TERMINATOR, 6, mtime=0
        )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = map(encode_record, chain.from_iterable(map(values_of, batches)))
        if first := next(records, None):
            file = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
            n_records = write_file_atomically(folder, file, chain([first], records))
            yield pa.record_batch({"file": [file], "n_records": [n_records]})

    columns = {"id": id_col, "url": url_col, "html": html_col}
    rows = pages.select(
        *(
            text_or_empty(name).cast("binary").alias(alias)
            for alias, name in columns.items()
        )
    )
    return materialize(
        rows.mapInArrow(write_partition, "file STRING, n_records LONG"), "archives"
    )


def _parse_header_fields(head: bytes) -> dict[bytes, bytes]:
    """Parse the header fields from a record's leading bytes, keyed by lowercase name."""
    end = head.find(_TERMINATOR)
    if end < 0 or not head.startswith(_WARC_MAGIC):
        return {}
    return {name.lower(): value for name, value in _HEADER_FIELD.findall(head, 0, end)}
