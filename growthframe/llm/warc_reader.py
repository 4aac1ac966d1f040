"""Reader for Zstandard-compressed WARC files (``.warc.zst``).

A file has one frame per record, optionally preceded by a skippable frame containing the shared compression dictionary.
Each task reads whole files, one record at a time.
"""

import io
import re
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from growthframe.llm.blocks import BLOCK_BYTES
from growthframe.runtime import distribute_package
from growthframe.sources.filesystem import escape_glob

SUFFIX = ".warc.zst"
RECORD_SCHEMA = """
    path string, offset long, record_type string, headers map<string, string>, http_headers map<string, string>,
    payload binary, error string
"""

# Magic numbers for the dictionary frame and for skippable frames in general.
DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"
_SKIPPABLE_FRAME_MAGIC = re.compile(rb"[\x50-\x5f]\x2a\x4d\x18")
# Headers required on every record, and additional headers required per record type.
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_REQUIRED_HEADERS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_READ_BYTES = 1 << 14


class DamagedArchiveError(ValueError):
    """Raised when a Zstandard frame or WARC record is malformed."""


def sha1_base32(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def _parse_headers(raw_headers: bytes, *, strict: bool) -> dict[str, str]:
    """Parse headers into a dict keyed by lowercase name, unfolding lines and joining repeated fields with commas."""
    fields = {}
    for line in re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\r\n"
    ):
        name, colon, value = line.partition(":")
        if name and colon:
            name = name.lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
        elif strict:
            raise DamagedArchiveError("a header line is no field")
    return fields


def _check_digest(headers: dict[str, str], field: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(field, "").upper().partition(":")
    if (
        algorithm == "SHA1"
        and expected != sha1_base32(data)
        and expected != sha1(data).hexdigest().upper()
    ):
        raise DamagedArchiveError(f"{field} does not match")


def parse_record(record: bytes) -> dict:
    """Split one record into headers and payload, and validate its version, fields, length and SHA-1 digests."""
    head, blank_line, body = record.partition(b"\r\n\r\n")
    version, _, raw_headers = head.partition(b"\r\n")
    if version not in (b"WARC/1.0", b"WARC/1.1") or not blank_line:
        raise DamagedArchiveError("no WARC header")
    headers = _parse_headers(raw_headers, strict=True)
    record_type = headers.get("warc-type")
    if missing := [
        name
        for name in (
            *_REQUIRED_HEADERS,
            *_REQUIRED_HEADERS_BY_TYPE.get(record_type, ()),
        )
        if not headers.get(name)
    ]:
        raise DamagedArchiveError(f"missing {', '.join(missing)}")
    if not body.endswith(b"\r\n\r\n") or headers["content-length"].lstrip("0") != str(
        len(body) - 4
    ).lstrip("0"):
        raise DamagedArchiveError("content-length does not match")
    payload, http_headers = body[:-4], None
    _check_digest(headers, "warc-block-digest", payload)
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = payload.partition(b"\r\n\r\n")
        http_headers = _parse_headers(http_head.partition(b"\r\n")[2], strict=False)
    if (
        record_type != "revisit"
        and "warc-truncated" not in headers
        and "warc-segment-number" not in headers
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return {
        "record_type": record_type,
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
    }


def _decode_frame(stream: BinaryIO, decompressor: zstandard.ZstdDecompressor) -> bytes:
    """Decompress the frame at the current position and advance the stream to the end of that frame."""
    decoder, parts = decompressor.decompressobj(), []
    while not decoder.eof:
        if not (data := stream.read(_READ_BYTES)):
            raise DamagedArchiveError("the file ends inside a frame")
        parts.append(decoder.decompress(data))
    stream.seek(-len(decoder.unused_data), io.SEEK_CUR)
    return b"".join(parts)


def _read_skippable_frame(stream: BinaryIO) -> bytes:
    header = stream.read(8)
    size = int.from_bytes(header[4:], "little")
    if len(header) < 8 or len(content := stream.read(size)) < size:
        raise DamagedArchiveError("the file ends inside a frame")
    return content


def _load_dictionary(content: bytes) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decode_frame(io.BytesIO(content), zstandard.ZstdDecompressor())
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _seek_frame(stream: BinaryIO, offset: int) -> None:
    """Seek to the first frame at or after ``offset``, or to EOF if there is none."""
    while True:
        stream.seek(offset)
        data = stream.read(_READ_BYTES + 3)
        if (magic_index := data.find(zstandard.FRAME_HEADER)) >= 0:
            stream.seek(offset + magic_index)
        if magic_index >= 0 or len(data) <= _READ_BYTES:
            return
        offset += _READ_BYTES


def iter_archive_records(stream: BinaryIO) -> Iterator[dict]:
    """Yield each record of a seekable archive with its frame ``offset``. Corrupt records yield an ``error`` instead."""
    decompressor = zstandard.ZstdDecompressor()
    while magic := stream.read(4):
        offset = stream.seek(-len(magic), io.SEEK_CUR)
        record = None
        try:
            if magic == DICTIONARY_FRAME_MAGIC:
                decompressor = _load_dictionary(_read_skippable_frame(stream))
            elif _SKIPPABLE_FRAME_MAGIC.match(magic):
                _read_skippable_frame(stream)
            else:
                record = _decode_frame(stream, decompressor)
                yield {"offset": offset, **parse_record(record)}
        except (DamagedArchiveError, zstandard.ZstdError) as error:
            yield {"offset": offset, "error": str(error)}
            if record is None:
                _seek_frame(stream, offset + 1)


def _open(uri: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    fs, path = FileSystem.from_uri(uri)
    return io.BufferedReader(fs.open_input_file(path), BLOCK_BYTES)


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, n_bytes = [], 0
    for record in records:
        batch.append(record)
        n_bytes += len(record.get("payload", b"")) + 1024
        if n_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def read_archives(
    spark: SparkSession,
    folder: str,
    strict: bool = True,
    max_loaded_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the archives under ``folder`` into a DataFrame with schema ``RECORD_SCHEMA``, one row per record.

    ``payload`` is the body for HTTP messages and the entire content block for other records. Header names are
    lowercased. In ``strict`` mode, a corrupt frame or invalid record fails the job. Otherwise it produces a row with
    only ``path``, ``offset`` and ``error``, and reading resumes at the next frame. Empty files and folders produce no
    rows, and records are not deduplicated.

    Files of up to ``max_loaded_bytes`` are loaded by Spark from any storage it supports. Larger files are streamed
    through PyArrow filesystems, so a task never holds more than that limit plus one record in memory.
    """
    distribute_package(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    files = reader.load(escape_glob(folder)).withColumn(
        "uri", F.col("_metadata.file_path")
    )
    is_small = F.col("length") <= max_loaded_bytes
    large_files = files.where(~is_small).select(
        "path", "uri", F.lit(None).cast("binary").alias("content")
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, uri, content in zip(
                batch["path"].to_pylist(), batch["uri"], batch["content"]
            ):
                with _open(uri.as_py(), content.as_py()) as stream:
                    for record in iter_archive_records(stream):
                        if strict and "error" in record:
                            raise DamagedArchiveError(
                                f"{path}, byte {record['offset']}: {record['error']}"
                            )
                        yield {"path": path, **record}

    files = files.where(is_small).select("path", "uri", "content").union(large_files)
    return files.mapInArrow(
        lambda batches: _to_record_batches(iter_records(batches), schema), RECORD_SCHEMA
    )
