"""Writer for Zstandard-compressed WARC files with payload deduplication."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthframe.llm.scratch import scratch_tables
from growthframe.llm.warc_reader import DICTIONARY_FRAME_MAGIC, SUFFIX, sha1_base32

# WARC extension headers for the record's page id and the id of the page that a revisit record refers to.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Dictionary training: sample count, maximum page size and dictionary size. These only affect the compression ratio.
DICTIONARY_PAGES = 500
DICTIONARY_PAGE_BYTES = 32 << 10
DICTIONARY_BYTES = 32 << 10


def _encode_uri(url: str | None) -> str:
    return quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else "about:blank"


def _record_id(page_id: str | None, url: str | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page_id, url, digest, date))).urn}>"


def format_record(
    page_id: str | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit record if ``original`` is given.

    A revisit record omits the payload but keeps the HTTP headers, including the payload's ``Content-Length``.
    """
    digest = sha1_base32(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page_id,
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], digest, date
        )
        fields["WARC-Refers-To-Target-URI"] = _encode_uri(original["url"])
        fields[REFERS_TO_PAGE_ID] = original["page_id"]
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"])


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    """Train a compression dictionary on a sample of pages. Return empty bytes if there are too few samples."""
    sample = pages.filter(F.length("payload") <= DICTIONARY_PAGE_BYTES).take(
        DICTIONARY_PAGES
    )
    records = [
        format_record(page.page_id, page.url, bytes(page.payload), None, date)
        for page in sample
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, dictionary: bytes, date: str
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file and rename it, so that task retries leave one complete file."""
    pages = (page for batch in batches for page in batch.to_pylist())
    n_records = 0
    if (first_page := next(pages, None)) is None:
        return
    fs, root = FileSystem.from_uri(folder)
    temp_path = f"{root}/.{uuid.uuid4().hex}"
    compression_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(
        dict_data=compression_dict, write_checksum=True
    )
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        if dictionary:
            frame_data = zstandard.compress(dictionary)
            stream.write(
                DICTIONARY_FRAME_MAGIC
                + len(frame_data).to_bytes(4, "little")
                + frame_data
            )
        for page in chain([first_page], pages):
            stream.write(compressor.compress(format_record(**page, date=date)))
            n_records += 1
    fs.move(temp_path, f"{root}/part-{TaskContext.get().partitionId():06}{SUFFIX}")
    yield pa.record_batch({"n_records": [n_records]})


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> int:
    """Write one WARC record per ``(page_id, url, html)`` row to a new ``folder`` and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest integer id is written as a
    response record, and the others as revisit records that refer to it. Rows tied for the largest id are all responses.
    Null ids sort lowest, null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Pages are never
    truncated. Other columns are ignored, and empty input produces an empty folder.

    ``folder`` is an absolute path or a URI that PyArrow can write to from every executor.
    """
    fs, root = FileSystem.from_uri(folder)
    if fs.get_file_info(FileSelector(root, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty.")
    fs.create_dir(root)

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    payloads_df = pages.select(F.col("page_id").cast("long"), "url", payload)
    write = partial(
        _write_partition,
        folder=folder,
        dictionary=_train_dictionary(payloads_df, date),
        date=date,
    )
    payloads_df = payloads_df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    by_digest = payloads_df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    latest_df = by_digest.agg(
        F.max(F.struct("page_id", "url")).alias("latest"), F.count("*").alias("n_pages")
    )
    original = F.when(
        ~F.col("page_id").eqNullSafe(F.col("latest.page_id")), F.col("latest")
    ).alias("original")
    with scratch_tables(pages.sparkSession, "archives") as store:
        records = payloads_df.join(
            store(latest_df.filter("n_pages > 1")), "digest", "left"
        )
        partition_counts = records.select(
            "page_id", "url", "payload", original
        ).mapInArrow(write, "n_records long")
        return partition_counts.agg(F.sum("n_records")).first()[0] or 0
