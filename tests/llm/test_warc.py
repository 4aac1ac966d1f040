"""Tests for Zstandard WARC files: hand-built archives, corrupted input and writer round trips."""

import io
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest
import zstandard
from pyspark.errors import PythonException

from growthframe.llm import queries
from growthframe.llm.warc_reader import iter_archive_records, read_archives
from growthframe.llm.warc_writer import write_archives
from growthframe.runtime import create_small_df
from tests.builders import write_parquet
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
FIXED_TIMESTAMP = datetime(2020, 3, 1, 12, tzinfo=UTC)
HTTP_RESPONSE_BLOCK = (
    b"HTTP/1.1 200 OK\r\nServer: made\r\n up\r\n\r\nfirst\r\n\r\nsecond"
)


def compute_payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def make_warc_record(record_id: int = 0) -> bytes:
    header_lines = [
        "WARC/1.0",
        "warc-type: response",
        f"WARC-Record-ID: <urn:example:{record_id}>",
        "WARC-Date: 2020-03-01T12:00:00Z",
        f"WARC-Target-URI: http://example.com/{generate_text(record_id, 1)}",
        f"WARC-Payload-Digest: sha1:{compute_payload_digest(HTTP_RESPONSE_BLOCK[-15:])}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(HTTP_RESPONSE_BLOCK)}",
    ]
    return (
        "\r\n".join(header_lines).encode()
        + b"\r\n\r\n"
        + HTTP_RESPONSE_BLOCK
        + b"\r\n\r\n"
    )


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def get_parse_errors(*frames: bytes) -> list:
    return [
        record.get("error")
        for record in iter_archive_records(io.BytesIO(b"".join(frames)))
    ]


def summaries(pages: list[tuple]) -> list[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in pages]
    max_id_by_payload = {
        payload: page_id
        for page_id, payload in sorted(row for row in payloads if row[0] is not None)
    }
    types_and_refs = [
        (
            ("response", None)
            if max_id_by_payload.get(payload) == page_id
            else ("revisit", max_id_by_payload[payload])
        )
        for page_id, payload in payloads
    ]
    return [
        (page_id, len(payload), compute_payload_digest(payload), *type_and_ref)
        for (page_id, payload), type_and_ref in zip(payloads, types_and_refs)
    ]


@pytest.mark.parametrize(
    "stored", [bytes, zstandard.compress], ids=["plain", "compressed"]
)
def test_reads_dictionary_from_leading_frame(stored):
    dictionary = zstandard.train_dictionary(
        1_000, [make_warc_record(record_id) for record_id in range(200)]
    )
    frames = [
        zstandard.ZstdCompressor(dict_data=dictionary).compress(
            make_warc_record(record_id)
        )
        for record_id in range(2)
    ]
    dictionary_frame = make_skippable_frame(0x184D2A5D, stored(dictionary.as_bytes()))
    extension_frame = make_skippable_frame(0x184D2A50, b"ignored")

    first, second = iter_archive_records(
        io.BytesIO(dictionary_frame + frames[0] + extension_frame + frames[1])
    )

    assert (first["offset"], second["offset"]) == (
        len(dictionary_frame),
        len(dictionary_frame + frames[0] + extension_frame),
    )
    assert (second["headers"]["warc-record-id"], second["http_headers"]) == (
        "<urn:example:1>",
        {"server": "made up"},
    )
    assert second["payload"] == b"first\r\n\r\nsecond"
    assert all(get_parse_errors(*frames)), "the frames cannot be read without it"


@pytest.mark.parametrize(
    "old, new, error",
    [
        (b"WARC/1.0", b"WARC/9.9", "no WARC header"),
        (b"WARC-Date:", b"Other:", "missing warc-date"),
        (b"WARC-Target-URI:", b"Other:", "missing warc-target-uri"),
        (b"warc-type: ", b"warc-type ", "a header line is no field"),
        (b"Length: ", b"Length: 1", "content-length does not match"),
        (b"second\r\n\r\n", b"second....", "content-length does not match"),
        (
            b"second\r\n\r\n",
            b"second\r\n\r\n" + make_warc_record(),
            "content-length does not match",
        ),
        (b"first", b"First", "warc-payload-digest does not match"),
    ],
    ids=range(8),
)
def test_reports_invalid_record_and_continues_reading(old, new, error):
    assert get_parse_errors(
        zstandard.compress(make_warc_record().replace(old, new)),
        zstandard.compress(make_warc_record()),
    ) == [error, None]


def test_resumes_reading_after_corrupt_frame():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(make_warc_record())
    corrupt_frame = frame[:-1] + bytes([frame[-1] ^ 1])
    errors = get_parse_errors(
        frame, corrupt_frame, frame, b"rubbish" * 9_000, frame, frame[:-9]
    )
    assert [bool(error) for error in errors] == [False, True] * 3 and errors[
        -1
    ] == "the file ends inside a frame"


@pytest.mark.parametrize("max_loaded_bytes", [0, 10_000], ids=["streamed", "loaded"])
def test_reads_directory_in_strict_and_lenient_modes(spark, tmp_path, max_loaded_bytes):
    (folder := tmp_path / "crawl [1]").mkdir()
    (folder / "a b.warc.zst").write_bytes(
        zstandard.compress(make_warc_record()) + zstandard.compress(b"no record")
    )
    (folder / "empty.warc.zst").touch()
    (folder / "notes.txt").write_text("no archive")
    records_df = read_archives(
        spark, str(folder), strict=False, max_loaded_bytes=max_loaded_bytes
    )
    assert_rows_equal(
        records_df.select("record_type", "error"),
        [("response", None), (None, "no WARC header")],
    )
    with pytest.raises(PythonException, match="no WARC header"):
        read_archives(spark, str(folder), max_loaded_bytes=max_loaded_bytes).collect()


def test_revisits_refer_to_response_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    pages = [
        (1, "http://example.com/a b\r\nX: y", "long"),
        (2, None, "long"),
        (3, "x:3", "é"),
        (4, "x:4", "é"),
    ]
    pages_df = with_conflicting_columns(create_small_df(spark, pages, PAGES_SCHEMA))
    assert (
        write_archives(pages_df, str(tmp_path), FIXED_TIMESTAMP, min_revisit_bytes=3)
        == 4
    )
    records = sorted(
        read_archives(spark, str(tmp_path)).collect(),
        key=lambda row: row.headers["page-id"],
    )
    assert [row.payload for row in records] == [
        b"",
        b"long",
        "é".encode(),
        "é".encode(),
    ]
    assert records[0].headers["warc-refers-to"] == records[1].headers["warc-record-id"]
    assert (
        records[0].headers["warc-target-uri"] == "http://example.com/a%20b%0D%0AX:%20y"
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path), FIXED_TIMESTAMP)


@pytest.mark.parametrize("n_copies", [0, 1], ids=["no rows", "odd rows"])
def test_archived_pages_handles_empty_and_edge_case_input(spark, tmp_path, n_copies):
    pages = [
        (page_id, None, html)
        for page_id, html in enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                generate_text(0, 700_000),
                make_warc_record().decode(),
            ]
        )
    ]
    pages += [
        (None, "", "x"),
        (None, "", "no id"),
        (50, "a", "tie"),
        (50, "b", "tie"),
        (-5, "c", "tie"),
        (50, "a", "other"),
    ]
    write_parquet(tmp_path / "pages.parquet", pages * n_copies, PAGES_SCHEMA)
    assert_rows_equal(
        queries.archived_pages(spark, str(tmp_path)), summaries(pages * n_copies)
    )


def test_archived_pages_returns_summaries_and_round_trips_exactly(
    spark, corpus_tables, tmp_path
):
    pages = read_table_rows(corpus_tables, "pages", "page_id", "url", "html")
    assert_rows_equal(
        queries.archived_pages(spark, corpus_tables, str(tmp_path)), summaries(pages)
    )
    assert {file.read_bytes()[:4] for file in tmp_path.iterdir()} == {
        (0x184D2A5D).to_bytes(4, "little")
    }
    archived_rows = collect_rows(
        read_archives(spark, str(tmp_path)).selectExpr(
            "headers['warc-target-uri']", "string(payload)"
        )
    )
    assert sorted(archived_rows) == sorted(page[1:] for page in pages)
