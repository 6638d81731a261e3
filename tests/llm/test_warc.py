"""Tests for WARC archives: lossless round trips and capture assembly from synthetic records."""

import base64
import gzip
import hashlib
from datetime import datetime
from pathlib import Path

import pytest

from barwright.llm.queries import archived_pages
from barwright.llm.tables import read_corpus_table
from barwright.llm.warc import (
    assemble_captures,
    page_index,
    read_archives,
    write_archives,
)
from tests.comparison import values
from tests.llm.corpus import with_conflicting_columns

FIXED_TIMESTAMP = datetime(2025, 1, 2, 3, 4, 5)
COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def compute_expected_index(
    rows: list[tuple], min_revisit_bytes: int = 0
) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    canonical_ids = {payload: page_id for page_id, payload in sorted(payloads.items())}
    result = []
    for page_id, payload in sorted(payloads.items()):
        is_revisit = (
            len(payload) >= min_revisit_bytes and canonical_ids[payload] != page_id
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("revisit", canonical_ids[payload]) if is_revisit else ("response", None)
        )
        result.append((page_id, len(payload), digest, *type_and_reference))
    return result


def make_warc_record(
    record_type: str, record_id: str | None, *concurrent_ids: str
) -> bytes:
    headers = [
        f"warc-type: {record_type}",
        *[f"WARC-Record-ID:\r\n {record_id}"] * bool(record_id),
    ]
    headers += [
        f"WARC-Concurrent-To: {concurrent_id}" for concurrent_id in concurrent_ids
    ]
    return "\r\n".join(
        ["WARC/1.0", *headers, "Content-Length: 2", "", "ok", "", ""]
    ).encode()


def names(records) -> list[str]:
    return [record.record_id for record in records]


@pytest.mark.parametrize("min_revisit_bytes, limit", [(0, 1 << 25), (5, 0)])
def test_round_trip(spark, tmp_path, min_revisit_bytes, limit):
    archive_dir = str(tmp_path / "a b%20[c]")
    warc_like_payload = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    payloads = [
        None,
        "",
        "é\0",
        "é\0",
        warc_like_payload,
        "x" * 3_000_000,
        *["<p>hot</p>"] * 70,
    ]
    urls = ["http://a.example/ü b?c=%20#d", None, "broken\r\nWARC-Type: x"]
    rows = [(7 * i % 100, urls[i % 3], html) for i, html in enumerate(payloads)]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, rows + rows[:3]), "digest", "name", "text"
    )
    write_archives(
        pages_df,
        archive_dir,
        FIXED_TIMESTAMP,
        min_revisit_bytes,
        captures_per_file=5,
        max_broadcast_bytes=limit,
    )

    files = list(Path(archive_dir).glob("[!._]*"))
    assert len(files) > 8 and all(file.name.endswith(".warc.gz") for file in files)
    for content in (gzip.decompress(file.read_bytes()) for file in files):
        assert not content or (
            content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n")
        )

    captures_df = assemble_captures(
        read_archives(spark, archive_dir, max_whole_file_bytes=limit)
    )
    assert values(page_index(captures_df), *COLUMNS) == compute_expected_index(
        rows, min_revisit_bytes
    )
    expected_payloads = {
        str(page_id): (html or "").encode() for page_id, _, html in rows
    }
    for capture in captures_df.collect():
        (request,), (metadata,), primary = (
            capture.requests,
            capture.metadata,
            capture.primary,
        )
        assert (
            request.http_headers.startswith("GET ")
            and request.target_uri == primary.target_uri
        )
        assert (primary.http_status, primary.date) == (200, "2025-01-02T03:04:05Z")
        assert primary.payload == (
            expected_payloads[metadata.fields["page-id"]]
            if primary.record_type == "response"
            else None
        )


def test_links_resolve_transitively_in_both_directions_across_files(spark, tmp_path):
    first_file_records = [
        make_warc_record("response", "A", "a1"),
        make_warc_record("metadata", "a2", "a1"),
        make_warc_record("request", "b1", "B", "C"),
    ]
    second_file_records = [
        make_warc_record("request", "a1"),
        make_warc_record("other", "a3", "a2"),
        make_warc_record("revisit", "B"),
        make_warc_record("response", "C"),
    ]
    edge_case_records = [
        make_warc_record("request", "lost", "gone"),
        make_warc_record("warcinfo", None),
        make_warc_record("response", "A", "a1"),
    ]
    (tmp_path / "1.warc").write_bytes(b"".join(first_file_records + edge_case_records))
    (tmp_path / "2.warc.gz").write_bytes(gzip.compress(b"".join(second_file_records)))
    captures = assemble_captures(read_archives(spark, str(tmp_path))).collect()
    summaries = [
        (bool(row.primary), names(row.requests), names(row.metadata), len(row.others))
        for row in captures
    ]
    assert dict(
        zip((row.capture_id.rpartition("/")[2] for row in captures), summaries)
    ) == {
        "A": (True, ["a1"], ["a2"], 1),
        "B": (True, ["b1"], [], 0),
        "C": (True, [], [], 0),
        "lost": (False, ["lost"], [], 0),
        "1.warc#4": (False, [], [], 1),
    }


def test_oversized_capture_is_split_across_rows(spark, tmp_path):
    metadata_ids = [f"m{i:03}" for i in range(200)]
    (tmp_path / "1.warc").write_bytes(
        make_warc_record("response", "A")
        + b"".join(
            make_warc_record("metadata", record_id, "A") for record_id in metadata_ids
        )
    )
    rows = assemble_captures(
        read_archives(spark, str(tmp_path)), max_records_per_row=20
    ).collect()
    assert (
        sorted(record_id for row in rows for record_id in names(row.metadata))
        == metadata_ids
    )
    assert [row.part for row in rows if row.primary] == [0] and max(
        len(row.metadata) for row in rows
    ) < 40


def test_reports_corruption_and_keeps_preceding_records(spark, tmp_path):
    # These files are corrupted on purpose.
    (tmp_path / "1.warc").write_bytes(
        make_warc_record("response", "A") + make_warc_record("response", "B")[:-5]
    )
    intact_member, member_to_truncate = (
        gzip.compress(make_warc_record("response", record_id)) for record_id in "CD"
    )
    (tmp_path / "2.warc.gz").write_bytes(intact_member + member_to_truncate[:20])
    (tmp_path / "3.warc").write_bytes(b"not an archive")
    actual = values(read_archives(spark, str(tmp_path)), "record_type", "record_id")
    assert actual == [("damaged", None)] * 3 + [("response", "A"), ("response", "C")]


@pytest.mark.parametrize("rows", [[], [(None, None, None), (1, None, "")]])
def test_handles_empty_input_and_null_ids(spark, folder, rows):
    write_archives(make_pages_df(spark, rows), folder, FIXED_TIMESTAMP)
    actual = values(
        page_index(assemble_captures(read_archives(spark, folder))),
        "page_id",
        "refers_to",
    )
    assert actual == ([(None, 1), (1, None)] if rows else [])


def test_sample_pages_match_expected_index(spark, sample_dir):
    rows = values(
        read_corpus_table(spark, sample_dir, "pages"), "page_id", "url", "html"
    )
    assert values(
        archived_pages(spark, sample_dir), *COLUMNS
    ) == compute_expected_index(rows)
