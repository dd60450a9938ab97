"""Round-trip tests for WARC archives. All pages and archives are synthetic, and some are deliberately corrupted."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path
from random import Random

import pytest

from grainhouse.llm import rows as shared_steps
from grainhouse.llm.warc import (
    list_archives,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string, original string, path string"
DATE = "2024-05-01T00:00:00Z"
HTML_WITH_WARC_HEADER = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def build_raw_warc_record(record_id, content):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\n"
    return (
        f"{header}Content-Length: {len(content)}\r\n\r\n".encode()
        + content
        + b"\r\n\r\n"
    )


def local(uri):
    return Path(uri.removeprefix("file:"))


@pytest.fixture
def round_trip(spark, frame, tmp_path):
    def write_and_read_archives(pages, **options):
        pages_df = frame(
            PAGES_SCHEMA, [(*page, "extra", "extra") for page in pages]
        ).repartition(2)
        normalise_archives(
            write_archives(pages_df, f"{tmp_path}/whole", DATE, **options),
            f"{tmp_path}/by record%",
        )
        return read_records(read_index(spark, f"{tmp_path}/by record%"))

    return write_and_read_archives


@pytest.mark.parametrize("broadcast_limit", [shared_steps.MAX_BROADCAST_ROWS, 0])
def test_pages_round_trip_and_duplicates_become_revisits_of_largest_id(
    round_trip, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(shared_steps, "MAX_BROADCAST_ROWS", broadcast_limit)
    long_text = generate_text(Random(20), 400_000)
    pages = [
        (1, HTML_WITH_WARC_HEADER, 9),
        (9, HTML_WITH_WARC_HEADER, None),
        (4, HTML_WITH_WARC_HEADER, 9),
        (4, HTML_WITH_WARC_HEADER, 9),
        (2, None, 3),
        (3, "", None),
        (-5, long_text, None),
    ]
    expected = []
    for page_id, html, original_id in [*pages, (None, HTML_WITH_WARC_HEADER, None)]:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", f"<urn:page:{original_id}>", None)
            if original_id
            else ("response", None, payload)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((f"<urn:page:{page_id}>", *record_fields, len(payload), digest))
    records_df = round_trip(
        [
            (page_id, "http://example.com/", html)
            for page_id, html, _ in [*pages, (None, HTML_WITH_WARC_HEADER, None)]
        ]
    )
    columns = (
        "record_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert collect_sorted_rows(records_df, *columns) == sorted(expected)


def test_small_payloads_are_not_deduplicated_and_urls_are_percent_encoded(round_trip):
    records_df = round_trip(
        [(1, "http://a/é b\r\nWARC-Type: x", "tiny"), (2, None, "tiny")],
        min_revisit_bytes=5,
    )
    expected_urls = ["about:blank", "http://a/%C3%A9%20b%0D%0AWARC-Type:%20x"]
    assert collect_sorted_rows(records_df, "url", "record_type") == [
        (url, "response") for url in expected_urls
    ]


def test_empty_input_returns_no_records(round_trip):
    assert round_trip([]).collect() == []


def test_each_record_is_preserved_as_gzip_member_at_indexed_offset(spark, tmp_path):
    records = [
        build_raw_warc_record(record_id, Random(record_id).randbytes(record_id * 500))
        for record_id in range(30)
    ]
    (tmp_path / "in").mkdir()
    stream = b"".join(records)
    (tmp_path / "in/crawl.warc.gz").write_bytes(
        gzip.compress(stream[:777]) + gzip.compress(stream[777:])
    )
    for _ in range(2):
        (result,) = normalise_archives(
            list_archives(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
        ).collect()
    assert (
        result.n_records,
        result.error,
        len(list((tmp_path / "out").iterdir())),
    ) == (30, None, 2)

    archive_bytes = local(result.path).read_bytes()
    index_df = read_index(spark, f"{tmp_path}/out")
    assert gzip.decompress(archive_bytes) == stream
    assert [
        zlib.decompress(archive_bytes[offset : offset + length], 31)
        for offset, length in collect_sorted_rows(index_df, "offset", "length")
    ] == records
    assert collect_sorted_rows(
        read_records(index_df.filter("record_id = '<urn:x:7>'")), "payload"
    ) == [(Random(7).randbytes(3500),)]


def test_corrupt_archive_preserves_complete_records_and_reports_error(frame, tmp_path):
    valid_record = build_raw_warc_record(1, b"fine")
    archives = {
        "a-cut-stream": gzip.compress(
            valid_record + build_raw_warc_record(2, Random(0).randbytes(900_000))
        )[:500_000],
        "b-cut-record": gzip.compress(valid_record + valid_record[:-6]),
        "c-garbage": gzip.compress(valid_record + b"garbage\r\n"),
        "d-no-length": gzip.compress(valid_record + b"WARC/1.1\r\n\r\n"),
        "e-not-gzip": valid_record,
    }
    for name, content in archives.items():
        (tmp_path / name).write_bytes(content)
    paths_df = frame(
        "path string",
        [(None,), *((str(tmp_path / name),) for name in [*archives, "c-garbage"])],
    )
    results = collect_sorted_rows(normalise_archives(paths_df, f"{tmp_path}/out"))
    assert [(count, bool(error)) for *_, count, error in results] == [(1, True)] * 4 + [
        (0, True)
    ]
    assert [gzip.decompress(local(path).read_bytes()) for _, path, *_ in results] == [
        valid_record
    ] * 4 + [b""]
