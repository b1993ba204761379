import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest

from kithgate.llm import capture_index
from kithgate.llm.task_files import GzipMemberReader, GzipMemberWriter
from kithgate.llm.warc import WebArchive
from kithgate.llm.warc_records import format_record, parse_record
from tests.llm.corpora import LONG_TEXT, with_clashing_columns
from tests.support import create_df, collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 6, 15, 12, tzinfo=UTC)


def write_archive(spark, archive_dir, pages, **options):
    archive = WebArchive(spark, str(archive_dir))
    archive.write(
        with_clashing_columns(
            create_df(spark, PAGE_SCHEMA, pages), "payload", "original", "file"
        ),
        NOON,
        **options,
    )
    return archive


def create_urls_df(spark, *urls):
    return create_df(spark, "url string", zip(urls))


def test_edge_case_pages_round_trip(any_spark, tmp_path):
    warc_like_html = "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n漢🙂"
    pages = [
        (1, "http://a.example/", warc_like_html),
        (2, "http://a.example/#again", warc_like_html),
        (3, None, warc_like_html),
    ]
    pages += [
        (4, "no url\r\nWARC-Type: x", None),
        (5, "", ""),
        (6, "http://é.example/" + "p" * 999, LONG_TEXT),
    ]
    archive = write_archive(
        any_spark,
        tmp_path / "an archive",
        [*pages, pages[0], (None, "http://lost.example/", "x")],
    )
    records_df = archive.read(create_df(any_spark, PAGE_SCHEMA, pages))
    assert collect_sorted_rows(
        records_df,
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ) == [
        (
            page_id,
            payload,
            len(payload),
            digest,
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), original_id in zip(pages, [3, 3, None, 5, None, None])
        for payload in [(html or "").encode()]
        for digest in [base64.b32encode(hashlib.sha1(payload).digest()).decode()]
    ]


def test_small_payloads_are_not_deduplicated_and_revisit_resolves_original_payload(
    spark, tmp_path
):
    pages = [
        (page_id, f"http://{page_id}.example/", html)
        for page_id, html in enumerate(["abc", "abc", "abcd", "abcd"])
    ]
    archive = write_archive(spark, tmp_path, pages, least_revisit_bytes=4)
    records_df = archive.read(
        create_urls_df(
            spark, "http://0.example/", "https://2.EXAMPLE", "http://unknown.example/"
        )
    )
    assert collect_sorted_rows(records_df, "page_id", "payload", "refers_to") == [
        (0, b"abc", None),
        (2, b"abcd", 3),
    ]
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "warc").iterdir()
    )
    assert (
        warc_bytes.count(b"WARC/1.1\r\n"),
        warc_bytes.count(b"\r\n\r\nabcd\r\n\r\n"),
    ) == (4, 1)


def test_lookups_prune_blocks_and_find_hot_url_across_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(capture_index, "BLOCKS_PER_FILE", 3)
    hosts = [
        "a.example",
        "m.a.example",
        "a.example:81",
        "ab.example",
        "hot.example",
        "z.example",
    ]
    pages = [
        (
            page_id,
            f"http://{hosts[page_id % 6]}/{'' if page_id % 6 == 4 else page_id}",
            "",
        )
        for page_id in range(120)
    ]
    index = write_archive(spark, tmp_path, pages, lines_per_block=4).index
    blocks = collect_sorted_rows(
        index.directory(), "first_key", "index_file", "offset", "length"
    )
    assert 30 <= len(blocks) < 40

    # Corrupt the last block to verify that lookups for other hosts never read it.
    _, file_name, offset, length = blocks[-1]
    with open(tmp_path / "index" / "blocks" / file_name, "r+b") as file:
        file.seek(offset)
        file.write(bytes(length))
    assert (
        index.lookup(
            create_urls_df(spark, "http://hot.example/", "https://hot.example")
        ).count()
        == 20
    )
    assert collect_sorted_rows(index.lookup_domain("A.example"), "url") == sorted(
        (url,) for page_id, url, _ in pages if page_id % 6 < 3
    )


def test_lookups_in_one_index_file_run_in_bounded_batches(
    any_spark, tmp_path, monkeypatch
):
    original_search_file = capture_index._search_file

    def bounded_search(ranges, directory, folder):
        if len(ranges) > 100:
            raise MemoryError(f"{len(ranges)} ranges in one search")
        return original_search_file(ranges, directory, folder)

    monkeypatch.setattr(capture_index, "RANGES_PER_SEARCH", 50)
    monkeypatch.setattr(capture_index, "_search_file", bounded_search)
    urls = [f"http://hot.example/{i:04}" for i in range(2_000)]
    index = capture_index.CaptureIndex(any_spark, tmp_path.as_uri())
    index.build(
        create_df(
            any_spark,
            capture_index.CAPTURE_COLUMNS,
            [(url, "file", 0, 1) for url in urls[::40]],
        ),
        4,
    )
    assert collect_sorted_rows(
        index.lookup(create_urls_df(any_spark, *urls)), "url"
    ) == list(zip(urls[::40]))


def test_indexes_third_party_warc_files(spark, tmp_path):
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    resource = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: <http://b/>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    response = format_record(
        7, "http://a/", LONG_TEXT.encode(), "2024-06-15T12:00:00Z", None
    )
    (tmp_path / "warc").mkdir()
    (tmp_path / "warc" / "crawl.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [warcinfo, response, resource]))
    )
    archive = WebArchive(spark, str(tmp_path))
    archive.index_files()
    records_df = archive.read(create_urls_df(spark, "http://a/", "http://b/"))
    assert collect_sorted_rows(records_df, "page_id", "payload") == [
        (None, b"hi"),
        (7, LONG_TEXT.encode()),
    ]


def test_task_retry_keeps_earlier_offsets_valid(tmp_path):
    attempts = []
    for payloads in ([b"a", b"b"], [b"b", b"a"], [b"a", b"b"]):
        writer = GzipMemberWriter(str(tmp_path))
        byte_ranges = {payload: writer.append(payload) for payload in payloads}
        attempts.append((writer.publish(".gz"), *byte_ranges[b"b"]))
    assert len(list(tmp_path.iterdir())) == 2
    assert [GzipMemberReader(str(tmp_path)).read(*attempt) for attempt in attempts] == [
        b"b"
    ] * 3


def test_url_key_reverses_host_labels():
    assert (
        capture_index.url_key("HTTPS://me@WWW.Example.org:443/A?b#c")
        == "org,example,www)/A?b"
    )
    assert (
        capture_index.url_key("http://example.org:8080?x y")
        == "org,example:8080)/?x%20y"
    )


def test_rejects_truncated_record():
    with pytest.raises(ValueError, match="not a whole WARC record"):
        parse_record(
            format_record(1, None, b"payload", "2024-06-15T12:00:00Z", None)[:-6]
        )


def test_empty_archive_returns_no_records(spark, tmp_path):
    assert (
        collect_sorted_rows(
            write_archive(spark, tmp_path, []).read(create_urls_df(spark, "http://a/"))
        )
        == []
    )
