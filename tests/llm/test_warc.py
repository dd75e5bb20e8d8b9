import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.errors import PythonException

from searchlens.llm import queries, warc
from tests.llm.support import make_edge_case_documents, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows, utc

PAGES = "page_id long, url string, html string"
CAPTURED_AT = utc("2026-01-02 03:04:05")


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_edge_case_pages_round_trip_with_sizes_digests_and_revisit_references(
    spark, tmp_path
):
    rows, payloads = make_edge_case_documents()
    payloads[50] = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    urls = [None, "", "https://example.org/é a\r\nWARC-Type: forged"]
    pages = [
        (page_id, urls[index % 3], html)
        for index, (page_id, html) in enumerate([*rows, (50, payloads[50])])
    ]
    with_conflicting_columns(make_df(spark, pages, PAGES)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected, first_id_by_payload = [], {}
    for page_id, html in sorted(payloads.items()):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), sha1(payload), *type_and_reference))
    result = collect_sorted_rows(queries.archived_pages(spark, str(tmp_path)))
    assert [row[:-1] for row in result] == expected
    assert max(row[-1] for row in result) > 1


def test_record_is_one_gzip_member_with_standard_framing(spark, tmp_path):
    pages = make_df(spark, [(7, "https://example.org/", "<p>é</p>")], PAGES)
    assert (
        warc.write_archives(
            warc.build_page_chunks(pages, CAPTURED_AT, chunk_bytes=4), str(tmp_path)
        )
        > 0
    )
    (archive,) = tmp_path.iterdir()
    header, _, block = zlib.decompress(archive.read_bytes(), 31).partition(b"\r\n\r\n")
    assert (
        header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"WARC-Date: 2026-01-02T03:04:05Z" in header
    )
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.endswith("\r\n\r\n<p>é</p>\r\n\r\n".encode())
    with pytest.raises(FileExistsError):
        warc.write_archives(warc.read_archives(spark, str(tmp_path)), str(tmp_path))


def test_chunks_have_running_digests_and_can_be_rewritten(spark, tmp_path):
    first_dir = str(tmp_path / "first one")
    second_dir = str(tmp_path / "second")
    pages = make_df(
        spark,
        [
            (1, "u", "abcdefghij"),
            (2, "v", "abcdefghij"),
            (3, "w", "ab"),
            (4, "x", "ab"),
        ],
        PAGES,
    )
    warc.write_archives(
        warc.build_page_chunks(pages, CAPTURED_AT, chunk_bytes=3, min_revisit_bytes=3),
        first_dir,
    )
    warc.write_archives(
        warc.sort_chunks_by_record(
            warc.read_archives(spark, first_dir, 2).repartition(5)
        ),
        second_dir,
    )
    chunks = warc.read_archives(spark, second_dir, 5).withColumn(
        "page", warc.extract_page_id("record_id")
    )
    assert collect_sorted_rows(
        chunks, "page", "chunk_no", "record_type", "chunk", "digest_so_far", "is_last"
    ) == [
        (1, 0, "response", b"abcde", sha1(b"abcde"), False),
        (1, 1, "response", b"fghij", sha1(b"abcdefghij"), True),
        (2, 0, "revisit", b"", sha1(b""), True),
        (3, 0, "response", b"ab", sha1(b"ab"), True),
        (4, 0, "response", b"ab", sha1(b"ab"), True),
    ]
    with pytest.raises(PythonException, match="missing or out of order"):
        warc.write_archives(chunks.filter("chunk_no = 1"), str(tmp_path / "broken"))
    assert not list((tmp_path / "broken").glob("*.warc.gz"))


def test_truncated_archive_raises_error_with_file_name(spark, tmp_path):
    # Deliberately truncated: the record is shorter than its Content-Length.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nabc")
    )
    with pytest.raises(PythonException, match="cut.warc.gz is damaged"):
        warc.read_archives(spark, str(tmp_path)).count()


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        warc.write_archives(
            warc.build_page_chunks(make_df(spark, [], PAGES), CAPTURED_AT),
            str(tmp_path),
        )
        == 0
    )
    assert warc.read_archives(spark, str(tmp_path)).isEmpty()
