"""Tests for the on-disk format of WARC archives and lossless write/read round trips."""

import base64
import gzip
import hashlib
import re
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException

from reelmart.llm import queries, queries_sql, warc
from reelmart.operators.skew import HOT_ROWS_SETTING
from tests.compare import assert_matches_sql, rows
from tests.llm.corpus import sort_rows, generate_text, table, add_conflicting_columns

PAGES = "page_id long, url string, html string"
SMALL_LAYOUT = warc.ArchiveLayout(shard_bytes=60_000, file_bytes=9000)


def _generate_pages():
    rng = Random(1)
    bodies = [
        "é" * 500,
        "x" * 999,
        None,
        "",
        *(generate_text(rng, rng.randrange(300)) for _ in range(100)),
    ]
    return [
        (page_id * 2**40, f"https://example.com/{page_id}", rng.choice(bodies))
        for page_id in range(-100, 150)
    ]


def _read_warc_files(folder):
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_files_are_sorted_rolled_and_independent_of_input_order_and_partitioning(
    spark, tmp_path
):
    pages = _generate_pages()
    first_dir = tmp_path / "an archive"
    second_dir = tmp_path / "again"
    manifest = (
        warc.write_archive(table(spark, PAGES, pages), str(first_dir), SMALL_LAYOUT)
        .orderBy("file")
        .collect()
    )
    warc.write_archive(
        table(spark, PAGES, pages[::-1]).repartition(5), str(second_dir), SMALL_LAYOUT
    )
    files = _read_warc_files(first_dir)
    assert (
        files == _read_warc_files(second_dir)
        and max(map(len, files.values())) <= SMALL_LAYOUT.file_bytes
    )
    assert 2 < len({name.split("-")[1] for name in files}) < len(files)
    checksums = {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert {entry.file: entry.sha256 for entry in manifest} == checksums
    assert {path.name for path in first_dir.iterdir()} == {*files, warc.MANIFEST}

    decompressed = gzip.decompress(b"".join(files.values()))
    assert list(map(int, re.findall(rb"\nPage-ID: (\S+)", decompressed))) == [
        page_id for page_id, *_ in pages
    ]
    response_ids = re.findall(
        rb"WARC-Type: response\r\nWARC-Record-ID: (\S+)", decompressed
    )
    assert (
        set()
        < set(re.findall(rb"WARC-Refers-To: (\S+)", decompressed))
        <= set(response_ids)
    )
    assert (
        b"WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(b"").digest())
        in decompressed
    )

    records = {
        row.page_id: row for row in warc.read_archive(spark, str(first_dir)).collect()
    }
    for page_id, url, html in pages:
        record = records[page_id]
        payload_record = (
            record if record.refers_to is None else records[record.refers_to]
        )
        assert (record.url, payload_record.payload) == (url, (html or "").encode())
    with pytest.raises(FileExistsError):
        warc.write_archive(table(spark, PAGES, pages), str(first_dir))


def test_edge_case_rows_cannot_inject_headers_or_records(spark, tmp_path):
    # The injected header and record are synthetic test data.
    injected_record = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    long_body = "y" * 3_000_000
    pages = [
        (None, None, long_body),
        (1, "http://a/é b\r\nPage-ID: 9", injected_record),
        *[(2, "", long_body)] * 2,
        (3, "u", None),
    ]
    warc.write_archive(
        add_conflicting_columns(table(spark, PAGES, pages)), str(tmp_path), SMALL_LAYOUT
    )
    records = warc.read_archive(spark, str(tmp_path))
    assert len(set(rows(records, "record_id"))) == 5
    assert rows(records, "page_id", "url", "payload_bytes", "refers_to") == [
        (None, "about:blank", len(long_body), 2),
        (1, "http://a/%C3%A9%20b%0D%0APage-ID:%209", len(injected_record), None),
        *[(2, "about:blank", len(long_body), None)] * 2,
        (3, "u", 0, None),
    ]


@pytest.mark.parametrize("n_copies", [100, 0])
def test_read_pages_resolves_revisit_records(spark, tmp_path, configure, n_copies):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HOT_ROWS_SETTING, 10)
    duplicates = [
        (page_id or None, f"u{page_id}", "é" * 600) for page_id in range(n_copies)
    ]
    pages = [*_generate_pages()[: 2 * n_copies], *duplicates, *duplicates[-2:]]
    warc.write_archive(table(spark, PAGES, pages), str(tmp_path), SMALL_LAYOUT)
    assert rows(warc.read_pages(spark, str(tmp_path))) == sort_rows(
        (page_id, url, html or "") for page_id, url, html in pages
    )


def test_task_retry_leaves_no_partial_files(spark, tmp_path, monkeypatch):
    pages = _generate_pages()
    build_record = warc._record
    failure_marker = tmp_path / "death"

    def fail_on_first_attempt(row, *args):
        if row["page_id"] == 0 and not TaskContext.get().attemptNumber():
            failure_marker.touch()
            raise RuntimeError("a made-up failure")
        return build_record(row, *args)

    monkeypatch.setattr(warc, "_record", fail_on_first_attempt)
    warc.write_archive(
        table(spark, PAGES, pages), str(tmp_path / "archive"), SMALL_LAYOUT
    )
    assert failure_marker.exists() and not list(tmp_path.rglob("*.open"))
    assert rows(
        warc.read_archive(spark, str(tmp_path / "archive")), "page_id", "url"
    ) == sort_rows(p[:2] for p in pages)


def test_corrupted_payload_fails_digest_check(spark, tmp_path):
    warc.write_archive(table(spark, PAGES, [(1, "u", "genuine")]), str(tmp_path))
    ((name, content),) = _read_warc_files(tmp_path).items()
    # Simulate corruption by modifying the payload on disk.
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"genuine", b"altered"))
    )
    with pytest.raises(PySparkException, match="does not match its digests"):
        warc.read_archive(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("pages", [_generate_pages(), []], ids=["copies", "empty"])
def test_archive_round_trip_matches_reference_sql(spark, tmp_path, pages):
    table(spark, PAGES, pages).write.parquet(str(tmp_path / "pages.parquet"))
    records = queries.archive_round_trip(spark, str(tmp_path)).toArrow()
    assert_matches_sql(records, tmp_path, queries_sql.ARCHIVE_RECORDS_SQL)
