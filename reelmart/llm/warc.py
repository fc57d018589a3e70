"""Write web pages as byte-for-byte reproducible WARC 1.1 archives and read them back.

Records are range-partitioned by page id into shards of roughly equal byte size. One task writes each shard, one gzip
member per record, and rolls over to a new file when the compressed size would exceed a limit. All headers and digests
are regenerated. Each file is renamed to its final path only when complete, and the manifest commits the archive, so a
failed task or job is safe to retry. Tasks access the folder through ``pyarrow.fs``; all executors must share it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from math import ceil
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelmart.llm.arrays import CHUNK_BYTES, split_batches
from reelmart.llm.frames import eager_shuffle_cleanup, range_bucket_sql
from reelmart.operators.skew import summarise_keys
from reelmart.runtime.files import Folder
from reelmart.runtime.scratch import (
    materialise,
    materialise_with_metrics,
    working_tables,
)

MANIFEST = "_manifest"
# The profile that the WARC standard defines for a revisit with the same payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SAMPLES_PER_SHARD = 32
_READ_BATCH_BYTES = 8 * CHUNK_BYTES

_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "sha256": pa.string()}
    | dict.fromkeys(
        ["n_records", "n_bytes", "first_page_id", "last_page_id"], pa.int64()
    )
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        ["file", "record_id", "record_type", "url", "payload_digest"], pa.string()
    )
    | dict.fromkeys(["page_id", "refers_to", "payload_bytes"], pa.int64())
    | {"payload": pa.binary()}
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Archive write settings. Shards hold about ``shard_bytes`` of payload, or more if capped by ``max_shards``."""

    revisit_bytes: int = 1000
    shard_bytes: int = 32 << 20
    max_shards: int = 8192
    file_bytes: int = 1_000_000_000
    compression_level: int = 4


def write_archive(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime = datetime.fromtimestamp(0, UTC),
) -> DataFrame:
    """Write one record per row (page_id, url, html) and return the manifest. A committed archive is never overwritten.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the page with the largest id gets the response
    record and the others get revisit records. A null ``html`` is written as empty, and a record larger than
    ``file_bytes`` gets its own file. Spaces, control and non-ASCII characters in a URL are percent-encoded, and a null
    or empty URL becomes ``about:blank``. Rows are sorted by id (nulls first), payload digest and URL, and duplicate
    rows get distinct record ids. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    archive = Folder(spark, folder)
    if archive.exists(MANIFEST):
        raise FileExistsError(f"{archive.uri} holds an archive already.")
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    records = payloads.selectExpr("*", "unhex(sha2(payload, 256)) AS digest")
    with eager_shuffle_cleanup(spark), working_tables(), archive.borrowed_location(
        "_incomplete"
    ) as staging_uri:
        metadata = records.selectExpr(
            "page_id", "url", "digest", "length(payload) AS n_bytes"
        )
        metadata, metrics = materialise_with_metrics(
            metadata, n_bytes=F.sum("n_bytes"), n_records=F.count("*")
        )
        bounds = _range_bounds(
            metadata, (metrics["n_bytes"] or 0) + metrics["n_records"], layout
        )
        partitioned = _partition_by_range(
            records, _find_revisits(metadata, layout), bounds
        )
        date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        write = partial(
            _write_shards,
            folder=archive.uri,
            drafts=staging_uri,
            layout=layout,
            date=date,
        )
        manifest = materialise(
            partitioned.mapInArrow(write, from_arrow_schema(_MANIFEST_SCHEMA))
        )
        manifest.coalesce(1).sortWithinPartitions("file").write.json(
            f"{staging_uri}/{MANIFEST}"
        )
        archive.move(f"{staging_uri.rpartition('/')[2]}/{MANIFEST}", MANIFEST)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file`` with its ``sha256``, record and byte counts, and first and last page id."""
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).json(
        f"{folder}/{MANIFEST}/part-*"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in the manifest, streaming each in a single task. Fail on a digest or record count mismatch.

    ``payload_bytes`` and ``payload_digest`` (hexadecimal SHA-1) describe the full payload. A revisit has a null
    ``payload``, and ``refers_to`` is the id of the page that stores it.
    """
    manifest = read_manifest(spark, folder)
    read = partial(_read_files, folder=Folder(spark, folder).uri)
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        read, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived rows (page_id, url, html), resolving each revisit to the payload of its original response.

    URLs are returned as they were encoded for the header, and a null ``html`` is returned as an empty string.
    """
    records = materialise(read_archive(spark, folder))
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").select(
        "page_id", "url", "refers_to", "payload_digest"
    )
    key_summary = summarise_keys(revisits, keys := ["refers_to", "payload_digest"])
    payloads = responses.selectExpr("page_id AS refers_to", "payload_digest", "payload")
    resolved = key_summary.spread.join(
        revisits,
        payloads.join(key_summary.table, keys, "left_semi").dropDuplicates(keys),
    )
    page_columns = ("page_id", "url", "string(payload) AS html")
    return responses.selectExpr(*page_columns).union(resolved.selectExpr(*page_columns))


def _range_bounds(
    metadata: DataFrame, total_bytes: int, layout: ArchiveLayout
) -> list[int]:
    """Return the lower bound of every range but the first, from a hash-based sample of ids weighted by record size.

    Spark's built-in range partitioning samples randomly, so file boundaries would differ between runs.
    """
    n_samples = (
        min(ceil(total_bytes / layout.shard_bytes), layout.max_shards)
        * _SAMPLES_PER_SHARD
    )
    if n_samples <= _SAMPLES_PER_SHARD:
        return []
    sample = metadata.where(
        f"pmod(xxhash64(page_id), {1 << 52}) / {1 << 52} < (n_bytes + 1) * {n_samples / total_bytes}D"
    )
    ids = sorted(
        page_id for (page_id,) in sample.select("page_id").dropna().distinct().collect()
    )
    return sorted(
        {
            ids[len(ids) * i // n_samples]
            for i in range(0, n_samples, _SAMPLES_PER_SHARD)
            if i and ids
        }
    )


def _find_revisits(metadata: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Return the records with duplicate payloads, each with the page id and URL of its ``original``."""
    candidates = metadata.where(F.col("n_bytes") >= layout.revisit_bytes).select(
        "page_id", "url", "digest"
    )
    key_summary = summarise_keys(
        candidates, ["digest"], original=F.max(F.struct("page_id", "url"))
    )
    duplicates = key_summary.spread.join(
        candidates.drop("url"), materialise(key_summary.table.where("n_rows > 1"))
    )
    return duplicates.where("NOT page_id <=> original.page_id").select(
        "page_id", "digest", "original"
    )


def _partition_by_range(
    records: DataFrame, revisits: DataFrame, bounds: list[int]
) -> DataFrame:
    """Range-partition and sort the records, marking revisits via a union and window to shuffle payloads only once."""
    combined = records.unionByName(revisits, allowMissingColumns=True)
    with_shard = combined.selectExpr(
        "*", f"{range_bucket_sql('page_id', bounds)} AS shard"
    )
    partitioned = with_shard.repartitionById(len(bounds) + 1, "shard")
    record_window = (
        "PARTITION BY shard, page_id, digest ORDER BY payload IS NOT NULL, url"
    )
    return (
        partitioned.selectExpr(
            *records.columns,
            "shard",
            f"first(original) OVER ({record_window}) AS original",
        )
        .sortWithinPartitions(
            "shard", "page_id", "digest", F.expr("payload IS NOT NULL"), "url"
        )
        .where("payload IS NOT NULL")
    )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    drafts: str,
    layout: ArchiveLayout,
    date: str,
) -> Iterator[pa.RecordBatch]:
    (fs, final_path), (_, staging_path) = _locate(folder), _locate(drafts)
    fs.create_dir(staging_path)
    rows = (
        row for chunk in split_batches(batches, "payload") for row in chunk.to_pylist()
    )
    for file_name, members in groupby(
        _iter_gzip_members(rows, layout, date), key=lambda member: member[0]
    ):
        staging_file = f"{staging_path}/{file_name}.{uuid.uuid4().hex}.open"
        checksum = hashlib.sha256()
        entry = {"file": file_name, "n_records": 0}
        with fs.open_output_stream(
            staging_file, compression=None, buffer_size=CHUNK_BYTES
        ) as stream:
            for _, page_id, member in members:
                stream.write(member)
                checksum.update(member)
                entry.setdefault("first_page_id", page_id)
                entry.update(last_page_id=page_id, n_records=entry["n_records"] + 1)
            entry.update(n_bytes=stream.tell(), sha256=checksum.hexdigest())
        # Every task attempt writes identical bytes, so overwriting another attempt's file is safe.
        fs.move(staging_file, f"{final_path}/{file_name}")
        yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)


def _iter_gzip_members(
    rows: Iterable[dict], layout: ArchiveLayout, date: str
) -> Iterator[tuple[str, int | None, bytes]]:
    """Yield the file name, page id and gzip member for each record."""
    for shard, records in groupby(rows, key=lambda row: row["shard"]):
        file_index, file_size = 0, 0
        for _, duplicates in groupby(
            records, key=lambda row: (row["page_id"], row["digest"], row["url"])
        ):
            for occurrence, row in enumerate(duplicates):
                member = zlib.compress(
                    _record(row, occurrence, date), layout.compression_level, wbits=31
                )
                if file_size and file_size + len(member) > layout.file_bytes:
                    file_index, file_size = file_index + 1, 0
                file_size += len(member)
                yield f"pages-{shard:05d}-{file_index:05d}.warc.gz", row[
                    "page_id"
                ], member


def _record(row: dict, nth: int, date: str) -> bytes:
    payload = row["payload"]
    original = row["original"]
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_headers if original else http_headers + payload
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(row, row["digest"], nth),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(row["url"]),
        "WARC-Payload-Digest": _labelled_digest(payload),
        "WARC-Block-Digest": _labelled_digest(block),
        "Page-ID": row["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, row["digest"], 0),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)


def _record_id(page: dict, digest: bytes, nth: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((page['url'], page['page_id'], digest.hex(), nth))).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else "about:blank"


def _labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path. Hadoop uses ``s3a`` for S3 and does not escape paths."""
    scheme, _, location = uri.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = _locate(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        buffer, n_bytes, n_records = [], 0, 0
        with fs.open_input_stream(
            f"{path}/{entry['file']}", "gzip", CHUNK_BYTES
        ) as stream:
            for headers, block in _parse_records(
                io.BufferedReader(stream, CHUNK_BYTES)
            ):
                buffer.append(
                    _validate_record(headers, block) | {"file": entry["file"]}
                )
                n_records += 1
                if (n_bytes := n_bytes + len(block)) >= _READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, n_bytes = [], 0
        if n_records != entry["n_records"]:
            raise ValueError(
                f"{entry['file']} holds {n_records} records, but the manifest says {entry['n_records']}."
            )
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {version[:40]!r}.")
        headers = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        yield headers, stream.read(int(headers["Content-Length"]))
        stream.read(4)


def _validate_record(headers: dict[str, str], block: bytes) -> dict:
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    is_response = headers["WARC-Type"] == "response"
    digest = headers["WARC-Payload-Digest"]
    if (
        _labelled_digest(block) != headers["WARC-Block-Digest"]
        or is_response
        and _labelled_digest(payload) != digest
    ):
        raise ValueError(
            f"Record {headers['WARC-Record-ID']} does not match its digests."
        )
    ids = {
        "page_id": headers.get("Page-ID"),
        "refers_to": headers.get("Refers-To-Page-ID"),
    }
    return {name: value and int(value) for name, value in ids.items()} | {
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "url": headers["WARC-Target-URI"],
        "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
        "payload_bytes": (
            len(payload)
            if is_response
            else int(http_headers.rpartition(b"Content-Length:")[2])
        ),
        "payload": payload if is_response else None,
    }
