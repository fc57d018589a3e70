"""A Parquet table store with atomic multi-table commits.

Plain Parquet has no transactions, and overwriting a folder while reading it loses the data. Every write therefore
goes to a new folder, and a versioned manifest lists the folders that make up each table::

    <folder>/_manifests/0000000007.json
    <folder>/dim_movie/write_id=<id>/
    <folder>/fact_movie_daily/write_id=<id>/date_id=2025-02-12/

Readers see either the old manifest or the new one, and a job that fails mid-commit leaves only orphan files. A
table missing from the manifest is read from ``<folder>/<name>.parquet`` if that exists and is empty otherwise, so
a folder of plain Parquet tables is already a valid store. Only one writer is supported at a time, and commits
never delete files.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from reelmart.runtime.buckets import read_bucketed, write_bucketed
from reelmart.runtime.files import Folder
from reelmart.runtime.frames import (
    SHUFFLE_PARTITIONS,
    create_empty_df,
    run_concurrently,
    union_all,
)
from reelmart.runtime.settings import session_defaults, use_small_tasks
from reelmart.schema import Table

_MANIFEST_DIR = "_manifests"
_PART_PATH_PATTERN = re.compile(r"\w+/write_id=v\d+-[0-9a-f]{32}(/\w+=[^/]+)?")
# Merges join unions of joins, for which Spark would assume an output partitioning that may not hold at runtime.
_DISABLE_UNION_PARTITIONING_CONF = {"spark.sql.unionOutputPartitioning": "false"}


class ConcurrentWriteError(RuntimeError):
    """Another job committed after this one opened the store. Reopen the store and retry."""


@dataclass(frozen=True)
class Part:
    """A data folder of a table, covering either a single ``day`` partition or any day except ``hidden_days``.

    ``version`` is the commit that wrote it, or 0 for external files. ``buckets`` is 0 if it is not bucketed.
    ``repeats`` flags possible duplicates, which only occur in externally sourced rows.
    """

    path: str
    version: int = 0
    day: str | None = None
    hidden_days: Collection[str] = ()
    buckets: int = 0
    repeats: bool = True


@dataclass(frozen=True)
class Write:
    """A pending write to a table. Subclasses define which existing parts are retained.

    Set ``arranged`` to skip the shuffle when the rows already match the output layout, e.g. one bucket per task.
    """

    table: Table
    rows: DataFrame
    arranged: bool = field(default=False, kw_only=True)
    repeats: bool = field(default=False, kw_only=True)

    def surviving(self, existing_parts: list[Part]) -> list[Part]:
        raise NotImplementedError


class Replace(Write):
    """Overwrite the entire table."""

    def surviving(self, existing_parts: list[Part]) -> list[Part]:
        return []


class Append(Write):
    """Append rows without rewriting existing files."""

    def surviving(self, existing_parts: list[Part]) -> list[Part]:
        return existing_parts


@dataclass(frozen=True)
class ReplaceDays(Write):
    """Remove the existing rows for ``days`` and append the new rows. Partitions left empty are dropped."""

    days: Collection[date]

    def surviving(self, existing_parts: list[Part]) -> list[Part]:
        days = {day.isoformat() for day in self.days}
        return [
            (
                part
                if part.day
                else replace(part, hidden_days=sorted(days.union(part.hidden_days)))
            )
            for part in existing_parts
            if part.day not in days
        ]


@dataclass(frozen=True)
class ReplaceParts(Write):
    """Remove ``parts`` from the table and append the new rows."""

    parts: Collection[Part]

    def surviving(self, existing_parts: list[Part]) -> list[Part]:
        replaced_paths = {part.path for part in self.parts}
        return [part for part in existing_parts if part.path not in replaced_paths]


class TableStore:
    """A snapshot of a folder's tables that advances only on commits made through this instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)
        manifest_name = self.folder.last_name(f"{_MANIFEST_DIR}/*.json")
        manifest = (
            json.loads(self.folder.read_text(f"{_MANIFEST_DIR}/{manifest_name}"))
            if manifest_name
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._parts = {
            name: [Part(**part) for part in parts]
            for name, parts in manifest.get("tables", {}).items()
        }

    def buckets(self, table: Table) -> int:
        """Return the bucket count for new writes to the table, or 0 if it is not bucketed."""
        return self.notes.get("buckets", 0) if table.bucket_column else 0

    def joins_by_bucket(self, table: Table) -> bool:
        """Return whether a non-broadcast join on the table runs with one task per bucket."""
        n_buckets = self.buckets(table)
        if not n_buckets or n_buckets < int(self.spark.conf.get(SHUFFLE_PARTITIONS)):
            return False
        return [part.buckets for part in self.parts(table)] == [n_buckets]

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._parts or bool(self.parts(table))

    def parts(self, table: Table) -> list[Part]:
        """Return the table's parts in the current snapshot."""
        if table.name in self._parts:
            return self._parts[table.name]
        fallback_path = f"{table.name}.parquet"
        return [Part(fallback_path)] if self.folder.exists(fallback_path) else []

    def days_written_since(self, table: Table, version: int) -> list[date]:
        """Return the partition dates written by commits after ``version``."""
        return sorted(
            {
                date.fromisoformat(part.day)
                for part in self.parts(table)
                if part.version > version
            }
        )

    def parts_by_day(self, table: Table) -> dict[str | None, list[Part]]:
        """Group the table's parts by partition date, with unpartitioned parts under None."""
        grouped_parts = defaultdict(list)
        for part in self.parts(table):
            grouped_parts[part.day].append(part)
        return dict(grouped_parts)

    def parts_holding(self, table: Table, days: Collection[date]) -> list[Part]:
        """Return the parts that may contain rows for ``days``."""
        requested_days = set(map(str, days))
        return [
            part
            for part in self.parts(table)
            if part.day in requested_days or requested_days and part.day is None
        ]

    def read(self, table: Table, days: Collection[date] | None = None) -> DataFrame:
        """Read the table, optionally pruned to ``days`` without listing the files of other partitions.

        Bridge table rows must be unique, but external files may contain duplicates. Deduplication runs within
        each bucket or, for unbucketed tables, reuses the shuffle by movie that a join needs anyway.
        """
        df = self.read_verbatim(table, days)
        if table.columns != list(table.key) or not any(
            part.repeats for part in self.parts(table)
        ):
            return df
        return (df if self.buckets(table) else df.repartition(table.key[0])).distinct()

    def read_verbatim(
        self, table: Table, days: Collection[date] | None = None
    ) -> DataFrame:
        """Like ``read``, but without deduplication, for audits and rewrites."""
        if days is None:
            return self.read_parts(table, self.parts(table))
        return self.read_parts(table, self.parts_holding(table, days)).where(
            _build_day_predicate(table, set(map(str, days)))
        )

    def files(self, parts: Iterable[Part]) -> dict[str, int]:
        """Return the size of each data file in the given parts."""
        return {
            file: size
            for part in parts
            for file, size in self.folder.data_files(self._locate(part)).items()
        }

    def snapshot(self) -> TableStore:
        """Return a snapshot that is unaffected by later commits through this instance."""
        return copy(self)

    def read_since(self, snapshot: TableStore, table: Table) -> DataFrame:
        """Read the rows written after ``snapshot``. For an append-only table, these are the new rows."""
        return self.read_parts(
            table,
            [part for part in self.parts(table) if part.version > snapshot.version],
        )

    def commit(self, writes: Iterable[Write], **notes: Any) -> None:
        """Atomically commit the writes (at most one per table) along with the ``notes`` metadata."""
        self._publish(self.write_files(writes), notes)

    def write_files(self, writes: Iterable[Write]) -> dict[str, list[Part]]:
        """Stage a commit's data files without exposing them to readers, and return each table's parts."""
        with use_small_tasks(self.spark), session_defaults(
            self.spark, _DISABLE_UNION_PARTITIONING_CONF
        ):
            return dict(run_concurrently(self.spark, self._write, writes))

    def clone(self, folder: str, tables: Iterable[Table]) -> TableStore:
        """Shallow-clone the given tables into a new store, sharing their data files instead of copying them."""
        clone = TableStore(self.spark, folder)
        if clone.version:
            raise FileExistsError(f"{folder} holds a store already")
        shared_parts = {
            table.name: [
                replace(part, path=self._locate(part), version=0)
                for part in self.parts(table)
            ]
            for table in tables
            if self.has(table)
        }
        clone._publish(shared_parts, self.notes)
        return clone

    def superseded_folders(self) -> list[str]:
        """Return the relative paths of data folders that this snapshot does not reference.

        Older readers and clones may still be using them.
        """
        referenced = {part.path for parts in self._parts.values() for part in parts}
        referenced_parents = {
            path.rpartition("/")[0] for path in referenced if ":/" not in path
        }
        parents = sorted(
            {*filter(str.isidentifier, self.folder.names()), *referenced_parents} - {""}
        )
        candidates = (
            f"{parent}/{name}"
            for parent in parents
            for name in self.folder.names(parent)
        )
        return [
            path
            for path in candidates
            if _PART_PATH_PATTERN.fullmatch(path)
            and path not in referenced | referenced_parents
        ]

    def _locate(self, part: Part) -> str:
        return part.path if ":/" in part.path else f"{self.folder.uri}/{part.path}"

    def read_parts(self, table: Table, parts: list[Part]) -> DataFrame:
        """Read the parts with one scan per layout, preserving partition pruning and bucket alignment."""
        parts_by_layout = defaultdict(list)
        for part in parts:
            parts_by_layout[
                self._root(part), tuple(part.hidden_days), part.buckets
            ].append(part)
        scans = [self._scan_alike(table, group) for group in parts_by_layout.values()]
        return union_all(scans) if scans else create_empty_df(self.spark, table.schema)

    def _root(self, part: Part) -> str:
        return self._locate(part).rsplit("/", 2 if part.day else 1)[0]

    def _scan_alike(self, table: Table, parts: list[Part]) -> DataFrame:
        layout = parts[0]
        paths = [self._locate(part) for part in parts]
        if layout.buckets:
            return read_bucketed(
                self.spark, paths, table.schema, table.bucket_column, layout.buckets
            )
        reader = self.spark.read.schema(table.schema)
        df = (
            reader.option("basePath", self._root(layout)) if layout.day else reader
        ).parquet(*paths)
        if layout.hidden_days:
            df = df.where(f"NOT {_build_day_predicate(table, layout.hidden_days)}")
        return df if df.columns == table.columns else df.selectExpr(*table.columns)

    def _write(self, write: Write) -> tuple[str, list[Part]]:
        table, version = write.table, self.version + 1
        path = self.folder.new_name(f"{table.name}/write_id=v{version}")
        df = write.rows.selectExpr(*table.columns).to(table.schema)
        if n_buckets := self.buckets(table):
            bucketed_df = (
                df if write.arranged else df.repartition(n_buckets, table.bucket_column)
            )
            write_bucketed(
                bucketed_df, f"{self.folder.uri}/{path}", table.bucket_column, n_buckets
            )
            new_parts = [Part(path, version, buckets=n_buckets)]
        elif table.day_column is None:
            df.write.parquet(f"{self.folder.uri}/{path}")
            new_parts = [Part(path, version)]
        else:
            # Rebalancing coalesces a small date partition into one file and splits a large one across tasks.
            partitioned_df = (
                df if write.arranged else df.hint("rebalance", table.day_column)
            )
            partitioned_df.write.partitionBy(table.day_column).parquet(
                f"{self.folder.uri}/{path}"
            )
            partition_dirs = [
                name
                for name in self.folder.names(path)
                if name.startswith(f"{table.day_column}=")
            ]
            new_parts = [
                Part(f"{path}/{name}", version, day=name.partition("=")[2])
                for name in partition_dirs
            ]
        return table.name, write.surviving(self.parts(table)) + [
            replace(part, repeats=write.repeats) for part in new_parts
        ]

    def _publish(
        self, updated_parts: dict[str, list[Part]], notes: dict[str, Any]
    ) -> None:
        version = self.version + 1
        parts = self._parts | updated_parts
        notes = self.notes | notes
        tables = {
            name: [asdict(part) for part in table_parts]
            for name, table_parts in parts.items()
        }
        manifest = json.dumps({"version": version, "notes": notes, "tables": tables})
        try:
            self.folder.publish_text(
                f"{_MANIFEST_DIR}/{version:010d}.json",
                manifest,
                draft_name=f"{_MANIFEST_DIR}/{uuid.uuid4().hex}.draft",
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"version {version} of {self.folder.uri} exists already"
            ) from error
        self.version, self._parts, self.notes = version, parts, notes


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from a single consistent snapshot."""
    return list(map(TableStore(spark, folder).read, tables))


def distinct_days(df: DataFrame, column: str) -> list[date]:
    """Return the sorted distinct dates in ``column``, i.e. the partitions a merge must read and rewrite."""
    return sorted(day for (day,) in df.select(column).distinct().collect())


def _build_day_predicate(table: Table, days: Collection[str]) -> str:
    sql_type = table.schema[table.day_column].dataType.simpleString()
    literals = ", ".join(f"CAST('{day}' AS {sql_type})" for day in sorted(days))
    return f"{table.day_column} IN ({literals})" if days else "false"
