"""Apply runs in any order with the same result as applying them chronologically.

Rows can arrive late, runs can arrive out of order, and a late row can cause a committed run to be rejected. Each load
therefore journals, by day, its input documents and the before-images of the rows it replaced. Together these give the
state of any key before any run. To amend an old run, the keys affected since then are rolled back and later runs are
replayed from their journalled documents. This takes one commit, at a cost proportional to the loads since that run.

Deletes are recorded as timestamped tombstones, so a run that predates a delete cannot reinsert the key. Archived facts
needed by a load are restored to the fact table in the same commit.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import micros_to_datetime, to_utc_date
from reelmart.operators.listing import LISTING_ORDER
from reelmart.operators.merge import upsert
from reelmart.operators.normalise import link_rows, staged_rows
from reelmart.plans.archive import facts_of_days, recall
from reelmart.plans.merges import merge_all, movies_of
from reelmart.runtime.frames import run_concurrently, union_all
from reelmart.runtime.scratch import materialise
from reelmart.schema import (
    BOOLEAN,
    BRIDGES,
    COMPANY,
    DATE,
    DIM_MOVIE,
    FACETS,
    FACT_MOVIE_DAILY,
    INT,
    LOADED_TABLES,
    LONG,
    MOVIE_BODY,
    TEXT,
    TIMESTAMP,
    ForeignKey,
    Table,
    struct_of,
)
from reelmart.sources.store import Append, ReplaceDays, TableStore, Write

_DIMENSIONS = (DIM_MOVIE, *(facet.dimension for facet in FACETS))
# The columns written by loads, across all ten tables.
_COLUMN_TYPES = {
    field.name: field.dataType
    for table in LOADED_TABLES
    for field in table.schema
    if field.name != "continent"
}
_KEY_COLUMNS = [
    *dict.fromkeys(name for table in LOADED_TABLES for name in table.key),
    "table_name",
]
_VALUE_COLUMNS = [
    name for name in _COLUMN_TYPES if name not in (*_KEY_COLUMNS, "inserted_at")
]
# The listing columns are null for documents loaded without a listing.
_DOCUMENT_ORDER = (*LISTING_ORDER, "fetch_id")
_FETCH_COLUMNS = ["run_ts", "fetch_id"]

# A ``batch`` is a group of runs merged together, identified by the timestamp of its earliest run.
LOADED_DOCUMENTS = Table(
    "loaded_documents",
    struct_of(
        struct_of(
            run_ts=TIMESTAMP,
            movie_id=LONG,
            unnumbered=BOOLEAN,
            page=LONG,
            listing_id=LONG,
            pos=INT,
            fetch_id=LONG,
        ),
        MOVIE_BODY,
        batch=TIMESTAMP,
        run_day=DATE,
    ),
    key=("run_ts", "fetch_id"),
    foreign_keys=(ForeignKey("movie_id", DIM_MOVIE),),
    day_column="run_day",
)
# Before-images of the rows that a batch may have modified, across all ten tables.
REPLACED_ROWS = Table(
    "replaced_rows",
    struct_of(batch=TIMESTAMP, table_name=TEXT, **_COLUMN_TYPES, run_day=DATE),
    key=("batch", *_KEY_COLUMNS),
    foreign_keys=tuple(ForeignKey(table.key[0], table) for table in _DIMENSIONS),
    day_column="run_day",
)
DELETED_KEYS = Table(
    "deleted_keys",
    struct_of(table_name=TEXT, item_key=TEXT, deleted_at=TIMESTAMP),
    key=("table_name", "item_key", "deleted_at"),
)
TABLES = (LOADED_DOCUMENTS, REPLACED_ROWS, DELETED_KEYS)


@dataclass(frozen=True)
class ChangeSet:
    """Writes and commit metadata (``notes``) that must be committed atomically."""

    writes: list[Write]
    notes: dict[str, Any]


def apply_runs(
    store: TableStore,
    documents: DataFrame,
    runs: Collection[datetime],
    replacing: Collection[datetime] = (),
) -> ChangeSet:
    """Return the changes that add valid documents to their ``runs``. Runs in ``replacing`` are fully overwritten."""
    if not runs:
        return ChangeSet([], {})
    first_run = min(runs)
    watermark = _get_load_watermark(store)
    days = {run_ts.date() for run_ts in runs} | _get_journal_days_since(
        store, first_run
    )
    journalled_df = store.read(LOADED_DOCUMENTS, days)
    replaced_df = store.read(REPLACED_ROWS, days)
    in_replay_range = F.col("run_ts") >= first_run

    journal_columns = {"movie_id": F.col("id"), "run_day": to_utc_date("run_ts")}
    documents = (
        exclude_deleted(store, documents)
        .withColumns(journal_columns)
        .to(LOADED_DOCUMENTS.schema)
    )
    metadata = {"loaded_through": max(watermark or first_run, *runs).isoformat()}
    earlier = None
    retracted_keys = {}
    merge_targets = {FACT_MOVIE_DAILY: facts_of_days(store, days)}
    if watermark is not None and first_run <= watermark:
        replay_df = journalled_df.where(
            in_replay_range & ~F.col("run_ts").isin(*replacing)
        )
        documents = materialise(
            documents.unionByName(
                replay_df.join(documents, _FETCH_COLUMNS, "left_anti")
            )
        )
        earlier = materialise(
            _get_rows_before_run(store, first_run, journalled_df.where(in_replay_range))
        )
        retracted_key_dfs = run_concurrently(
            store.spark,
            partial(_find_retracted_keys, earlier, documents),
            LOADED_TABLES,
        )
        retracted_keys = dict(zip(LOADED_TABLES, retracted_key_dfs))
        merge_targets = _roll_back_tables(store, earlier, retracted_keys, days)
        if retracted_keys[FACT_MOVIE_DAILY] is not None:
            metadata["digested_version"] = None
    merge_targets[FACT_MOVIE_DAILY], restore_writes = recall(
        store,
        merge_targets[FACT_MOVIE_DAILY],
        days,
        retracted_keys.get(FACT_MOVIE_DAILY),
    )

    batch_columns = {"batch": F.lit(first_run)}
    before_images_df = _read_merge_targets(store, documents, earlier, days).withColumns(
        batch_columns | {"run_day": F.lit(first_run.date())}
    )
    replaced_df = replaced_df.where(F.col("batch") < first_run).unionByName(
        before_images_df
    )
    loaded_df = journalled_df.where(~in_replay_range).unionByName(
        documents.withColumns(batch_columns)
    )
    # Single-day writes need no shuffle by day, and all replaced rows written here belong to the first run's day.
    journal_writes = [
        ReplaceDays(REPLACED_ROWS, replaced_df, days, arranged=True),
        ReplaceDays(LOADED_DOCUMENTS, loaded_df, days, arranged=len(days) == 1),
    ]
    return ChangeSet(
        journal_writes
        + restore_writes
        + merge_all(store, documents, days, _DOCUMENT_ORDER, merge_targets),
        metadata,
    )


def record_deletes(
    store: TableStore,
    keys_by_dimension: Mapping[Table, DataFrame],
    deleted_at: datetime,
) -> ChangeSet:
    """Return the changes that record tombstones for these keys, timestamped no earlier than the latest loaded run."""
    tombstone_ts = F.lit(max(deleted_at, _get_load_watermark(store) or deleted_at))
    tombstones_df = union_all(
        keys_df.selectExpr(
            f"'{table.name}' AS table_name", f"string({table.key[0]}) AS item_key"
        )
        for table, keys_df in keys_by_dimension.items()
    )
    table_names = sorted(
        {
            *store.notes.get("deleted_from", []),
            *(table.name for table in keys_by_dimension),
        }
    )
    return ChangeSet(
        [
            Append(
                DELETED_KEYS,
                tombstones_df.dropna().withColumn("deleted_at", tombstone_ts),
            )
        ],
        {"deleted_from": table_names},
    )


def exclude_deleted(store: TableStore, documents: DataFrame) -> DataFrame:
    """Filter out movies and array entries that were deleted at or after their document's run timestamp."""

    def read_tombstones(table: Table) -> DataFrame:
        key_field = table.schema[table.key[0]]
        tombstones_df = store.read_verbatim(DELETED_KEYS).where(
            F.col("table_name") == table.name
        )
        typed_key = F.col("item_key").try_cast(key_field.dataType).alias(key_field.name)
        return tombstones_df.groupBy(typed_key).agg(F.max("deleted_at").alias("until"))

    tables_with_deletes = store.notes.get("deleted_from", [])
    if DIM_MOVIE.name in tables_with_deletes:
        deleted_keys_df = read_tombstones(DIM_MOVIE).toDF("gone", "until")
        documents = documents.join(
            deleted_keys_df, F.expr("id = gone AND run_ts <= until"), "left_anti"
        )
    for facet in (
        facet for facet in FACETS if facet.dimension.name in tables_with_deletes
    ):
        matched_links_df = link_rows(documents, facet, *_FETCH_COLUMNS).join(
            read_tombstones(facet.dimension), facet.key
        )
        deleted_keys_df = (
            matched_links_df.where("run_ts <= until")
            .groupBy(_FETCH_COLUMNS)
            .agg(F.collect_set(facet.key).alias("gone"))
        )
        remaining_entries = F.expr(
            f"filter({facet.list_field}, entry -> array_contains(gone, entry.{facet.entry_key}) IS NOT TRUE)"
        )
        documents = (
            documents.join(deleted_keys_df, _FETCH_COLUMNS, "left")
            .withColumn(facet.list_field, remaining_entries)
            .drop("gone")
        )
    return documents


def _get_load_watermark(store: TableStore) -> datetime | None:
    return (
        datetime.fromisoformat(store.notes["loaded_through"])
        if "loaded_through" in store.notes
        else None
    )


def _get_journal_days_since(store: TableStore, run_ts: datetime) -> set[date]:
    journal_days = (
        day
        for table in (LOADED_DOCUMENTS, REPLACED_ROWS)
        for day in store.parts_by_day(table)
    )
    return {
        day for day in map(date.fromisoformat, journal_days) if day >= run_ts.date()
    }


def _select_table_rows(
    earlier: DataFrame, table: Table, condition: str = "true"
) -> DataFrame:
    table_df = earlier.where(f"table_name = '{table.name}' AND {condition}")
    return table_df.select(*(name for name in table.columns if name in _COLUMN_TYPES))


def _find_retracted_keys(
    earlier: DataFrame, documents: DataFrame, table: Table
) -> DataFrame | None:
    """Return the keys that the runs previously inserted but no longer contain, or None if there are none."""
    retracted_df = _select_table_rows(earlier, table, "NOT existed").join(
        staged_rows(documents, table), list(table.key), "left_anti"
    )
    return None if retracted_df.isEmpty() else retracted_df.select(*table.key)


def _restore_previous_rows(
    current_df: DataFrame, earlier: DataFrame, table: Table
) -> DataFrame:
    return union_all(
        [
            current_df.join(
                _select_table_rows(earlier, table), list(table.key), "left_anti"
            ),
            _select_table_rows(earlier, table, "existed"),
        ]
    )


def _roll_back_tables(
    store: TableStore,
    earlier: DataFrame,
    retracted_keys: Mapping[Table, DataFrame | None],
    days: Collection[date],
) -> dict[Table, DataFrame]:
    """Return the rolled-back merge targets, preserving continents and the facet entries and links still in the runs."""
    merge_targets = {
        DIM_MOVIE: _restore_previous_rows(store.read(DIM_MOVIE), earlier, DIM_MOVIE),
        FACT_MOVIE_DAILY: _restore_previous_rows(
            facts_of_days(store, days), earlier, FACT_MOVIE_DAILY
        ),
    }
    for table in _DIMENSIONS[1:]:
        merge_targets[table] = upsert(
            store.read(table), _select_table_rows(earlier, table, "existed"), table.key
        )
    for table in (*_DIMENSIONS[1:], *BRIDGES):
        if retracted_keys[table] is not None:
            merge_targets[table] = merge_targets.get(table, store.read(table)).join(
                retracted_keys[table], list(table.key), "left_anti"
            )
    return merge_targets


def _union_tables(
    store: TableStore, get_table_df: Callable[[Table], DataFrame], *extra_columns: str
) -> DataFrame:
    """Union rows from all ten tables into one DataFrame, filling missing columns with nulls."""

    def align_schema(table: Table) -> DataFrame:
        select_exprs = (
            name if name in table.columns else f"NULL AS {name}"
            for name in _COLUMN_TYPES
        )
        return get_table_df(table).selectExpr(
            f"'{table.name}' AS table_name", *select_exprs, *extra_columns
        )

    return reduce(
        lambda acc, df: acc.union(df),
        run_concurrently(store.spark, align_schema, LOADED_TABLES),
    )


def _read_merge_targets(
    store: TableStore,
    documents: DataFrame,
    earlier: DataFrame | None,
    days: Collection[date],
) -> DataFrame:
    """Read the merge target rows for the documents' movies and companies, plus the three small dimensions in full."""
    movies_df = movies_of(documents)

    def read_affected_rows(table: Table) -> DataFrame:
        target_df = (
            facts_of_days(store, days)
            if table is FACT_MOVIE_DAILY
            else store.read_verbatim(table)
        )
        if earlier is not None:
            target_df = _restore_previous_rows(target_df, earlier, table)
        if table is COMPANY.dimension:
            return target_df.join(
                link_rows(documents, COMPANY).select(COMPANY.key).distinct(),
                COMPANY.key,
                "left_semi",
            )
        return (
            target_df.join(movies_df, "movie_id", "left_semi")
            if "movie_id" in table.key
            else target_df
        )

    return _union_tables(store, read_affected_rows)


def _get_rows_before_run(
    store: TableStore, run_ts: datetime, loaded_since_df: DataFrame
) -> DataFrame:
    """Return each key loaded since the run, whether it ``existed`` before the run, and its before-image.

    The before-image comes from the latest earlier run in the same batch, or else the row that the key's first batch replaced.
    """
    batch_start = min(
        run_ts,
        micros_to_datetime(
            loaded_since_df.agg(F.unix_micros(F.min("batch"))).first()[0]
        )
        or run_ts,
    )
    documents, replaced_df = (
        store.read(table, _get_journal_days_since(store, batch_start)).where(
            F.col("batch") >= batch_start
        )
        for table in (LOADED_DOCUMENTS, REPLACED_ROWS)
    )

    def stage_with_precedence(table: Table) -> DataFrame:
        # Within a run, precedence goes to a movie's last document but to a facet entry's first occurrence.
        age_expr, entry_pos_expr = (
            ("-fetch_id", "0") if "movie_id" in table.key else ("0L", "entry_pos")
        )
        precedence_fields = f"-unix_micros(run_ts), {age_expr} AS age, {', '.join(_DOCUMENT_ORDER)}, {entry_pos_expr} AS entry_pos"
        staged_df = staged_rows(documents, table, "batch", "run_ts", *_DOCUMENT_ORDER)
        return staged_df.selectExpr(
            "*",
            "run_ts AS inserted_at",
            "run_ts AS updated_at",
            f"struct({precedence_fields}) AS precedence",
        )

    versions_df = union_all(
        [
            _union_tables(
                store, stage_with_precedence, "batch", "run_ts", "precedence"
            ),
            replaced_df,
        ]
    )
    value_struct = F.struct(*_VALUE_COLUMNS)
    before_image_batch = F.when(F.isnull("run_ts"), F.col("batch"))
    return (
        versions_df.groupBy(*_KEY_COLUMNS)
        .agg(
            F.min_by(
                value_struct, F.when(F.col("run_ts") < run_ts, F.col("precedence"))
            ).alias("loaded"),
            F.min_by(
                F.struct("inserted_at", value_struct.alias("row")), before_image_batch
            ).alias("stored"),
            (F.min(before_image_batch) == F.min("batch")).alias("was_stored"),
            F.min("run_ts").alias("first_run"),
            F.max("run_ts").alias("last_run"),
        )
        .where(F.col("last_run") >= run_ts)
        .withColumn(
            "before", F.expr("coalesce(loaded, IF(was_stored, stored.row, NULL))")
        )
        .withColumn(
            "inserted_at", F.expr("IF(was_stored, stored.inserted_at, first_run)")
        )
        .selectExpr(
            *_KEY_COLUMNS, "before IS NOT NULL AS existed", "before.*", "inserted_at"
        )
    )
