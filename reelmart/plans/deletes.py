"""Dimension deletes that enforce foreign keys: they cascade to bridges and facts, but referenced dates are kept."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.plans import journal
from reelmart.runtime.frames import run_concurrently, union_all
from reelmart.runtime.scratch import materialise
from reelmart.runtime.settings import use_small_tasks
from reelmart.schema import (
    DIM_DATE,
    FACT_ARCHIVE,
    FACT_DIGEST,
    FACT_MOVIE_DAILY,
    WAREHOUSE_TABLES,
    Table,
)
from reelmart.sources.store import (
    Replace,
    ReplaceParts,
    TableStore,
    Write,
    distinct_days,
)


def cascade_delete(
    store: TableStore,
    keys_to_delete: Mapping[Table, DataFrame],
    deleted_at: datetime | None = None,
) -> None:
    """Delete dimension keys and all bridge and fact rows that reference them, in one commit.

    ``keys_to_delete`` maps each dimension to a DataFrame with its key column. Null, unknown and duplicate keys are allowed.
    Only a run that starts after ``deleted_at`` (default: now) can reinsert a key. Afterwards, no active file contains a
    deleted row; ``compaction.vacuum`` handles the superseded files.
    """
    tables = (*WAREHOUSE_TABLES, FACT_DIGEST, FACT_ARCHIVE, *journal.TABLES)
    foreign_keys = [
        (table, fk)
        for table in tables
        for fk in table.foreign_keys
        if fk.parent in keys_to_delete
    ]
    for table, fk in foreign_keys:
        if not fk.cascade:
            raise ValueError(
                f"deletes from {fk.parent.name} do not cascade to {table.name}; use prune_calendar"
            )

    distinct_key_dfs = [
        df.select(*table.key).distinct() for table, df in keys_to_delete.items()
    ]
    with use_small_tasks(store.spark):
        keys_by_dimension = dict(
            zip(
                keys_to_delete,
                run_concurrently(store.spark, materialise, distinct_key_dfs),
            )
        )
    key_dfs_by_table = {table: [keys_by_dimension[table]] for table in keys_to_delete}
    for table, fk in foreign_keys:
        key_dfs_by_table.setdefault(table, []).append(keys_by_dimension[fk.parent])
    existing_tables = filter(store.has, key_dfs_by_table)
    writes = run_concurrently(
        store.spark,
        lambda table: _plan_delete(store, table, key_dfs_by_table[table]),
        existing_tables,
    )
    tombstones = journal.record_deletes(
        store, keys_by_dimension, deleted_at or datetime.now(UTC)
    )
    store.commit(writes + tombstones.writes, **tombstones.notes)


def prune_calendar(store: TableStore, dates_df: DataFrame) -> DataFrame:
    """Delete the requested calendar dates that no fact references. Return date_id, n_facts and deleted for each."""
    calendar_df = store.read(DIM_DATE)
    facts_df = store.read(FACT_MOVIE_DAILY).union(store.read(FACT_ARCHIVE))
    fact_counts_df = facts_df.groupBy("date_id").agg(F.count("*").alias("n_facts"))
    result_df = materialise(
        calendar_df.join(dates_df, "date_id", "left_semi")
        .join(fact_counts_df, "date_id", "left")
        .selectExpr(
            "date_id", "coalesce(n_facts, 0) AS n_facts", "n_facts IS NULL AS deleted"
        )
    )
    store.commit(
        [
            Replace(
                DIM_DATE,
                calendar_df.join(result_df.where("deleted"), "date_id", "left_anti"),
            )
        ]
    )
    return result_df


def _plan_delete(store: TableStore, table: Table, key_dfs: list[DataFrame]) -> Write:
    """Plan a rewrite that drops rows matching any of ``key_dfs``. Day-partitioned tables rewrite only affected folders."""
    parts = store.parts(table)
    if table.day_column:
        matched_df = union_all(
            store.read(table).join(keys_df, keys_df.columns, "left_semi")
            for keys_df in key_dfs
        )
        parts = store.parts_holding(table, distinct_days(matched_df, table.day_column))
        parts += [
            part
            for part in store.parts(table)
            if part.hidden_days and part not in parts
        ]
    remaining_df = store.read_parts(table, parts)
    for keys_df in key_dfs:
        remaining_df = remaining_df.join(keys_df, keys_df.columns, "left_anti")
    return ReplaceParts(
        table, remaining_df, parts, repeats=any(part.repeats for part in parts)
    )
