"""Set-based upserts for any keyed table."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    insert_only: Collection[str] = (),
    use_full_join: bool = False,
) -> DataFrame:
    """Return ``target`` with the new keys of ``source`` inserted and the matching keys updated.

    A match overwrites only the columns present in ``source``, even with nulls. Other columns and those in
    ``insert_only`` keep their existing values. ``source`` must be unique by key; see ``last_per_key``.

    By default, the full ``target`` is joined only to the keys of ``source``, so it is not shuffled as long as Spark
    can broadcast them. ``use_full_join`` runs a single full outer join instead, which suits a target that is
    bucketed by the key or no larger than the source.
    """

    def build_merge_expr(name: str) -> str:
        if name in key:
            return name
        if name not in source.columns:
            return f"old.{name}"
        use_new_value = (
            "old._present IS NULL"
            if name in insert_only
            else "new._present IS NOT NULL"
        )
        return f"IF({use_new_value}, new.{name}, old.{name}) AS {name}"

    old = target.selectExpr("*", "true AS _present")
    new = source.selectExpr("*", "true AS _present").alias("new")
    if use_full_join:
        return (
            old.alias("old")
            .join(new, list(key), "full")
            .selectExpr(*map(build_merge_expr, target.columns))
        )
    source_keys = source.select(*key)
    upserts = new.join(
        old.join(source_keys, list(key), "left_semi").alias("old"), list(key), "left"
    )
    return upserts.selectExpr(*map(build_merge_expr, target.columns)).unionByName(
        target.join(source_keys, list(key), "left_anti")
    )


def absent_rows(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one ``source`` row per key missing from ``target``, for an insert that ignores conflicts."""
    # Use a marker column: Spark would push an anti-join ahead of the deduplication that removes key skew.
    target_keys = target.selectExpr(*key, "true AS _present")
    return (
        source.dropDuplicates(list(key))
        .join(target_keys, list(key), "left")
        .where("_present IS NULL")
        .drop("_present")
    )
