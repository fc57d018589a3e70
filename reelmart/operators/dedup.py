"""Deduplicate rows by key.

Both variants use aggregations rather than windows: partial aggregation runs before the shuffle, so a key with
billions of rows shuffles only one row per task. Spark uses a sort-based aggregate here, which is fastest when the
key column with the highest cardinality comes first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Order, **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, plus any named ``aggregates`` over all of the key's rows."""
    return _one_per_key(F.min_by, rows, key, order_by, aggregates)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Order, **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, plus any named ``aggregates`` over all of the key's rows."""
    return _one_per_key(F.max_by, rows, key, order_by, aggregates)


def _one_per_key(
    agg_func: Callable,
    rows: DataFrame,
    key: Sequence[str],
    order_by: Order,
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = ", ".join(
        f"`{name}`" for name in rows.columns if name not in (*key, *aggregates)
    )
    selected_row = agg_func(
        F.expr(f"struct({value_columns})"), F.struct(*order_by)
    ).alias("_chosen")
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        rows.groupBy(*key)
        .agg(selected_row, *agg_exprs)
        .select(*key, "_chosen.*", *aggregates)
    )
