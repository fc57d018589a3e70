"""Top-N, row numbering and median operators that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.runtime.scratch import materialise

Order = Sequence[Column | str]


def with_position(small_df: DataFrame, order_by: Order) -> DataFrame:
    """Prepend a 1-based ``position`` column to a small DataFrame, such as a chart or a calendar."""
    return small_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def top(rows: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top ``n``."""
    return with_position(rows.orderBy(*order_by).limit(n), order_by)


def top_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``position``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark limits groups before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn("position", position).where(F.col("position") <= n)


def with_overall_position(rows: DataFrame, order_by: Order) -> DataFrame:
    """Add ``overall_position``, a 1-based global row number in the total order ``order_by``, for input of any size.

    Rows are range-partitioned and numbered within each partition; only the partition sizes go to a single task.
    """
    partitioned = materialise(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _serial",
        )
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("size"), F.max("_serial").alias("last_serial"))
        .selectExpr(
            "_range", "sum(size) OVER (ORDER BY _range) - last_serial AS _offset"
        )
    )
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    with_offsets = partitioned.join(F.broadcast(offsets), "_range")
    return with_offsets.selectExpr(
        *rows.columns, "_serial + _offset AS overall_position"
    )


def exact_median(
    rows: DataFrame, group_by: Sequence[str], value_column: str, tie_breaker: str
) -> DataFrame:
    """Compute each group's ``median`` of a non-null ``value_column``, averaging the middle two for even counts.

    Spark's built-in ``median`` holds all of a group's values in one task's memory. Here a global sort distributes
    each group over as many tasks as it needs, even when values tie, and the middle rows are looked up by position.
    """
    order_by = [*group_by, value_column, tie_breaker]
    ranked = with_overall_position(rows.select(*order_by), order_by)
    midpoints = (
        ranked.groupBy(*group_by)
        .agg(F.expr("min(overall_position) + max(overall_position) AS ends"))
        .selectExpr("explode(array(ends DIV 2, (ends + 1) DIV 2)) AS overall_position")
    )
    return (
        ranked.join(midpoints, "overall_position", "left_semi")
        .groupBy(*group_by)
        .agg(F.avg(value_column).alias("median"))
    )
