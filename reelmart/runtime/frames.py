"""Helpers for creating, combining and executing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")


def create_report_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a job's report rows. Timestamps must be timezone-aware."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_rows(
    label_column: str, **dfs_by_metric: Mapping[str, DataFrame]
) -> DataFrame:
    """Count named DataFrames in one aggregation, giving a row per name in ``label_column`` and a column per keyword."""
    tagged_dfs = [
        df.selectExpr(f"'{name}' AS {label_column}", f"'{metric}' AS counted_as")
        for metric, dfs in dfs_by_metric.items()
        for name, df in dfs.items()
    ]
    labels = F.lit(sorted({name for dfs in dfs_by_metric.values() for name in dfs}))
    all_labels_df = tagged_dfs[0].sparkSession.tvf.explode(labels).toDF(label_column)
    count_exprs = [
        F.expr(f"count_if(counted_as = '{metric}') AS {metric}")
        for metric in dfs_by_metric
    ]
    return (
        union_all([*tagged_dfs, all_labels_df]).groupBy(label_column).agg(*count_exprs)
    )


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use where AQE does not apply: the configured value, or else one per core."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition input that has fewer files than cores. Use before work that costs far more than the shuffle.

    A compressed text file or a single Parquet row group is read by one task. Input with enough files is unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 0 < len(df.inputFiles()) < n_cores else df


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item concurrently, so that small Spark jobs can use cores left idle by large ones."""
    items = list(items)
    if len(items) < 2:
        return list(map(action, items))
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
