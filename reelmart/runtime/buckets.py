"""Read and write bucketed Parquet folders, which Spark can join and group on the bucket column without a shuffle.

Spark only supports bucketing for catalog tables, so each folder is registered as a uniquely named external table
just long enough to write it or to plan a read. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.runtime.settings import session_defaults

# Without this, Spark looks for streaming sink metadata under a glob path and logs a stack trace when it finds none.
_IGNORE_SINK_METADATA_CONF = {
    "spark.sql.streaming.fileStreamSink.ignoreMetadata": "true"
}


def write_bucketed(
    df: DataFrame, folder: str, bucket_column: str, n_buckets: int
) -> None:
    """Write bucketed Parquet to a new folder. Each task writes one file per bucket it has rows for."""
    with _temporary_table_name(df.sparkSession) as table_name:
        df.write.bucketBy(n_buckets, bucket_column).sortBy(bucket_column).saveAsTable(
            table_name, format="parquet", path=folder
        )


def read_bucketed(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    bucket_column: str,
    n_buckets: int,
) -> DataFrame:
    """Read sibling folders in a single scan. All must have been written with the given bucket spec."""
    parent = folders[0].rpartition("/")[0]
    folder_names = [folder.rpartition("/")[2] for folder in folders]
    with _temporary_table_name(spark) as table_name, session_defaults(
        spark, _IGNORE_SINK_METADATA_CONF
    ):
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
                CLUSTERED BY ({bucket_column}) INTO {n_buckets} BUCKETS LOCATION :pattern""",
            args={"pattern": f"{parent}/{{{','.join(folder_names)}}}"},
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"reelmart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
