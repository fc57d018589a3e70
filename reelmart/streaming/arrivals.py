"""Streaming sources for landed data: file streams and replays of stored tables in arrival order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.runtime.files import Folder
from reelmart.runtime.frames import (
    SHUFFLE_PARTITIONS,
    repartition_across_cores,
    get_fixed_partition_count,
    union_all,
)
from reelmart.runtime.scratch import new_scratch_folder
from reelmart.runtime.settings import session_defaults
from reelmart.sources.store import TableStore
from reelmart.streaming.sinks import StreamJob

REPLAY_BATCHES = 3


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream files from a folder and its subfolders, reading at most ``max_files`` per micro-batch."""
    rate_limit_options = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    reader = spark.readStream.schema(schema).options(
        mode="FAILFAST", recursiveFileLookup=True, **rate_limit_options
    )
    return reader.format(file_format).load(str(folder))


def replay(
    job_factory: Callable[..., StreamJob],
    *source_dfs: DataFrame,
    batches: int = REPLAY_BATCHES,
) -> TableStore:
    """Replay stored rows through a job, with one stream per table, and return its output store.

    Rows are split by ``landed_at`` range into batches of roughly equal size. The job processes each batch and
    stops, so every batch after the first resumes from the checkpoint, as it would under a scheduler.
    """
    spark = source_dfs[0].sparkSession
    work_dir = Folder(spark, new_scratch_folder(spark, "replay"))
    batch_index_col = _assign_batch_index(
        union_all(df.select("landed_at") for df in source_dfs), batches
    )
    for i, df in enumerate(source_dfs):
        staged = repartition_across_cores(df).withColumn("delivery", batch_index_col)
        staged.write.partitionBy("delivery").parquet(f"{work_dir.uri}/waiting-{i}")
        work_dir.make(f"inbox-{i}")
    job = job_factory(
        *(
            read_file_stream(spark, f"{work_dir.uri}/inbox-{i}", df.schema)
            for i, df in enumerate(source_dfs)
        )
    )
    for batch_index in range(batches):
        for i in range(len(source_dfs)):
            if work_dir.exists(staged := f"waiting-{i}/delivery={batch_index}"):
                work_dir.move(staged, f"inbox-{i}/{batch_index}")
        with session_defaults(
            spark, {SHUFFLE_PARTITIONS: str(get_fixed_partition_count(spark))}
        ):
            query = job.start(f"{work_dir.uri}/output")
        query.awaitTermination()
    return TableStore(spark, f"{work_dir.uri}/output")


def _assign_batch_index(df: DataFrame, batches: int) -> Column:
    arrival_seconds = F.unix_seconds("landed_at")
    quantiles = (
        df.agg(
            F.percentile_approx(
                arrival_seconds, [(i + 1) / batches for i in range(batches)], 100
            )
        ).first()[0]
        or []
    )
    return sum(
        ((arrival_seconds > boundary).cast("int") for boundary in quantiles[:-1]),
        F.lit(0),
    )
