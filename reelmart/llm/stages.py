"""Run a pipeline of corpus stages, writing each stage's output to Parquet before the next stage reads it.

A stage is a (name, function) pair. The function takes the session, the previous stage's output and the input folder.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.llm.frames import eager_shuffle_cleanup
from reelmart.llm.queries import read_table
from reelmart.runtime.files import Folder
from reelmart.runtime.frames import create_report_df
from reelmart.runtime.scratch import release, working_tables

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_REPORT_SCHEMA = "position int, stage string, n_rows long, text_bytes long, reused boolean, location string"


def run_in_scratch(
    spark: SparkSession, stages: Sequence[Stage], folder: str
) -> DataFrame:
    """Run the stages and return the final output. Each intermediate result is released once the next is written."""
    docs_df = read_table(spark, folder, "documents")
    for _, stage_fn in stages:
        with eager_shuffle_cleanup(spark), working_tables() as retain:
            previous_df, docs_df = docs_df, retain(stage_fn(spark, docs_df, folder))
        release(previous_df)
    return docs_df


def run_with_checkpoints(
    spark: SparkSession,
    stages: Sequence[Stage],
    folder: str,
    output_folder: str,
    side_tables: Sequence[str] = (),
) -> DataFrame:
    """Checkpoint each stage's output under ``output_folder``, skipping stages completed by a previous run.

    Returns each stage's output row count, text bytes (null if there is no text), ``reused`` flag and ``location``.
    A stage is complete only once its manifest is committed, so partial output is never read.
    Raises ValueError if a checkpoint was built from different document or ``side_tables`` files, or different upstream
    stages. Stages are identified by name only, so rename a stage when its code or configuration changes.
    """
    checkpoints = Folder(spark, output_folder)
    report_rows = []
    docs_df = read_table(spark, folder, "documents")
    input_digests = {
        name: _files_digest(read_table(spark, folder, name))
        for name in ("documents", *side_tables)
    }
    for position, (name, stage_fn) in enumerate(stages, 1):
        stage_id = f"{position}-{name}"
        lineage = {
            "inputs": input_digests,
            "stages": [stage_name for stage_name, _ in stages[:position]],
        }
        if not (reused := checkpoints.exists(f"{stage_id}.json")):
            attempt_name = checkpoints.new_name(stage_id)
            with eager_shuffle_cleanup(spark), working_tables():
                metrics = _write(
                    stage_fn(spark, docs_df, folder),
                    f"{checkpoints.uri}/{attempt_name}",
                )
            manifest = {"origin": lineage, "folder": attempt_name, "sizes": metrics}
            checkpoints.publish_text(
                f"{stage_id}.json", json.dumps(manifest), f"_{attempt_name}.draft"
            )
        manifest = json.loads(checkpoints.read_text(f"{stage_id}.json"))
        if manifest["origin"] != lineage:
            raise ValueError(
                f"{checkpoints.uri} holds a stage {stage_id} made from other input. Name a new folder."
            )
        location = f"{checkpoints.uri}/{manifest['folder']}"
        docs_df = spark.read.parquet(location)
        report_rows.append(
            {
                "position": position,
                "stage": name,
                **manifest["sizes"],
                "reused": reused,
                "location": location,
            }
        )
    return create_report_df(spark, report_rows, StructType.fromDDL(_REPORT_SCHEMA))


def _files_digest(df: DataFrame) -> int | None:
    """Hash the names, sizes and modification times of the table's data files without reading any data columns."""
    files_df = df.selectExpr(
        "_metadata.file_name", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return files_df.distinct().agg(F.bit_xor(F.xxhash64(*files_df.columns))).first()[0]


def _write(df: DataFrame, location: str) -> dict[str, int | None]:
    observation = Observation()
    text_col = F.col("text") if "text" in df.columns else F.lit(None).cast("string")
    metric_exprs = F.count("*").alias("n_rows"), F.sum(F.octet_length(text_col)).alias(
        "text_bytes"
    )
    df.observe(observation, *metric_exprs).write.parquet(location)
    return observation.get
