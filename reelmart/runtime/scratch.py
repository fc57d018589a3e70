"""Scratch space in the cluster's shared checkpoint folder.

Intermediate results are written there rather than cached, so they survive executor loss. Writing them also gives
Spark the size statistics it uses to decide whether to broadcast them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from reelmart.runtime.files import Folder
from reelmart.runtime.settings import use_small_tasks

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# This process's scratch root under each shared checkpoint folder.
_scratch_roots: dict[str, Folder] = {}
# The location of each materialised DataFrame, as (scratch root, subfolder name).
_materialised_locations: WeakKeyDictionary[DataFrame, tuple[Folder, str]] = (
    WeakKeyDictionary()
)
# Locations to delete when this thread's innermost ``working_tables`` block exits.
_scoped_locations: ContextVar[list[tuple[Folder, str]]] = ContextVar("working")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It must be configured except in local mode, which uses a temp folder."""
    sc = spark.sparkContext
    configured_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_folder:
        return configured_folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return f"file://{_get_local_temp_folder().name}"


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="reelmart-", ignore_cleanup_errors=True)


def _get_scratch_root(spark: SparkSession) -> Folder:
    checkpoint_folder = get_checkpoint_folder(spark)
    if checkpoint_folder not in _scratch_roots:
        _scratch_roots[checkpoint_folder] = Folder(
            spark, Folder(spark, checkpoint_folder).make_temporary("reelmart")
        )
    return _scratch_roots[checkpoint_folder]


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch location that is deleted on application exit."""
    return f"{_get_scratch_root(spark).uri}/{prefix}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back, computing it once and truncating its lineage."""
    return _write_intermediate(rows, _scoped_locations.get([]))


def materialise_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Materialise a short report over large tables in small tasks, rather than with its consumer's task sizes."""
    with use_small_tasks(rows.sparkSession):
        return materialise(rows)


@contextmanager
def working_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete everything this thread materialises inside the block on exit, even if the block fails.

    Yields a variant of ``materialise`` for results that must outlive the block. The enclosing block, if any, owns them.
    """
    materialise_result = partial(_write_intermediate, steps=_scoped_locations.get([]))
    steps = []
    token = _scoped_locations.set(steps)
    try:
        yield materialise_result
    finally:
        _scoped_locations.reset(token)
        for folder, name in steps:
            folder.remove_own(name)


def _write_intermediate(rows: DataFrame, steps: list[tuple[Folder, str]]) -> DataFrame:
    spark = rows.sparkSession
    folder = _get_scratch_root(spark)
    name = folder.new_name("step")
    steps.append((folder, name))
    rows.write.parquet(f"{folder.uri}/{name}")
    materialised_df = spark.read.schema(rows.schema).parquet(f"{folder.uri}/{name}")
    _materialised_locations[materialised_df] = folder, name
    return materialised_df


def release(*dfs: DataFrame) -> None:
    """Delete the files behind materialised DataFrames, which must not be read again. Other DataFrames are ignored."""
    for folder, name in filter(
        None, (_materialised_locations.pop(df, None) for df in dfs)
    ):
        folder.remove_own(name)


def materialise_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise a DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    materialised_df = materialise(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialised_df, observation.get


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialise a DataFrame for the duration of a block, so that long-running jobs do not accumulate files."""
    with _get_scratch_root(spark).borrowed_location("batch") as folder:
        rows.write.parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)
