"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Defaults only: values from ``spark-submit`` or the cluster configuration take precedence.
_DEFAULTS = {
    "spark.app.name": "reelmart",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of each column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles more stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with ``settings`` overriding the defaults."""
    conf = SparkConf().setAll(list((settings or {}).items()))
    for key, value in _DEFAULTS.items():
        conf.setIfMissing(key, value)
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()
