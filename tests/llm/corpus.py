"""Helpers for building small test corpora. All words, texts and pages are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.runtime.files import Folder
from reelmart.runtime.scratch import new_scratch_folder

_SYLLABLES = "ka lo mi né ru sa ti vo wü ze bar den fil gor hum jas pel quo".split()
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "bytes digest start stop doc count fingerprint score removed shard cell section site page tile row".split()


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    ).coalesce(2)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns whose names collide with the operators' internal ones."""
    return add_conflicting_columns(table(spark, "doc_id long, text string", rows))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of all entries in the application's scratch directory."""
    return set(
        Folder(spark, new_scratch_folder(spark, "unused").rpartition("/")[0]).names()
    )


def generate_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words in the text with generated ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_words(rng, 1)[0]
    return " ".join(words)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``compare.rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
