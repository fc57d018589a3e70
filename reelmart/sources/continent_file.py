"""Read and write the CSV lookup file that maps country codes to continents.

The file is read as text rather than with Spark's CSV source, because the last row for a country code takes
precedence and blank lines must be counted. Multiline fields are not supported.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.text import normalise_code, strip
from reelmart.runtime.files import Folder

_CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file, or a folder of files concatenated in name order, and parse it with ``parse_lookup``."""
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"continent file not found: {path}")
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    return parse_lookup(
        spark.read.text(str(path)).select(
            sort_key.alias("line_no"), F.col("value").alias("line")
        )
    )


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write a landed (line_no, line) table as text files that ``read_lookup`` can read."""
    lines.orderBy("line_no").select("line").write.text(folder)


def parse_lookup(lines: DataFrame) -> DataFrame:
    """One row per line after the header: line_no, iso_3166_1, continent and ``valid``.

    Columns are found by their exact header name. Missing fields are empty and surplus ones are ignored. Both
    fields are stripped and the code is upper-cased; a row is valid if neither is then empty.
    """
    header = lines.orderBy("line_no").first()
    column_names = next(csv.reader([header.line])) if header else []
    index_by_name = {name: i for i, name in enumerate(column_names)}
    fields = F.from_csv(
        "line",
        ", ".join(f"c{i} string" for i in range(len(column_names) or 1)),
        _CSV_OPTIONS,
    )

    def get_field(name: str) -> Column:
        return fields[f"c{index_by_name[name]}"] if name in index_by_name else F.lit("")

    return (
        lines.where(F.col("line_no") > lines.select(F.min("line_no")).scalar())
        .select(
            "line_no",
            normalise_code(get_field("iso_3166_1")).alias("iso_3166_1"),
            strip(get_field("continent")).alias("continent"),
        )
        .withColumn("valid", F.expr("iso_3166_1 != '' AND continent != ''"))
    )
