"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.skew import SaltingPlan, summarise_keys
from reelmart.runtime.scratch import release
from reelmart.runtime.settings import session_defaults

# Content hash used as the join key, so that results do not depend on ids being non-null and unique.
TEXT_DIGEST = "unhex(left(sha2(coalesce(text, ''), 256), 32))"
VALID_TEXT = "make_valid_utf8(coalesce(text, ''))"
TEXT_BYTES = "CAST(coalesce(text, '') AS BINARY)"
# For hot key detection, this many bytes of text count as one narrow row.
_ROW_BYTES = 256
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string and invalid UTF-8 with U+FFFD."""
    return docs.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", f"{VALID_TEXT} AS text")


def key_by_digest(docs: DataFrame) -> DataFrame:
    """Key each row by the ``digest`` of its text, nesting its columns in a ``doc`` struct to avoid name collisions."""
    return docs.selectExpr("struct(*) AS doc", f"{TEXT_DIGEST} AS digest")


def plan_digest_join(docs: DataFrame) -> SaltingPlan:
    """Plan a salted join on ``digest``, weighting rows by byte size, so that duplicate texts do not overload a task."""
    weight = f"1 + coalesce(octet_length(text), 0) div {_ROW_BYTES} AS weight"
    weighted = docs.selectExpr(f"{TEXT_DIGEST} AS digest", weight)
    summary = summarise_keys(
        weighted,
        ["digest"],
        having="copies > 1",
        n_rows=F.sum("weight"),
        copies=F.count("*"),
    )
    release(summary.table)
    return summary.spread


def drop_by_digest(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents whose text digest appears in the ``digest`` column of ``rejected``."""
    return (
        plan_digest_join(docs)
        .join(key_by_digest(docs), rejected.select("digest"), "left_anti")
        .select("doc.*")
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a step's shuffle files once its output is written, not at a later GC.

    A multi-step job then needs only the disk space of its largest step rather than the total of all steps.
    """
    return session_defaults(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 2 MB, unless the session already sets a size.

    Ten thousand texts take tens of megabytes, and an executor and its workers each hold several copies off-heap. The
    setting is not restored, since it must apply whenever a returned DataFrame is evaluated. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(_BATCH_BYTES))


def range_bucket_sql(column: str, bounds: Sequence[int]) -> str:
    """Build SQL that counts the sorted ``bounds`` at or below the column's value by binary search. Null gives 0."""
    if not bounds:
        return "0"
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(bounds).bit_length()))
    )
    probe = f"try_element_at(array({', '.join(f'{bound}L' for bound in bounds)}), below + step)"
    return f"aggregate(array({steps}), 0, (below, step) -> IF({probe} <= {column}, below + step, below))"
