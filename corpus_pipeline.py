"""Turn raw documents into training tokens: filter toxic content, deduplicate, decontaminate and tokenise.

Every stage takes the session, the previous stage's output and the input directory, which contains the labels and
benchmark tables. All stages except the last preserve the document schema.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import (
    bpe,
    decontamination,
    simhash_dedup,
    stages,
    suffix_dedup,
    toxicity,
)
from reelmart.llm.frames import use_small_batches
from reelmart.llm.queries import read_table, toxicity_model
from reelmart.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labels in ``sf_dir``."""
    use_small_batches(spark)
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each SimHash cluster (4-word shingles, Hamming distance of at most 4)."""
    use_small_batches(spark)
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and passages of over 50 words, then recompute ``n_chars``.

    Leaked benchmark items are exempt even when repeated; otherwise the next stage would miss the contaminated documents.
    """
    use_small_batches(spark)
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    deduplicated = suffix_dedup.strip_repeats(
        docs, min_bytes=400, min_words=51, spare=leaks
    )
    return deduplicated.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item."""
    use_small_batches(spark)
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with a SHA-256 hash of the decoded bytes to verify the round trip."""
    use_small_batches(spark)
    return bpe.round_trip(docs, bpe.Tokenizer.from_file()).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS BIGINT) AS n_tokens",
        "token_ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet for the next stage."""
    return stages.run_in_scratch(spark, STAGES, sf_dir)


def run_pipeline(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Checkpoint each stage under ``output`` and report what it retained. A rerun resumes from the last checkpoint."""
    return stages.run_with_checkpoints(
        spark, STAGES, sf_dir, output, side_tables=("labels", "benchmark")
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark as <name>.parquet"
    )
    parser.add_argument(
        "output",
        help="a new folder for the stages' results, or that of a job to resume",
    )
    args = parser.parse_args(argv)
    run_pipeline(spark or build_session(), args.folder, args.output).show(
        truncate=False
    )


if __name__ == "__main__":
    main()
