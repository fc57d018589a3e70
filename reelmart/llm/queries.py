"""Queries that run the corpus operators on a folder of Parquet tables. Most return digests instead of full text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm import (
    bpe,
    chat,
    decontamination,
    fingerprints,
    sharding,
    simhash_dedup,
    suffix_dedup,
    toxicity,
    url_filter,
    warc,
)
from reelmart.llm.hamming import as_hex
from reelmart.runtime.scratch import materialise, new_scratch_folder

# Selects the 20% of documents whose labels are held out to evaluate the toxicity model.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 5 = 0"

# Default (verdict, host, path) rules, used when no rules table is provided.
DEFAULT_URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def repeated_strings(
    spark: SparkSession, folder: str, min_bytes: int = 400
) -> DataFrame:
    """Remove duplicate substrings and return per-document removal statistics and a digest of the remaining text."""
    return _removal_stats(
        suffix_dedup.remove_repeats(read_table(spark, folder, "documents"), min_bytes)
    )


def repeated_strings_and_passages(
    spark: SparkSession, folder: str, min_bytes: int = 400, min_words: int = 51
) -> DataFrame:
    """Extend ``repeated_strings`` with the byte count of duplicate ``min_words``-word passages, removed or not."""
    deduped_df = suffix_dedup.remove_repeats(
        read_table(spark, folder, "documents"), min_bytes, report_words=min_words
    )
    return _removal_stats(
        deduped_df, f"{_span_bytes_sql('passages')} AS n_passage_bytes"
    )


def _removal_stats(deduped_df: DataFrame, *extra_exprs: str) -> DataFrame:
    return deduped_df.selectExpr(
        "doc_id",
        "n_bytes",
        f"{_span_bytes_sql('removed')} AS n_removed",
        "CAST(size(removed) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        *extra_exprs,
    )


def _span_bytes_sql(spans_col: str) -> str:
    return (
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.stop - span.start)"
    )


def near_duplicates(
    spark: SparkSession, folder: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum document ID in its near-duplicate cluster."""
    clusters_df = simhash_dedup.near_duplicates(
        read_table(spark, folder, "documents"), shingle_words, max_distance
    )
    return clusters_df.selectExpr(
        "doc_id", f"{as_hex('fingerprint')} AS fingerprint", "component_id"
    )


def document_fingerprints(
    spark: SparkSession, folder: str, radius: int = 3
) -> DataFrame:
    """Return each document's weighted SimHash fingerprint and its neighbour count within the Hamming radius."""
    fingerprints_df = read_table(spark, folder, "documents").select(
        "doc_id", fingerprints.fingerprint(F.col("text"))
    )
    counts_df = fingerprints.count_neighbours(
        fingerprints_df.toDF("doc_id", "fingerprint"), radius
    )
    return counts_df.selectExpr(
        "doc_id", f"{as_hex('fingerprint')} AS fingerprint", "n_neighbours"
    )


def chat_examples(
    spark: SparkSession, folder: str, ranks_file: str | None = None
) -> DataFrame:
    """Tokenize conversations for fine-tuning, with a loss mask that selects assistant turns and their end markers."""
    tokenizer = bpe.Tokenizer.from_file(ranks_file, special=chat.MARKERS)
    return chat.format_conversations(
        read_table(spark, folder, "conversations"), tokenizer, train_closing=True
    )


def token_round_trip(
    spark: SparkSession, folder: str, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token IDs and the decoded bytes."""
    tokenizer = bpe.Tokenizer.from_file(ranks_file)
    return bpe.round_trip(
        read_table(spark, folder, "documents"), tokenizer, packed=True
    ).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def shard_assignment(
    spark: SparkSession, folder: str, n_shards: int = 8, map_folder: str | None = None
) -> DataFrame:
    """Assign each document a byte-balanced shard and a position (``slot``). Save the slot map to ``map_folder``."""
    checksum_expr = "crc32(coalesce(text, '')) AS text_crc32"
    records_df = materialise(
        sharding.to_shard_records(read_table(spark, folder, "documents"), checksum_expr)
    )
    slot_map = sharding.rebalance(
        records_df, map_folder or new_scratch_folder(spark, "slot-maps"), n_shards
    )
    return sharding.assign_shards(records_df, slot_map).selectExpr(
        *("doc_id", "size", "text_crc32"),
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "CAST(NULL AS INT) AS grown_shard",
        "virtual_slot",
        f"{slot_map.version} AS map_version",
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's labels, excluding the held-out set."""
    train_labels_df = read_table(spark, folder, "labels").where(f"NOT {HELD_OUT}")
    return toxicity.train(read_table(spark, folder, "documents"), train_labels_df)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, its toxic spans and whether its label was held out of training."""
    scored_df = toxicity.score(
        read_table(spark, folder, "documents"), toxicity_model(spark, folder)
    )
    return scored_df.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        "INT(score >= 0.5) AS predicted",
        "spans",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document passage that matches a benchmark item, with its position and similarity."""
    docs_df, benchmark_df = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs_df, benchmark_df).drop("digest")


def archive_round_trip(
    spark: SparkSession, folder: str, archive: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to ``archive`` (scratch space by default) and return the records read back."""
    archive = archive or new_scratch_folder(spark, "warc")
    warc.write_archive(read_table(spark, folder, "pages"), archive)
    records_df = warc.read_archive(spark, archive)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(
    spark: SparkSession, folder: str, rules_folder: str | None = None
) -> DataFrame:
    """Apply URL rules from a Parquet table, or the default rules, to each page. Unmatched URLs are allowed."""
    rules_df = (
        spark.read.parquet(rules_folder)
        if rules_folder
        else url_filter.rule_table(spark, DEFAULT_URL_RULES)
    )
    return url_filter.apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), rules_df
    ).drop("url")
