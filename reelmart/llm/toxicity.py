"""Toxic span tagging with a conditional random field (CRF), and document scoring from the tag marginals.

The tagger is trained on span-annotated texts. When only document-level labels are available, ``train`` derives the
spans by weak supervision: a *cue* is a word, prefix or suffix that is far more frequent in toxic documents, and words
in a toxic document that match a cue are labelled toxic. A logistic regression then maps the total, density and
maximum of a document's marginals to its score.

Training uses a bounded sample of the labelled documents. Scoring reads every word of every text and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm import crf
from reelmart.llm.arrays import (
    changes,
    split_batches,
    find_equal_runs,
    list_array,
    mix64,
    lengths_to_offsets,
)
from reelmart.llm.frames import select_texts
from reelmart.llm.words import Words
from reelmart.runtime.frames import repartition_across_cores
from reelmart.runtime.scratch import materialise, working_tables

_SPANS_TYPE = "array<struct<start: long, stop: long>>"
_PREFIX_LETTERS, _SUFFIX_LETTERS = (3, 4, 5), 4
_SNIPPET_WORDS = 32

# Minimum toxic document count, toxic-to-clean frequency ratio and G statistic for a feature to be a cue.
_CUE_DOCUMENTS = 3
_CUE_RATIO = 10
_CUE_EVIDENCE = 25
# Cap the occurrences counted per document so that a single repetitive text cannot create a cue.
_MAX_COUNTED_USES = 4
_MAX_CUES = 1_000_000


class ToxicityModel:
    """A trained tagger and the logistic regression coefficients that map its marginals to a document score."""

    def __init__(self, tagger: crf.Tagger, coefficients: np.ndarray):
        self.tagger = tagger
        self.coefficients = coefficients

    def assess(self, texts: Sequence[str]) -> pa.StructArray:
        """Return each text's ``score`` and the code point ``spans`` of words with a toxicity probability >= 0.5."""
        words = Words(texts)
        marginals = _marginals(self.tagger, words)
        scores = _sigmoid(
            (_document_features(words, marginals) * self.coefficients).sum(axis=1)
        )

        toxic_idx = np.flatnonzero(marginals >= 0.5)
        run_starts, lengths = find_equal_runs(
            toxic_idx - np.arange(len(toxic_idx)), words.owners[toxic_idx]
        )
        first = toxic_idx[run_starts]
        last = toxic_idx[run_starts + lengths - 1]
        offsets = words.offsets
        spans = _span_lists(
            words.owners[first],
            len(texts),
            offsets[first],
            offsets[last] + words.lengths[last],
        )
        return pa.StructArray.from_arrays([pa.array(scores), spans], ["score", "spans"])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` from 0 to 1 and toxic ``spans`` (start, stop), based only on its text.

    Null, empty and wordless texts get no spans and the baseline score. Texts may be of any length.
    Identical texts get the same score, and IDs may be null or duplicated.
    """
    return docs.select("doc_id", _prediction_column(model).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, preserving all columns."""
    return docs.where(_prediction_column(model)["score"] < threshold)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_words: int = 400_000,
) -> ToxicityModel:
    """Train a model on ``labels`` (doc_id, toxic as 0 or 1), sampling at most ``max_documents``, half from each class.

    The tagger is fitted to at most ``max_words`` words from the sample. Labels with a null field or no matching
    document are ignored, and a document with conflicting labels is treated as toxic. Exact and near duplicates count
    once. Without toxic examples, every text scores below 0.5.
    """
    with working_tables():
        sample = _drop_near_duplicates(
            _sample_labelled_docs(docs, labels, max_documents)
        )
        annotated = sample.mapInArrow(
            partial(_mark_cues, cues=_select_cues(sample)),
            f"text string, spans {_SPANS_TYPE}",
        )
        # Materialise first: two Python steps in one task would double the workers, which live as long as the executor.
        tagger = train_tagger(materialise(annotated), max_words)
        return ToxicityModel(tagger, _calibrate(tagger, sample))


def train_tagger(annotated: DataFrame, max_words: int = 400_000) -> crf.Tagger:
    """Fit the tagger to ``text`` with ``spans`` (start, stop) in code points. Words starting in a span are toxic.

    Uses at most ``max_words`` words, in snippets sampled by hash. Snippets with a toxic word are oversampled 2x.
    """
    texts = annotated.where("text IS NOT NULL").selectExpr(
        "text", f"CAST(array_compact(spans) AS {_SPANS_TYPE}) AS spans"
    )
    snippets = texts.mapInArrow(_extract_snippets, "text string, tags array<boolean>")
    priority = F.expr(
        "shiftrightunsigned(xxhash64(text, tags), IF(array_contains(tags, true), 2, 1))"
    )
    sample = snippets.orderBy(priority).limit(max_words // _SNIPPET_WORDS).toArrow()
    words = Words(sample["text"].to_pylist())
    tags = sample["tags"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return crf.fit(_features(words), tags, ~changes(words.owners))


def _prediction_column(model: ToxicityModel) -> Column:
    def assess(texts: pa.Array) -> pa.Array:
        chunks = split_batches(pa.table({"text": texts}).to_batches(), "text")
        return pa.concat_arrays(
            [
                model.assess([]),
                *(model.assess(chunk["text"].to_pylist()) for chunk in chunks),
            ]
        )

    return F.arrow_udf(assess, f"score double, spans {_SPANS_TYPE}")(
        F.make_valid_utf8(F.coalesce("text", F.lit("")))
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return a stratified sample of distinct (``text``, ``toxic``) rows; ``weight`` is the inverse sampling rate."""
    valid_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    valid_labels = materialise(
        valid_labels.groupBy("doc_id").agg(
            F.expr("max(CAST(toxic AS BOOLEAN)) AS toxic")
        )
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    max_per_class = max_documents // 2
    clean, toxic = (
        valid_labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        .withColumn(
            "weight", F.lit(max(1.0, class_counts.get(label, 0) / max_per_class))
        )
        for label in (False, True)
    )
    return (
        select_texts(docs)
        .join(F.broadcast(clean.union(toxic)), "doc_id")
        .drop("doc_id")
        .distinct()
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Keep a text only if it has the lowest key for each of its three MinHash values.

    The broadcast tables are bounded by the sample size.
    """

    def compute_minhashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            words = Words(chunk["text"].to_pylist())
            positions, hashes = words.ngrams(5)
            doc_starts, _ = find_equal_runs(words.owners[positions])
            for seed in range(3):
                minhashes = np.minimum.reduceat(mix64(hashes + seed), doc_starts).view(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "key": chunk["key"].take(words.owners[positions[doc_starts]]),
                        "least": minhashes,
                    }
                )

    keyed = repartition_across_cores(
        materialise(sample.withColumn("key", F.xxhash64("text")))
    )
    signatures = materialise(
        keyed.select("key", "text").mapInArrow(
            compute_minhashes, "key long, least long"
        )
    )
    min_keys = signatures.groupBy("least").agg(F.min("key").alias("first"))
    duplicates = signatures.join(F.broadcast(min_keys), "least").where("key != first")
    return repartition_across_cores(
        materialise(keyed.join(F.broadcast(duplicates), "key", "left_anti").drop("key"))
    )


def _select_cues(sample: DataFrame) -> np.ndarray:
    class_counts = dict(sample.groupBy("toxic").count().collect())
    toxic_prior = (class_counts.get(True, 0) + 0.5) / (sum(class_counts.values()) + 1)
    feature_counts = sample.mapInArrow(
        _count_uses, "feature long, toxic boolean, documents long, uses long"
    )
    totals = feature_counts.groupBy("feature").agg(
        F.expr("sum(IF(toxic, documents, 0)) AS documents"),
        F.expr("sum(IF(toxic, uses, 0)) AS in_toxic"),
        F.expr("sum(IF(toxic, 0, uses)) + 0.5D AS in_clean"),
    )
    toxic_rate = F.col("in_toxic") / toxic_prior
    clean_rate = F.col("in_clean") / (1 - toxic_prior)
    total = F.col("in_toxic") + F.col("in_clean")
    g_stat = 2 * (
        F.col("in_toxic") * F.ln(toxic_rate / total)
        + F.col("in_clean") * F.ln(clean_rate / total)
    )
    is_candidate = (F.col("documents") >= _CUE_DOCUMENTS) & (
        toxic_rate >= _CUE_RATIO * clean_rate
    )
    cues = (
        totals.where(is_candidate & (g_stat >= _CUE_EVIDENCE))
        .orderBy(g_stat.desc(), "feature")
        .limit(_MAX_CUES)
    )
    return cues.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)


def _count_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text"):
        words = Words(chunk["text"].to_pylist())
        toxic = chunk["toxic"].take(words.owners)
        for features in _lexical_features(words):
            occurrences = pa.table(
                {
                    "feature": features.view(np.int64),
                    "toxic": toxic,
                    "document": words.owners,
                }
            )
            per_doc = occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            per_doc = per_doc.append_column(
                "uses",
                pa.array(
                    np.minimum(per_doc["count_all"].to_numpy(), _MAX_COUNTED_USES)
                ),
            )
            by_feature = per_doc.group_by(["feature", "toxic"], use_threads=False)
            totals = by_feature.aggregate([("uses", "count"), ("uses", "sum")])
            yield from totals.rename_columns(
                {"uses_count": "documents", "uses_sum": "uses"}
            ).to_batches()


def _mark_cues(
    batches: Iterator[pa.RecordBatch], cues: np.ndarray
) -> Iterator[pa.RecordBatch]:
    sorted_cues = np.sort(np.append(cues, np.iinfo(np.uint64).max).astype(np.uint64))
    for chunk in split_batches(batches, "text"):
        words = Words(chunk["text"].to_pylist())
        candidate_idx = np.flatnonzero(
            chunk["toxic"].to_numpy(zero_copy_only=False)[words.owners]
        )
        features = _lexical_features(words)[:, candidate_idx]
        toxic_idx = candidate_idx[
            (sorted_cues[np.searchsorted(sorted_cues, features)] == features).any(
                axis=0
            )
        ]
        starts = words.offsets[toxic_idx]
        spans = _span_lists(
            words.owners[toxic_idx],
            len(chunk),
            starts,
            starts + words.lengths[toxic_idx],
        )
        yield pa.record_batch({"text": chunk["text"], "spans": spans})


def _extract_snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, "text"):
        texts = chunk["text"].to_pylist()
        words = Words(texts)
        offsets, doc_offsets = words.offsets, lengths_to_offsets(list(map(len, texts)))
        spans, doc_idx = (
            chunk["spans"].flatten(),
            chunk["spans"].value_parent_indices().to_numpy(),
        )
        word_starts = doc_offsets[words.owners] + offsets
        n_opened, n_closed = (
            np.searchsorted(
                np.sort(
                    np.minimum(doc_offsets[doc_idx] + bounds, doc_offsets[doc_idx + 1])
                ),
                word_starts,
                "right",
            )
            for bounds in (
                spans.field("start").to_numpy(),
                spans.field("stop").to_numpy(),
            )
        )
        positions = np.arange(len(words)) - words.firsts[words.owners]
        first_idx, lengths = find_equal_runs(words.owners, positions // _SNIPPET_WORDS)
        slices = zip(
            words.owners[first_idx],
            offsets[first_idx],
            (offsets + words.lengths)[first_idx + lengths - 1],
        )
        snippets = pa.array(
            [texts[row][start:stop] for row, start, stop in slices], pa.string()
        )
        yield pa.record_batch(
            {"text": snippets, "tags": list_array(lengths, n_opened > n_closed)}
        )


def _calibrate(tagger: crf.Tagger, sample: DataFrame) -> np.ndarray:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, "text"):
            words = Words(chunk["text"].to_pylist())
            doc_features = _document_features(words, _marginals(tagger, words))
            yield chunk.select(["toxic", "weight"]).append_column(
                "evidence", pa.array(doc_features.tolist())
            )

    rows = sorted(
        sample.mapInArrow(
            extract_features, "toxic boolean, weight double, evidence array<double>"
        ).collect()
    )
    # Add one clean, intercept-only example so that a model without training data rejects nothing.
    labels, weights, features = map(
        np.array, zip((False, 1.0, [1.0, 0.0, 0.0, 0.0]), *rows)
    )

    def loss(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefficients
        return (
            weights @ (np.logaddexp(0, logits) - labels * logits),
            weights * (_sigmoid(logits) - labels) @ features,
        )

    return crf.minimise(loss, penalty=0.1, scales=np.ones(features.shape[1]))


def _lexical_features(words: Words) -> np.ndarray:
    """Return one row of hashes per lexical feature: the full word, several prefixes and a suffix."""
    rows = [
        words.hashes,
        *(words.prefixes(length) for length in _PREFIX_LETTERS),
        words.suffixes(_SUFFIX_LETTERS),
    ]
    return np.stack(rows) ^ mix64(np.arange(len(rows), dtype=np.uint64))[:, None]


def _features(words: Words) -> np.ndarray:
    """Return each word's lexical features plus hashes of the previous and next words."""
    has_prev = ~changes(words.owners)
    prev_hashes = np.roll(words.hashes, 1) * has_prev
    next_hashes = np.roll(words.hashes * has_prev, -1)
    return np.vstack(
        [_lexical_features(words), mix64(prev_hashes + 1), mix64(next_hashes + 2)]
    )


def _marginals(tagger: crf.Tagger, words: Words) -> np.ndarray:
    return tagger.marginals(_features(words), ~changes(words.owners))


def _document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return an intercept and the total, density and maximum toxicity per text.

    Squaring down-weights the many small marginals.
    """
    total = np.bincount(words.owners, marginals**2, len(words.counts))
    maximum = np.zeros(len(words.counts))
    np.maximum.at(maximum, words.owners, marginals)
    density = 100 * total / (words.counts + 50)
    return np.column_stack(
        [np.ones_like(maximum), np.log1p(total), np.log1p(density), maximum]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _span_lists(
    doc_idx: np.ndarray, n_texts: int, starts: np.ndarray, stops: np.ndarray
) -> pa.ListArray:
    spans = pa.StructArray.from_arrays(
        [pa.array(starts), pa.array(stops)], ["start", "stop"]
    )
    return list_array(np.bincount(doc_idx, minlength=n_texts), spans)
