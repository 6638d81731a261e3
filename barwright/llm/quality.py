"""Select high-quality documents by importance resampling.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). One bag-of-n-grams
model is fitted to the target text and another to the full corpus. A document's weight is its likelihood ratio
under the two models, and the Gumbel top-k trick samples documents by weight without replacement.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from barwright.llm.frames import add_columns
from barwright.llm.texts import (
    GOLDEN_RATIO,
    LETTER_AND_SYMBOL_RUNS,
    Texts,
    counts_to_offsets,
    slices,
)
from barwright.workspace import checkpoint

BUCKETS = 1 << 16
MAX_TARGET_DOCUMENTS = 100_000

# Weights are only comparable between texts of equal length, so longer documents are normalised to this many n-grams.
PASSAGE_NGRAMS = 256

# Additive smoothing for every bucket of both models, so that rare n-grams get a log ratio near zero.
_PSEUDO_COUNT = 50

# Hold out one in this many positive documents from the target set, since in-sample weights are biased upward.
_HELD_OUT_EVERY = 4

_KEY_BINS = 4096


@dataclass(frozen=True)
class Resampler:
    """A fitted resampler: the per-bucket log ratios of the two models and the minimum sample key to select."""

    log_ratios: np.ndarray
    least_key: float
    seed: int

    def score(self, docs: DataFrame, drop: tuple[str, ...] = ()) -> DataFrame:
        """Add ``log_weight``, ``sample_key`` (the log weight plus Gumbel noise) and ``kept``, without a shuffle."""
        log_ratios = self.log_ratios

        def compute_log_weights(batch: pa.RecordBatch) -> list[pa.Array]:
            text_idx, bucket_ids = _ngram_buckets(batch["text"], len(log_ratios))
            ngram_counts = np.bincount(text_idx, minlength=len(batch))
            log_ratio_sums = np.bincount(text_idx, log_ratios[bucket_ids], len(batch))
            return [
                pa.array(
                    log_ratio_sums
                    * PASSAGE_NGRAMS
                    / np.maximum(ngram_counts, PASSAGE_NGRAMS),
                    mask=ngram_counts == 0,
                )
            ]

        uniform = (
            shiftrightunsigned(xxhash64(lit(self.seed), col("doc_id").cast("long")), 12)
            + 0.5
        ) / 2.0**52
        weighted_docs = add_columns(
            docs, compute_log_weights, "log_weight double", drop=drop
        )
        keyed_docs = weighted_docs.withColumn(
            "sample_key", col("log_weight") - log(-log(uniform))
        )
        return keyed_docs.withColumn(
            "kept", coalesce(col("sample_key") >= self.least_key, lit(False))
        )

    def select(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents with their columns unchanged."""
        wrapped = docs.select("doc_id", "text", struct("*").alias("document"))
        return self.score(wrapped, drop=("text",)).where("kept").select("document.*")


def fit_resampler(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    seed: int = 0,
    num_buckets: int = BUCKETS,
    max_target_documents: int = MAX_TARGET_DOCUMENTS,
) -> Resampler:
    """Fit the target and raw models, and find the sample key threshold that selects exactly ``k`` documents.

    ``labels`` has ``doc_id`` and ``quality`` columns. The target model uses three quarters of the documents
    labelled 1, capped at a uniform sample of ``max_target_documents``. The raw model counts every n-gram
    of every document. ``k`` defaults to the number of documents above the weight threshold that best separates
    the held-out quarter from the documents labelled 0.

    Text with no tokens has a null weight and is never selected. Null labels are ignored. With no target text
    all weights are equal, and if either label class is missing all documents are selected. The noise depends
    only on ``seed`` and doc_id, so duplicate rows are kept or dropped together and the sample may exceed ``k``.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    labels = labels.select(
        col("doc_id").cast("long"), col("quality").cast("int")
    ).dropna()
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    doc_hash = xxhash64("doc_id", lit(seed))
    labels = labels.withColumn("held_out", pmod(doc_hash, lit(_HELD_OUT_EVERY)) == 0)
    target_ids = (
        labels.where("quality = 1 AND NOT held_out").select("doc_id").orderBy(doc_hash)
    )
    log_ratios = _log_ratios(
        docs,
        target_ids.limit(max_target_documents).toArrow()["doc_id"].to_numpy(),
        num_buckets,
    )

    scores = Resampler(log_ratios, -math.inf, seed).score(docs, drop=("text",))
    scores = checkpoint(scores.where("kept").drop("kept"))
    sample_size = (
        _estimate_good_document_count(scores, labels.where("quality = 0 OR held_out"))
        if k is None
        else k
    )
    return Resampler(log_ratios, _kth_greatest_key(scores, sample_size), seed)


def _ngram_buckets(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each unigram and bigram.

    Case and symbol runs are preserved because they help identify low-quality text.
    """
    tokens = Texts(texts).tokens(LETTER_AND_SYMBOL_RUNS)
    text_idx = tokens.owners()
    hashes = tokens.hashes()
    # Subtracting hashes maps all repeated-token bigrams to one bucket, so repetition is learned as a single feature.
    same_text = text_idx[1:] == text_idx[:-1]
    bigram_hashes = (hashes[1:] - hashes[:-1])[same_text] * GOLDEN_RATIO
    bucket_ids = (np.concatenate([hashes, bigram_hashes]) >> 32) * num_buckets >> 32
    return np.concatenate([text_idx, text_idx[1:][same_text]]), bucket_ids.view(
        np.int64
    )


def _log_ratios(
    docs: DataFrame, target_ids: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Compute smoothed target-to-raw log ratios in one pass. Each task emits one row per non-empty bucket."""
    broadcast_ids = docs.sparkSession.sparkContext.broadcast(target_ids)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_counts, target_counts = np.zeros((2, num_buckets), np.int64)
        for batch in batches:
            for chunk in slices(
                batch.append_column(
                    "target", pc.is_in(batch["doc_id"], pa.array(broadcast_ids.value))
                )
            ):
                text_idx, bucket_ids = _ngram_buckets(chunk["text"], num_buckets)
                raw_counts += np.bincount(bucket_ids, minlength=num_buckets)
                target_counts += np.bincount(
                    bucket_ids[
                        chunk["target"].to_numpy(zero_copy_only=False)[text_idx]
                    ],
                    minlength=num_buckets,
                )
        used_buckets = np.flatnonzero(raw_counts)
        yield pa.record_batch(
            {
                "bucket": used_buckets,
                "raw": raw_counts[used_buckets],
                "target": target_counts[used_buckets],
            }
        )

    counts = (
        docs.mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .sum("raw", "target")
    )
    used_buckets, *totals = (column.to_numpy() for column in counts.toArrow().columns)
    raw_counts, target_counts = np.zeros((2, num_buckets))
    raw_counts[used_buckets], target_counts[used_buckets] = totals
    return np.log(target_counts + _PSEUDO_COUNT) - np.log(
        raw_counts * target_counts.sum() / max(raw_counts.sum(), 1) + _PSEUDO_COUNT
    )


def _estimate_good_document_count(scores: DataFrame, labels: DataFrame) -> int:
    """Count the documents above the weight threshold that misclassifies the fewest labelled documents.

    Log weights are bounded by `PASSAGE_NGRAMS` times the largest absolute log ratio, so their histogram is small.
    """
    bins = scores.join(labels, "doc_id", "left").groupBy(
        floor("log_weight").alias("level")
    )
    histogram = bins.agg(
        F.count("*"), *(count_if(col("quality") == label) for label in (1, 0))
    )
    _, doc_counts, positives, negatives = (
        column.to_numpy() for column in histogram.toArrow().sort_by("level").columns
    )
    if not positives.any() or not negatives.any():
        return int(doc_counts.sum())
    errors = counts_to_offsets(_HELD_OUT_EVERY * positives - negatives)[:-1]
    return int(doc_counts[np.argmin(errors) :].sum())


def _kth_greatest_key(scores: DataFrame, k: int) -> float:
    """Find the k-th largest sample key by refining histograms, which avoids a global sort or collecting k rows."""
    key = col("sample_key")
    count, low, high = scores.agg(F.count("*"), F.min(key), F.max(key)).first()
    if k <= 0 or k >= count:
        return math.inf if k <= 0 else -math.inf
    while low < high:
        bins = scores.where(key.between(low, high)).groupBy(
            floor((key - low) / (high - low) * _KEY_BINS)
        )
        for _, count, low, high in sorted(
            bins.agg(F.count("*"), F.min(key), F.max(key)).collect(), reverse=True
        ):
            if k <= count:
                break
            k -= count
    return low
