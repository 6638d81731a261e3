"""Passage deduplication using a sliding window of sentences.

Follows Raffel et al., "Exploring the Limits of Transfer Learning with a Unified Text-to-Text
Transformer" (2020): keep only the first occurrence of each three-sentence span.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from barwright.llm.shards import ShardedDocuments
from barwright.llm.texts import (
    NON_SPACE_RUNS,
    RollingHasher,
    Texts,
    Tokens,
    mix64,
    run_starts,
    slices,
    sliding_minima,
    expand_group_indices,
)
from barwright.operators.salting import join_salted_aggregates, aggregate_with_salts

_SPANS_SCHEMA = (
    "id long, variant int, start long, end long, hash long, words long, again boolean"
)
_STOPS, _CLOSERS = list(b".!?"), list(b"\"')]")


def remove_repeated_sentences(
    docs: DataFrame,
    num_sentences: int = 3,
    min_words: int = 10,
    long_words: int = 20,
    passage_words: int = 50,
) -> DataFrame:
    """Remove duplicate sentence spans, keeping the first occurrence by doc_id and then position.

    A sentence ends at a line break, or at a word ending in ``.``, ``!`` or ``?`` and an optional closing
    quote or bracket. A span is ``num_sentences`` consecutive sentences, extended as needed to reach
    ``min_words`` words so that very short sentences do not match by chance. Fewer sentences also form a span
    once they reach ``long_words`` words, which catches passages with little punctuation. Spans are compared
    by 64-bit hash and word count, ignoring ASCII case and whitespace differences.

    If sentences are very long, a passage of ``passage_words`` words may contain no complete span. In that
    case its n-gram of ``long_words`` words that starts with the longest word is used as the span, and only
    that n-gram is removed. This ensures no passage of that length stays intact if an earlier document contains it.

    Returns all rows with deduplicated text, plus ``n_bytes``, ``n_removed`` and ``removed_spans``. Sentences
    are removed with their trailing whitespace. Null, empty and short texts are unchanged. Rows with the same
    doc_id are not deduplicated against each other, and a null doc_id sorts last.
    """
    if passage_words < long_words:
        raise ValueError("passage_words must be at least long_words")

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch):
                yield _extract_spans(
                    batch_slice, num_sentences, min_words, long_words, passage_words
                )

    sharded = ShardedDocuments(docs)
    return sharded.without(
        find_duplicate_spans(
            sharded.rows.drop("row", "shard").mapInArrow(hash_spans, _SPANS_SCHEMA)
        )
    )


def find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return spans already seen in their document (``again``), or whose (hash, words) also occurs with a smaller ``id``."""
    # Salt on both id and variant to avoid skew: exact duplicates share a variant, and null doc_ids share an id.
    keys = ["hash", "words"]
    doc_key = struct("id", "variant")
    duplicate_keys = aggregate_with_salts(
        spans, keys, doc_key, F.min("id").alias("first_id"), count("*").alias("n")
    ).where("n > 1")
    return join_salted_aggregates(spans, duplicate_keys, keys, doc_key).where(
        col("again") | (col("id") > col("first_id"))
    )


def _sentence_boundaries(words: Tokens) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    data = np.frombuffer(words.raw, np.uint8)
    last_bytes = data[words.ends - 1]
    is_boundary = np.append(
        True,
        np.isin(
            np.where(np.isin(last_bytes, _CLOSERS), data[words.ends - 2], last_bytes),
            _STOPS,
        ),
    )
    is_boundary[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))] = True
    return np.flatnonzero(is_boundary)


def _span_ranges(
    words: Tokens,
    num_sentences: int,
    min_words: int,
    long_words: int,
    passage_words: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end word indices of each span, in sorted order."""
    boundaries = _sentence_boundaries(words)
    starts = boundaries[:-1]
    padded_boundaries = np.append(boundaries, boundaries[-1] + 1)
    text_ends = words.offsets[np.searchsorted(words.offsets, starts, "right")]
    end_indices = np.maximum(
        np.arange(len(starts)) + num_sentences,
        np.searchsorted(boundaries, starts + min_words),
    )
    default_ends = padded_boundaries.take(end_indices, mode="clip")
    shortest_ends = np.minimum(
        default_ends,
        padded_boundaries[np.searchsorted(boundaries, starts + long_words)],
    )

    # A passage starting mid-sentence contains a complete span only if it covers the next sentence's shortest span.
    fallback_limits = (
        np.minimum(np.append(shortest_ends, boundaries[-1])[1:], text_ends)
        - passage_words
        + 1
    )
    sentence_indices, positions = expand_group_indices(
        np.maximum(np.minimum(fallback_limits, boundaries[1:]) - starts, 0)
    )
    sort_keys = (words.starts - words.ends) << 32 | np.arange(boundaries[-1])
    ngram_starts = sliding_minima(sort_keys, passage_words - long_words + 1)[
        starts[sentence_indices] + positions
    ] % (1 << 32)

    ranges = [
        (starts << 32 | ends)[ends <= text_ends]
        for ends in (default_ends, shortest_ends)
    ]
    ranges = np.sort(
        np.concatenate([*ranges, ngram_starts << 32 | ngram_starts + long_words])
    )
    return np.divmod(ranges[run_starts(ranges)], 1 << 32)


def _extract_spans(
    docs: pa.RecordBatch,
    num_sentences: int,
    min_words: int,
    long_words: int,
    passage_words: int,
) -> pa.RecordBatch:
    texts = Texts(docs["text"], lower=True)
    words = texts.tokens(NON_SPACE_RUNS)
    starts, ends = _span_ranges(
        words, num_sentences, min_words, long_words, passage_words
    )
    rows = np.searchsorted(words.offsets, starts, "right") - 1
    hashes = RollingHasher(words.hashes())(starts, ends)
    is_duplicate_in_doc = np.ones(len(hashes), bool)
    is_duplicate_in_doc[np.unique(hashes ^ mix64(rows), return_index=True)[1]] = False
    next_word_starts = np.append(words.starts, len(texts.raw))[ends]
    return pa.record_batch(
        {
            **{name: docs[name].take(rows) for name in ("id", "variant")},
            "start": words.starts[starts] - texts.offsets[rows],
            "end": np.minimum(
                next_word_starts - texts.offsets[rows], texts.lengths[rows]
            ),
            "hash": hashes.view(np.int64),
            "words": ends - starts,
            "again": is_duplicate_in_doc,
        }
    )
