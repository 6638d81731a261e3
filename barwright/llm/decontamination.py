"""Detect and remove benchmark contamination in training documents using n-gram overlap."""

import math
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, struct, xxhash64

from barwright.llm.frames import add_columns
from barwright.llm.shards import REMOVAL_SCHEMA, remove_byte_ranges, merge_spans
from barwright.llm.texts import ASCII_SYMBOLS, LETTER_RUNS, RollingHasher, Texts, Tokens
from barwright.workspace import checkpoint

WINDOW_WORDS = 10

# Bytes of benchmark text per broadcast index. The index uses about six times as much memory.
MAX_INDEX_BYTES = 8 << 20

_CONTAMINATION_SCHEMA = "n_words long, n_hit long, item_ids array<string>, hit_spans array<struct<start: long, end: long>>"
_SYMBOLS_TO_SPACES = bytes.maketrans(ASCII_SYMBOLS, b" " * len(ASCII_SYMBOLS))


def mark_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the items in ``benchmark_df`` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. N-gram hashes are broadcast
    to avoid shuffling documents, and every match is verified against the actual words. A benchmark larger than
    ``max_index_bytes`` is processed in chunks of about that size, one pass per chunk.

    Adds ``n_words``, ``n_hit`` (words covered by a matching n-gram), ``item_ids`` (distinct, sorted as strings)
    and ``hit_spans`` (byte ranges). Null text in either input has no words. Items with a null id can match but
    are omitted from ``item_ids``. Rows are evaluated independently, so document ids and duplicates have no effect.
    """
    items_df = (
        benchmark_df.select(col("item_id").cast("string"), "text")
        .where(col("text").isNotNull())
        .distinct()
    )
    num_chunks = max(
        1,
        math.ceil(
            (items_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
            / max_index_bytes
        ),
    )
    marked_df, input_cols = docs_df, ["text"]
    for chunk_id in range(num_chunks):
        if chunk_id:
            marked_df = checkpoint(marked_df)
            input_cols = ["text", "item_ids", "hit_spans"]
        chunk_items = items_df.where(
            pmod(xxhash64("item_id", "text"), lit(num_chunks)) == chunk_id
        ).toArrow()
        index = docs_df.sparkSession.sparkContext.broadcast(
            _build_index(chunk_items, window_words)
        )
        marked_df = add_columns(
            marked_df,
            partial(_compute_contamination, index=index),
            _CONTAMINATION_SCHEMA,
            input_cols,
        )
    return marked_df


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by `mark_contamination`, preserving the input columns."""
    packed_df = docs_df.select("text", struct("*").alias("document"))
    return (
        mark_contamination(packed_df, benchmark_df, window_words)
        .where("n_hit = 0")
        .select("document.*")
    )


def remove_contaminated_spans(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Run `mark_contamination`, remove the matched spans from the text and list them in ``removed_spans``."""

    def remove_spans(part: pa.RecordBatch) -> list[list]:
        return remove_byte_ranges(part["text"], _span_lists(part["hit_spans"]))

    marked_df = mark_contamination(docs_df, benchmark_df, window_words)
    return add_columns(
        marked_df,
        remove_spans,
        f"text string, {REMOVAL_SCHEMA}",
        ["text", "hit_spans"],
        drop=["hit_spans"],
    )


def _build_index(items: pa.Table, window_words: int) -> dict:
    """Build an n-gram index sorted by hash, with a hash-prefix filter that rejects most lookups early."""
    words = Texts(items["text"], lower=True).tokens(LETTER_RUNS)
    item_indices, starts, ends = words.windows(window_words)
    hashes = RollingHasher(words.hashes())(starts, ends)
    order = np.argsort(hashes)
    prefix_bits = max(16, len(hashes).bit_length() + 3)
    prefix_filter = np.zeros(1 << prefix_bits, bool)
    prefix_filter[hashes >> (64 - prefix_bits)] = True
    return {
        "widths": np.unique(ends - starts).tolist(),
        "shift": 64 - prefix_bits,
        "present": prefix_filter,
        "hashes": hashes[order],
        "windows": np.column_stack(
            [item_indices, words.starts[starts], words.ends[ends - 1]]
        )[order].astype(np.int32),
        "text": words.raw.translate(_SYMBOLS_TO_SPACES),
        "item_ids": items["item_id"].to_pylist(),
    }


def _find_hash_matches(words: Tokens, index: dict) -> list[list[int]]:
    """Return the row, word range and index entry range of each n-gram whose hash is in the index."""
    hasher = RollingHasher(words.hashes())
    row_indices = words.owners()
    matches = []
    for width in index["widths"]:
        starts = np.arange(len(row_indices) - width + 1)
        hashes = hasher(starts, starts + width)
        starts = np.flatnonzero(
            index["present"][(hashes >> index["shift"]).view(np.int64)]
        )
        low, high = (
            np.searchsorted(index["hashes"], hashes[starts], side)
            for side in ("left", "right")
        )
        is_match = (low < high) & (
            row_indices[starts] == row_indices[starts + width - 1]
        )
        matches += np.column_stack(
            [row_indices[starts], starts, starts + width, low, high]
        )[is_match].tolist()
    return matches


def _compute_contamination(part: pa.RecordBatch, index: Broadcast) -> list:
    index, texts = index.value, Texts(part["text"], lower=True)
    words = texts.tokens(LETTER_RUNS)
    if "hit_spans" in part.schema.names:
        spans = _span_lists(part["hit_spans"])
        item_ids = list(map(set, part["item_ids"].to_pylist()))
    else:
        spans = [[] for _ in range(len(part))]
        item_ids = [set() for _ in range(len(part))]

    # Cache verification, since an n-gram can be frequent in both inputs (e.g. a prompt shared by all items).
    @cache
    def find_matching_item_ids(ngram: bytes, low: int, high: int) -> set[str | None]:
        entries = index["windows"][low:high].tolist()
        ngram_words = ngram.split()
        return {
            index["item_ids"][item]
            for item, a, b in entries
            if index["text"][a:b].split() == ngram_words
        }

    seen = set()
    for row, word_start, word_end, low, high in _find_hash_matches(words, index):
        byte_start = words.starts[word_start]
        byte_end = words.ends[word_end - 1]
        ngram = b" ".join(
            texts.raw[byte_start:byte_end].translate(_SYMBOLS_TO_SPACES).split()
        )
        if matched_ids := find_matching_item_ids(ngram, low, high):
            spans[row].append(
                (byte_start - texts.offsets[row], byte_end - texts.offsets[row])
            )
            if (row, ngram) not in seen:
                seen.add((row, ngram))
                item_ids[row] |= matched_ids - {None}

    n_hit = np.zeros(len(part), np.int64)
    for row, row_spans in enumerate(spans):
        if row_spans:
            spans[row] = merge_spans(*np.array(sorted(row_spans)).T)
            n_hit[row] = np.diff(
                np.searchsorted(words.starts, np.array(spans[row]) + texts.offsets[row])
            ).sum()
    return [words.counts, n_hit, list(map(sorted, item_ids)), spans]


def _span_lists(column: pa.Array) -> list[list[tuple[int, int]]]:
    return [
        [(span["start"], span["end"]) for span in spans] for spans in column.to_pylist()
    ]
