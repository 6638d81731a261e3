"""Exact substring deduplication with suffix arrays.

A corpus-wide suffix array would not fit in one task, but two suffixes can only match if they start
with the same *window* of ``min_length`` bytes. Suffixes are therefore partitioned into blocks by
their first window, using a scheme that keeps adjacent suffixes together:

1. A window's *anchor* (minimizer) is the minimum hash of its half-length substrings. Equal windows have
   equal anchors, and many consecutive windows share one, so anchors are cheap to count over the corpus.
2. Each repeated anchor is assigned a *home*: one of the tiles (fixed-size text segments) that contain
   it. The anchors of a duplicated passage get the same home.
3. Consecutive windows with the same home form a *passage*, which is shuffled to that home's block.
   Text with no shared anchor is left out of this shuffle.
4. Each block builds an enhanced suffix array and extracts the maximal repeats from its LCP interval tree.

Hashes are used only for partitioning; matches are always compared byte for byte. To handle skew, the
passages of a frequent anchor are salted across enough blocks to keep each one small. The first
occurrences from those blocks are then merged, with a map-side combine so that the remaining shuffle
does not grow with the number of duplicates.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, nullif, when, xxhash64

from barwright.llm.shards import MAX_DOC_ID, SHARD_BYTES, ShardedDocuments
from barwright.llm.suffix_array import RepeatTree
from barwright.llm.texts import (
    GOLDEN_RATIO,
    SLICE_BYTES,
    Texts,
    sliding_uint64_view,
    list_array,
    mix64,
    counts_to_offsets,
    run_starts,
    slices,
    sliding_minima,
    expand_group_indices,
)
from barwright.session import get_shuffle_partitions

MIN_LENGTH = 50
TILE_BYTES = 8192

# Anchors found in more tiles than this are salted, which limits a block to roughly this many tiles of text.
TILES_PER_BLOCK = 64

# Small blocks are batched into one suffix array up to this size. They share no windows, so results are unaffected.
_ARRAY_BYTES = 1 << 16

# Number of first occurrences a task buffers for comparison with its later blocks.
_MAX_BUFFERED_WINDOWS = 1 << 17

# Anchors are shuffled as one packed binary cell per (shard, bucket). The bucket encodes the hash's high bits.
# Until aggregation by bucket, home is a 16-bit label that only needs to distinguish tiles within a shard.
_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("home", "<u4"), ("tiles", "<u4")])
_CELLS_SCHEMA = "shard long, bucket long, anchors binary"
_PASSAGES_SCHEMA = "home long, salt long, id long, variant int, start long, text binary"
_MATCHES_SCHEMA = "id long, variant int, starts array<long>, length long, window binary"
_OCCURRENCES_SCHEMA = "repeat_id string, length long, doc_id long, start long"


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    tiles_per_block: int = TILES_PER_BLOCK,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns all rows with deduplicated text, plus ``n_bytes``, ``n_removed`` and ``removed_spans`` (see
    `ShardedDocuments.without`). Matches are computed on the original text and never cross document
    boundaries. Null, empty and short texts are unchanged. Rows with the same doc_id are not
    deduplicated against each other, and a null doc_id sorts last.
    """
    sharded = ShardedDocuments(docs)
    blocks = _blocks(sharded, min_length, tiles_per_block)
    matches = blocks.mapInArrow(
        lambda batches: combine_matches(_find_matches(batches, min_length)),
        _MATCHES_SCHEMA,
    )

    # A non-null window marks a candidate first occurrence from salted blocks. Each window has about one per task.
    is_resolved = col("window").isNull()
    first_id = F.min("id").over(
        Window.partitionBy("window", when(is_resolved, xxhash64("id", "variant")))
    )
    duplicates = matches.withColumn("first_id", first_id).where(
        is_resolved | (col("id") > col("first_id"))
    )
    spans = duplicates.withColumn("start", explode("starts")).withColumn(
        "end", col("start") + col("length")
    )
    return sharded.without(spans)


def find_maximal_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    tiles_per_block: int = TILES_PER_BLOCK,
) -> DataFrame:
    """Return all occurrences of maximal repeats shared by multiple documents as (repeat_id, length, doc_id, start).

    ``repeat_id`` is a digest of the repeated bytes and identifies a group of occurrences. Repeats are
    maximal only within their block: one that extends into another home is returned as overlapping
    pieces, and salted text is grouped per salt. Edge cases are handled as in `remove_repeats`.
    """
    blocks = _blocks(
        ShardedDocuments(docs.select("doc_id", "text")), min_length, tiles_per_block
    )
    occurrences = blocks.mapInArrow(
        partial(_find_occurrences, min_length=min_length), _OCCURRENCES_SCHEMA
    )
    return occurrences.withColumn("doc_id", nullif("doc_id", lit(MAX_DOC_ID)))


def _blocks(
    sharded: ShardedDocuments, min_length: int, tiles_per_block: int
) -> DataFrame:
    """Return candidate duplicate passages, partitioned and sorted so that each block's rows are contiguous."""
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    num_buckets = max(1, math.ceil(sharded.text_bytes / SHARD_BYTES))
    shards = sharded.rows.groupBy("shard")
    anchor_counts = shards.applyInArrow(
        lambda docs: _count_anchors(docs, min_length, num_buckets), _CELLS_SCHEMA
    )
    shared_anchors = anchor_counts.groupBy("bucket").applyInArrow(
        _shared_anchors, _CELLS_SCHEMA
    )
    passages = shards.cogroup(shared_anchors.groupBy("shard")).applyInArrow(
        lambda docs, cells: _extract_passages(
            docs, cells, min_length, num_buckets, tiles_per_block
        ),
        _PASSAGES_SCHEMA,
    )
    # Sort on the full key so that a retried task batches its blocks identically and produces the same rows.
    partitioned = passages.repartition(
        get_shuffle_partitions(passages.sparkSession), "home", "salt"
    )
    return partitioned.sortWithinPartitions("home", "salt", "id", "variant", "start")


def _iter_text_chunks(docs: pa.Table, min_length: int) -> Iterator[pa.Table]:
    """Yield a shard in small batches, splitting long texts into chunks that share no window.

    ``origin`` is each chunk's byte offset in its document.
    """
    order = pc.sort_indices(
        docs, [("id", "ascending"), ("variant", "ascending")]
    ).to_numpy()
    texts = docs["text"].cast(pa.large_binary()).fill_null(b"").take(order)
    rows, chunk_indices = expand_group_indices(
        pc.binary_length(texts).to_numpy() // SLICE_BYTES + 1
    )
    origins, texts = chunk_indices * SLICE_BYTES, texts.to_pylist()
    chunks = [
        texts[row][origin : origin + SLICE_BYTES + min_length - 1]
        for row, origin in zip(rows, origins)
    ]
    key_columns = {
        name: docs[name].take(order[rows]) for name in ("shard", "id", "variant")
    }
    return slices(
        pa.table(
            {
                **key_columns,
                "origin": origins,
                "text": pa.array(chunks, pa.large_binary()),
            }
        )
    )


def _window_anchors(raw: bytes, min_length: int) -> np.ndarray:
    """Compute the anchor of the window starting at each byte offset."""
    word_hashes = sliding_uint64_view(raw + bytes(min_length)) * np.uint64(GOLDEN_RATIO)
    word_hashes ^= word_hashes >> 29
    shingle_length = 8 * max(1, min_length // 16)
    shingle_hashes = word_hashes[: len(word_hashes) - shingle_length + 8].copy()
    for offset in range(8, shingle_length, 8):
        shingle_hashes *= GOLDEN_RATIO
        shingle_hashes += word_hashes[offset : offset + len(shingle_hashes)]
    return sliding_minima(shingle_hashes, min_length - shingle_length + 1)[: len(raw)]


def _anchor_runs(
    docs: pa.Table, min_length: int, num_buckets: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, end, anchor key and tile label of each run of windows with the same anchor and tile."""
    texts = Texts(docs["text"])
    anchors = _window_anchors(texts.raw, min_length)
    window_counts = np.maximum(texts.lengths - min_length + 1, 0)
    rows, tile_indices = expand_group_indices(-(-window_counts // TILE_BYTES))
    tile_starts = texts.offsets[rows] + tile_indices * TILE_BYTES
    ids, variants, origins = (
        docs[name].to_numpy()[rows] for name in ("id", "variant", "origin")
    )
    labels = (
        mix64(mix64(ids ^ variants) + (origins + tile_indices).astype(np.uint64)) >> 48
    )

    is_boundary = np.append(True, anchors[1:] != anchors[:-1])[: texts.offsets[-1]]
    is_boundary[tile_starts] = is_boundary[texts.offsets[:-1] + window_counts] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(texts.offsets, boundaries, "right") - 1
    valid_runs = np.flatnonzero(boundaries - texts.offsets[rows] < window_counts[rows])
    rows, starts, ends = (
        rows[valid_runs],
        boundaries[valid_runs],
        boundaries[valid_runs + 1],
    )
    keys = (mix64(anchors[starts]) % (num_buckets << 32)).astype(np.int64)
    tiles = labels[np.searchsorted(tile_starts, starts, "right") - 1].astype(np.uint32)
    return rows, starts - texts.offsets[rows], ends - texts.offsets[rows], keys, tiles


def _count_anchors(docs: pa.Table, min_length: int, num_buckets: int) -> pa.Table:
    """Return a shard's distinct anchors, each with its minimum tile label and tile count."""
    batch_anchors = []
    for batch in _iter_text_chunks(docs, min_length):
        rows, _, _, keys, tiles = _anchor_runs(batch, min_length, num_buckets)
        batch_anchors.append((keys, batch["id"].to_numpy()[rows], tiles))
    keys, ids, tiles = map(np.concatenate, zip(*batch_anchors))
    order = np.argsort(keys, kind="stable")
    distinct = order[run_starts(keys[order], ids[order], tiles[order])]
    keys, tiles = keys[distinct], tiles[distinct]
    group_starts = run_starts(keys)
    columns = [
        keys[group_starts] & 0xFFFFFFFF,
        np.minimum.reduceat(tiles, group_starts),
        np.diff(group_starts, append=len(keys)),
    ]
    shards = np.full(len(group_starts), docs["shard"][0].as_py())
    return _pack_anchors(
        shards,
        keys[group_starts] >> 32,
        np.rec.fromarrays(columns, dtype=_ANCHOR_DTYPE),
    )


def _shared_anchors(cells: pa.Table) -> pa.Table:
    """Return, per shard, a bucket's anchors that occur in multiple tiles, with their home and corpus-wide tile count."""
    shards, buckets, anchors = _unpack_anchors(cells)
    order = np.argsort(anchors["hash"])
    group_starts = run_starts(anchors["hash"][order])
    group_sizes = np.diff(group_starts, append=len(order))
    tile_counts = np.add.reduceat(
        anchors["tiles"][order].astype(np.int64), group_starts
    )
    homes = np.minimum.reduceat(
        (anchors["home"].astype(np.int64) << 40 | shards)[order], group_starts
    )
    anchors["home"][order] = np.repeat(mix64(homes) >> 32, group_sizes)
    anchors["tiles"][order] = np.repeat(
        np.minimum(tile_counts, 0xFFFFFFFF), group_sizes
    )
    is_shared = anchors["tiles"] > 1
    return _pack_anchors(shards[is_shared], buckets[is_shared], anchors[is_shared])


def _cell_layout(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """For each byte of the anchor record, yield its packed offset for every anchor in cells of the given sizes.

    Cells use a byte stream split layout (all first bytes, then all second bytes, etc.), which compresses well.
    """
    cell_indices, positions = expand_group_indices(sizes)
    base_offsets = (
        counts_to_offsets(sizes)[cell_indices] * _ANCHOR_DTYPE.itemsize + positions
    )
    strides = sizes[cell_indices]
    return (
        base_offsets + byte_index * strides
        for byte_index in range(_ANCHOR_DTYPE.itemsize)
    )


def _pack_anchors(
    shards: np.ndarray, buckets: np.ndarray, anchors: np.ndarray
) -> pa.Table:
    cell_starts = run_starts(shards, buckets)
    unpacked = np.frombuffer(anchors.tobytes(), np.uint8)
    sizes = np.diff(cell_starts, append=len(anchors))
    packed = np.empty_like(unpacked)
    for byte_index, positions in enumerate(_cell_layout(sizes)):
        packed[positions] = unpacked[byte_index :: _ANCHOR_DTYPE.itemsize]
    offsets = (counts_to_offsets(sizes) * _ANCHOR_DTYPE.itemsize).astype(np.int32)
    cells = pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
    )
    return pa.table(
        {"shard": shards[cell_starts], "bucket": buckets[cell_starts], "anchors": cells}
    )


def _unpack_anchors(cells: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed = np.frombuffer(b"".join(cells["anchors"].to_numpy()), np.uint8)
    sizes = pc.binary_length(cells["anchors"]).to_numpy() // _ANCHOR_DTYPE.itemsize
    unpacked = np.empty_like(packed)
    for byte_index, positions in enumerate(_cell_layout(sizes)):
        unpacked[byte_index :: _ANCHOR_DTYPE.itemsize] = packed[positions]
    shards, buckets = (
        np.repeat(cells[name].to_numpy(), sizes) for name in ("shard", "bucket")
    )
    return shards, buckets, unpacked.view(_ANCHOR_DTYPE)


def _extract_passages(
    docs: pa.Table,
    cells: pa.Table,
    min_length: int,
    num_buckets: int,
    tiles_per_block: int,
) -> pa.Table:
    """Extract a shard's maximal runs of windows that map to the same block. Salt 0 marks an unsalted block."""
    _, anchor_buckets, anchors = _unpack_anchors(cells)
    shared_keys = anchor_buckets << 32 | anchors["hash"]
    order = np.argsort(shared_keys)
    shared_keys = np.append(shared_keys[order], np.iinfo(np.int64).max)
    homes = anchors["home"][order].astype(np.int64)
    # Round up to a power of four so that adjacent anchors with similar tile counts usually get the same salt count.
    salt_counts = 4 ** np.ceil(
        np.log2(np.maximum(anchors["tiles"][order] / tiles_per_block, 1)) / 2
    ).astype(np.int64)

    tables = []
    for batch in _iter_text_chunks(docs, min_length):
        runs = _anchor_runs(batch, min_length, num_buckets)
        key_indices = np.searchsorted(shared_keys, runs[3])
        shared_runs = np.flatnonzero(shared_keys[key_indices] == runs[3])
        rows, starts, ends, _, tiles = (column[shared_runs] for column in runs)
        home = homes[key_indices[shared_runs]]
        num_salts = salt_counts[key_indices[shared_runs]]
        salt = (
            num_salts
            - 1
            + mix64(batch["shard"].to_numpy()[rows] << 16 | tiles).view(np.int64)
            % num_salts
        )
        first_runs = run_starts(
            rows, home, salt, shared_runs - np.arange(len(shared_runs))
        )
        rows, starts, ends = (
            rows[first_runs],
            starts[first_runs],
            np.maximum.reduceat(ends, first_runs) + min_length - 1,
        )
        texts = batch["text"].to_pylist()
        passages = pa.array(
            [texts[row][start:end] for row, start, end in zip(rows, starts, ends)],
            pa.binary(),
        )
        key_columns = {name: batch[name].take(rows) for name in ("id", "variant")}
        starts += batch["origin"].to_numpy()[rows]
        tables.append(
            pa.table(
                {
                    "home": home[first_runs],
                    "salt": salt[first_runs],
                    **key_columns,
                    "start": starts,
                    "text": passages,
                }
            )
        )
    return pa.concat_tables(tables)


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted passages into batches of about `_ARRAY_BYTES` without splitting any block."""
    remainder = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*remainder, batch])
        block_starts = run_starts(rows["home"].to_numpy(), rows["salt"].to_numpy())
        boundaries = block_starts[
            run_starts(
                counts_to_offsets(pc.binary_length(rows["text"]).to_numpy())[
                    block_starts
                ]
                // _ARRAY_BYTES
            )
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield rows.slice(start, end - start)
        remainder = [rows.slice(boundaries[-1])]
    yield from remainder


def _find_matches(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's duplicate spans, plus windows of salted blocks that may occur earlier in another block."""
    for batch in _rebatch_by_block(batches):
        texts, origins = Texts(batch["text"]), batch["start"].to_numpy()
        tree = RepeatTree(texts, batch["id"].to_numpy(), min_length)

        suffixes, lengths = tree.later_occurrences()
        starts = texts.offsets[tree.passage[suffixes]] + tree.place[suffixes]
        order = np.argsort(starts)
        suffixes, starts, ends = (
            suffixes[order],
            starts[order],
            np.maximum.accumulate((starts + lengths)[order]),
        )
        group_starts = np.flatnonzero(starts > np.append(-1, ends)[:-1])
        suffixes = suffixes[group_starts]
        lengths = np.maximum.reduceat(ends, group_starts) - starts[group_starts]
        match_starts = list_array(
            np.arange(len(suffixes) + 1),
            origins[tree.passage[suffixes]] + tree.place[suffixes],
        )
        yield _build_match_batch(
            batch, tree.passage[suffixes], match_starts, lengths, [None] * len(suffixes)
        )

        suffixes, offsets = tree.first_occurrences(batch["salt"].to_numpy() > 0)
        match_starts = list_array(
            offsets, origins[tree.passage[suffixes]] + tree.place[suffixes]
        )
        suffixes = suffixes[offsets[:-1]]
        starts = texts.offsets[tree.passage[suffixes]] + tree.place[suffixes]
        windows = [texts.raw[start : start + min_length] for start in starts.tolist()]
        yield _build_match_batch(
            batch,
            tree.passage[suffixes],
            match_starts,
            np.full(len(windows), min_length),
            windows,
        )


def combine_matches(
    matches: Iterable[pa.RecordBatch], max_buffered_windows: int = _MAX_BUFFERED_WINDOWS
) -> Iterator[pa.RecordBatch]:
    """Resolve matches map-side, setting ``window`` to null where this task has the same window with a smaller id.

    Blocks with the same home are contiguous, so a small buffer suffices. Matches flushed early are resolved downstream.
    """
    buffer, count = [], 0
    for batch in filter(len, matches):
        if batch["window"].null_count:
            yield batch
            continue
        buffer.append(batch)
        if (count := count + len(batch)) >= max_buffered_windows:
            duplicates, first_occurrences = _split_later_and_first(
                pa.concat_batches(buffer)
            )
            yield duplicates
            buffer = [first_occurrences]
            count = len(first_occurrences)
            if 2 * count > max_buffered_windows:
                yield first_occurrences
                buffer, count = [], 0
    if buffer:
        yield from _split_later_and_first(pa.concat_batches(buffer))


def _split_later_and_first(
    matches: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    window_codes = matches["window"].dictionary_encode().indices.to_numpy()
    ids = matches["id"].to_numpy()
    first_ids = np.full(len(ids), MAX_DOC_ID)
    np.minimum.at(first_ids, window_codes, ids)
    is_duplicate = ids > first_ids[window_codes]
    duplicates = matches.drop_columns("window").filter(is_duplicate)
    return duplicates.append_column(
        "window", pa.nulls(len(duplicates), pa.binary())
    ), matches.filter(~is_duplicate)


def _build_match_batch(
    passages: pa.RecordBatch,
    passage_indices: np.ndarray,
    starts: pa.Array,
    lengths: np.ndarray,
    windows: list,
) -> pa.RecordBatch:
    key_columns = {
        name: passages[name].take(passage_indices) for name in ("id", "variant")
    }
    return pa.record_batch(
        {
            **key_columns,
            "starts": starts,
            "length": lengths,
            "window": pa.array(windows, pa.binary()),
        }
    )


def _find_occurrences(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_block(batches):
        texts = Texts(batch["text"])
        tree = RepeatTree(texts, batch["id"].to_numpy(), min_length)
        starts = batch["start"].to_numpy()[tree.passage] + tree.place
        for length, low, high, first_doc in zip(
            tree.length, tree.low, tree.high, tree.first_doc
        ):
            if (tree.doc_id[low:high] != first_doc).any():
                offset = texts.offsets[tree.passage[low]] + tree.place[low]
                digest = hashlib.blake2b(
                    texts.raw[offset : offset + length], digest_size=16
                ).hexdigest()
                repeat_columns = {
                    "repeat_id": pa.repeat(digest, high - low),
                    "length": np.full(high - low, length),
                }
                yield pa.record_batch(
                    {
                        **repeat_columns,
                        "doc_id": tree.doc_id[low:high],
                        "start": starts[low:high],
                    }
                )
