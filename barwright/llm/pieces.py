"""SentencePiece encoding with seeded BPE dropout, and decoding.

Byte-pair encoding keeps a priority queue of candidate merges between adjacent symbols and always applies the best.
With dropout (Provilkov et al., "BPE-Dropout", 2020) a merge is sometimes skipped when it is dequeued, so a
model sees the same word in many segmentations. The decision is a hash of the seed, document, position and
piece, so the tokens are deterministic across task retries and repartitioning.
"""

import heapq
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from barwright.filesystem import escape_glob, join
from barwright.llm.frames import add_columns
from barwright.llm.texts import (
    MIX_MULTIPLIERS,
    SLICE_BYTES,
    list_array,
    counts_to_offsets,
    slices,
)

MODEL_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1

SPACE_MARK = "▁"

# Words are bucketed by these maximum lengths, padded and merged in vectorized batches. Longer words are merged
# one at a time.
_WIDTHS = (4, 8, 16, 64)
_POSITION_BITS = 7
_NO_MERGE = np.iinfo(np.int32).max
_UINT64_MASK = (1 << 64) - 1
_WORD_START = re.compile(r"(?<=[^ ]) ")


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a BPE model. Out-of-vocabulary characters map to ``unknown`` until byte fallback.

    ``surfaces``, ``priorities``, ``lengths`` and ``mergeable`` are indexed by piece id. ``character_ids`` and
    ``merged_ids`` hold the values for the ``characters`` and ``pairs`` indexes, and end with an ``unknown``
    sentinel for lookup misses.
    """

    surfaces: pa.Array
    byte_ids: np.ndarray
    unknown: int
    dummy_prefix: bool
    characters: pd.Index
    character_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    priorities: np.ndarray
    lengths: np.ndarray
    mergeable: np.ndarray
    # The same merge rules for scalar lookups: (left id, right id) -> (priority, merged id).
    merge_table: dict[tuple[int, int], tuple[int, int]]

    def merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each pair, or ``unknown`` if the pair has no merge rule."""
        return self.merged_ids[
            self.pairs.get_indexer(left.astype(np.int64) * len(self.lengths) + right)
        ]


def load_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a ``.model`` file, defaulting to `DEFAULT_MODEL` in the directory set by `MODEL_FOLDER_VARIABLE`.

    Lossless decoding requires a BPE model with byte fallback and no normalisation.
    """
    path = path or join(
        f"file://{os.path.abspath(os.environ[MODEL_FOLDER_VARIABLE])}", DEFAULT_MODEL
    )
    content = spark.read.format("binaryFile").load(escape_glob(path)).first()["content"]
    processor = sentencepiece.SentencePieceProcessor(model_proto=bytes(content))
    vocab_size = processor.get_piece_size()
    unk_id = processor.unk_id()
    byte_ids = np.array(
        [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
    )
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in range(vocab_size)
        if not any(check(piece_id) for check in special_checks)
    ]
    vocab = {
        processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in normal_ids
    }
    test_text = "  ﬁne  Print\n"
    if (
        unk_id in byte_ids
        or processor.decode(processor.encode(test_text)) != test_text
        or any(" " in p.lstrip(" ") for p in vocab)
    ):
        raise ValueError(
            f"{path} needs byte fallback, no normalisation, and no piece that spans words"
        )

    surfaces = [b""] * vocab_size
    lengths = np.ones(vocab_size, np.int64)
    priorities = np.full(vocab_size, _NO_MERGE, np.int32)
    for piece, piece_id in vocab.items():
        surfaces[piece_id], lengths[piece_id] = piece.encode(), len(piece)
    for byte, piece_id in enumerate(byte_ids):
        surfaces[piece_id] = bytes([byte])
    priorities[normal_ids] = (
        np.unique([-processor.get_score(i) for i in normal_ids], return_inverse=True)[1]
        << _POSITION_BITS
    )
    splits = (
        (piece[:pos], piece[pos:], piece)
        for piece in vocab
        for pos in range(1, len(piece))
    )
    merge_rules = [
        [vocab[piece] for piece in split]
        for split in splits
        if split[0] in vocab and split[1] in vocab
    ]
    left, right, merged = np.array(merge_rules).T
    code_point_to_id = {
        ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
    }
    return PieceModel(
        surfaces=pa.array(surfaces, pa.binary()),
        byte_ids=byte_ids,
        unknown=unk_id,
        dummy_prefix=processor.encode("a", out_type=str)[0].startswith(SPACE_MARK),
        characters=pd.Index(list(code_point_to_id), np.uint32),
        character_ids=np.array([*code_point_to_id.values(), unk_id], np.int32),
        pairs=pd.Index(left * vocab_size + right),
        merged_ids=np.append(merged, unk_id).astype(np.int32),
        priorities=priorities,
        lengths=lengths,
        mergeable=np.isin(np.arange(vocab_size), [left, right]),
        merge_table={
            (left_id, right_id): (int(priorities[piece]), piece)
            for left_id, right_id, piece in merge_rules
        },
    )


def encode(
    docs: DataFrame, model: PieceModel, dropout: float = DROPOUT, seed: int = 0
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode back to the text).

    Each merge is skipped with probability ``dropout``; use a different ``seed`` for each epoch. With no dropout
    the ids match SentencePiece, except that a literal U+2581 is encoded as bytes so that it does not decode to a
    space. Null text yields null ids and empty text yields an empty list; both have 0 tokens. Rows with the same
    doc_id (including null) and the same text get the same ids.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch["text"]
        ids = _encode_texts(
            texts, batch["key"].to_numpy().view(np.uint64), model, dropout
        )
        lossless = pc.equal(
            _decode_bytes(ids, model), texts.cast(pa.binary())
        ).fill_null(True)
        return [
            pc.if_else(texts.is_valid(), ids, None),
            ids.value_lengths().cast(pa.int64()),
            lossless,
        ]

    input_cols = ["text", xxhash64(lit(seed), col("doc_id").cast("long")).alias("key")]
    return add_columns(
        docs,
        encode_batch,
        "token_ids array<int>, n_tokens long, lossless boolean",
        input_cols,
        ["text"],
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``.

    A null list yields null text. Null and control ids are skipped, invalid UTF-8 is replaced with U+FFFD,
    and an out-of-vocabulary id raises an error.
    """

    def decode_batch(batch: pa.RecordBatch) -> list[list]:
        texts = _decode_bytes(batch["token_ids"], model).to_pylist()
        return [
            [None if text is None else text.decode(errors="replace") for text in texts]
        ]

    def split_by_token_count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return slices(batch, batch["token_ids"].value_lengths().fill_null(0).to_numpy())

    return add_columns(
        df,
        decode_batch,
        "text string",
        ["token_ids"],
        ["token_ids"],
        split_by_token_count,
    )


def _decode_bytes(ids: pa.ListArray, model: PieceModel) -> pa.Array:
    surfaces = model.surfaces.take(ids.flatten()).fill_null(b"")
    joined = pc.binary_join(
        list_array(
            counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), surfaces
        ),
        b"",
    )
    if model.dummy_prefix:
        joined = pc.if_else(
            pc.starts_with(joined, " "),
            pc.binary_replace_slice(joined, 0, 1, b""),
            joined,
        )
    return pc.if_else(ids.is_valid(), joined, None)


def _encode_texts(
    texts: pa.Array, keys: np.ndarray, model: PieceModel, dropout: float
) -> pa.ListArray:
    """Encode texts, chunking long ones at word boundaries to bound memory without changing the token ids."""
    chunks, chunk_keys, chunk_offsets = [], [], [0]
    for text, key in zip(texts.to_pylist(), keys.tolist()):
        text = " " * model.dummy_prefix + text if text else ""
        start = 0
        while start < len(text):
            end = (
                boundary.start()
                if (boundary := _WORD_START.search(text, start + SLICE_BYTES))
                else len(text)
            )
            chunks.append(text[start:end])
            chunk_keys.append((key + start) & _UINT64_MASK)
            start = end
        chunk_offsets.append(len(chunks))
    chunk_batch = pa.record_batch(
        {
            "text": pa.array(chunks, pa.string()),
            "key": pa.array(chunk_keys, pa.uint64()),
        }
    )
    encoded = [_encode_chunks(batch, model, dropout) for batch in slices(chunk_batch)]
    ids = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded])
    return list_array(ids.offsets.to_numpy()[chunk_offsets], ids.values)


def _encode_chunks(
    batch: pa.RecordBatch, model: PieceModel, dropout: float
) -> pa.ListArray:
    texts = batch["text"].to_pylist()
    text_keys = batch["key"].to_numpy()
    text_lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    offsets = counts_to_offsets(text_lengths)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    symbols = model.character_ids[model.characters.get_indexer(code_points)]

    # Merges never cross a word boundary or a character that appears in no merge rule.
    is_unmergeable = ~model.mergeable[symbols]
    is_space = code_points == ord(" ")
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[1:-1] = (
        (is_space[1:] & ~is_space[:-1]) | is_unmergeable[1:] | is_unmergeable[:-1]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    word_keys = text_keys[text_idx] + (starts - offsets[text_idx]).view(np.uint64)

    for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
        words = np.flatnonzero((lengths > prev_width) & (lengths <= width))
        _merge_words_vectorized(
            symbols, starts[words], lengths[words], word_keys[words], model, dropout
        )
    for word in np.flatnonzero(lengths > _WIDTHS[-1]):
        _merge_long_word(
            symbols[starts[word] : boundaries[word + 1]],
            int(word_keys[word]),
            model,
            dropout,
        )
    return _apply_byte_fallback(symbols, code_points, offsets, model)


def _survives_dropout(
    position_key: int | np.ndarray, piece_id: int | np.ndarray, dropout: float
) -> bool | np.ndarray:
    """Return whether dropout keeps the merge into ``piece_id`` at a position. Accepts scalars or unsigned arrays."""
    hash_value = (position_key + (piece_id << 40)) & _UINT64_MASK
    for multiplier in MIX_MULTIPLIERS:
        hash_value = ((hash_value ^ (hash_value >> 31)) * multiplier) & _UINT64_MASK
    return hash_value >> 32 >= dropout * (1 << 32)


def _merge_words_vectorized(
    symbols: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    keys: np.ndarray,
    model: PieceModel,
    dropout: float,
) -> None:
    """Apply BPE merges to many words at once, in place. Symbols consumed by a merge are set to -1.

    Each word is a column of a grid, between two padding rows. A queue entry holds the priority of the merge starting
    at its cell, with the row index in the low bits, so a column's minimum is its best merge, leftmost on ties.
    """
    num_words = len(starts)
    rows = np.arange(lengths.max(initial=0) + 2)[:, None]
    symbol_mask = (rows > 0) & (rows <= lengths)
    cells = np.flatnonzero(symbol_mask)
    positions = (starts + rows - 1)[symbol_mask]
    grid, merged_ids = np.full((2, symbol_mask.size), model.unknown, np.int32)
    merge_queue = np.full(symbol_mask.size, _NO_MERGE, np.int32)
    previous = np.arange(symbol_mask.size) - num_words
    grid[cells] = symbols[positions]

    def enqueue_merges(left: np.ndarray, right: np.ndarray) -> None:
        merged_ids[left] = merged = model.merges(grid[left], grid[right])
        merge_queue[left] = model.priorities[merged] | left // num_words

    enqueue_merges(cells, cells + num_words)
    while len(
        active_words := np.flatnonzero(
            (best_merges := merge_queue.reshape(symbol_mask.shape).min(axis=0))
            != _NO_MERGE
        )
    ):
        row = (best_merges[active_words] & ((1 << _POSITION_BITS) - 1)).astype(np.int64)
        left = row * num_words + active_words
        merge_queue[left] = _NO_MERGE
        left = left[
            _survives_dropout(
                keys[active_words] + (row - 1).view(np.uint64),
                merged_ids[left].astype(np.uint64),
                dropout,
            )
        ]
        right, next_cells = (
            left + model.lengths[pieces[left]] * num_words
            for pieces in (grid, merged_ids)
        )
        grid[left], grid[right], merge_queue[right], previous[next_cells] = (
            merged_ids[left],
            -1,
            _NO_MERGE,
            left,
        )
        enqueue_merges(
            np.concatenate([previous[left], left]), np.concatenate([left, next_cells])
        )
    symbols[positions] = grid[cells]


def _merge_long_word(
    symbols: np.ndarray, key: int, model: PieceModel, dropout: float
) -> None:
    """Apply BPE merges to one word in place using a heap, which is O(n log n) where the grid would be O(n^2).

    Each heap entry packs priority, start and length into a single integer to limit memory use.
    """
    size = len(symbols)
    pieces = memoryview(symbols)
    merge_queue = []
    ends = array("i", range(1, size + 2))
    previous = array("i", range(-1, size))

    def enqueue_merge(start: int) -> None:
        if start >= 0 and (middle := ends[start]) < size:
            if merge := model.merge_table.get((pieces[start], pieces[middle])):
                heapq.heappush(
                    merge_queue, merge[0] << 48 | start << 16 | ends[middle] - start
                )

    for start in range(size):
        enqueue_merge(start)
    while merge_queue:
        start, length = divmod(heapq.heappop(merge_queue) % (1 << 48), 1 << 16)
        middle, end = ends[start], start + length
        if start < middle < end and ends[middle] == end:
            merged_id = model.merge_table[pieces[start], pieces[middle]][1]
            if _survives_dropout(key + start, merged_id, dropout):
                (
                    pieces[start],
                    pieces[middle],
                    ends[start],
                    ends[middle],
                    previous[end],
                ) = (merged_id, -1, end, -1, start)
                enqueue_merge(previous[start])
                enqueue_merge(start)


def _apply_byte_fallback(
    symbols: np.ndarray, code_points: np.ndarray, offsets: np.ndarray, model: PieceModel
) -> pa.ListArray:
    """Return each text's token ids, dropping consumed symbols and encoding unknown characters as UTF-8 bytes."""
    unknown_idx = np.flatnonzero(symbols == model.unknown)
    token_counts = (symbols >= 0).astype(np.int64)
    token_counts[unknown_idx] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], code_points[unknown_idx], "right"
    )
    ids = np.repeat(symbols, token_counts)
    utf8_bytes = code_points[unknown_idx].tobytes().decode("utf-32-le").encode()
    ids[ids == model.unknown] = model.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
    return list_array(counts_to_offsets(token_counts)[offsets], ids)
