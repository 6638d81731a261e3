"""Finding and hashing the words of many texts at once, inside a task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is worked on in slices of this size, so that the arrays made from it stay in the processor's cache.
SLICE_BYTES = 1 << 18

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_SYMBOLS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Tables from a byte to its class, for `Texts.tokens`. Class 0 only separates.
NON_SPACE_RUNS = bytes(byte not in WHITE_SPACE for byte in range(256))
LETTER_RUNS = bytes(byte not in ASCII_SYMBOLS for byte in range(256))
LETTER_AND_SYMBOL_RUNS = bytes(map(sum, zip(NON_SPACE_RUNS, LETTER_RUNS)))

# The constants of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64 evenly spread bits."""
    values = values.astype(np.uint64) + GOLDEN_RATIO
    values ^= values >> 30
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where groups of the given sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes, each member's group and its place in that group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first position, and those at which any of the columns changes its value."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changes)


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values, in a number of passes that is its logarithm."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """An Arrow column whose i-th list is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slices(
    rows: pa.RecordBatch | pa.Table, weights: np.ndarray | None = None
) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut rows into runs of about `SLICE_BYTES` of ``text``, or of ``weights``. No row is ever cut."""
    if weights is None:
        weights = pc.binary_length(rows["text"]).fill_null(0).to_numpy()
    cuts = [*run_starts(counts_to_offsets(weights + 1)[:-1] // SLICE_BYTES), len(rows)]
    for start, end in zip(cuts, cuts[1:]):
        yield rows.slice(start, end - start)


def sliding_uint64_view(raw: bytes) -> np.ndarray:
    """A view of the 64-bit number that begins at each byte."""
    return np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))


class Texts:
    """A column of texts as one string of UTF-8 bytes, ``raw``. A line feed follows each text; null is empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False):
        values = column.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.lengths = np.fromiter(map(len, values), np.int64, len(values))
        self.offsets = counts_to_offsets(self.lengths + 1)
        padded = b"\n".join([*values, b"\n" * 8])
        self.raw = padded.lower() if lower else padded

    def tokens(self, classes: bytes) -> "Tokens":
        """The longest runs of bytes that the table ``classes`` puts in one class other than 0."""
        kinds = np.frombuffer(self.raw.translate(classes), np.uint8)
        edges = run_starts(kinds)
        wanted = np.flatnonzero(kinds[edges] != 0)
        return Tokens(self, edges[wanted], edges[wanted + 1])


class Tokens:
    """Byte ranges of `Texts`. Text i has the tokens from ``offsets[i]`` up to ``offsets[i + 1]``."""

    def __init__(self, texts: Texts, starts: np.ndarray, ends: np.ndarray):
        self.raw = texts.raw
        self.starts = starts
        self.ends = ends
        self.offsets = np.searchsorted(starts, texts.offsets)
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The text of each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text, first token and end of each run of ``width`` tokens. A text with fewer, but some, is one run."""
        owners, places = expand_group_indices(
            np.maximum(self.counts - width + 1, self.counts > 0)
        )
        firsts = self.offsets[owners] + places
        return owners, firsts, firsts + np.minimum(self.counts, width)[owners]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all the bytes of each token."""
        loads = sliding_uint64_view(self.raw)
        lengths = self.ends - self.starts
        masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
        heads = loads[self.starts] & masks[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.astype(np.uint64) * GOLDEN_RATIO)
        long = np.flatnonzero(lengths > 8)
        extra = (lengths[long] - 1) // 8
        owners, places = expand_group_indices(extra)
        at = self.starts[long][owners] + 8 * (places + 1)
        tails = loads[at] & masks[np.minimum(self.ends[long][owners] - at, 8)]
        hashes[long] += np.add.reduceat(
            mix64(tails ^ mix64(places)), counts_to_offsets(extra)[:-1]
        )
        return hashes


class RollingHasher:
    """Hashes any run of a sequence of hashes in constant time, wherever in the sequence the run stands."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), GOLDEN_RATIO, np.uint64))
        self._inverses = np.cumprod(
            np.full(len(hashes), pow(GOLDEN_RATIO, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )

    def __call__(self, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[firsts]) * self._inverses[firsts]
