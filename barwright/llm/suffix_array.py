"""Enhanced suffix array and maximal repeat tree for a block of passages.

Follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix
arrays" (2004). `barwright.llm.repeats` partitions the corpus into blocks and runs this on each one.
"""

import numpy as np

from barwright.llm.texts import Texts, run_starts

# Left-diverse marker: a suffix has no preceding byte, or an interval's suffixes have different preceding bytes.
_DIVERSE = 0
_SYMBOLS_PER_KEY = 7


def enhanced_suffix_array(
    symbols: np.ndarray, suffix_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling and return it with its longest common prefix (LCP) array.

    ``symbols`` must be below 512, with a 0 terminating each passage; ``suffix_lengths`` is the distance to the next 0.
    """
    size = len(symbols)
    max_length = suffix_lengths.max()
    keys = np.zeros(size, np.int64)
    padded = np.append(symbols, np.zeros(_SYMBOLS_PER_KEY, symbols.dtype))
    for offset in range(_SYMBOLS_PER_KEY):
        keys = keys << 9 | padded[offset : offset + size]
    suffix_array = np.argsort(keys)
    keys = keys[suffix_array]
    depth = _SYMBOLS_PER_KEY
    levels = [(1, padded)] * (_SYMBOLS_PER_KEY - 1)
    while True:
        sorted_ranks = np.cumsum(np.append(True, keys[1:] != keys[:-1]))
        ranks = np.zeros(size + 1, np.int32)
        ranks[suffix_array] = sorted_ranks
        levels.append((depth, ranks))
        if sorted_ranks[-1] == size or depth > max_length:
            break
        keys = sorted_ranks << 32 | ranks.take(suffix_array + depth, mode="clip")
        order = np.argsort(keys, kind="stable")
        suffix_array = suffix_array[order]
        keys = keys[order]
        depth = 2 * depth

    # Compute LCPs by binary lifting: equal ranks at a level mean that the next `depth` symbols match.
    left = suffix_array[:-1].copy()
    right = suffix_array[1:].copy()
    for depth, ranks in reversed(levels):
        step = depth * (ranks.take(left, mode="clip") == ranks.take(right, mode="clip"))
        left += step
        right += step
    return suffix_array, np.append(
        0, np.minimum(left - suffix_array[:-1], suffix_lengths[suffix_array[:-1]])
    )


class RepeatTree:
    """Tree of the maximal repeats of at least ``min_length`` bytes in ``passages``, which belong to ``doc_ids``.

    Suffixes of at least that length are stored in sorted order: suffix i starts at byte offset ``place[i]`` of
    passage ``passage[i]``. Repeat r is ``length[r]`` bytes long, and its occurrences are the suffixes
    ``low[r]:high[r]``. Its ``parent`` is the longest repeat that is a proper prefix of it, or -1 if there is none.
    """

    def __init__(self, passages: Texts, doc_ids: np.ndarray, min_length: int):
        symbols = (
            np.frombuffer(passages.raw, np.uint8, passages.offsets[-1]).astype(np.int16)
            + 1
        )
        symbols[passages.offsets[1:] - 1] = 0
        passage_indices = np.repeat(
            np.arange(len(doc_ids), dtype=np.int32), passages.lengths + 1
        )
        suffix_lengths = (
            passages.offsets[1:][passage_indices] - 1 - np.arange(len(symbols))
        )
        suffix_array, lcp = enhanced_suffix_array(symbols, suffix_lengths)
        meets_min_length = suffix_lengths[suffix_array] >= min_length
        suffix_array = suffix_array[meets_min_length]
        lcp = lcp[meets_min_length]
        lcp[lcp < min_length] = 0

        self.passage = passage_indices[suffix_array]
        self.place = suffix_array - passages.offsets[self.passage]
        self.doc_id = doc_ids[self.passage]
        self._window_starts = np.flatnonzero(lcp == 0)
        self._window = np.cumsum(lcp == 0) - 1

        # Skip windows whose suffixes all have the same preceding byte, since none of their intervals can be maximal.
        prev_symbols = symbols[suffix_array - 1]
        min_prev, max_prev = (
            ufunc.reduceat(prev_symbols, self._window_starts)
            for ufunc in (np.minimum, np.maximum)
        )
        is_repeated = np.diff(self._window_starts, append=len(suffix_array)) > 1
        is_candidate = is_repeated & ((min_prev != max_prev) | (min_prev == _DIVERSE))
        self._scan(
            np.flatnonzero(is_candidate[self._window]),
            np.append(lcp[1:], 0),
            prev_symbols,
        )

    def _scan(
        self, suffixes: np.ndarray, next_lcp: np.ndarray, prev_symbols: np.ndarray
    ) -> None:
        """Traverse the LCP intervals bottom-up with a stack, keeping those that are left-diverse."""
        repeats, parents, pending_children = [], [], []
        deepest_repeat = np.full(len(self.doc_id), -1)
        unassigned_suffixes = []
        stack = [[0, 0, _DIVERSE, 0]]
        columns = (
            suffixes,
            next_lcp[suffixes],
            prev_symbols[suffixes],
            self.doc_id[suffixes],
        )
        for suffix, lcp, prev_symbol, first_doc in zip(
            *(column.tolist() for column in columns)
        ):
            low = suffix
            unassigned_suffixes.append(suffix)
            while lcp <= (top := stack[-1])[0]:
                if top[2] != prev_symbol:
                    top[2] = _DIVERSE
                if first_doc < top[3]:
                    top[3] = first_doc
                if lcp == top[0]:
                    break
                length, low, prev_symbol, first_doc = stack.pop()
                if prev_symbol == _DIVERSE:
                    while unassigned_suffixes and unassigned_suffixes[-1] >= low:
                        deepest_repeat[unassigned_suffixes.pop()] = len(repeats)
                    while pending_children and repeats[pending_children[-1]][1] >= low:
                        parents[pending_children.pop()] = len(repeats)
                    pending_children.append(len(repeats))
                    parents.append(-1)
                    repeats.append((length, low, suffix + 1, first_doc))
            else:
                stack.append([lcp, low, prev_symbol, first_doc])
        self.length, self.low, self.high, self.first_doc = (
            np.array(repeats, np.int64).reshape(-1, 4).T
        )
        self.parent, self._deepest = np.array(parents, np.int64), deepest_repeat

    def later_occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Return suffixes that start with a repeat found in an earlier document, and each one's longest match length."""
        # Use pointer jumping to find the nearest ancestor with an earlier first document.
        ancestors = self.parent.copy()
        while (
            same_first_doc := (ancestors >= 0)
            & (self.first_doc[ancestors] == self.first_doc)
        ).any():
            ancestors[same_first_doc] = ancestors[ancestors[same_first_doc]]
        suffixes = np.flatnonzero(self._deepest >= 0)
        repeats = self._deepest[suffixes]
        repeats = np.where(
            self.first_doc[repeats] < self.doc_id[suffixes], repeats, ancestors[repeats]
        )
        return suffixes[repeats >= 0], self.length[repeats[repeats >= 0]]

    def first_occurrences(
        self, passage_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return suffixes of the selected passages whose first window is in no earlier document, and offsets by window."""
        first_docs = np.minimum.reduceat(self.doc_id, self._window_starts)
        suffixes = np.flatnonzero(
            passage_mask[self.passage] & (self.doc_id == first_docs[self._window])
        )
        return suffixes, np.append(run_starts(self._window[suffixes]), len(suffixes))
