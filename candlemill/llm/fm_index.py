"""An FM-index over a sequence of token ids, with vectorized lookups.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet
tree is laid out level by level, as in Claude and Navarro, "The Wavelet Matrix" (2012).
"""

import numpy as np

SAMPLE_STEP = 16


class FmIndex:
    """Counts and locates patterns in a sequence of positive integers without storing it."""

    def __init__(self, symbols: np.ndarray, sample_step: int = SAMPLE_STEP) -> None:
        terminated = np.append(symbols, 0).astype(np.int32)
        suffix_array = _build_suffix_array(terminated)
        counts = np.bincount(terminated)
        self._length = len(terminated)
        self._rows_before = np.cumsum(counts) - counts
        self._last_column = _WaveletTree(terminated[suffix_array - 1], len(counts))
        is_sampled = suffix_array % sample_step == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array range that matches each pattern, using backward search.

        Each row of ``patterns`` holds symbols from the sequence, right-padded with zeros.
        """
        start = np.zeros(len(patterns), np.int64)
        stop = np.full(len(patterns), self._length)
        for column in patterns.T[::-1]:
            active = np.flatnonzero((column > 0) & (start < stop))
            symbols = column[active]
            for bound in (start, stop):
                ranks = self._last_column.rank(symbols, bound[active])
                bound[active] = self._rows_before[symbols] + ranks
        return start, stop

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each suffix array row's start position by LF-mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            sampled = self._sampled.get(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            symbols, ranks = self._last_column.symbol_and_rank(rows[~sampled])
            pending = pending[~sampled]
            rows = self._rows_before[symbols] + ranks
            steps += 1
        return positions

    def occurrences(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and start position of every match."""
        start, stop = self.search(patterns)
        counts = stop - start
        pattern_idx = np.repeat(np.arange(len(patterns)), counts)
        offsets = (
            np.arange(len(pattern_idx)) - (np.cumsum(counts) - counts)[pattern_idx]
        )
        return pattern_idx, self.locate(start[pattern_idx] + offsets)


class _RankBitVector:
    """A packed bit vector with constant-time rank (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 16 - len(packed) % 8)).view("<u8")
        counts = np.bitwise_count(self._words)
        self._before = np.cumsum(counts, dtype=np.int64) - counts
        self.zeros = len(bits) - int(self._before[-1])

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (self._words[positions >> 6] & self._bit(positions)) != 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word = positions >> 6
        return self._before[word] + np.bitwise_count(
            self._words[word] & (self._bit(positions) - 1)
        )

    def follow(self, positions: np.ndarray, is_set: np.ndarray) -> np.ndarray:
        """Map positions to their indices after a stable partition that puts zeros before ones."""
        ones = self.rank(positions)
        return np.where(is_set, self.zeros + ones, positions - ones)

    @staticmethod
    def _bit(positions: np.ndarray) -> np.ndarray:
        return np.uint64(1) << (positions & 63).astype(np.uint64)


class _WaveletTree:
    """A sequence stored as one bit vector per bit of its symbols.

    Levels run from the least to the most significant bit, so traversing them is a stable radix
    sort: equal symbols end up contiguous and in their original order, after all smaller symbols.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])
        self._starts = np.searchsorted(
            symbols, np.arange(alphabet_size, dtype=symbols.dtype)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for level, bits in enumerate(self._levels):
            positions = bits.follow(positions, symbols & (1 << level))
        return positions - self._starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level, bits in enumerate(self._levels):
            is_set = bits.get(positions)
            symbols |= is_set.astype(np.int64) << level
            positions = bits.follow(positions, is_set)
        return symbols, positions - self._starts[symbols]


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. The sequence must end in a unique zero sentinel.

    The first sort compares as many symbols as fit into one integer. Each later round doubles the
    prefix length and sorts only the suffixes that are still tied.
    """
    length = len(symbols)
    bit_width = max(int(symbols.max()).bit_length(), 8)
    prefix_length = 63 // bit_width
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(length, np.int64)
    for offset in range(prefix_length):
        keys <<= bit_width
        keys |= padded[offset : offset + length]

    suffix_array = np.empty(length, np.int64)
    ranks = np.empty(length, np.int64)
    rows = suffixes = np.arange(length)
    while len(rows):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffixes[sort_order]
        suffix_array[rows] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(rows * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = ranks[suffixes] * length + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array
