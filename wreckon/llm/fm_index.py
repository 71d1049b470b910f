"""An FM-index (Ferragina and Manzini, 2000) for batched phrase search over a single shard."""

import numpy as np

from wreckon.llm.arrays import sizes_to_offsets, concat_ranges
from wreckon.llm.suffixes import build_suffix_array

NO_SYMBOL = -1


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            (self._words[positions >> 6] >> (positions & 63).astype(np.uint64)) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree in the wavelet matrix layout of Claude and Navarro (2012).

    Each level is one bit vector. Partitioning by the lowest bit first sorts the leaves by symbol.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self._levels = []
        for level in range((alphabet - 1).bit_length()):
            is_set = (symbols & (1 << level)) != 0
            self._levels.append(_RankBitVector(is_set))
            symbols = np.concatenate(
                (symbols.compress(~is_set), symbols.compress(is_set))
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """For each symbol, count all smaller symbols plus its occurrences before its position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for level, bits in enumerate(self._levels):
            is_set = bits.get(positions) if symbols is None else (symbols >> level) & 1
            ones_before = bits.rank(positions)
            positions = np.where(
                is_set, bits.zeros + ones_before, positions - ones_before
            )
        return positions


class FMIndex:
    """Indexes symbols in `[1, alphabet)`, sampling one suffix per `sample_rate` text positions."""

    def __init__(self, symbols: np.ndarray, alphabet: int, sample_rate: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_rate == 0
        self._size = len(text)
        self._preceding = WaveletTree(text[suffix_array - 1], alphabet)
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every match in the text.

        `phrases` holds one non-empty phrase per row, with shorter ones padded with `NO_SYMBOL`.
        """
        low, high = self._search_backwards(phrases)
        phrase_indices = np.repeat(np.arange(len(phrases)), high - low)
        return phrase_indices, self._locate(concat_ranges(low, high - low))

    def _search_backwards(self, phrases: np.ndarray) -> np.ndarray:
        """Find the suffix array range matching each phrase using backward search."""
        ranges = np.repeat([[0], [self._size]], len(phrases), axis=1)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((ranges[0] < ranges[1]) & (symbols != NO_SYMBOL))
            ranges[:, active] = self._preceding.sorted_rank(
                ranges[:, active], symbols[active]
            )
        return ranges

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by LF-mapping back to a sampled suffix."""
        positions = np.zeros(len(rows), dtype=np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_rank(rows[~is_sampled])
            positions[pending] += 1
        return positions
