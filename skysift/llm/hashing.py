"""Vectorized 64-bit hashing of byte spans and word windows, and grouping by hash."""

import numpy as np

# Odd multipliers for two independent polynomial hashes.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return cumulative sums with a leading zero, e.g. to convert lengths to offsets."""
    totals = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=totals[1:])
    return totals


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges with the given starts, lengths and step into one array."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + np.arange(
        0, step * offsets[-1], step
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each non-empty byte span of ``data`` in eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=1)

    def hash_blocks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        unused_bits = (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
        return mix64(
            (uint64_view[offsets] << unused_bits)
            + bytes_left.view(np.uint64) * BASES[0]
        )

    lengths = ends - starts
    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    offsets = concat_ranges(starts[long_spans] + 8, n_tail_blocks, step=8)
    tail_hashes = hash_blocks(
        offsets, np.repeat(ends[long_spans], n_tail_blocks) - offsets
    )
    hashes[long_spans] += np.diff(prefix_sums(tail_hashes)[prefix_sums(n_tail_blocks)])
    return hashes


class RollingHash:
    """Rabin-Karp rolling hash of a sequence; hashes a window of any width in constant time."""

    def __init__(self, items: np.ndarray, base: int = BASES[0]):
        self._sums = prefix_sums(items * np.full(len(items), base, np.uint64).cumprod())
        self._shift_back = np.full(
            len(items), pow(base, -1, 2**64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, width: int | np.ndarray) -> np.ndarray:
        """Hash the window of ``width`` items at each start index."""
        return mix64(
            (self._sums[starts + width] - self._sums[starts]) * self._shift_back[starts]
        )


class HashGroups:
    """Array indices grouped by hash. Groups are sorted by hash, and their members by index.

    ``order`` lists all indices by group, ``starts`` and ``sizes`` give each group's slice of
    ``order``, and ``leaders`` holds each group's first index.
    """

    def __init__(self, hashes: np.ndarray):
        hashes = hashes.view(np.uint64)
        # Pack the index into the low bits, since sorting values is much faster than argsort.
        index_bits = len(hashes).bit_length()
        sort_keys = hashes >> index_bits << index_bits | np.arange(
            len(hashes), dtype=np.uint64
        )
        sort_keys.sort()
        self.order = (sort_keys & (1 << index_bits) - 1).view(np.int64)
        sorted_hashes = hashes[self.order]
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            self.order = self.order[np.argsort(sorted_hashes, kind="stable")]
            sorted_hashes = hashes[self.order]
        self.starts = run_starts(sorted_hashes)
        self.sizes = np.diff(self.starts, append=len(hashes))
        self.leaders = self.order[self.starts]

    def spread(self, group_values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value to its members, in input order."""
        values = np.empty(len(self.order), group_values.dtype)
        values[self.order] = np.repeat(group_values, self.sizes)
        return values

    def numbers(self) -> np.ndarray:
        """Return the group ID of each input element."""
        return self.spread(np.arange(len(self.starts)))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` by group."""
        sums = prefix_sums(values[self.order])
        return sums[self.starts + self.sizes] - sums[self.starts]


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
