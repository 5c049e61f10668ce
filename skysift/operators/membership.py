"""Semi and anti joins of wide rows, such as images, against a key set without a full shuffle.

A small key set is broadcast directly. A large one is broadcast as a Bloom filter of bounded size,
and only the rows that pass it go through an exact join. The filter is an ordinary DataFrame: each
key hashes to a slot and sets a few bits of that slot's mask.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from skysift.operators import execution

# The false positive rate is about 1 in 200, and rises once the slot count reaches MAX_SLOTS.
KEYS_PER_SLOT = 4
BITS_PER_KEY = 4
MAX_SLOTS = 1 << 23


class KeyFilter:
    """Filter DataFrames by the keys in a single-column DataFrame, joining on that column's name."""

    def __init__(self, keys_df: DataFrame):
        (self._key,) = keys_df.columns
        self._keys, self.n_keys = execution.materialize_counted(keys_df)
        self._is_short = self.n_keys <= execution.MAX_BROADCAST_ROWS

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all matching rows, possibly with false positives, without shuffling ``df``."""
        return self._sift(df, "left_semi")

    def listed(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the key set (semi join)."""
        candidates_df = self.candidates(df)
        return (
            candidates_df
            if self._is_short
            else candidates_df.join(self._keys, self._key, "left_semi")
        )

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is not in the key set (anti join)."""
        unmatched_df = self._sift(df, "left_anti")
        if self._is_short:
            return unmatched_df
        return unmatched_df.unionByName(
            self.candidates(df).join(self._keys, self._key, "left_anti")
        )

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        if self._is_short:
            return df.join(broadcast(self._keys), self._key, how)
        n_slots = min(MAX_SLOTS, self.n_keys // KEYS_PER_SLOT + 1)
        slot = pmod(xxhash64(self._key), lit(n_slots))
        bits = self._bits()
        masks_df = self._keys.groupBy(slot.alias("slot")).agg(
            bit_or(bits).alias("mask")
        )
        might_contain = (slot == col("slot")) & (col("mask").bitwiseAND(bits) == bits)
        return df.join(broadcast(masks_df), might_contain, how)

    def _bits(self) -> Column:
        hashes = (f"xxhash64({seed}, {self._key})" for seed in range(BITS_PER_KEY))
        return expr(
            " | ".join(f"shiftleft(1L, int({hash_expr} & 63))" for hash_expr in hashes)
        )
