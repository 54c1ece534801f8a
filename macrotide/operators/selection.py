"""Prefilter rows by join key before they are shuffled."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrotide.functions.columns import Expression, derive_columns, alias_columns

# Rows hold one or two ids and at most a few dates, so this amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Maximum Bloom filter size in 64-bit words. False positives are rare up to 10 million keys and tolerable up to 50 million.
MAX_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows. Assumes narrow rows; triggers a count."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


class BloomFilter:
    """A bounded-size key set that allows false positives but no false negatives.

    Each key sets a few bits in a single word. The words form a small table, so probing takes one broadcast join.
    """

    def __init__(self, keys_df: DataFrame, keys: Sequence[str], count: int):
        self._types = {key: keys_df.schema[key].dataType for key in keys}
        self._size = min(count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
        self._words = F.broadcast(
            self._hashed(keys_df)
            .groupBy("_word")
            .agg(*alias_columns(_bits="bit_or(_mask)"))
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose key might be in the set and rows whose key is definitely not."""
        probed = self._hashed(df).join(self._words, "_word", "left")
        might_contain = F.expr("(_bits & _mask) <=> _mask")
        return probed.filter(might_contain).select(*df.columns), probed.filter(
            ~might_contain
        ).select(*df.columns)

    def _hashed(self, df: DataFrame) -> DataFrame:
        hashed = derive_columns(
            df,
            _hash=F.xxhash64(
                *(F.col(key).try_cast(dtype) for key, dtype in self._types.items())
            ),
        )
        bit_masks = (
            f"shiftleft(1L, int(shiftrightunsigned(_hash, {6 * i}) & 63))"
            for i in range(_BITS_PER_KEY)
        )
        word_index = f"shiftrightunsigned(_hash, {6 * _BITS_PER_KEY}) % {self._size}"
        return derive_columns(hashed, _word=word_index, _mask=" | ".join(bit_masks))


class JoinPrefilter:
    """Join rows to ``keys_df`` and filter them by a condition. Counts ``keys_df`` eagerly.

    A small key table is broadcast, so rows are filtered before any shuffle. For a large one, a Bloom filter of its
    keys is broadcast instead, and only the rows that pass it are shuffled for the exact join. Both strategies
    return the same result.

    Args:
        how: ``left_semi``, ``left_anti`` or ``inner``.
        count: An upper bound on the rows in ``keys_df``, if known. Skips the count when small enough to broadcast.
    """

    def __init__(
        self,
        keys_df: DataFrame,
        keys: Sequence[str],
        how: str = "left_semi",
        where: Expression = "true",
        count: int | None = None,
    ):
        if count is None or count > MAX_BROADCAST_ROWS:
            count = keys_df.count()
        self._filter = (
            None if count <= MAX_BROADCAST_ROWS else BloomFilter(keys_df, keys, count)
        )
        self._wanted = keys_df if self._filter else F.broadcast(keys_df)
        self._keys = list(keys)
        self._how = how
        self._where = where

    def reduced(
        self, df: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Filter ``df`` and apply ``reduce_fn``. The filter must keep or drop each of its groups as a whole.

        If the join needs a shuffle, it runs after the reduction, so the rows of a hot key are combined first.
        """
        if not self._filter:
            return reduce_fn(self._joined(df))
        return self._joined(
            reduce_fn(df if self._how == "left_anti" else self._filter.split(df)[0])
        )

    def of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` without reducing it. An anti join against a large key table scans ``df`` twice."""
        if not self._filter:
            return self._joined(df)
        candidates, unmatched = self._filter.split(df)
        selected = self._joined(candidates)
        return (
            selected.unionByName(unmatched.filter(self._where))
            if self._how == "left_anti"
            else selected
        )

    def _joined(self, df: DataFrame) -> DataFrame:
        return df.join(self._wanted, self._keys, self._how).filter(self._where)
