"""A Bloom-style filter that rules out rows whose id is not in a batch, without shuffling them.

The batch's ids are stored in a fixed-size bitmap of at most about a million (word index, bits) pairs, so it can be
broadcast regardless of batch size. A larger batch only increases the false positive rate.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize

# A prime modulus, so that evenly spaced ids are spread across all bits.
_FILTER_BITS = 2**26 - 5


class KeyFilter:
    """Approximate membership filter on the id column ``key`` of ``batch``. A row's result depends only on its id."""

    def __init__(self, batch: DataFrame, key: str):
        self._word = F.expr(f"pmod({key}, {_FILTER_BITS}) div 64").alias("_word")
        self._bit = F.expr(f"shiftleft(1L, int(pmod({key}, {_FILTER_BITS}) % 64))")
        self._words = materialize(
            batch.groupBy(self._word).agg(F.bit_or(self._bit).alias("_bits"))
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows whose id is in the batch, possibly with false positives. Null ids never pass."""
        return self._sifted(df, True)

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``passing`` excludes."""
        return self._sifted(df, False)

    def _sifted(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        joined = df.select("*", self._word).join(
            F.broadcast(self._words), "_word", "left"
        )
        is_bit_set = F.zeroifnull(F.col("_bits").bitwiseAND(self._bit)) != 0
        return joined.filter(is_bit_set == keep_matches).drop("_word", "_bits")
