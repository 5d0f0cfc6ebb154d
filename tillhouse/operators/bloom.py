"""A blocked Bloom filter stored as a DataFrame of 64-bit words (Putze, Sanders and Singler, 2007).

All bits for a key fall in one word, so building takes one aggregation and probing one equi-join. Spark broadcasts a
small filter and shuffles a large one, so unlike the built-in filter, it does not have to fit on a single machine.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.functions.sql import alias_columns, with_columns

# These settings give a false positive rate of about 1 in 500.
BITS_PER_KEY = 20
NUM_PROBES = 6


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``size`` words over the column ``key``.

    ``words`` is sparse: it holds the index (``word``) and value (``bits``) of each non-zero word.
    """

    key: str
    size: int
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str, size: int) -> "BloomFilter":
        """Build a filter from the non-null keys in ``df``."""
        non_null_df = df.filter(f"{key} IS NOT NULL")
        return cls(
            key,
            size,
            non_null_df.groupBy(*alias_columns(word=_word_index(key, size))).agg(
                *alias_columns(bits=f"bit_or({_bits(key)})")
            ),
        )

    def surely_absent(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter. False positives leave out a few absent keys."""
        words_df = self.words.selectExpr("word AS _word", "bits AS _bits")
        probed_df = with_columns(df, _word=_word_index(self.key, self.size)).join(
            words_df, "_word", "left"
        )
        return probed_df.filter(f"({_bits(self.key)} & ~coalesce(_bits, 0)) <> 0").drop(
            "_word", "_bits"
        )


def required_word_count(key_count: int) -> int:
    """Return the number of 64-bit words needed for ``key_count`` distinct keys."""
    return key_count * BITS_PER_KEY // 64 + 1


def _word_index(key: str, size: int) -> str:
    return f"pmod(xxhash64({key}), {size})"


def _bits(key: str) -> str:
    positions = (
        f"CAST(xxhash64({key}, {probe}) & 63 AS INT)" for probe in range(NUM_PROBES)
    )
    return (
        "(" + " | ".join(f"shiftleft(1L, {position})" for position in positions) + ")"
    )
