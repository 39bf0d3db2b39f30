"""Exact duplicate detection for data in which duplicates are rare.

The first pass shuffles only 64-bit row hashes. Repeated hashes populate a size-bounded Bloom
filter, and rows that match it are compared in full. Collisions add work but never affect counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from shiftgauge.session import checkpoint

# Maximum size of the broadcast Bloom filter in 64-bit words. Each hash sets three bits of one word.
FILTER_WORDS = 1 << 19


def find_duplicate_rows(df: DataFrame) -> DataFrame:
    """Return each duplicated row with its `count`. Nulls match nulls and NaNs match NaNs."""
    hashed_df = df.withColumn("_digest", xxhash64(*df.columns))
    word_index = pmod("_digest", lit(FILTER_WORDS))
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(_digest >> {shift} & 63))" for shift in (40, 46, 52)
        )
    )
    duplicate_hashes = hashed_df.groupBy("_digest").count().filter("count > 1")
    bloom_filter = checkpoint(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    candidates = hashed_df.join(broadcast(bloom_filter), might_contain, "left_semi")
    return candidates.groupBy(*df.columns).count().filter("count > 1")
