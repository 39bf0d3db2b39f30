"""Keyed streaming state in a hash-bucketed table. Each batch rewrites only the affected buckets.

A bucket ID is the binary suffix shared by the hashes of its keys. A bucket that exceeds the target
size is split on additional bits at its next write, as in extendible hashing. Batch cost therefore
scales with the number of keys in the batch rather than the table size. Each batch is one commit.
"""

import math
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lpad, pmod, right, substring, xxhash64

from shiftgauge.session import checkpoint
from shiftgauge.sources.versioned import VersionedTable

# Tables have 2**3 to 2**16 buckets, which bounds manifest size and rows collected to the driver.
_LEAST_BITS, _MOST_BITS = 3, 16


class KeyedStateTable:
    """A state store backed by a versioned table, with a few rows per key and no key eviction."""

    def __init__(
        self, table: VersionedTable, keys: Sequence[str], rows_per_bucket: int
    ) -> None:
        self.table = table
        self.rows_per_bucket = rows_per_bucket
        self._hash = pmod(xxhash64(*keys), lit(2**_MOST_BITS))
        self._bits = lpad(F.bin(self._hash), _MOST_BITS, "0")

    def update(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str,
    ) -> None:
        """Overwrite the buckets containing the batch's keys with `merge_fn(state_df, batch_df)`.

        A batch whose label matches the latest commit has already been applied and is skipped.
        """
        if self.table.label == label:
            return
        buckets = set(self.table.notes.get("buckets", [""]))
        hashes = (bits for (bits,) in batch_df.select(self._bits).distinct().collect())
        affected = {
            bits[start:] for bits in hashes for start in range(_MOST_BITS + 1)
        } & buckets
        if not affected:
            return
        merged_df = checkpoint(merge_fn(self.table.read(affected), batch_df))
        bucket_sizes = merged_df.groupBy(self._bucket(affected)).count().collect()
        new_buckets = {
            child
            for bucket, size in bucket_sizes
            for child in self._split(bucket, size)
        }
        metadata = {"buckets": sorted(buckets - affected | new_buckets)}
        self.table.replace_parts(
            merged_df, self._bucket(new_buckets), label, metadata, retired=affected
        )

    def _bucket(self, buckets: Collection[str]) -> Column:
        """Return each row's bucket ID, using a hash directory of local depths (suffix lengths)."""
        global_depth = max(map(len, buckets))
        directory = bytearray(2**global_depth)
        for bucket in buckets:
            slots = slice(int(f"0{bucket}", 2), None, 2 ** len(bucket))
            directory[slots] = [len(bucket)] * 2 ** (global_depth - len(bucket))
        local_depth = substring(
            lit(bytes(directory)), (self._hash % 2**global_depth).cast("int") + 1, 1
        )
        return right(self._bits, F.ascii(local_depth.cast("string")))

    def _split(self, bucket: str, row_count: int) -> list[str]:
        bits_for_size = math.ceil(math.log2(row_count / self.rows_per_bucket))
        extra_bits = max(bits_for_size, _LEAST_BITS - len(bucket))
        children = [bucket]
        for _ in range(min(extra_bits, _MOST_BITS - len(bucket))):
            children = [bit + child for child in children for bit in "01"]
        return children
