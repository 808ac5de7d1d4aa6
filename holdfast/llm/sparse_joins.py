"""Joins for lookups that match few corpus rows, avoiding a full shuffle of the corpus."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join, salted_join, union_by_name
from holdfast.session import materialize

BITS_PER_KEY = 32
MAX_FILTER_BITS = 8 * 32 * 1024 * 1024

# Each Bloom filter block is a Spark bitmap. Each key sets two bits in one block.
_BLOCK_BITS = 2**15
_BIT_SHIFTS, _BLOCK_SHIFT = (0, 15), 30


def sparse_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run ``lookup_join``, using ``filtered_join`` if the lookup is too large to broadcast."""
    return lookup_join(facts, lookup, on, spread_by, how, shuffled_join=filtered_join)


def filtered_join(
    facts: DataFrame, lookup: DataFrame, on: list[str], spread_by: str, how: str
) -> DataFrame:
    """Run ``salted_join`` on integer join keys, shuffling only the fact rows that may match.

    Candidates are selected by a Bloom filter of the lookup keys, capped at 32 MB. At that size it
    rejects 97% of non-matching rows with 25 million keys, and 70% with 100 million. Below two bits
    per key it would reject too few rows to justify the extra scan, so all fact rows are shuffled.
    """
    n_keys = lookup.count()
    if 2 * n_keys > MAX_FILTER_BITS:
        return salted_join(facts, lookup, on, spread_by, how)
    n_bits = min(BITS_PER_KEY * max(n_keys, 1), MAX_FILTER_BITS)
    flagged = _with_may_match(facts, lookup, on, math.ceil(n_bits / _BLOCK_BITS))
    joined = salted_join(flagged.filter("_may_match"), lookup, on, spread_by, how)
    unmatched = [flagged.filter("NOT _may_match")] if how == "left" else []
    return union_by_name([joined, *unmatched]).drop("_may_match")


def _with_may_match(
    facts: DataFrame, lookup: DataFrame, on: list[str], n_blocks: int
) -> DataFrame:
    key_hash = f"xxhash64({', '.join(f'bigint(`{name}`)' for name in on)})"
    block_id = F.expr(
        f"pmod(shiftright({key_hash}, {_BLOCK_SHIFT}), {n_blocks}) AS _block"
    )
    bits = [
        f"int(shiftright({key_hash}, {shift}) & {_BLOCK_BITS - 1})"
        for shift in _BIT_SHIFTS
    ]
    bloom_filter = (
        lookup.select(block_id, F.expr(f"explode(array({', '.join(bits)})) AS bit"))
        .groupBy("_block")
        .agg(F.bitmap_construct_agg("bit").alias("_bitmap"))
    )

    def is_bit_set(bit: str) -> str:
        byte = (
            f"int(conv(hex(substring(_bitmap, 1 + shiftright({bit}, 3), 1)), 16, 10))"
        )
        return f"getbit({byte}, {bit} & 7) <=> 1"

    return (
        facts.select("*", block_id)
        .join(F.broadcast(materialize(bloom_filter, "filter")), "_block", "left")
        .withColumn("_may_match", F.expr(" AND ".join(map(is_bit_set, bits))))
        .drop("_block", "_bitmap")
    )
