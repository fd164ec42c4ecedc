"""Helpers shared by both kinds of 64-bit fingerprint: bitwise majority voting and size-bounded bucketing."""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsift.llm.frames import bind, broadcast_if_small
from msgsift.runtime import materialize

BITS = 64
MAX_WEIGHT = 255
TILE = ("key", "table", "low_part", "high_part")


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _shift_right_unsigned(value: Column, n_bits: Column) -> Column:
    return F.call_function("shiftrightunsigned", value, n_bits)


def majority_bits(hashes: Column, weighted: bool = False) -> Column:
    """Return the bits that are set in more than half of an array of hashes, or 0 for an empty array.

    If `weighted`, the array holds structs of `hash` and an integer `weight` up to `MAX_WEIGHT`. Several counters
    are packed into each long, so one addition updates them all. They are flushed before they can overflow.
    """
    lane_width = 16 if weighted else 8
    low_bits_mask = sum(1 << offset for offset in range(0, BITS, lane_width))
    chunk_size = (2 ** (lane_width - 1) - 1) // (MAX_WEIGHT if weighted else 1)

    def sum_by(values: Column, func: Callable[[Column], Column]) -> Column:
        return F.aggregate(values, _long(0), lambda acc, value: acc + func(value))

    def pack_bits(item: Column, shift: int) -> Column:
        bits = F.shiftrightunsigned(
            item["hash"] if weighted else item, shift
        ).bitwiseAND(low_bits_mask)
        return bits * item["weight"] if weighted else bits

    def accumulate_chunk(bit_counts: Column, chunk: Column) -> Column:
        def unpack_counter(packed: Column, bit: Column) -> Column:
            return _shift_right_unsigned(
                packed[bit % lane_width], bit - bit % lane_width
            ).bitwiseAND(2**lane_width - 1)

        counters = F.array(
            *(
                sum_by(chunk, lambda item: pack_bits(item, shift))
                for shift in range(lane_width)
            )
        )
        return bind(
            counters,
            lambda packed: F.transform(
                bit_counts, lambda count, bit: count + unpack_counter(packed, bit)
            ),
        )

    def compute_majority(items: Column) -> Column:
        bit_counts = F.aggregate(
            F.sequence(
                F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(chunk_size)
            ),
            F.array_repeat(_long(0), BITS),
            lambda acc, start: bind(
                F.slice(items, start, chunk_size),
                lambda chunk: accumulate_chunk(acc, chunk),
            ),
        )

        def build_fingerprint(total_weight: Column) -> Column:
            majority_flags = F.transform(
                F.reverse(bit_counts),
                lambda count: (2 * count > total_weight).cast("bigint"),
            )
            return F.aggregate(
                majority_flags,
                _long(0),
                lambda acc, bit: F.shiftleft(acc, 1).bitwiseOR(bit),
            )

        return bind(
            sum_by(items, lambda item: item["weight"]) if weighted else F.size(items),
            build_fingerprint,
        )

    return bind(hashes, compute_majority)


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def segment_masks(count: int) -> list[int]:
    """Return signed long masks for `count` contiguous segments of nearly equal width. Summing masks gives their union."""
    if not 1 <= count <= BITS:
        raise ValueError(f"{BITS} bits cannot be cut into {count} segments")
    masks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(BITS * i // count for i in range(count + 1))
    ]
    return [*masks[:-1], masks[-1] - (1 << BITS)]


def assign_tiles(
    fingerprints: DataFrame, key_masks: list[int], capacity: int
) -> DataFrame:
    """Assign materialized rows with distinct `fingerprint`s to tiles of bounded size, using one table per mask.

    Fingerprints that are equal under a mask form a bucket. A bucket larger than `capacity` is hash-partitioned
    into parts of about that size, and each pair of parts gets its own tile. Any two members of a bucket therefore
    share a tile, while an oversized bucket is spread over many tasks. Adds the `TILE` columns and the row's `part`.
    """
    keys = F.array(
        *(F.col("fingerprint").bitwiseAND(_long(mask)) for mask in key_masks)
    )
    entries = fingerprints.select("*", F.posexplode(keys).alias("table", "key"))
    part_counts = entries.groupBy("table", "key").agg(
        F.ceil(F.count("*") / capacity).cast("int").alias("n_parts")
    )
    oversized_buckets = materialize(part_counts.filter(F.col("n_parts") > 1))
    n_parts = F.coalesce("n_parts", F.lit(1))
    return (
        entries.join(broadcast_if_small(oversized_buckets), ["table", "key"], "left")
        .withColumn("part", F.pmod(F.hash("fingerprint"), n_parts))
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), n_parts - 1)))
        .withColumns(
            {
                "low_part": F.least("part", "other_part"),
                "high_part": F.greatest("part", "other_part"),
            }
        )
        .drop("n_parts", "other_part")
    )
