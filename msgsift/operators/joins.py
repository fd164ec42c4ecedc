"""Many-to-one joins that handle skewed join keys.

The lookup table's size is computed before any of it is broadcast, so pass a scan or a materialized DataFrame.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from msgsift.limits import BROADCAST_BYTES
from msgsift.runtime import materialize

_BYTES_PER_HASH_ENTRY = 48
_MAX_SALTS = 256
# 64-bit words and keys per Bloom filter slot, sized for a false positive rate of about 1%.
_WORDS_PER_SLOT, _KEYS_PER_SLOT = 4, 24


def _value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size in bytes of a value in Spark's row format."""
    if isinstance(kind, (StringType, BinaryType)):
        return 8 + F.zeroifnull(F.octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(16),
        )
    if isinstance(kind, ArrayType):
        sizes = F.transform(
            value, lambda element: _value_bytes(element, kind.elementType)
        )
        return 24 + F.zeroifnull(
            F.aggregate(sizes, F.lit(0), lambda total, size: total + size)
        )
    return F.lit(8)


def _row_bytes(df: DataFrame) -> Column:
    """Estimate the size in bytes of a row in a broadcast hash table."""
    sizes = (_value_bytes(F.col(field.name), field.dataType) for field in df.schema)
    return sum(sizes, F.lit(_BYTES_PER_HASH_ENTRY).cast("bigint"))


def fits_broadcast(df: DataFrame) -> bool:
    return (df.agg(F.sum(_row_bytes(df))).first()[0] or 0) <= BROADCAST_BYTES.of(
        df.sparkSession
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a lookup table with unique keys, using a broadcast join if it fits or a salted join if not."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), on, how)
    return join_salted(rows, lookup, on, salt_cols, how)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Salt `rows` with a hash of `salt_cols` and join to the lookup table, replicated once per salt value."""
    n_salts = min(_MAX_SALTS, rows.sparkSession.sparkContext.defaultParallelism)
    salted = rows.withColumn("_salt", F.pmod(F.hash(*salt_cols), F.lit(n_salts)))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
    )
    return salted.join(replicated.hint("merge"), [on, "_salt"], how).drop("_salt")


def split_by_frequency(
    lookup: DataFrame, frequency_col: str, max_bytes: float = math.inf
) -> tuple[DataFrame, DataFrame | None]:
    """Split `lookup` into the most frequent keys that fit the broadcast limit and the rest (None if all fit).

    Each remaining key is rarer than a full broadcast's worth of keys, so none of them can be a hot key.
    `max_bytes` lowers the session's broadcast limit, for plans with many broadcasts.
    """
    log_frequency = F.floor(F.log2(frequency_col))
    remaining_bytes = min(max_bytes, BROADCAST_BYTES.of(lookup.sparkSession))
    for bucket, size in sorted(
        lookup.groupBy(log_frequency).agg(F.sum(_row_bytes(lookup))).collect(),
        reverse=True,
    ):
        remaining_bytes -= size
        if remaining_bytes < 0:
            return lookup.filter(log_frequency > bucket), lookup.filter(
                log_frequency <= bucket
            )
    return lookup, None


def join_rare(
    rows: DataFrame, frequent: DataFrame, rare: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner-join `rows` to the rare keys of a lookup table, dropping rows with frequent keys before the shuffle."""
    return rows.join(F.broadcast(frequent.select(*on)), list(on), "left_anti").join(
        rare.hint("merge"), list(on)
    )


def join_by_frequency(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    frequency_col: str,
    max_bytes: float = math.inf,
) -> DataFrame:
    """Inner-join `rows` to a lookup table with unique keys and a positive frequency per key in `frequency_col`."""
    return reduce(
        DataFrame.union,
        join_by_frequency_in_parts(rows, lookup, on, frequency_col, max_bytes),
    )


def join_by_frequency_in_parts(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    frequency_col: str,
    max_bytes: float = math.inf,
) -> list[DataFrame]:
    """Return the `join_by_frequency` result as separate DataFrames for frequent keys and, if any, rare keys."""
    frequent, rare = split_by_frequency(lookup, frequency_col, max_bytes)
    joined = rows.join(F.broadcast(frequent), list(on))
    return [joined] if rare is None else [joined, join_rare(rows, frequent, rare, on)]


def _bloom_filter(
    lookup: DataFrame, on: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a Bloom filter on the lookup keys. False positives increase once it is capped by the broadcast limit."""
    max_slots = BROADCAST_BYTES.of(lookup.sparkSession) // (
        _BYTES_PER_HASH_ENTRY + 8 + 8 * _WORDS_PER_SLOT
    )
    n_slots = max(1, min(lookup.count() // _KEYS_PER_SLOT, max_slots))
    key_hash = F.xxhash64(*on)
    slot = F.shiftrightunsigned(key_hash, 6 * _WORDS_PER_SLOT) % n_slots
    bits = {
        f"_word_{i}": F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_SLOT)
    }
    one = F.lit(1).cast("bigint")
    words = (
        F.bit_or(F.call_function("shiftleft", one, bit)).alias(word)
        for word, bit in bits.items()
    )
    slots = F.broadcast(materialize(lookup.groupBy(slot.alias("_slot")).agg(*words)))
    might_contain = [
        slot == F.col("_slot"),
        *(F.getbit(word, bit) == 1 for word, bit in bits.items()),
    ]
    return lambda rows: rows.join(slots, might_contain, "left_semi")


def join_with_bloom_filter(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], frequency_col: str
) -> DataFrame:
    """Like `join_by_frequency`, but drop most unmatched rows before the shuffle. Use when many rows have no match."""
    frequent, rare = split_by_frequency(lookup, frequency_col)
    joined = rows.join(F.broadcast(frequent), list(on))
    if rare is None:
        return joined
    apply_bloom_filter = _bloom_filter(rare, on)
    return joined.union(
        join_rare(apply_bloom_filter(rows), apply_bloom_filter(frequent), rare, on)
    )
