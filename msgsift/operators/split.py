"""Deterministic stratified train/test split with exact class quotas, and balanced class weights."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsift.config import DEFAULTS, LABELS, SPAM
from msgsift.operators.corpus import labelled

TRAIN, TEST = "train", "test"

_HASH_BITS = 60
_BITS_PER_PASS = 12
_FIRST_SHIFT = _HASH_BITS - _BITS_PER_PASS
_ROWS_TO_SORT = 10_000

log = logging.getLogger(__name__)


def filter_split(rows: DataFrame, name: str) -> DataFrame:
    return rows.filter(F.col("split") == name)


@dataclass(frozen=True)
class Split:
    """Labelled rows with a `split` column, their key columns, and the train and test row counts per class."""

    rows: DataFrame
    keys: Sequence[str]
    train_sizes: dict[str, int]
    test_sizes: dict[str, int]

    @property
    def train(self) -> DataFrame:
        return filter_split(self.rows, TRAIN)

    @property
    def test(self) -> DataFrame:
        return filter_split(self.rows, TEST)

    @property
    def sizes(self) -> dict[str, int]:
        return {
            "n_train": sum(self.train_sizes.values()),
            "n_test": sum(self.test_sizes.values()),
            "n_test_spam": self.test_sizes.get(SPAM, 0),
        }


def class_sizes(messages: DataFrame) -> dict[str, int]:
    return dict(labelled(messages).groupBy("target").count().collect())


def _value_by_class(values: Mapping[str, object]) -> Column:
    return F.coalesce(
        *(F.when(F.col("target") == label, value) for label, value in values.items()),
        F.lit(None),
    )


def label_index() -> Column:
    """Encode ham as 0 and spam as 1, regardless of class frequency."""
    return (F.col("target") == SPAM).cast("int")


def balanced_class_weight(sizes: Mapping[str, int]) -> Column:
    """Return row weights that give every class the same total weight and sum to the row count."""
    total = sum(sizes.values())
    return _value_by_class(
        {label: total / (len(sizes) * size) for label, size in sizes.items()}
    ).cast("double")


def allocate_test_quotas(sizes: Mapping[str, int], test_size: float) -> dict[str, int]:
    """Allocate ceil(test_size * n) test rows across classes by the largest remainder method. Ties go to ham."""
    total = sum(sizes.values())
    n_test = math.ceil(Fraction(str(test_size)) * total)
    quotas = {
        label: n_test * sizes[label] // total for label in LABELS if label in sizes
    }
    by_remainder = sorted(quotas, key=lambda label: -(n_test * sizes[label] % total))
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _histogram(hashed: DataFrame, shift: int) -> dict[str, dict[int, int]]:
    """Count rows per class and hash bucket (`hash >> shift`), with buckets in ascending order."""
    counts = {}
    for label, bucket, count in sorted(
        hashed.groupBy("target", F.shiftright("draw.lot", shift)).count().collect()
    ):
        counts.setdefault(label, {})[bucket] = count
    return counts


def _find_rank_bucket(counts: Mapping[int, int], rank: int) -> tuple[int, int]:
    """Return the bucket containing the row at `rank`, and the row's rank within that bucket."""
    for bucket, count in counts.items():
        if rank <= count:
            return bucket, rank
        rank -= count
    raise ValueError("The messages changed while they were being split")


def _find_test_cutoffs(
    hashed: DataFrame, counts: dict[str, dict[int, int]], quotas: Mapping[str, int]
) -> dict[str, tuple]:
    """Find the largest sort key within each class's test quota, given the first-pass `_histogram` in `counts`.

    Uses radix selection: each pass buckets the candidates by the next 12 hash bits and keeps only the
    bucket containing the cutoff, until that bucket is small enough to sort on the driver.
    """
    ranks = {label: quota for label, quota in quotas.items() if quota}
    buckets = {}
    for shift in range(_FIRST_SHIFT, -1, -_BITS_PER_PASS):
        if shift < _FIRST_SHIFT:
            counts = _histogram(hashed, shift)
        for label in ranks:
            buckets[label], ranks[label] = _find_rank_bucket(
                counts[label], ranks[label]
            )
        hashed = hashed.filter(
            F.shiftright("draw.lot", shift) == _value_by_class(buckets)
        )
        if all(
            counts[label][bucket] <= _ROWS_TO_SORT for label, bucket in buckets.items()
        ):
            rows = sorted(hashed.collect())
            return {
                label: [key for target, key in rows if target == label][rank - 1]
                for label, rank in ranks.items()
            }
    raise ValueError("The key columns must identify the messages")


def stratified_split(
    messages: DataFrame,
    keys: Sequence[str],
    test_size: float = DEFAULTS.test_size,
    seed: int = DEFAULTS.random_state,
) -> Split:
    """Assign the ham and spam rows of a scan or materialized DataFrame to 'train' or 'test'.

    Each row is hashed on the seed and its `keys`, and the lowest hashes in each class fill its test quota.
    Only the two cutoffs are computed, so the rows themselves are neither sorted nor shuffled.
    """
    if not 0 < test_size < 1:
        raise ValueError(
            f"test_size must lie strictly between 0 and 1, not {test_size}"
        )
    messages = labelled(messages)
    # Wrap the seed in an array: codegen would inline a scalar literal, forcing a recompile for every seed.
    row_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit([seed]).cast("array<bigint>"), *keys), 64 - _HASH_BITS
    )
    sort_key = F.struct(row_hash.alias("lot"), *keys)
    hashed = messages.select("target", sort_key.alias("draw"))

    counts = _histogram(hashed, _FIRST_SHIFT)
    sizes = {label: sum(buckets.values()) for label, buckets in counts.items()}
    quotas = allocate_test_quotas(sizes, test_size)
    within_quota = {
        label: sort_key
        <= F.struct(*map(F.lit, cutoff)).cast(hashed.schema["draw"].dataType)
        for label, cutoff in _find_test_cutoffs(hashed, counts, quotas).items()
    }
    rows = messages.withColumn(
        "split",
        F.when(_value_by_class(within_quota).cast("boolean"), TEST).otherwise(TRAIN),
    )
    split = Split(
        rows, keys, {label: sizes[label] - quotas[label] for label in sizes}, quotas
    )
    log.info("Split into %(n_train)d train and %(n_test)d test messages", split.sizes)
    return split
