"""Mix sources to target weights by Poisson replication.

A source's repetition rate is its target size divided by its actual size. Each document appears a
Poisson-distributed number of times with that mean. Sampling uses a hash of the document, so it is deterministic
across partitionings and retries. Sizes are in characters, plus one for the end of each document.
"""

import math
from collections.abc import Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsift.functions.arrow import arrow_function
from msgsift.llm.frames import bind, text_or_empty, unique_column_name
from msgsift.operators.joins import join_lookup
from msgsift.runtime import materialize, partition_count

TEMPERATURE = 2.0
# Sources with a repetition rate above this are replicated across many tasks, in chunks of this many copies.
COPIES_PER_CHUNK = 32
_CHARACTERS_PER_PARTITION = (1 << 20, 64 << 20)


def poisson_table(rate: float) -> tuple[int, np.ndarray]:
    """Return the minimum count that can be sampled, and the Poisson CDF from that count until it reaches 1.

    The truncated tails are below the resolution of a 53-bit sample. Log space avoids underflow at large rates.
    """
    if rate == 0:
        return 0, np.ones(1)
    half_width = 9 * math.sqrt(rate) + 20
    min_count = max(0, math.floor(rate - half_width))
    log_masses = np.append(
        0, np.cumsum(np.log(rate / np.arange(min_count + 1, rate + half_width)))
    )
    cumulative = np.cumsum(np.exp(log_masses - log_masses.max()))
    return min_count, cumulative[: cumulative.argmax() + 1] / cumulative[-1]


@arrow_function("struct<least bigint, cumulative array<double>>")
def _poisson_tables(rates: pa.Array) -> pa.Array:
    min_counts, cdfs = zip(*map(poisson_table, rates.to_pylist()))
    return pa.StructArray.from_arrays(
        [pa.array(min_counts), pa.array(cdfs)], ["least", "cumulative"]
    )


def _source_key(source: Column) -> Column:
    """Build a non-null string key that distinguishes a null source from every named source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = TEMPERATURE,
    scale: float = 1.0,
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each `source` with its `size`, `target_weight` and the `repetition_rate` needed to reach that weight.

    The mix is `scale` times as large as the corpus. `weights` are relative and are normalized over the sources
    that have documents; omitted sources get 0. By default, a source's weight is size ** (1 / `temperature`), so a
    temperature of 1 keeps the original proportions and higher values make them more uniform.
    """
    if not (
        temperature > 0
        and all(0 <= value < math.inf for value in (scale, *(weights or {}).values()))
    ):
        raise ValueError(
            "The temperature must be positive, and the scale and weights finite and not negative"
        )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        pairs = (
            (_source_key(F.lit(name)), F.lit(float(value)))
            for name, value in weights.items()
        )
        weight = F.zeroifnull(
            F.try_element_at(F.create_map(*chain(*pairs)), _source_key(F.col("source")))
        )
    size = F.sum(F.length(text_or_empty(text_col)) + 1).alias("size")
    sources = materialize(
        docs.groupBy(F.col(source_col).alias("source"))
        .agg(size)
        .withColumn("weight", weight)
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    if total_weight == 0:
        raise ValueError("No source that has documents has a positive weight")
    target_weight = F.col("weight") / (total_weight or 1)
    rate = target_weight * (scale * (total_size or 0)) / F.col("size")
    return sources.select(
        "source",
        "size",
        target_weight.alias("target_weight"),
        rate.alias("repetition_rate"),
    )


def _replicate(docs: DataFrame, hash_col: str, spread_out: bool) -> DataFrame:
    """Explode each document into one row per `copy_no`. With `spread_out`, first repartition chunks of copies to avoid skew."""
    last_copy = F.col("n_copies") - 1
    if not spread_out:
        return docs.withColumn(
            "copy_no",
            F.explode(F.when(last_copy >= 0, F.sequence(F.lit(0), last_copy))),
        )
    chunk_starts = F.explode(
        F.when(last_copy >= 0, F.sequence(F.lit(0), last_copy, F.lit(COPIES_PER_CHUNK)))
    )
    chunks = docs.withColumn("copy_no", chunk_starts).repartition(hash_col, "copy_no")
    copy_nos = F.sequence(
        "copy_no", F.least(F.col("copy_no") + (COPIES_PER_CHUNK - 1), last_copy)
    )
    return chunks.withColumn("copy_no", F.explode(copy_nos))


def mix_sources(
    docs: DataFrame,
    rates: DataFrame | None = None,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Replicate documents at the given or default `repetition_rates`, and return the copies in a global random order.

    Adds or replaces `target_weight`, `repetition_rate`, `n_copies`, `copy_no` (zero-based) and the ascending
    `shuffle_key`; all other columns are unchanged. Documents with a sampled count of 0 are dropped. Null is treated
    as its own source, and null ids and texts are sampled normally. Duplicate rows each get the same count.
    Empty input produces empty output.
    """
    if rates is None:
        rates = repetition_rates(docs, text_col=text_col, source_col=source_col)
    key_col, min_col, cdf_col, hash_col = (
        unique_column_name(docs, name)
        for name in ("_source", "_least", "_cumulative", "_draw")
    )
    rate = F.col("repetition_rate")
    poisson = _poisson_tables("repetition_rate")
    max_rate, mixed_size = rates.agg(F.max(rate), F.sum(rate * F.col("size"))).first()
    lookup = rates.select(
        _source_key(F.col("source")),
        "target_weight",
        rate,
        poisson["least"],
        poisson["cumulative"],
    )
    lookup = materialize(
        lookup.toDF(key_col, "target_weight", "repetition_rate", min_col, cdf_col)
    )

    def to_uniform(bits: Column) -> Column:
        return F.shiftrightunsigned(bits, 11) / float(1 << 53)

    hashed = docs.drop("target_weight", "repetition_rate").withColumns(
        {
            key_col: _source_key(F.col(source_col)),
            hash_col: F.xxhash64(F.lit(seed), id_col, text_or_empty(text_col)),
        }
    )
    cdf_index = bind(
        to_uniform(F.col(hash_col)),
        lambda sample: F.size(F.filter(cdf_col, lambda prob: prob <= sample)),
    )
    with_counts = join_lookup(hashed, lookup, key_col, [hash_col]).withColumn(
        "n_copies", F.col(min_col) + cdf_index
    )
    with_counts = with_counts.drop(key_col, min_col, cdf_col)
    copies = _replicate(
        with_counts.filter(rate <= COPIES_PER_CHUNK), hash_col, spread_out=False
    )
    if (max_rate or 0) > COPIES_PER_CHUNK:
        copies = copies.union(
            _replicate(
                with_counts.filter(rate > COPIES_PER_CHUNK), hash_col, spread_out=True
            )
        )

    # Shuffle keys are uniformly distributed, so equal-width range partitions need no sampling pass.
    n_partitions = partition_count(
        docs.sparkSession, int(mixed_size or 0), *_CHARACTERS_PER_PARTITION
    )
    keyed = copies.withColumn(
        "shuffle_key", to_uniform(F.xxhash64(hash_col, "copy_no"))
    ).drop(hash_col)
    partitioned = keyed.repartitionById(
        n_partitions, (F.col("shuffle_key") * n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key")
