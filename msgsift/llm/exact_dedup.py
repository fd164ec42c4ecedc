"""Exact deduplication that avoids shuffling the most frequently duplicated texts.

Misra-Gries summaries identify candidate heavy-hitter digests. An exact pass counts them and selects their winners,
which are broadcast so their duplicates are resolved without a shuffle. All other digests are too rare to cause skew.

Texts of any length are duplicates if they are identical after removing ASCII whitespace; null is treated as empty.
The winner (the row to keep) has the most code points, with ties broken by the smallest id, nulls last.
"""

from collections import Counter
from collections.abc import Hashable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from msgsift.llm.frames import (
    WHITE_SPACE,
    document_key,
    text_or_empty,
    unique_column_name,
)
from msgsift.runtime import materialize

# Limits the size of each summary and the broadcast. A shuffled digest has at most 1 / (COUNTERS + 1) of the rows.
COUNTERS = 8_192


def misra_gries(chunks: Iterable[Iterable[Hashable]], counters: int) -> Counter:
    """Return lower-bound counts for at most `counters` items, including all with over 1 / (counters + 1) of the stream."""
    summary = Counter()
    for chunk in chunks:
        summary.update(chunk)
        if len(summary) > counters:
            threshold = sorted(summary.values(), reverse=True)[counters]
            summary = Counter(
                {
                    item: count - threshold
                    for item, count in summary.items()
                    if count > threshold
                }
            )
    return summary


def _digest(text_col: str) -> Column:
    return F.unhex(
        F.sha2(F.regexp_replace(text_or_empty(text_col), f"[{WHITE_SPACE}]+", ""), 256)
    )


def _rank(id_col: str, text_col: str) -> Column:
    """Build a sort key that is smallest for the row to keep."""
    return F.struct(
        (-F.length(text_or_empty(text_col))).alias("shortness"),
        document_key(id_col, text_col).alias("key"),
    )


def _compute_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return materialize(
        docs.select(
            _digest(text_col).alias("digest"), _rank(id_col, text_col).alias("rank")
        )
    )


def _select_survivors(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.min("rank").alias("winner"), F.count("*").alias("group_size")
    )


def find_heavy_hitters(digests: DataFrame, counters: int) -> DataFrame:
    """Return the `winner` and exact `group_size` of each duplicated digest with over 1 / (counters + 1) of the rows."""
    if counters < 1:
        raise ValueError(f"At least one counter is needed, not {counters}")

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if summary := misra_gries(
            (batch["digest"].to_pylist() for batch in batches), counters
        ):
            yield pa.record_batch(
                {"digest": list(summary), "estimate": list(summary.values())}
            )

    # Summing the summaries and keeping the largest counters preserves their guarantee (Agarwal et al., PODS 2012).
    summaries = digests.select("digest").mapInArrow(
        summarize, "digest binary, estimate bigint"
    )
    merged = summaries.groupBy("digest").agg(F.sum("estimate").alias("estimate"))
    candidates = merged.orderBy(F.desc("estimate"), "digest").limit(counters)
    verified = _select_survivors(
        digests.join(F.broadcast(candidates), "digest", "left_semi")
    )
    return materialize(
        verified.filter(F.col("group_size") > max(1, digests.count() // (counters + 1)))
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = COUNTERS,
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` and `text_sha256` of every row. Other columns are ignored.

    Rows with the same id and text each count towards `group_size` and get the same `kept` value. Empty input
    produces empty output.
    """
    digests = _compute_digests(docs, id_col, text_col)
    heavy = find_heavy_hitters(digests, counters)
    rare = digests.join(F.broadcast(heavy), "digest", "left_anti")
    resolved = digests.join(F.broadcast(heavy), "digest").unionByName(
        rare.join(_select_survivors(rare).hint("merge"), "digest")
    )
    return resolved.select(
        F.col("rank.key.id").alias(id_col),
        F.col("winner.key.id").alias("keep_id"),
        "group_size",
        (F.col("rank") == F.col("winner")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = COUNTERS,
) -> DataFrame:
    """Keep exactly one row per text, with all columns unchanged, even if the winning row is itself duplicated."""
    digest_col, winner_col, row_num_col = (
        unique_column_name(docs, name) for name in ("_digest", "_winner", "_place")
    )
    heavy = (
        find_heavy_hitters(_compute_digests(docs, id_col, text_col), counters)
        .select("digest", "winner")
        .toDF(digest_col, winner_col)
    )
    rank = _rank(id_col, text_col)
    return (
        docs.withColumn(digest_col, _digest(text_col))
        .join(F.broadcast(heavy), digest_col, "left")
        .filter(F.isnull(winner_col) | (rank == F.col(winner_col)))
        .withColumn(
            row_num_col,
            F.row_number().over(Window.partitionBy(digest_col).orderBy(rank)),
        )
        .filter(F.col(row_num_col) == 1)
        .drop(digest_col, winner_col, row_num_col)
    )
