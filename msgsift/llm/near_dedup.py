"""Near-duplicate detection using SimHash fingerprints and pigeonring filtering on Hamming distance.

Arrange the m segments of a fingerprint in a ring. If two fingerprints differ in at most d bits, then from some
starting segment, every chain of l segments differs in at most l * d / m bits (Qin and Xiao, "Pigeonring", 2018).
Short chains must match exactly, so they serve as the bucket key for candidate pairs. Longer chains prune the
candidates, and those that remain get a full Hamming distance check. There are no false negatives.

Identical fingerprints are deduplicated before the search. Tasks return spanning edges rather than all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgsift.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from msgsift.llm.frames import (
    WHITE_SPACE,
    bind,
    document_key,
    join_groups,
    lower_ascii,
    text_or_empty,
    unique_column_name,
)
from msgsift.llm.hamming import TILE, majority_bits, segment_masks, assign_tiles
from msgsift.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_CAPACITY = 512


def shingle_fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a SimHash from the XXH64 hashes of all shingles of `shingle_words` words, after lowercasing A to Z.

    Tied bits are set to 0. A text with fewer words is a single shingle, and a text without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(first_word: Column, index: Column) -> Column:
            next_words = (
                F.get(words, index + offset) for offset in range(1, shingle_words)
            )
            return F.xxhash64(F.concat_ws(" ", first_word, *next_words))

        return F.transform(
            F.slice(
                words, 1, F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))
            ),
            hash_shingle,
        )

    return majority_bits(
        bind(
            F.regexp_extract_all(lower_ascii(text), F.lit(f"[^{WHITE_SPACE}]+"), 0),
            hash_shingles,
        )
    )


def _popcount(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


@dataclass(frozen=True)
class Pigeonring:
    """Pigeonring filter: `chains[start, l]` masks l + 1 segments from `start`, where at most `budgets[l]` bits may differ."""

    chains: np.ndarray
    budgets: list[int]

    @classmethod
    def for_distance(cls, max_distance: int) -> "Pigeonring":
        """Build a filter with 3 * `max_distance` + 1 segments, so a key spans three: 27 bits for a distance of 2."""
        masks = segment_masks(3 * max_distance + 1)
        chains = [
            list(accumulate(masks[start:] + masks[:start]))
            for start in range(len(masks))
        ]
        return cls(
            np.array(chains),
            [
                length * max_distance // len(masks)
                for length in range(1, len(masks) + 1)
            ],
        )

    @property
    def key_masks(self) -> list[int]:
        """The mask of the longest chain that must match exactly, for each starting segment."""
        return self.chains[:, self.budgets.count(0) - 1].tolist()

    def survivors(self, starts: np.ndarray, diff_bits: np.ndarray) -> np.ndarray:
        """Return the indices of candidates that are within every chain's budget and the maximum Hamming distance."""
        indices = np.arange(len(diff_bits))
        for i in range(self.budgets.count(0), len(self.budgets) - 1):
            indices = indices[
                _popcount(diff_bits[indices] & self.chains[starts[indices], i])
                <= self.budgets[i]
            ]
        return indices[_popcount(diff_bits[indices]) <= self.budgets[-1]]


def _tile_numbers(batch: pa.RecordBatch) -> np.ndarray:
    columns = [batch[name].to_numpy() for name in TILE]
    return np.append(
        0,
        np.cumsum(
            np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
        ),
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = int(_tile_numbers(batch).argmax())
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending


def _find_edges_in_tiles(ring: Pigeonring, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Find edges by comparing each row with later rows in its tile, one offset at a time, vectorized across tiles."""
    tile_ids = _tile_numbers(batch)
    starts = batch["table"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy()
    n_following = (
        np.searchsorted(tile_ids, tile_ids, "right") - np.arange(len(tile_ids)) - 1
    )
    indices = np.arange(len(tile_ids))
    src = []
    dst = []
    for offset in count(1):
        indices = indices[n_following[indices] >= offset]
        matched = indices[
            ring.survivors(
                starts[indices], fingerprints[indices] ^ fingerprints[indices + offset]
            )
        ]
        src.append(fingerprints[matched])
        dst.append(fingerprints[matched + offset])
        if not len(indices):
            return to_star_edges(np.concatenate(src), np.concatenate(dst))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, capacity: int = BUCKET_CAPACITY
) -> DataFrame:
    """Return edges that form the same connected components as all pairs within `max_distance` would.

    The input must be materialized and have distinct `fingerprint` values.
    """
    ring = Pigeonring.for_distance(max_distance)
    tiled = assign_tiles(
        fingerprints.select("fingerprint"), ring.key_masks, capacity
    ).select("fingerprint", *TILE)
    sorted_df = tiled.repartition(*TILE).sortWithinPartitions(*TILE)
    return sorted_df.mapInArrow(
        lambda batches: (
            _find_edges_in_tiles(ring, batch)
            for batch in _align_batches_to_tiles(batches)
        ),
        EDGE_SCHEMA,
    )


def _assign_components(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `document` key and `fingerprint`, with its component's minimum key (`leader`) and size."""
    fingerprint = shingle_fingerprint(text_or_empty(text_col), shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize(
        docs.select(document_key(id_col, text_col).alias("document"), fingerprint)
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("first"), F.count("*").alias("n")
        )
    )
    roots = connected_components(find_spanning_edges(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = distinct.join(roots.hint("merge"), "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    components = with_roots.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("n").alias("component_size")
    )
    with_components = join_groups(
        with_roots, materialize(components), "root", "component_size"
    ).drop("root", "first")
    return join_groups(fingerprints, materialize(with_components), "fingerprint", "n")


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's id, `fingerprint`, `component_id` (minimum id in its connected component) and `component_size`.

    Texts are never truncated. Null texts and texts without words have fingerprint 0, which is matched like any
    other. Duplicate rows each produce an output row. `component_id` is null only if every id in the component is
    null. Other columns are ignored. Empty input produces empty output.
    """
    return _assign_components(
        docs, id_col, text_col, shingle_words, max_distance
    ).select(
        F.col("document.id").alias(id_col),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per connected component, the one with the smallest id, with all columns unchanged."""
    key_col = unique_column_name(docs, "_document")
    with_components = _assign_components(
        docs, id_col, text_col, shingle_words, max_distance
    )
    leaders = (
        with_components.filter(F.col("document") == F.col("leader"))
        .select(F.col("leader").alias(key_col))
        .distinct()
    )
    distinct = docs.withColumn(key_col, document_key(id_col, text_col)).dropDuplicates(
        [key_col]
    )
    return distinct.join(leaders.hint("merge"), key_col, "left_semi").drop(key_col)
